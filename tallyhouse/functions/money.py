"""Column expressions for monetary amounts and ratios.

Amounts use decimal types in every plan so that sums are exact and comparisons with zero do not
depend on the order in which partitions are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``; return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if where is None else when(where, value)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percentage change relative to the absolute value of ``previous``.

    Any change from 0 is positive infinity and any change to 0 is -100, regardless of sign.
    """
    current = current.cast("double")
    previous = previous.cast("double")
    return (
        when(previous == 0, when(current == 0, 0.0).otherwise(float("inf")))
        .when(current == 0, -100.0)
        .otherwise(try_divide(current - previous, F.abs(previous)) * 100)
    )


def round_scaled(value: Column, digits: int = 2) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back.

    Unlike ``round`` and ``bround``, this works on the binary value, so 1.015 rounds to 1.01.
    """
    return rint(value * 10**digits) / 10**digits


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as ``MONEY``, rounding half up; null if invalid."""
    # A decimal cast expands the exponent digit by digit, so handle extreme magnitudes first.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )
    return when(text.rlike(_NUMBER), amount)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double, for charts and notebooks."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
