"""Monthly spend forecasts for each company, one quarter ahead.

A single company has too little history to fit its own model, so one global model learns to
combine a company's recent spend level with its spend in the same season of the prior year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallyhouse.functions.calendar import format_month, month_of, month_diff
from tallyhouse.functions.money import total
from tallyhouse.models.evaluation import Evaluated
from tallyhouse.models.regression import fit_least_absolute
from tallyhouse.session import materialize

_HORIZON = 3
_FEATURES = ("quarter_mean", "year_mean", "steady_mean", "same_month", "same_season")


def spend_forecast(monthly: DataFrame, holdout_start: date) -> Evaluated:
    """Forecast the three months from ``holdout_start`` for every company billed before it.

    The model is trained on rolling forecast origins, one at the start of each earlier quarter.
    Holdout bills only determine ``actual``. Mean absolute error is reported for both the forecast
    and the seasonal naive ``baseline``, the spend in the same month of the prior year.
    """
    monthly = materialize(monthly.select("societyId", "month", "totalAmount"))
    history_months = (
        monthly.agg(month_diff(F.min("month"), lit(holdout_start))).first()[0] or 0
    )
    origins = [
        month_of(holdout_start, -lag)
        for lag in range(0, max(history_months, 1), _HORIZON)
    ]
    examples = materialize(
        monthly.withColumn("origin", explode(array(*map(lit, origins))))
        .withColumn("offset", month_diff("origin", "month"))
        .filter(col("offset") < _HORIZON)
        .groupBy("societyId", "origin")
        .agg(
            F.min("offset").alias("oldest"),
            array(*map(_training_example, range(_HORIZON))).alias("cases"),
        )
        .filter(col("oldest") < 0)
        .select("societyId", "origin", inline("cases"))
    )
    is_holdout = col("origin") == origins[0]
    model = fit_least_absolute(
        examples.filter(~is_holdout), _FEATURES, "actual", col("year_mean")
    )
    forecasts = examples.filter(is_holdout).select(
        "societyId",
        format_month(add_months("origin", col("ahead"))).alias("yearMonth"),
        "actual",
        "baseline",
        greatest(model.prediction, lit(0.0)).alias("forecast"),
    )
    errors = [
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_mean_absolute_error")
        for name in ("forecast", "baseline")
    ]
    return Evaluated(forecasts, forecasts.agg(*errors).first().asDict() | model.metrics)


def _training_example(ahead: int) -> Column:
    """Aggregate a company's label and features for the month ``ahead`` months from the origin."""
    offset = col("offset")

    def sum_spend(start: int, end: int) -> Column:
        return total(
            col("totalAmount").cast("double"), where=offset.between(start, end)
        )

    def count_history_months(max_months: int) -> Column:
        return greatest(least(-F.min(offset), lit(max_months)), lit(1))

    # A company with no bills in the last quarter is likely to remain at zero spend.
    is_active = (count_if(offset.between(-3, -1)) > 0).cast("int")
    year_mean = is_active * sum_spend(-12, -1) / count_history_months(12)
    billed_month_ratio = count_if(offset.between(-12, -1)) / count_history_months(12)
    prior_year_spend = sum_spend(ahead - 12, ahead - 12)
    return struct(
        lit(ahead).alias("ahead"),
        sum_spend(ahead, ahead).alias("actual"),
        prior_year_spend.alias("baseline"),
        (sum_spend(-3, -1) / count_history_months(3)).alias("quarter_mean"),
        year_mean.alias("year_mean"),
        (year_mean * billed_month_ratio).alias("steady_mean"),
        (is_active * prior_year_spend).alias("same_month"),
        (is_active * sum_spend(ahead - 13, ahead - 11) / 3).alias("same_season"),
    )
