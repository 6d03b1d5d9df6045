"""Date helpers for days, months and the October-to-September fiscal calendar.

A month is represented by its first day. Timestamps are converted to dates in UTC, regardless of
the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tallyhouse.settings import (
    FISCAL_START_MONTH,
    LOOK_BACK_MONTHS,
    MONTH_NAMES,
    Period,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def month_of(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def month_spine(run_date: date, lookback_months: int = LOOK_BACK_MONTHS) -> list[date]:
    """Return the months in the lookback window, oldest first and ending with the run month.

    A run on the 1st has no data for the run month yet, so it looks back one extra month.
    """
    n_months = lookback_months + (run_date.day == 1)
    return [month_of(run_date, offset) for offset in range(1 - n_months, 1)]


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def is_within_interval(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return whether ``start <= end <= start + interval``, at microsecond precision."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    return elapsed_micros.between(0, interval // timedelta(microseconds=1))


def format_month(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(month, "yyyy-MM")


def parse_month(text: Column) -> Column:
    """Parse a ``yyyy-MM`` string as a month, returning null for any other input."""
    return when(text.rlike(r"\A\d{4}-\d\d\z"), text.try_cast("date"))


def date_prefix(text: Column) -> Column:
    """Return the date portion of a string (its first ten characters) without validating it."""
    return substring(text, 1, 10)


def parse_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d"), date_prefix(text).try_cast("date"))


def date_parts(day: Column | str) -> list[Column]:
    """Extract the calendar ``year`` and ``month`` numbers from a date."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def fiscal_start_year(day: Column | str) -> Column:
    """Return the calendar year in which a date's fiscal year starts."""
    return F.year(add_months(day, 1 - FISCAL_START_MONTH))


def fiscal_year_name(start_year: Column) -> Column:
    """Return the label of the fiscal year starting in ``start_year``, e.g. ``2023-2024``."""
    return concat(start_year.cast("string"), lit("-"), (start_year + 1).cast("string"))


def fiscal_year(day: Column | str) -> Column:
    """Return the fiscal year label for a date."""
    return fiscal_year_name(fiscal_start_year(day))


def fiscal_month(
    month_number: Column,
    start_month: int = FISCAL_START_MONTH,
    names: Sequence[str] = MONTH_NAMES,
) -> Column:
    """Map a calendar month number to a label that sorts in fiscal order, e.g. ``01-octobre``."""
    labels = [
        lit(f"{(number - start_month) % 12 + 1:02d}-{name}")
        for number, name in enumerate(names, start=1)
    ]
    return get(array(*labels), month_number - 1)


def month_number(name: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Map a month name or fiscal label to its calendar number, ignoring case; null if unknown."""
    normalized_name = regexp_replace(lower(trim(name)), r"\A\d\d-", "")
    position = array_position(lit([month.lower() for month in names]), normalized_name)
    return nullif(position, lit(0)).cast("int")


def in_period(day: Column, period: Period) -> Column:
    """Return whether a date falls within ``period``, bounds included."""
    return day.between(period.first_day, period.last_day)


def label_period(day: Column, periods: Sequence[Period]) -> Column:
    """Return the name of the first period containing a date, or null if none does."""
    names = [when(in_period(day, period), period.name) for period in periods]
    return coalesce(*names, lit(None).cast("string"))


def pivot_periods(
    day: Column, value: Column, periods: Sequence[Period]
) -> list[Column]:
    """Return one column per period: ``value`` if the date is in that period, otherwise null."""
    return [
        when(in_period(day, period), value).alias(period.column) for period in periods
    ]
