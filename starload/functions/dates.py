"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH_MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def month_name(
    date_col: Column | str, month_names: Sequence[str] = ENGLISH_MONTHS
) -> Column:
    """Look up the full month name in `month_names`, which must have 12 entries."""
    if len(month_names) != 12:
        raise ValueError(f"expected 12 month names, got {len(month_names)}")
    return F.element_at(F.lit(list(month_names)), F.month(date_col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from `start` to `end`, both `timestamp_ntz` columns."""
    return F.try_subtract(end, start).cast("interval second").cast("bigint")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a datetime, or from a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a `timestamp_ntz` column falls between `start_date` and `end_date`, inclusive."""
    return (F.col(timestamp_col) >= timestamp_ntz_literal(start_date)) & (
        F.col(timestamp_col) < timestamp_ntz_literal(end_date + timedelta(days=1))
    )


def utc_now() -> Column:
    """Return the current UTC time as a `timestamp_ntz`, truncated to whole seconds."""
    return F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds(current_timestamp()) * INTERVAL 1 SECOND"
    )
