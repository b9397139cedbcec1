"""Exact decimal arithmetic on order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.model import LINE_TOTAL

MONEY_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return `quantity` times `unit_price` at full precision."""
    return F.col("quantity") * F.col("unit_price")


def line_total() -> Column:
    """Return the line amount cast to the fact table's type, or null on overflow or null input."""
    return line_amount().try_cast(LINE_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, the type used for all totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null values."""
    return money_or_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
