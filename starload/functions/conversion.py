"""Type conversions that are stricter than casts and flag precision loss."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starload.functions.text import whole

# Accepted formats for numbers, dates, times and UTC offsets.
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
ISO_OFFSET_PATTERN = r"Z|[+-][0-9]{2}(:[0-9]{2})?"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


class Conversion(NamedTuple):
    """A converted value (null for null or invalid input) and a flag for whether it was rounded or truncated."""

    value: Column
    lossy: Column


def text_to_decimal(text: Column, target_type: DecimalType) -> Conversion:
    """Parse plain decimal notation, rounding half away from zero. Exponents and digit separators are invalid."""
    text = F.trim(text)
    value = F.when(text.rlike(whole(NUMBER_PATTERN)), text.try_cast(target_type))
    return Conversion(
        value, text.rlike(rf"\.[0-9]{{{target_type.scale}}}0*[1-9]") & value.isNotNull()
    )


def text_to_boolean(text: Column) -> Conversion:
    """Parse `true` or `false`, ignoring case. Numbers and words such as `yes` are invalid."""
    text = F.trim(text)
    return Conversion(
        F.when(text.rlike(whole("(?i)true|false")), text.try_cast("boolean")),
        F.lit(False),
    )


def text_to_timestamp(text: Column) -> Conversion:
    """Parse an ISO date with an optional time, truncating to whole seconds. The time defaults to midnight."""
    text = F.trim(text)
    is_valid_format = text.rlike(whole(f"{ISO_DATE_PATTERN}([ T]{ISO_TIME_PATTERN})?"))
    value = F.when(
        is_valid_format,
        F.substring(text, 1, _WHOLE_SECONDS_LENGTH).try_cast("timestamp_ntz"),
    )
    return Conversion(value, text.rlike(r"\.0*[1-9]") & value.isNotNull())


def text_to_date(text: Column) -> Conversion:
    """Parse a date in the formats accepted by `text_to_timestamp`. Any time other than midnight is lossy."""
    timestamp, is_truncated = text_to_timestamp(text)
    value = timestamp.cast("date")
    return Conversion(
        value,
        value.isNotNull() & (is_truncated | (value.cast("timestamp_ntz") != timestamp)),
    )


def text_to_instant(text: Column) -> Conversion:
    """Parse an ISO date with an optional time and UTC offset, truncating to microseconds."""
    text = F.trim(text)
    value = F.when(
        text.rlike(
            whole(f"{ISO_DATE_PATTERN}([ T]{ISO_TIME_PATTERN}({ISO_OFFSET_PATTERN})?)?")
        ),
        text.try_cast("timestamp"),
    )
    return Conversion(value, text.rlike(r"\.[0-9]{6}0*[1-9]") & value.isNotNull())


def text_to_integer(text: Column, target_type: IntegralType) -> Conversion:
    """Parse plain decimal notation, truncating the fractional part."""
    text = F.trim(text)
    value = F.when(
        text.rlike(whole(NUMBER_PATTERN)),
        F.substring_index(text, ".", 1).try_cast(target_type),
    )
    return Conversion(value, text.rlike(r"\.0*[1-9]") & value.isNotNull())


def text_to_float(text: Column, target_type: FractionalType) -> Conversion:
    """Parse decimal or scientific notation. The conversion is lossy if the significant digits do not round-trip."""

    def extract_significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|[^0-9]", ""), F.lit("0"))

    text = F.trim(text)
    parsed = F.when(
        text.rlike(whole(f"{NUMBER_PATTERN}([eE][+-]?[0-9]+)?")),
        text.try_cast(target_type),
    )
    value = F.when(F.abs(parsed) < float("inf"), parsed)
    return Conversion(
        value,
        value.isNotNull()
        & (
            extract_significant_digits(text)
            != extract_significant_digits(value.cast("string"))
        ),
    )


def convert(column: Column, source_type: DataType, target_type: DataType) -> Conversion:
    """Convert a column to `target_type`. Conversions between boolean and numeric types raise `TypeError`."""
    if source_type == target_type:
        return Conversion(column, F.lit(False))
    match source_type, target_type:
        case StringType(), DecimalType():
            return text_to_decimal(column, target_type)
        case StringType(), BooleanType():
            return text_to_boolean(column)
        case StringType(), TimestampNTZType():
            return text_to_timestamp(column)
        case StringType(), DateType():
            return text_to_date(column)
        case StringType(), TimestampType():
            return text_to_instant(column)
        case StringType(), IntegralType():
            return text_to_integer(column, target_type)
        case StringType(), FloatType() | DoubleType():
            return text_to_float(column, target_type)
        case (BooleanType(), NumericType()) | (NumericType(), BooleanType()):
            raise TypeError(
                f"{source_type.simpleString()} does not convert to {target_type.simpleString()}"
            )
        case StringType() | NullType(), _:
            return Conversion(column.try_cast(target_type), F.lit(False))
    value = column.try_cast(target_type)
    return Conversion(
        value, value.isNotNull() & ~value.try_cast(source_type).eqNullSafe(column)
    )
