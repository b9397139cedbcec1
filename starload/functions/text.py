"""Unicode-aware line splitting, trimming and length functions, and helpers for labelling conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that have Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_lines(text: Column | str) -> Column:
    """Split text into an array of lines on any Unicode line break, treating CRLF as a single break."""
    return F.split(text, r"\R")


def whole(pattern: str) -> str:
    """Anchor a regex so that it must match the entire text, including any trailing line break."""
    return rf"\A(?:{pattern})\z"


def stored_length(text: Column | str) -> Column:
    """Return the column length needed to store a value, in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def first_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def joined_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
