"""Helpers for operators implemented with built-in Spark functions."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.sources.scratch import materialize_with_metric

BROADCAST_ROWS = 1_000_000
# A Bloom filter has at most 2**FILTER_WORD_BITS 64-bit words. Each key sets _BITS_PER_KEY bits in a single word.
FILTER_WORD_BITS = 20
_BITS_PER_KEY = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per element in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_variant_hash(text: Column | str) -> Column:
    """Hash the text for use as an extra join key, distinguishing rows that share an id but have different text."""
    return F.hash(null_to_empty(text))


def indices(count: Column) -> Column:
    """Return an array of the integers in `[0, count)`, which is empty if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def map_sliding_windows(
    values: Column, width: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `width` consecutive elements."""

    def map_windows(arr: Column) -> Column:
        return F.transform(
            indices(F.size(arr) - width + 1), lambda i: func(F.slice(arr, i + 1, width))
        )

    return let(values, map_windows)


def explode_window_hashes(
    rows: DataFrame, array_col: str, widths: Sequence[int]
) -> DataFrame:
    """Explode an array column into one row per sliding window of each width, with its offset `at` and hash `key`.

    The keys match those of `map_sliding_windows` with `xxhash64`, but codegen makes them much cheaper to compute.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    shifted = (
        F.slice(array_col, offset + 1, F.size(array_col)).alias(f"_{offset}")
        for offset in range(max(widths))
    )
    windows = rows.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run")
    )
    elements = [F.col("run")[f"_{offset}"] for offset in range(max(widths))]
    keys = [
        F.when(elements[width - 1].isNotNull(), F.xxhash64(*elements[:width]))
        for width in widths
    ]
    return windows.select(*other_cols, "at", F.explode(F.array(*keys)).alias("key"))


def array_prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. 0 must be the identity element of `combine`."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda arr: F.aggregate(indices(F.ceil(F.log2(F.size(arr)))), arr, scan_step),
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def find_span_gaps(spans: Column, length: Column) -> Column:
    """Return the maximal ranges in `[0, length)` not covered by a span. Spans must be sorted by start and may overlap."""

    def compute_gaps(sorted_spans: Column) -> Column:
        gap_starts = F.concat(
            F.array(F.lit(0)), array_prefix_scan(sorted_spans["end"], F.greatest)
        )
        gaps = F.zip_with(
            gap_starts, F.concat(sorted_spans["start"], F.array(length)), span
        )
        return F.filter(gaps, lambda gap: gap["start"] < gap["end"])

    return let(spans, compute_gaps)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same name."""
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    with_struct = rows.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], fields: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, embedded as a literal in the query plan."""
    schema = StructType.fromDDL(fields)
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<{schema.simpleString()}>"))
    )


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join. It is broadcast if it has at most `BROADCAST_ROWS` rows, else shuffled."""
    materialized, num_rows = materialize_with_metric(rows, F.count("*"))
    return F.broadcast(materialized) if num_rows <= BROADCAST_ROWS else materialized


def apply_bloom_filter(rows: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` (a 64-bit hash) is in `known_keys`, plus a few false positives, without shuffling `rows`.

    The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count. With
    ten million keys the false positive rate is about 5%, so a subsequent exact join shuffles little data.
    """
    word_index = F.col(key).bitwiseAND((1 << FILTER_WORD_BITS) - 1)
    bit_positions = (
        F.shiftright(key, FILTER_WORD_BITS + 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = known_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        [word_index == F.col("_word"), mask.bitwiseAND(F.col("_bits")) == mask],
        "left_semi",
    )
