"""Lightweight checks for skewed and orphan keys, to run on staging before a load's expensive joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.schema import Field, TableSpec
from starload.sources.tables import Table

ORDER_ID_FILTER = TableSpec(
    "summary", "order_id_filter", (Field("word", model.ID), Field("bits", model.ID))
)

# Three keys per 64-bit word and seven bits per key give a false positive rate of about 1 in 700.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7
BROADCAST_WORDS = 4_000_000


def hot_keys(rows: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Find the values that make up at least `share` of a column's non-null rows.

    Returns `key_value`, `estimated_rows` and `total_rows`. A frequent-items sketch yields at most
    2 / `share` candidates with no false negatives. A second scan counts only those candidates,
    which avoids shuffling all of the column's distinct values.
    """
    keys_df = rows.select(F.col(column).alias("key_value")).filter(
        F.isnotnull("key_value")
    )
    candidates = keys_df.stat.freqItems(["key_value"], share / 2).first()[0]
    counts_df = keys_df.groupBy(
        F.when(F.col("key_value").isin(candidates), F.col("key_value")).alias(
            "key_value"
        )
    ).agg(F.count("*").alias("estimated_rows"))
    summary_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("keys"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_hot = F.isnotnull("key_value") & (
        F.col("estimated_rows") / F.col("total_rows") >= share
    )
    return summary_df.select(F.inline("keys"), "total_rows").filter(is_hot)


def store_bloom_filter(table: Table, rows: DataFrame, key: str) -> None:
    """Store a blocked Bloom filter of an integer column, sized by its cardinality rather than its range.

    Each key sets bits in a single `word`, so a filter of any size can be built and joined by word.
    """
    non_null_df = rows.filter(F.isnotnull(key))
    words = (
        non_null_df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_WORD + 1
    )
    table.replace(
        non_null_df.groupBy(_word(key, words)).agg(F.bit_or(_bits(key)).alias("bits")),
        marks={"words": words},
    )


def find_missing_keys(rows: DataFrame, key: str, table: Table) -> DataFrame:
    """Return the non-null keys that are definitely absent from a stored Bloom filter, with their `row_count`.

    Only rows with missing keys are aggregated. A filter of up to `BROADCAST_WORDS` words is
    broadcast; a larger one is joined on `word` without a broadcast hint.
    """
    words = table.version().marks["words"]
    filter_df = F.broadcast(table.read()) if words <= BROADCAST_WORDS else table.read()
    joined_df = (
        rows.filter(F.isnotnull(key))
        .select(key, _word(key, words))
        .join(filter_df, "word", "left")
    )
    missing_df = joined_df.filter(
        F.bitwise_not(F.zeroifnull("bits")).bitwiseAND(_bits(key)) != 0
    )
    return missing_df.groupBy(key).agg(F.count("*").alias("row_count"))


def _word(key: str, words: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(words)).alias("word")


def _bits(key: str) -> Column:
    """Build the key's 64-bit mask, using six-bit slices of a second hash as bit positions."""
    key_hash = F.xxhash64(F.lit("bits"), F.col(key).cast("bigint"))
    mask = F.lit(0).cast("bigint")
    for index in range(BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
