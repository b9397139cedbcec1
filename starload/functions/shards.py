"""Sharding scheme for tables that serve point lookups by ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_COLUMN = "shard"
NUM_SHARDS = 1024
SHARD_RANGE_BITS = 14


def compute_shard(key_col: str) -> Column:
    """Assign contiguous ID ranges to shards round-robin, so recent IDs fall in only a few shards."""
    return F.pmod(F.shiftright(key_col, SHARD_RANGE_BITS), F.lit(NUM_SHARDS)).cast(
        "int"
    )
