"""Assign consecutive surrogate keys in a single write pass.

A task cannot know how many rows other tasks will write, so it stores a draft key encoding its partition
ID and the row's offset. The table publishes each task's key offset, and the two offsets are added on read.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.sources.literal import literal_array

# The lowest quarter of the 64-bit range is reserved for draft keys; final keys must stay outside it.
_FIRST_DRAFT, _DRAFTS_END = -(2**63), -(2**62)
# monotonically_increasing_id stores the row offset in these low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class Numbering:
    """Key offsets for the tasks that wrote draft keys to `column`. Each task's keys start after its offset."""

    column: str
    offsets: list[int]

    def with_drafts(self, df: DataFrame) -> DataFrame:
        """Fill null keys with draft keys. The counter advances only for the rows that evaluate it."""
        draft_base = _FIRST_DRAFT + (len(self.offsets) << _ROW_OFFSET_BITS)
        return df.withColumn(
            self.column,
            F.coalesce(self.column, F.monotonically_increasing_id() + draft_base),
        )

    def settled(
        self, written_df: DataFrame, keys_after: int
    ) -> tuple["Numbering", int]:
        """Allocate keys after `keys_after` to new drafts. Return the extended numbering and its last key."""
        row_counts = dict(
            written_df.filter(self._is_draft()).groupBy(self._task()).count().collect()
        )
        task_ids = range(len(self.offsets), max(row_counts, default=-1) + 1)
        *offsets, last_key = accumulate(
            (row_counts.get(task_id, 0) for task_id in task_ids), initial=keys_after
        )
        return Numbering(self.column, self.offsets + offsets), last_key

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Resolve the draft keys in stored rows to their final keys."""
        row_offset = F.col(self.column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
        final_key = literal_array(self.offsets, "bigint")[self._task()] + row_offset + 1
        return df.withColumn(
            self.column,
            F.when(self._is_draft(), final_key).otherwise(F.col(self.column)),
        )

    def _is_draft(self) -> Column:
        return F.col(self.column) < _DRAFTS_END

    def _task(self) -> Column:
        return F.shiftrightunsigned(
            F.col(self.column).bitwiseXOR(_FIRST_DRAFT), _ROW_OFFSET_BITS
        ).cast("int")
