"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark functions.

A k-mer (k consecutive symbols of a text) is a closed syncmer if its first or last s-mer has the
minimum hash. Selection depends only on the k-mer itself, so a passage yields the same anchors
regardless of its position, and consecutive anchors are at most k - s symbols apart.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.expressions import indices, let, null_to_empty

# Unicode blocks for Thai, Lao, Chinese and Japanese, which are written without spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3000-\u9FFF]"
_OFFSET_BITS = 32
_OFFSET_MIDPOINT = 1 << (_OFFSET_BITS - 1)


def fingerprint_documents(docs: DataFrame, **options) -> DataFrame:
    """Add `anchors`, computed from the full `text`, and their string form `fingerprint` to every row.

    Duplicate rows are kept. Identical texts get identical fingerprints, and null is treated as empty.
    Existing columns with the same names are overwritten.
    """
    anchored_df = docs.withColumn("anchors", anchors(F.col("text"), **options))
    return anchored_df.withColumn("fingerprint", format_fingerprint(F.col("anchors")))


def words(text: Column) -> Column:
    """Split text on whitespace, treating each character of a script written without spaces as a word."""
    return F.array_remove(
        F.split(F.regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 "), r"\s+"), ""
    )


def characters(text: Column) -> Column:
    return F.split(text, "")


def anchors(
    text: Column, k: int = 8, s: int = 2, symbols: Callable[[Column], Column] = words
) -> Column:
    """Return the text's closed syncmers in order, each packed as a k-mer hash (high 32 bits) and offset (low 32).

    A first or last s-mer that ties for the minimum counts as the minimum. A text too short to contain
    a syncmer, including the empty string, gets a single anchor that hashes the whole text.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")

    def pack_anchor(hash_value: Column, offset: Column | int) -> Column:
        return F.shiftleft(hash_value.cast("long"), _OFFSET_BITS) + offset

    def compute_anchors(codes: Column) -> Column:
        def pack_syncmers(offsets: Column) -> Column:
            packed = F.transform(
                offsets,
                lambda offset: pack_anchor(F.hash(*_run(codes, offset, k)), offset),
            )
            return F.when(F.size(offsets) > 0, packed).otherwise(
                F.array(pack_anchor(F.hash(codes), 0))
            )

        smers = F.transform(
            indices(F.size(codes) - s + 1),
            lambda offset: F.hash(*_run(codes, offset, s)),
        )
        return let(
            let(smers, lambda hashes: _closed_syncmer_offsets(hashes, k - s + 1)),
            pack_syncmers,
        )

    return let(
        F.transform(symbols(null_to_empty(text)), lambda symbol: F.hash(symbol)),
        compute_anchors,
    )


def format_fingerprint(anchor_array: Column) -> Column:
    """Format anchors as a dot-separated string of base-36 numbers."""
    return F.array_join(
        F.transform(anchor_array, lambda anchor: F.conv(F.hex(anchor), 16, 36)), "."
    )


def fingerprint_similarity(left: Column, right: Column, max_drift: int = 64) -> Column:
    """Return the fraction (0 to 1) of two texts' distinct anchors that occur at matching positions.

    A shared anchor's shift is the difference between its first offsets in the two texts. It matches if
    the shift is within `max_drift` symbols of the median shift. The score therefore tolerates a new
    header or small edits, but drops when passages are reordered.
    """

    def count_matches(shifts: Column) -> Column:
        median = F.get(shifts, F.shiftright(F.size(shifts), 1))
        return F.size(
            F.filter(shifts, lambda shift: F.abs(shift - median) <= max_drift)
        )

    def score(left_hashes: Column, right_hashes: Column) -> Column:
        match_count = let(
            F.sort_array(_shared_anchor_shifts(left, right)), count_matches
        )
        has_overlap = F.size(F.array_intersect(left_hashes, right_hashes)) > 0
        return F.when(
            has_overlap, 2 * match_count / (F.size(left_hashes) + F.size(right_hashes))
        ).otherwise(0.0)

    return let(
        _distinct_hashes(left),
        lambda x: let(_distinct_hashes(right), lambda y: score(x, y)),
    )


def _run(values: Column, offset: Column, length: int) -> list[Column]:
    """Get consecutive elements individually, which is several times faster than slicing inside an array function."""
    return [F.get(values, offset + step if step else offset) for step in range(length)]


def _closed_syncmer_offsets(hashes: Column, window_size: int) -> Column:
    """Return the offsets of the windows of `window_size` hashes that start or end with their minimum."""

    def is_closed(offset: Column) -> Column:
        first, *inner, last = _run(hashes, offset, window_size)
        return (
            F.least(first, last) <= F.least(F.lit(_OFFSET_MIDPOINT - 1), *inner)
            if inner
            else F.lit(True)
        )

    return F.filter(indices(F.size(hashes) - window_size + 1), is_closed)


def _anchor_hash(anchor: Column) -> Column:
    return F.shiftright(anchor, _OFFSET_BITS)


def _distinct_hashes(anchor_array: Column) -> Column:
    return F.array_distinct(F.transform(anchor_array, _anchor_hash))


def _shared_anchor_shifts(left_anchors: Column, right_anchors: Column) -> Column:
    """For each shared hash, return its first offset in `right_anchors` minus its first offset in `left_anchors`.

    Left offsets are mirrored below the midpoint of the offset range and right offsets are moved above
    it, so sorting the combined array makes the two first occurrences adjacent.
    """
    left_encoded = F.transform(
        left_anchors, lambda anchor: anchor.bitwiseXOR(_OFFSET_MIDPOINT - 1)
    )
    right_encoded = F.transform(
        right_anchors, lambda anchor: anchor.bitwiseOR(_OFFSET_MIDPOINT)
    )

    def compute_shift(left: Column, right: Column) -> Column:
        is_shared = F.shiftright(left.bitwiseXOR(right), _OFFSET_BITS - 1) == 1
        return F.when(
            is_shared,
            right.bitwiseXOR(_OFFSET_MIDPOINT) - left.bitwiseXOR(_OFFSET_MIDPOINT - 1),
        )

    def compute_adjacent_shifts(merged: Column) -> Column:
        return F.filter(
            F.zip_with(merged, F.slice(merged, 2, F.size(merged)), compute_shift),
            lambda x: x.isNotNull(),
        )

    return let(
        F.sort_array(F.concat(left_encoded, right_encoded)), compute_adjacent_shifts
    )
