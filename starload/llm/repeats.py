"""Exact substring deduplication using a distributed suffix array.

A window is a substring of the given length. Suffixes only need to be in the same shard if their
windows are equal, so they are partitioned by anchor (a minimizer): the minimum hash over the window's
shorter, fixed-length substrings. Consecutive windows usually share an anchor and are shuffled as one
segment. Each shard sorts its suffixes with the difference-cover (DC3) algorithm and compares adjacent ones.

Three optimisations reduce work and skew without changing the result. Identical segments are
deduplicated before the shuffle. A segment with a unique anchor needs no comparison, so its bytes are
never shuffled. Segments with a skewed anchor are repartitioned by longer anchors, up to the full
window, so shards stay small however repetitive the corpus is.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starload.llm.batches import SubstringHashes, iter_blocks, concat_ranges, iter_rows
from starload.llm.expressions import (
    find_span_gaps,
    let,
    null_to_empty,
    span,
    text_variant_hash,
)
from starload.llm.suffix_arrays import MAX_SYMBOLS, mark_repeated_starts
from starload.operators.joins import prepare_for_skew_join, union_all
from starload.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_and_clean_up,
)

SHARD_BYTES = MAX_SYMBOLS // 4
# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_SLACK_DIVISOR = 6
_OWNER_KEY = ["owner", "variant"]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every substring of `length` bytes that occurs more than once in the input.

    Returns one row per input row with `doc_id`, `n_bytes` (the UTF-8 size), the maximal `removed` spans
    as byte offsets (end exclusive), and the `kept` bytes, which may split a multi-byte character.
    All occurrences are removed, including repeats within a document, overlapping repeats and duplicate
    rows. Null text is treated as empty. Other columns are ignored. `shard_bytes` limits how much a
    task sorts at once and never affects the result.
    """
    if not 0 < 2 * length <= shard_bytes <= SHARD_BYTES:
        raise ValueError(
            f"a shard must hold two windows, and at most {SHARD_BYTES} bytes"
        )
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("owner"),
        text_variant_hash("text").cast("long").alias("variant"),
        null_to_empty("text").cast("binary").alias("data"),
    )
    unique_windows = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_unique_windows(texts, length, shard_bytes)
    )
    n_bytes = F.col("n_bytes")
    duplicate_starts = find_span_gaps(
        F.coalesce("unique", F.array()), n_bytes - length + 1
    )
    duplicate_spans = F.transform(
        duplicate_starts,
        lambda starts: span(starts["start"], starts["end"] + length - 1),
    )
    joined = texts.join(unique_windows, _OWNER_KEY, "left").withColumn(
        "n_bytes", F.length("data")
    )
    return joined.withColumn("kept", find_span_gaps(duplicate_spans, n_bytes)).select(
        "doc_id",
        n_bytes.cast("long"),
        find_span_gaps(F.col("kept"), n_bytes).alias("removed"),
        let(F.col("data"), lambda data: _concatenate_spans(data, F.col("kept"))).alias(
            "kept"
        ),
    )


def _concatenate_spans(data: Column, spans: Column) -> Column:
    parts = F.transform(
        spans,
        lambda part: F.substring(data, part["start"] + 1, part["end"] - part["start"]),
    )
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _find_unique_windows(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return each text's sorted ranges of start offsets for windows that occur once. Texts with none are omitted."""
    chunks = texts.select(
        *_OWNER_KEY,
        F.lit(0).cast("long").alias("origin"),
        F.lit(False).alias("copied"),
        "data",
    )
    is_skewed = F.col("rivals") > shard_bytes // (2 * length)
    span_dfs = []
    slack = 2 * length // 3
    pending = True
    while pending:
        segments, pending = materialize_with_metric(
            _find_candidate_segments(chunks, length, slack), F.count_if(is_skewed)
        )
        colliding_segments = materialize(
            _with_segment_data(segments.filter(F.isnotnull("rivals")), chunks, length)
        )
        shards = (
            colliding_segments.filter(~is_skewed)
            .drop("rivals")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        span_dfs.append(
            shards.mapInArrow(
                partial(_find_unique_spans_in_shards, length),
                "owner long, variant long, start long, end long",
            )
        )
        span_dfs.append(
            segments.filter(F.isnull("rivals")).select(*_OWNER_KEY, "start", "end")
        )
        chunks = colliding_segments.filter(is_skewed).select(
            *_OWNER_KEY, F.col("start").alias("origin"), "copied", "data"
        )
        slack //= _SLACK_DIVISOR
    spans = F.collect_list(span(F.col("start").cast("int"), F.col("end").cast("int")))
    return (
        union_all(span_dfs)
        .groupBy(*_OWNER_KEY)
        .agg(F.sort_array(spans).alias("unique"))
    )


def _find_candidate_segments(chunks: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the distinct segments needed to determine which windows are unique.

    `rivals` is the number of segments with the same anchor, or null if the anchor is not shared.
    """
    schema = "owner long, variant long, origin long, copied boolean, start long, end long, anchor long, digest long"
    segments = materialize(
        chunks.mapInArrow(partial(_split_into_segments, length, slack), schema)
        .groupBy("anchor", "digest")
        .agg(
            *(
                F.first(name).alias(name)
                for name in (*_OWNER_KEY, "origin", "start", "end")
            ),
            ((F.count("*") > 1) | F.some("copied")).alias("copied"),
        )
        .drop("digest")
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.every("copied").alias("settled"))
        .filter((F.col("rivals") > 1) & ~F.col("settled"))
    )
    is_shared = F.isnotnull("rivals")
    candidates = segments.join(
        prepare_for_skew_join(shared_anchors.drop("settled")), "anchor", "left"
    ).filter(is_shared | ~F.col("copied"))
    return candidates.withColumn("anchor", F.when(is_shared, F.col("anchor")))


def _with_segment_data(
    segments: DataFrame, chunks: DataFrame, length: int
) -> DataFrame:
    """Add each segment's bytes as `data`, reading each chunk once regardless of how many segments it has."""
    chunk_key = [*_OWNER_KEY, "origin"]
    segment_list = F.collect_list(
        F.struct("anchor", "rivals", "copied", "start", "end")
    ).alias("wanted")

    def add_data(data: Column, segment: Column) -> Column:
        n_bytes = segment["end"] - segment["start"] + length - 1
        return segment.withField(
            "data", F.substring(data, segment["start"] - F.col("origin") + 1, n_bytes)
        )

    with_data = let(
        F.col("data"),
        lambda data: F.transform("wanted", lambda segment: add_data(data, segment)),
    )
    return (
        chunks.join(segments.groupBy(*chunk_key).agg(segment_list), chunk_key)
        .select(F.inline(with_data), *_OWNER_KEY)
        .drop("end")
    )


def _split_into_segments(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split chunks into segments whose windows start in [`start`, `end`). Anchors cover `length - slack` bytes."""
    parts = (
        (
            owner,
            variant,
            origin,
            is_duplicate,
            origin + offset,
            data[offset : offset + _BLOCK_BYTES + length - 1],
        )
        for owner, variant, origin, is_duplicate, data in iter_rows(batches)
        for offset in range(0, len(data) - length + 1, _BLOCK_BYTES)
    )
    column_names = [*_OWNER_KEY, "origin", "copied", "start", "end", "anchor", "digest"]
    for batch in iter_blocks(parts, lambda part: len(part[-1])):
        block_segments = [
            _segment_block(block, length, slack)
            for block in iter_blocks(batch, lambda part: len(part[-1]), _BLOCK_BYTES)
        ]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*block_segments)], column_names
        )


def _segment_block(parts: list[tuple], length: int, slack: int) -> list[np.ndarray]:
    *metadata_columns, offsets, texts = zip(*parts)
    data = b"".join(texts)
    anchor_length = length - slack
    hashes = SubstringHashes(np.frombuffer(data, np.uint8)).between(
        slice(None, -anchor_length), slice(anchor_length, None)
    )
    # Pack the position into the low bits so that the sliding minimum breaks ties by the leftmost hash.
    position_mask = np.uint64((1 << 22) - 1)
    minimizers, width = (
        hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
        1,
    )
    while step := min(width, slack + 1 - width):
        minimizers, width = (
            np.minimum(minimizers[:-step], minimizers[step:]),
            width + step,
        )

    bounds = np.cumsum([0, *map(len, texts)])
    limits = bounds[1:] - length + 1
    starts = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, bounds[:-1]
    )
    part_idx = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), limits[part_idx])
    starts, ends, part_idx = (
        values[starts < ends] for values in (starts, ends, part_idx)
    )
    digests = [
        xxh3_64_intdigest(data[start : end + length - 1])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    shift = (np.array(offsets) - bounds[:-1])[part_idx]
    keys = [
        key.view(np.int64)
        for key in (
            hashes[minimizers[starts] & position_mask],
            np.array(digests, np.uint64),
        )
    ]
    return [
        *(np.array(column)[part_idx] for column in metadata_columns),
        starts + shift,
        ends + shift,
        *keys,
    ]


def _find_unique_spans_in_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of start offsets of unique windows. Input segments must be sorted by anchor."""
    groups = (
        list(dict.fromkeys(group))
        for _, group in groupby(iter_rows(batches), itemgetter(0))
    )
    for shard in iter_blocks(
        groups, lambda group: sum(len(segment[3]) for segment in group), _BLOCK_BYTES
    ):
        _, is_duplicate, offsets, texts, owners, variants = zip(
            *(segment for group in shard for segment in group)
        )
        bounds = np.cumsum([0, *map(len, texts)])
        is_valid_start = np.zeros(bounds[-1], bool)
        is_valid_start[concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True
        is_repeated = mark_repeated_starts(
            np.frombuffer(b"".join(texts), np.uint8), is_valid_start, length
        )
        unique_starts = np.flatnonzero(
            is_valid_start & ~is_repeated & ~np.repeat(is_duplicate, np.diff(bounds))
        )
        segment_idx = np.searchsorted(bounds, unique_starts, "right") - 1
        run_starts = np.flatnonzero(
            np.diff(unique_starts + segment_idx, prepend=-2) > 1
        )
        segment_idx = segment_idx[run_starts]
        starts = (
            unique_starts[run_starts]
            - bounds[segment_idx]
            + np.array(offsets)[segment_idx]
        )
        ends = starts + np.diff(run_starts, append=len(unique_starts))
        columns = [
            np.array(owners)[segment_idx],
            np.array(variants)[segment_idx],
            starts,
            ends,
        ]
        yield pa.record_batch(columns, [*_OWNER_KEY, "start", "end"])
