"""Near-duplicate detection with MinHash LSH.

LSH banding generates candidate pairs, b-bit signatures filter them, and full shingle sets verify them.

Documents with identical shingle sets are first collapsed into one node. Each node is then compared
with the most similar of its buckets' leaders, so a large group costs about one edge per member.

If a bucket still contains several groups, comparing all pairs would be quadratic, and capping them
would miss edges. Those members go through an exact similarity join with prefix filtering instead
(Xiao et al., 2008). Groups are ranked by size, and a node only probes higher-ranked groups. Of its
shingles that occur in those groups, only the rarest few need a lookup, since the rest alone cannot
reach the similarity threshold.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import iter_blocks, iter_rows
from starload.llm.expressions import null_to_empty, text_variant_hash
from starload.llm.minhash import MinHash
from starload.operators.graph import connected_components
from starload.operators.joins import join_null_safe, prepare_for_skew_join
from starload.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_and_clean_up,
)

_ROW_KEY = ["doc_id", "variant"]
# Node IDs fit below this bit, leaving the higher bits for log2 of the group size.
_SIZE_SHIFT = 57


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest ID in
    the group) and `kept` (whether the row has that ID).

    Texts are compared in full, and the threshold is inclusive. Null texts and texts without words
    never match. Rows with duplicate IDs are each evaluated on their own text. A row with a null ID
    is never kept. Other columns are ignored.
    """
    return _compute_duplicate_groups(docs, minhash).drop("variant")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest ID, preserving all columns."""
    rows = docs.select(
        "doc_id", text_variant_hash("text").alias("variant"), F.struct("*").alias("row")
    )
    return (
        rows.join(
            _compute_duplicate_groups(docs, minhash).filter("kept"),
            _ROW_KEY,
            "left_semi",
        )
        .dropDuplicates(_ROW_KEY)
        .select("row.*")
    )


def _compute_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def build_groups() -> DataFrame:
        texts = docs.select(
            "doc_id",
            text_variant_hash("text").alias("variant"),
            null_to_empty("text").alias("text"),
        )
        sketches = materialize(
            texts.withColumn("sketch", minhash.sketch(F.col("text"))).select(
                *_ROW_KEY, "sketch.*"
            )
        )
        nodes = materialize(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min(F.struct(F.isnull("doc_id"), *_ROW_KEY)).alias("first"))
            .select(
                "digest",
                "first.doc_id",
                "first.variant",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        groups = _CandidateLinker(
            join_null_safe(nodes.drop("digest"), sketches, _ROW_KEY), texts, minhash
        ).groups()
        linked_nodes = nodes.join(groups, "node")
        min_doc_ids = prepare_for_skew_join(
            linked_nodes.groupBy("group").agg(F.min("doc_id").alias("least"))
        )
        labels = nodes.join(groups.join(min_doc_ids, "group"), "node", "left")
        component_id = F.coalesce("least", "doc_id")
        labelled = sketches.join(
            labels.select("digest", component_id.alias("least")), "digest", "left"
        )
        is_canonical = F.coalesce(F.col("doc_id") == component_id, F.lit(False))
        return labelled.select(
            *_ROW_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


class _CandidateLinker:
    """Links nodes that share an LSH bucket and pass the exact similarity check."""

    def __init__(self, nodes: DataFrame, texts: DataFrame, minhash: MinHash):
        self._minhash = minhash
        nodes = materialize(nodes.drop("digest"))
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        bucket_sizes = (
            node_buckets.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        shared_buckets = materialize(
            node_buckets.join(prepare_for_skew_join(bucket_sizes), "bucket")
        )
        # Leaders are chosen by `reach`: an original shares more buckets with its derivatives than they do with each other.
        node_reach = shared_buckets.groupBy("node").agg(
            F.sum("size").alias("reach"), F.collect_set("bucket").alias("buckets")
        )
        # Only nodes that share a bucket are candidates. Later steps read only the columns they need.
        self._candidates = materialize(
            join_null_safe(
                nodes.drop("buckets").join(node_reach, "node"), texts, _ROW_KEY
            )
        )

    def groups(self) -> DataFrame:
        """Return each linked `node` with its connected component as `group`."""
        groups = materialize(
            connected_components(self._confirm(self._pairs_with_leaders())).toDF(
                "node", "group"
            )
        )
        return _merge_groups(
            groups, self._confirm(self._pairs_across(self._unsettled(groups)))
        )

    def _pairs_with_leaders(self) -> DataFrame:
        members = self._candidates.select(
            "node", "reach", "signature", F.explode("buckets").alias("bucket")
        )
        leaders = members.groupBy("bucket").agg(
            F.max(F.struct("reach", "node", "signature")).alias("leader")
        )
        leader_pairs = members.join(prepare_for_skew_join(leaders), "bucket").select(
            F.col("node").alias("source"),
            F.col("leader.node").alias("target"),
            F.col("signature").alias("source_signature"),
            F.col("leader.signature").alias("target_signature"),
        )
        candidate_pairs = self._plausible(leader_pairs.filter("source != target"))
        return candidate_pairs.groupBy("source").agg(
            F.max_by("target", "estimate").alias("target")
        )

    def _unsettled(self, groups: DataFrame) -> DataFrame:
        """Return the shingles of nodes in buckets that span multiple groups, with each node's group `rank`."""
        size_class = F.shiftleft(F.floor(F.log2(F.count("*"))), _SIZE_SHIFT)
        group_ranks = groups.groupBy("group").agg(
            (size_class + F.col("group")).alias("rank")
        )
        ranked_nodes = self._candidates.join(
            groups.join(prepare_for_skew_join(group_ranks), "group"), "node", "left"
        )
        members = ranked_nodes.select(
            "node",
            F.coalesce("rank", "node").alias("rank"),
            F.explode("buckets").alias("bucket"),
        )
        mixed_buckets = (
            members.groupBy("bucket")
            .agg((F.min("rank") < F.max("rank")).alias("mixed"))
            .filter("mixed")
        )
        nodes = (
            members.join(prepare_for_skew_join(mixed_buckets), "bucket")
            .select("node", "rank")
            .distinct()
        )
        shingle = F.explode(self._minhash.hashed(F.col("text"))).alias("shingle")
        return materialize(
            nodes.join(self._candidates, "node").select(
                "node", "rank", "n_shingles", shingle
            )
        )

    def _pairs_across(self, shingles: DataFrame) -> DataFrame:
        """Pair nodes with nodes of higher-ranked groups, keeping pairs that pass the prefix and signature filters."""
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.max("rank").alias("highest")
        )
        shared_shingles = shingles.join(
            prepare_for_skew_join(shingle_stats.filter("holders > 1")), "shingle"
        ).filter("rank < highest")
        # Upper bound on the overlap with another node if this is their rarest common shingle.
        max_overlap = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
            .cast("long")
        )
        threshold_pct = self._minhash.percent
        prefixes = shared_shingles.withColumn("most", max_overlap).filter(
            100 * F.col("most") >= threshold_pct * F.col("n_shingles")
        )
        targets = shingles.toDF("target", "target_rank", "target_size", "shingle")
        overlap_bound = F.least("most", "target_size")
        can_match = 100 * overlap_bound >= threshold_pct * (
            F.col("n_shingles") + F.col("target_size") - overlap_bound
        )
        matches = prefixes.join(targets, "shingle").filter(
            (F.col("rank") < F.col("target_rank")) & can_match
        )
        pairs = matches.select(F.col("node").alias("source"), "target").distinct()
        return self._plausible(
            _join_endpoint_column(pairs, self._candidates, "signature")
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        similarity = self._minhash.estimate(
            F.col("source_signature"), F.col("target_signature")
        )
        return pairs.withColumn("estimate", similarity).filter(
            F.col("estimate") >= self._minhash.lowest_plausible
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        texts = self._candidates.select("node", F.col("text").cast("binary"))
        pairs_with_text = _join_endpoint_column(
            pairs.select("source", "target"), texts, "text"
        )
        arrow_input = pairs_with_text.select(
            "source", "target", "source_text", "target_text"
        )
        return arrow_input.mapInArrow(
            partial(_verify_candidate_pairs, self._minhash), "source long, target long"
        )


def _verify_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(4)(minhash.shingles)
    edges = (
        pair
        for *pair, left, right in iter_rows(batches)
        if minhash.alike(get_shingles(left), get_shingles(right))
    )
    for block in iter_blocks(edges):
        yield pa.record_batch(
            [pa.array(node_ids, pa.int64()) for node_ids in zip(*block)],
            ["source", "target"],
        )


def _join_endpoint_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node column onto both endpoints of each pair, as `source_<column>` and `target_<column>`."""
    for side in ("source", "target"):
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
            "left",
        )
    return pairs


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by `edges`, adding any newly linked nodes."""
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    if not edge_count:
        return groups
    endpoints = (
        F.coalesce(f"{side}_group", side).alias(side) for side in ("source", "target")
    )
    group_edges = _join_endpoint_column(edges, groups, "group").select(*endpoints)
    components = materialize(connected_components(group_edges))
    remapped = groups.join(
        components.withColumnRenamed("node", "group"), "group", "left"
    )
    new_nodes = components.join(groups, "node", "left_anti")
    return materialize(
        remapped.select("node", F.coalesce("component", "group").alias("group")).union(
            new_nodes
        )
    )
