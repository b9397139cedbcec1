"""Graph algorithms implemented as iterative joins over an edge list with `source` and `target` columns.

There is no depth limit. Each iteration is materialized in the shared scratch directory, which truncates
lineage and limits recomputation to a lost executor's own tasks. Metrics are collected during the write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import prepare_for_skew_join
from starload.sources.scratch import iterate, materialize, materialize_with_metric

HOPS_PER_ITERATION = 4


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return (
        edges_df.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `source` to every other reachable node (`target`).

    Each iteration doubles the search depth: a new shortest path is a path of exactly the current depth
    followed by one of at most that depth. A graph of depth d therefore takes about log2(d) iterations.
    Only newly discovered pairs are materialized, so each pair is written once.
    """
    depth = 1
    paths_df, frontier_size = materialize_with_metric(
        _simplify_edges(edges_df).withColumn("distance", F.lit(depth)), F.count("*")
    )
    latest_paths_df = paths_df
    while frontier_size:
        frontier_df = latest_paths_df.filter(F.col("distance") == depth).select(
            "source", F.col("target").alias("via")
        )
        candidates_df = (
            frontier_df.join(paths_df.withColumnRenamed("source", "via"), "via")
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min("distance") + depth).alias("distance"))
        )
        depth *= 2
        unseen_df = candidates_df.join(paths_df, ["source", "target"], "left_anti")
        latest_paths_df, frontier_size = materialize_with_metric(
            unseen_df, F.count_if(F.col("distance") == depth)
        )
        paths_df = paths_df.unionByName(latest_paths_df)
    return paths_df


def topological_levels(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `level`: the longest path length to it, or null in or downstream of a cycle.

    Each edge is a lower bound: its target is at least `gap` levels above its source, or above level 0 if
    the source is null. Each iteration replaces every source that is resolved, or depends on only one other
    node, with that source's own bounds. This halves chains without the bounds growing larger than the graph.
    Once an iteration resolves nothing, all unresolved nodes depend on a cycle. Self-loops are ignored.
    """
    initial_bounds = F.array(
        _bound_struct(F.col("source"), "target", F.lit(1)),
        _bound_struct(F.lit(None), "source", F.lit(0)),
    )
    should_continue = F.some("settled") & (F.count("source") > 0)
    bounds_df = iterate(
        _simplify_edges(edges_df).select(F.inline(initial_bounds)).distinct(),
        _propagate_bounds,
        should_continue,
    )
    level = F.when(F.count("source") == 0, F.max("gap"))
    return bounds_df.groupBy(F.col("target").alias("node")).agg(level.alias("level"))


def _bound_struct(source: Column, target: str, gap: Column) -> Column:
    return F.struct(
        source.alias("source"), F.col(target).alias("target"), gap.alias("gap")
    )


def _propagate_bounds(bounds_df: DataFrame) -> DataFrame:
    """Compute the next iteration's bounds. `settled` flags those derived from a resolved source."""
    has_dependency = F.isnotnull("source")
    gap = F.col("gap")
    contractible_df = (
        bounds_df.groupBy("target")
        .agg(
            F.count("source").alias("awaited"),
            F.max("source").alias("via"),
            F.max(F.when(has_dependency, gap)).alias("via_gap"),
            F.max(F.when(~has_dependency, gap)).alias("floor"),
        )
        .filter(F.col("awaited") <= 1)
        .withColumnRenamed("target", "source")
    )
    # Gaps in a cycle double indefinitely. Their values no longer matter, but they must not overflow.
    via_gap = F.when(F.isnotnull("via"), F.coalesce(F.try_add(gap, "via_gap"), gap))
    inherited = F.array(
        _bound_struct(F.col("via"), "target", via_gap),
        _bound_struct(F.lit(None), "target", F.try_add(gap, "floor")),
    )
    unchanged = F.array(_bound_struct(F.col("source"), "target", gap))
    return (
        bounds_df.filter(has_dependency)
        .join(prepare_for_skew_join(contractible_df), "source", "left")
        .unionByName(bounds_df.filter(~has_dependency), allowMissingColumns=True)
        .select(
            F.inline(F.when(F.isnull("awaited"), unchanged).otherwise(inherited)),
            "awaited",
        )
        .filter(F.isnotnull("gap"))
        .groupBy("source", "target")
        .agg(F.max("gap").alias("gap"), F.some(F.col("awaited") == 0).alias("settled"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of the component's nodes.

    Each iteration contracts the graph by following minimum-neighbour pointers for a few hops, until no
    edges remain. Ordering by ID collapses stars and other shallow components at once but is slow on chains.
    If an iteration fails to halve the edge count, the next orders by a reseeded hash, which shrinks a graph
    of any shape by a constant factor (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    active_edges_df, edge_count = materialize_with_metric(
        _simplify_edges(edges_df), F.count("*")
    )
    mappings, edges_halved = [], True
    while edge_count or not mappings:
        mapping_df = _follow_pointers(
            _find_min_neighbours(
                active_edges_df, None if edges_halved else len(mappings)
            )
        )
        mappings.append(mapping_df)
        remapped_df = active_edges_df.join(
            mapping_df.toDF("source", "one"), "source"
        ).join(mapping_df.toDF("target", "other"), "target")
        contracted_df = remapped_df.select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        previous_edge_count = edge_count
        active_edges_df, edge_count = materialize_with_metric(
            _simplify_edges(contracted_df), F.count("*")
        )
        edges_halved = edge_count <= previous_edge_count / 2

    components_df = mappings.pop().toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            components_df.toDF("moved_to", "component"), "moved_to", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "moved_to").alias("component")
        )
    return components_df


def _find_min_neighbours(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Map each `node` to `moved_to`, the minimum of itself and its neighbours by ID, or by hash if `seed` is set."""
    source_priority, target_priority = (
        F.col(endpoint) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_priority < target_priority, F.col("source"))
        .otherwise(F.col("target"))
        .alias("moved_to"),
        F.least(source_priority, target_priority).alias("priority"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("moved_to", "priority").alias("moved_to")
    )


def _follow_pointers(pointers_df: DataFrame) -> DataFrame:
    """Follow the `moved_to` pointers from each `node` for `HOPS_PER_ITERATION` hops."""
    destinations_df = pointers_df = materialize(pointers_df)
    for _ in range(HOPS_PER_ITERATION - 1):
        destinations_df = (
            destinations_df.toDF("node", "via")
            .join(pointers_df.toDF("via", "moved_to"), "via")
            .drop("via")
        )
    return materialize(destinations_df)
