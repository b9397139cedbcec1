"""Tests comparing distributed operators with plain Python reference results on skewed inputs."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from starload.operators.graph import connected_components
from starload.operators.itemsets import Baskets
from starload.operators.ordered import (
    max_before,
    min_after,
    number_rows,
    rank_descending,
    sum_before,
    with_running_aggregates,
)
from starload.operators.summaries import fingerprint, mark_median_rows
from tests.support import collect_tuples

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def skewed():
    rng = Random(3)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    keys = rng.sample(range(900), 300)
    return [
        (rng.choice(groups), key, rng.choice([None, *range(-3, 9)])) for key in keys
    ]


def test_row_numbers_follow_sort_order_across_partitions(
    frame, skewed, many_partitions
):
    numbered_df = number_rows(
        frame("g string, k int, v int", *skewed), "n", [F.desc("k")], after=10
    )
    expected = enumerate(sorted((key for _, key, _ in skewed), reverse=True), start=11)
    assert sorted(collect_tuples(numbered_df.select("n", "k"))) == list(expected)


def test_row_numbers_are_consecutive_across_empty_partitions_and_skipped_rows(spark):
    df = spark.range(100, numPartitions=10).filter(
        "id >= 20 AND id NOT BETWEEN 50 AND 79"
    )
    row_numbers = dict(collect_tuples(number_rows(df, "n", only=F.col("id") % 5 != 0)))
    assert sorted(number for number in row_numbers.values() if number) == list(
        range(1, 41)
    )
    assert all(
        (number is None) == (key % 5 == 0) for key, number in row_numbers.items()
    )


def test_ties_share_rank_across_partitions(frame, many_partitions):
    values = [0] * 60 + [5, 5, 7, -1]
    ranked_df = rank_descending(
        frame("k int, v int", *enumerate(values)), "rank", "v", "k"
    )
    assert dict(collect_tuples(ranked_df.select("k", "rank"))) == {
        k: 1 + sum(x > v for x in values) for k, v in enumerate(values)
    }


def test_running_aggregates_accumulate_across_partitions(
    frame, skewed, many_partitions
):
    value = F.col("v")
    df = frame("g string, k int, v int", *skewed)
    result_df = with_running_aggregates(
        df,
        ["g"],
        ["k"],
        total=sum_before(value),
        high=max_before(value),
        low=min_after(value),
    )

    def compute_expected(group, key):
        group_rows = [(k, v) for g, k, v in skewed if g == group and v is not None]
        preceding = [v for k, v in group_rows if k < key]
        following = [v for k, v in group_rows if k > key]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert Counter(collect_tuples(result_df)) == Counter(
        (g, k, v, *compute_expected(g, k)) for g, k, v in skewed
    )


def test_mark_median_rows_yields_exact_median(frame):
    groups = {
        "odd": [1, 2, 2, 9, 50],
        "even": [1, 2, 9, 50],
        "tied": [4, 4, 4, 7],
        "one": [3, None],
        "none": [None],
    }
    df = frame(
        "g string, v int",
        *((name, value) for name, values in groups.items() for value in values),
    )
    medians_df = (
        mark_median_rows(df.groupBy("g", "v").count(), ["g"], "v", "count")
        .groupBy("g")
        .avg("middle")
    )
    non_null = {
        name: [value for value in values if value is not None]
        for name, values in groups.items()
    }
    assert dict(collect_tuples(medians_df)) == {
        name: median(values) if values else None for name, values in non_null.items()
    }


def test_fingerprint_depends_on_content_but_not_row_order(frame):
    def compute_fingerprint(*rows):
        return frame("a int, b int", *rows).agg(fingerprint(["a", "b"])).first()[0]

    assert compute_fingerprint((1, None), (2, 3)) == compute_fingerprint(
        (2, 3), (1, None)
    )
    assert (
        len(
            {
                compute_fingerprint((1, None)),
                compute_fingerprint((None, 1)),
                compute_fingerprint((1, None), (1, None), (1, None)),
            }
        )
        == 3
    )


@pytest.fixture
def tangled():
    """Return edges for a 21-node chain with shortcuts, a hub, duplicates, self-loops, a cycle with a tail and random clusters."""
    chain = [(node, node + 1) for node in range(20)]
    hub = [(100, node) for node in range(0, 20, 3)]
    cycle = [(12, 50), (50, 51), (51, 52), (52, 50), (52, 53), (70, 53)]
    rng = Random(7)
    clusters = [
        tuple(
            sorted(rng.sample(range(start, start + 25), 2), reverse=rng.random() < 0.04)
        )
        for start in range(1000, 5000, 100)
        for _ in range(45)
    ]
    return [*chain, *hub, *hub, (2, 9), (5, 5), (60, 60), *cycle, *clusters]


def collect_components(edges_df):
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_tuples(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    return sorted(nodes_by_component.values())


def test_connected_components_of_long_chain_star_and_pair(frame):
    edges = [
        *((node + 1, node) for node in range(150)),
        *((500, node) for node in range(400, 450)),
        (900, 901),
        (7, 7),
    ]
    assert collect_components(frame(EDGE_SCHEMA, *edges)) == [
        list(range(151)),
        [*range(400, 450), 500],
        [900, 901],
    ]


@pytest.mark.parametrize("tile_items", [256, 5])
def test_frequent_itemsets_are_exact_regardless_of_tile_size(frame, tile_items):
    rng = Random(5)
    transactions = [
        rng.sample(range(24), size)
        for size in [24, 9, 8, 7, 7, 6, 6, *[1, 2, 3, 4, 5] * 6]
    ]
    rows = [
        (basket, item) for basket, items in enumerate(transactions) for item in items
    ]
    counts = Counter(
        itemset
        for items in transactions
        for n in range(2, 8)
        for itemset in combinations(sorted(items), n)
    )
    expected = {items: count for items, count in counts.items() if count >= 3}
    assert 2 < max(map(len, expected)) < 7

    baskets = Baskets(
        frame("b int, i int", *rows, *rows[:30], (None, 1), (1, None)),
        "b",
        "i",
        3,
        tile_items,
    )
    assert baskets.total == len(transactions)
    assert sorted(
        (tuple(items), count) for items, count in collect_tuples(baskets.sets())
    ) == sorted(expected.items())
    assert sorted(collect_tuples(baskets.pairs())) == sorted(
        (*items, n) for items, n in expected.items() if len(items) == 2
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    """Enumerating the basket's five billion pairs would take too long for the test to finish."""
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    pair_id = F.floor(F.col("item") / 2)
    df = items_df.withColumn(
        "basket", F.explode(F.array(F.lit(-1), pair_id, pair_id + 100_000))
    )
    pairs_df = Baskets(df, "basket", "item", 3).pairs()
    assert collect_tuples(
        pairs_df.groupBy(F.col("item_2") - F.col("item_1"), "baskets").count()
    ) == [(1, 3, 50_000)]


@pytest.mark.parametrize(
    ("sizes", "catalogue", "minimum"),
    [([500] * 200, 40_000, 3), ([256, 257, 9], 600, 1)],
)
def test_pair_counts_are_exact_for_many_large_baskets(frame, sizes, catalogue, minimum):
    rng = Random(1)
    baskets_by_item = defaultdict(list)
    rows = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(catalogue), size)
    ]
    for basket, item in rows:
        baskets_by_item[item].append(basket)
    items_by_basket_set = defaultdict(list)
    for item in sorted(baskets_by_item):
        for basket_set in combinations(baskets_by_item[item], minimum):
            items_by_basket_set[basket_set].append(item)
    pairs = {
        pair
        for items in items_by_basket_set.values()
        for pair in combinations(items, 2)
    }
    expected = sorted(
        (left, right, len({*baskets_by_item[left]} & {*baskets_by_item[right]}))
        for left, right in pairs
    )
    assert (
        sorted(
            collect_tuples(
                Baskets(frame("b int, i int", *rows), "b", "i", minimum).pairs()
            )
        )
        == expected
    )
