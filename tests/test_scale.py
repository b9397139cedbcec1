"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.docs import lineage
from starload.learning.recommend import recommend
from starload.operators.graph import shortest_paths, topological_levels
from starload.operators.merge import merge_dimension
from starload.operators.ordered import sum_before, with_running_aggregates
from starload.plans.dimensions import customer_members
from starload.plans.facts import build_fact_candidates
from starload.plans.queries import source_to_star, warehouse_load_all
from starload.plans.trial import create_prior_warehouse
from starload.quality import queries as quality
from starload.reports import queries as reports
from starload.session import settings
from starload.sources import scratch
from starload.sources.extracts import Extracts
from tests.support import collect_tuples, write_extracts

# Disable automatic broadcast joins and lower the skew thresholds so Spark plans small inputs as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write skewed extracts: one customer has 1/3 of the orders; one order and one product each have 1/3 of the lines."""
    day = datetime(2026, 6, 1)
    price = Decimal("1.00")
    dim_keys = range(3000)
    tables = {
        "shop_orders": [
            (key, key % 3 and key % 3000, day, "SHIPPED") for key in range(30_000)
        ],
        "shop_order_items": [
            (key, key % 3 and key // 3, (key + 1) % 3 and key % 3000, key, Decimal(key))
            for key in range(90_000)
        ],
        "prior_dim_customer": [(key, key, "name", "city", "PE") for key in dim_keys],
        "prior_dim_product": [
            (key, key, "name", "category", price) for key in dim_keys
        ],
        "shop_customers": [(key, "name", None, "city", "PE", day) for key in dim_keys],
        "shop_products": [(key, "name", 1, price, True, day) for key in dim_keys],
        "customer_batches": [
            (key, date(2026, 1, 1), key, "name", None, "city", "PE") for key in dim_keys
        ],
    }
    return write_extracts(
        tmp_path_factory.mktemp("skewed"), tables, row_group_size=2000
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def candidates(spark, folder):
    extracts = Extracts(spark, folder)
    return build_fact_candidates(
        create_prior_warehouse(extracts),
        extracts.read("shop_order_items"),
        extracts.read("shop_orders"),
    )


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (candidates, {"customer_id", "product_id", "order_id"}),
        (
            reports.sales_month_category_rollup,
            {"customer_id", "product_id", "order_id"},
        ),
        (reports.line_price_variance, {"customer_id", "product_id", "order_id"}),
        (warehouse_load_all, {"customer_sk", "product_sk"}),
        (reports.orders_city_as_of, {"customer_id"}),
    ],
)
def test_queries_use_skew_join_for_hot_keys(spark, skewed, capsys, query, hot_keys):
    with settings(spark, LARGE_SCALE_CONF):
        df = query(spark, skewed)
        df.collect()
    plan = get_query_plan(df, capsys)
    assert {key for key in hot_keys if f"Join(skew=true) [{key}#" in plan} == hot_keys
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_reports_push_down_date_filter_and_prune_columns(spark, skewed, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(reports.sales_daily_calendar(spark, skewed), capsys)
    assert "GreaterThanOrEqual(order_date,2026-01-01" in plan
    assert not any(
        column in plan
        for column in ("status", "order_item_id", "full_name", "product_name")
    )


def test_rollup_aggregates_and_counts_orders_with_single_sort(spark, skewed, capsys):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(
            reports.sales_month_category_rollup(spark, skewed), capsys
        )
    post_join_plan = plan[: plan.index("Join")]
    assert (
        post_join_plan.count("Sort [") == 1
        and "HashAggregate(keys=[order_id" not in post_join_plan
    )


def test_top_products_are_limited_before_shuffle(spark, skewed, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        reports.top_products_per_category(spark, skewed), capsys
    )


@pytest.mark.parametrize(
    "job",
    [
        lineage.drawn_flows,
    ],
)
def test_markdown_jobs_split_each_file_once_and_never_shuffle(
    spark, skewed, capsys, job
):
    plan = get_query_plan(job(Extracts(spark, skewed).read("doc_files")), capsys)
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\R") == 1


def test_running_aggregates_balance_single_group_across_partitions(
    spark, many_partitions
):
    df = spark.range(8000).withColumn("group", F.lit("hot"))
    totals_df = with_running_aggregates(
        df, ["group"], ["id"], before=sum_before(F.lit(1))
    )
    counts_df = (
        totals_df.withColumn("task", F.spark_partition_id())
        .filter("before = id")
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in collect_tuples(counts_df)]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1500


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the final physical plan of each intermediate DataFrame written to scratch storage."""
    plans, original_store = [], scratch._store

    def store_and_capture_plan(df, folder):
        stored_df = original_store(df, folder)
        df.collect()
        plans.append(get_query_plan(df, capsys))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_capture_plan)
    return plans


@pytest.mark.parametrize(
    ("algorithm", "key"), [(shortest_paths, "via"), (topological_levels, "source")]
)
def test_graph_algorithms_use_skew_join_for_hub_node(
    spark, stored_plans, algorithm, key
):
    edges_df = spark.range(1, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, -id) AS source", "id AS target"
    )
    with settings(spark, LARGE_SCALE_CONF):
        algorithm(edges_df)
    assert any(f"Join(skew=true) [{key}#" in plan for plan in stored_plans)


def test_pair_affinity_uses_skew_join_for_hot_product(spark, skewed, stored_plans):
    with settings(spark, LARGE_SCALE_CONF):
        reports.product_pair_affinity(spark, skewed)
    assert any("Join(skew=true) [item_1#" in plan for plan in stored_plans)


def test_recommendations_do_not_broadcast_customers_or_candidates(
    spark, stored_plans, capsys
):
    recommendations_df = recommend(
        spark.range(3000).selectExpr(
            "id DIV 10 AS customer_id", "id % 997 AS product_id"
        )
    )
    assert len(recommendations_df.collect()) == 3000
    plan_lines = "".join(
        [*stored_plans, get_query_plan(recommendations_df, capsys)]
    ).splitlines()
    joins = [
        line
        for line in plan_lines
        if "Join [customer_id#" in line or "Join [rank#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)


def test_dimension_merge_uses_single_join(spark, skewed, capsys):
    read = Extracts(spark, skewed).read
    merged_df = merge_dimension(
        read("prior_dim_customer"),
        customer_members(read("shop_customers")),
        "customer_id",
    )
    assert get_query_plan(merged_df, capsys).count("Join") == 1


def test_control_totals_do_not_join_customers_or_expand_facts(spark, seed, capsys):
    plan = get_query_plan(source_to_star(spark, seed), capsys)
    assert (
        plan.count("Join") == 1 and "Join [product_sk" in plan and "Expand" not in plan
    )


def test_orphan_screen_shuffles_only_candidate_orphans(spark, skewed, capsys):
    plan = get_query_plan(quality.approx_orphan_screen(spark, skewed), capsys)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
