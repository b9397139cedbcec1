"""Tests for loads into a warehouse already populated with the seed data."""

import shutil
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from starload import model
from starload.operators.changes import apply_changes
from starload.operators.constraints import ConstraintError
from starload.plans import dimensions, facts, queries, sql
from starload.plans.change_feed import store_changes
from starload.plans.intake import insert_rows
from starload.plans.star import LoadOptions, Shop, load_dimensions, load_star, refresh
from starload.reports import customers, sales
from starload.reports.star import StoredStar, PreviewStar
from starload.runlog.log import RunLog
from starload.sources.extracts import Extracts
from starload.sources.tables import Table, Warehouse
from tests.seed import FACTS, SEED_TIMESTAMP
from tests.support import assert_matches_sql, to_multiset, run_sql, collect_tuples


@pytest.fixture(scope="module")
def loaded_once(spark, seed, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    refresh(Extracts(spark, seed), Warehouse(spark, root), "first")
    return root


@pytest.fixture
def loaded(spark, loaded_once, tmp_path):
    return Warehouse(spark, shutil.copytree(loaded_once, tmp_path / "copy"))


@pytest.fixture
def shop(loaded):
    return Shop.staged(loaded)


def stored(warehouse, spec, *columns):
    return sorted(
        collect_tuples(warehouse.table(spec).read().select(*columns or spec.columns))
    )


def read_stored_facts(warehouse):
    return stored(warehouse, model.FACT_SALES, *model.FACT_SALES.columns[1:])


def changed(rows, condition, **updates):
    return rows.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in updates.items()
        }
    )


def reload_fact(warehouse, shop, load_fn=facts.load_fact):
    return load_fn(
        warehouse, facts.build_fact_candidates(warehouse, shop.lines, shop.orders)
    )


def test_initial_load_populates_star_schema_and_run_log(loaded):
    assert read_stored_facts(loaded) == FACTS
    assert stored(loaded, model.FACT_SALES, "sale_sk") == [(1,), (2,), (3,), (4,)]
    assert stored(loaded, model.DIM_PRODUCT)[0] == (
        1,
        1,
        "Micrófono",
        "Electrónica",
        Decimal("129.90"),
    )
    runs_df = (
        RunLog(loaded).history().select("log_id", "job_name", "status", "rows_copied")
    )
    assert collect_tuples(runs_df) == [
        (2, "load", "SUCCESS", 4),
        (1, "stage", "SUCCESS", 17),
    ]


def test_refresh_is_idempotent(spark, seed, loaded):
    dimensions_before = [
        stored(loaded, spec) for spec in (model.DIM_CUSTOMER, model.DIM_PRODUCT)
    ]
    assert refresh(Extracts(spark, seed), loaded, "second") == 4
    assert [
        stored(loaded, spec) for spec in (model.DIM_CUSTOMER, model.DIM_PRODUCT)
    ] == dimensions_before
    assert read_stored_facts(loaded) == FACTS


def test_dimension_and_order_status_changes_do_not_affect_facts(loaded, shop):
    updated_shop = shop._replace(
        categories=shop.categories.filter("category_id <> 3"),
        products=changed(
            shop.products, "product_id = 1", unit_price="150.00", is_active="false"
        ),
        customers=changed(
            shop.customers.filter("customer_id <> 1"), "customer_id = 2", city="NULL"
        ),
        orders=changed(shop.orders, "order_id = 2", status="'CANCELLED'"),
    )
    load_star(loaded, updated_shop)
    assert read_stored_facts(loaded) == FACTS
    assert stored(loaded, model.DIM_CUSTOMER, "customer_sk", "city") == [
        (1, "Cusco"),
        (2, None),
        (3, "Piura"),
    ]
    products = stored(
        loaded, model.DIM_PRODUCT, "product_sk", "category_name", "unit_price"
    )
    assert (products[0], products[3]) == (
        (1, "Electrónica", Decimal("150.00")),
        (4, None, Decimal("89.90")),
    )


def test_new_surrogate_keys_follow_natural_key_order_within_partition(loaded, shop):
    new_customers_df = shop.customers.filter("customer_id < 3").withColumn(
        "customer_id", 30 - 10 * F.col("customer_id")
    )
    dimensions.load_dim_customer(loaded, new_customers_df)
    assert stored(loaded, model.DIM_CUSTOMER, "customer_sk", "customer_id")[2:] == [
        (3, 3),
        (4, 10),
        (5, 20),
    ]


@pytest.mark.parametrize(
    ("change", "rule"),
    [
        ({"customer_id": "1"}, "repeated_customer_id"),
        ({"customer_id": "9"}, "repeated_customer_id"),
        ({"customer_id": "NULL"}, "null_customer_id"),
        ({"full_name": "NULL"}, "null_full_name"),
    ],
)
def test_constraint_violation_leaves_dimension_unchanged(loaded, shop, change, rule):
    before = stored(loaded, model.DIM_CUSTOMER)
    with pytest.raises(ConstraintError, match=rule):
        dimensions.load_dim_customer(
            loaded, changed(shop.customers, "customer_id < 3", **change)
        )
    assert stored(loaded, model.DIM_CUSTOMER) == before


def test_duplicate_category_fails_product_merge(loaded, shop):
    with pytest.raises(ConstraintError, match="repeated_product_id"):
        dimensions.load_dim_product(
            loaded, shop.products, shop.categories.union(shop.categories)
        )


def test_duplicate_orders_fan_out_and_dates_outside_calendar_are_dropped(loaded, shop):
    orders_df = changed(
        shop.orders, "order_id = 3", order_date="TIMESTAMP_NTZ '2027-01-01'"
    )
    reload_fact(
        loaded, shop._replace(orders=orders_df.union(orders_df.filter("order_id = 1")))
    )
    assert read_stored_facts(loaded) == sorted(FACTS[:3] + FACTS[:2])


def test_invalid_line_fails_strict_load_and_is_otherwise_quarantined(loaded, shop):
    invalid_shop = shop._replace(
        lines=changed(shop.lines, "order_item_id = 1", quantity="NULL")
    )
    with pytest.raises(ConstraintError, match="null_line_total"):
        reload_fact(loaded, invalid_shop, facts.load_fact_strictly)
    assert read_stored_facts(loaded) == FACTS
    assert reload_fact(loaded, invalid_shop) == 3
    assert stored(loaded, model.FACT_SALES, "sale_sk") == [(1,), (2,), (3,)]
    assert stored(loaded, facts.UNSTORABLE_SALES, "order_item_id") == [(1,)]
    assert reload_fact(loaded, shop, facts.load_fact_strictly) == 4
    assert stored(loaded, facts.UNSTORABLE_SALES) == []


def test_correction_rewrites_only_changed_and_emptied_partitions(loaded, shop):
    reload_fact(loaded, shop, partial(facts.load_fact, by_day=True))
    fact_table = loaded.table(facts.DAILY_FACT_SALES)
    first_day_files = fact_table.read([20260601]).inputFiles()
    updated_shop = shop._replace(
        lines=changed(shop.lines.filter("order_id <> 3"), "order_id = 2", quantity="-1")
    )
    assert reload_fact(loaded, updated_shop, facts.correct_days) == [20260603, 20260610]
    assert read_stored_facts(loaded) == [
        *FACTS[:2],
        (20260603, 2, 3, 2, -1, Decimal("899.00"), Decimal("-899.00")),
    ]
    assert len(set(stored(loaded, model.FACT_SALES, "sale_sk"))) == 3
    assert fact_table.read([20260601]).inputFiles() == first_day_files
    assert reload_fact(loaded, updated_shop, facts.correct_days) == []


def test_correction_updates_quarantine_without_rewriting_fact_table(loaded, shop):
    reload_fact(loaded, shop, partial(facts.load_fact, by_day=True))
    files_before = loaded.table(model.FACT_SALES).read().inputFiles()
    invalid_df = changed(
        shop.lines.filter("order_item_id = 1"),
        "true",
        order_item_id="9",
        quantity="NULL",
    )
    assert (
        reload_fact(
            loaded,
            shop._replace(lines=shop.lines.union(invalid_df)),
            facts.correct_days,
        )
        == []
    )
    assert stored(loaded, facts.UNSTORABLE_SALES, "order_item_id") == [(9,)]
    assert reload_fact(loaded, shop, facts.correct_days) == []
    assert stored(loaded, facts.UNSTORABLE_SALES) == []
    assert sorted(loaded.table(model.FACT_SALES).read().inputFiles()) == sorted(
        files_before
    )


def test_load_options_retain_orders_with_unknown_dates_and_customers(loaded, shop):
    orders_df = changed(
        shop.orders,
        "order_id = 3",
        customer_id="8",
        order_date="TIMESTAMP_NTZ '2027-01-01'",
    )
    assert (
        load_star(loaded, shop._replace(orders=orders_df), LoadOptions(by_day=True))
        == 3
    )
    existing_keys = stored(loaded, model.FACT_SALES, "sale_sk", "product_sk")
    options = LoadOptions(by_day=True, extend_calendar=True, placeholders=True)
    assert load_star(loaded, shop._replace(orders=orders_df), options) == 4
    assert read_stored_facts(loaded) == [*FACTS[:3], (20270101, 4, *FACTS[3][2:])]
    assert stored(loaded, model.FACT_SALES, "sale_sk", "product_sk") == [
        *existing_keys,
        (4, 2),
    ]


def test_late_arriving_customer_reuses_placeholder_surrogate_key(loaded, shop):
    orders_df = changed(shop.orders, "order_id = 2", customer_id="8")
    assert dimensions.add_placeholders(loaded, orders_df).count() == 1
    assert dimensions.add_placeholders(loaded, orders_df).count() == 0
    assert stored(loaded, model.DIM_CUSTOMER)[3:] == [(4, 8, "Unknown", None, None)]
    dimensions.load_dim_customer(
        loaded, changed(shop.customers, "customer_id = 3", customer_id="8")
    )
    assert stored(loaded, model.DIM_CUSTOMER)[3:] == [
        (4, 8, "Cliente Tres", "Piura", "PE")
    ]


def test_insert_fills_identity_and_default_columns_and_enforces_foreign_keys(
    loaded, shop, frame
):
    orders_table = loaded.table(model.ORDERS)

    def insert_order(customer_id):
        rows = frame(
            "customer_id int, order_date timestamp_ntz", (customer_id, SEED_TIMESTAMP)
        )
        return insert_rows(orders_table, rows, customer_id=shop.customers)

    assert insert_order(3) == insert_order(1) == 1
    with pytest.raises(ConstraintError, match="unknown_customer_id"):
        insert_order(99)
    assert stored(loaded, model.ORDERS) == [
        (1, 3, SEED_TIMESTAMP, "CONFIRMED"),
        (2, 1, SEED_TIMESTAMP, "CONFIRMED"),
    ]


@pytest.mark.parametrize(
    "report",
    [sales.month_category_rollup, sales.price_variance, customers.value_summary],
)
def test_reports_match_between_stored_and_preview_star(spark, seed, loaded, report):
    assert to_multiset(report(StoredStar(loaded))) == to_multiset(
        report(PreviewStar(Extracts(spark, seed)))
    )


def test_fact_table_has_expected_rows_and_consecutive_keys(spark, extracts):
    fact_df = queries.fact_sales_load(spark, extracts)
    assert_matches_sql(fact_df.drop("sale_sk"), extracts, sql.FACT_SALES_WITHOUT_KEYS)
    keys = sorted(key for (key,) in collect_tuples(fact_df.select("sale_sk")))
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("query", "member", "expected"),
    [
        (queries.dim_customer_load, "customer", sql.DIM_CUSTOMER_WITHOUT_KEYS),
        (queries.dim_product_load, "product", sql.DIM_PRODUCT_WITHOUT_KEYS),
        (
            queries.customer_batch_replay,
            "customer",
            sql.REPLAYED_CUSTOMERS_WITHOUT_KEYS,
        ),
    ],
    ids=["customers", "products", "replay"],
)
def test_merge_preserves_existing_keys_and_assigns_consecutive_keys(
    spark, extracts, many_partitions, query, member, expected
):
    dimension_df = query(spark, extracts)
    assert_matches_sql(dimension_df.drop(f"{member}_sk"), extracts, expected)
    keys = dict(collect_tuples(dimension_df.select(f"{member}_id", f"{member}_sk")))
    prior_keys = dict(
        collect_tuples(
            run_sql(
                extracts, f"SELECT {member}_id, {member}_sk FROM prior_dim_{member}"
            )
        )
    )
    new_keys = sorted(
        keys[natural_key] for natural_key in keys.keys() - prior_keys.keys()
    )
    assert prior_keys.items() <= keys.items()
    assert new_keys == [
        max(prior_keys.values()) + 1 + index for index in range(len(new_keys))
    ]


def test_load_does_not_write_to_scratch(loaded, shop, monkeypatch):
    monkeypatch.delattr("starload.sources.scratch._new_folder")
    assert load_star(loaded, shop) == 4
    assert stored(loaded, model.FACT_SALES, "sale_sk") == [(1,), (2,), (3,), (4,)]


def test_surrogate_keys_are_stable_after_interrupted_load(loaded, shop, monkeypatch):
    def with_customers(*ids):
        return shop._replace(
            customers=shop.customers.limit(1).withColumn(
                "customer_id", F.explode(F.lit(list(ids)))
            )
        )

    def fail_on_fact_publish(table, version, publish=Table._publish):
        if table.spec.name == "fact_sales":
            raise OSError("power cut")
        publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_publish", fail_on_fact_publish)
        load_star(loaded, with_customers(20, 30))
    assigned_keys = stored(loaded, model.DIM_CUSTOMER, "customer_sk", "customer_id")
    load_star(loaded, with_customers(10, 20, 30))
    assert stored(loaded, model.DIM_CUSTOMER, "customer_sk", "customer_id") == [
        *assigned_keys,
        (6, 10),
    ]
    assert read_stored_facts(loaded) == FACTS


def test_backfill_joins_only_for_new_dimension_members_and_matches_full_reload(
    loaded, shop
):
    updated_shop = shop._replace(
        orders=changed(shop.orders, "order_id = 2", customer_id="8"),
        lines=changed(shop.lines, "order_item_id IN (2, 3)", product_id="9"),
        customers=changed(shop.customers, "customer_id = 3", customer_id="8"),
        products=changed(shop.products, "product_id = 1", product_id="9"),
    )
    assert reload_fact(loaded, updated_shop, partial(facts.load_fact, by_day=True)) == 2
    fact_table = loaded.table(facts.DAILY_FACT_SALES)
    initial_facts = stored(loaded, model.FACT_SALES)
    last_day_files = fact_table.read([20260610]).inputFiles()
    load_dimensions(loaded, updated_shop)
    assert reload_fact(loaded, updated_shop, facts.backfill_days) == [
        20260601,
        20260603,
    ]
    assert (
        stored(loaded, model.FACT_SALES)[:2] == initial_facts
        and fact_table.last_key() == 4
    )
    assert fact_table.read([20260610]).inputFiles() == last_day_files
    assert reload_fact(loaded, updated_shop, facts.correct_days) == []
    unreadable_df = updated_shop.lines.filter(
        F.raise_error("the lines were read").isNull()
    )
    assert (
        reload_fact(
            loaded, updated_shop._replace(lines=unreadable_df), facts.backfill_days
        )
        == []
    )


def test_applying_stored_change_feed_reproduces_later_extract(
    spark, extracts, warehouse
):
    old_df, new_df = map(
        Extracts(spark, extracts).read, ("shop_order_items", "later_order_items")
    )
    changes_df = store_changes(warehouse, model.ORDER_ITEMS, old_df, new_df)
    assert (
        to_multiset(apply_changes(old_df, changes_df))
        == to_multiset(new_df)
        != to_multiset(old_df)
    )
