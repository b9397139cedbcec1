"""Streams must not lose data after crashes, new checkpoints or batch loads, and must read only relevant partitions."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starload import model
from starload.plans.dimensions import add_placeholders, load_dim_customer
from starload.plans.trial import create_prior_warehouse
from starload.sources.extracts import Extracts
from starload.sources.tables import Table
from starload.streaming import customers, lines, orders, queries, replay, runs, sql
from tests.support import assert_matches_sql, run_sql, collect_tuples

NOON = datetime(2026, 6, 1, 12)
PRICE = Decimal("2.00")


@pytest.fixture
def crash(monkeypatch):
    """Fail a streaming job right after the nth table commit of its second micro-batch, then restart it."""
    publish = Table._publish
    catch_up = replay.catch_up
    errors = []

    def inject_crash(nth):
        commit_counter = count(1)

        def publish_then_fail(table, version):
            publish(table, version)
            if 1 in version.batches.values() and next(commit_counter) == nth:
                raise OSError("power cut")

        def restart_after_crash(writer):
            try:
                catch_up(writer)
            except StreamingQueryException as error:
                errors.append(str(error))
                catch_up(writer)

        monkeypatch.setattr(Table, "_publish", publish_then_fail)
        monkeypatch.setattr(replay, "catch_up", restart_after_crash)

    yield inject_crash
    assert len(errors) == 1 and "power cut" in errors[0]


@pytest.mark.parametrize(
    ("query", "nth"),
    [
        (queries.stream_fact_append, 1),
        (queries.stream_fact_append, 2),
        (queries.stream_line_validation, 1),
        (queries.stream_order_dedup, 1),
        (queries.stream_daily_orders, 1),
        (queries.stream_order_line_join, 1),
        (queries.stream_order_line_join, 2),
        (queries.stream_run_log, 1),
        (queries.stream_run_log, 2),
    ],
)
def test_writes_rows_exactly_once_after_crash(spark, awkward, crash, query, nth):
    crash(nth)
    assert_matches_sql(
        query(spark, awkward), awkward, getattr(sql, query.__name__.upper())
    )


def test_customer_upsert_keeps_latest_values_and_unique_keys_after_crash(
    spark, extracts, crash
):
    crash(2)
    dimension_df = queries.stream_dim_customer_upsert(spark, extracts)
    assert_matches_sql(
        dimension_df.drop("customer_sk"), extracts, sql.LIVE_CUSTOMERS_WITHOUT_KEYS
    )
    keys = dict(collect_tuples(dimension_df.select("customer_id", "customer_sk")))
    prior_keys = dict(
        collect_tuples(
            run_sql(extracts, "SELECT customer_id, customer_sk FROM prior_dim_customer")
        )
    )
    assert prior_keys.items() <= keys.items()
    new_keys = sorted(
        keys[customer_id] for customer_id in keys.keys() - prior_keys.keys()
    )
    assert new_keys == list(range(max(prior_keys.values()) + 1, max(keys.values()) + 1))


@pytest.fixture
def inbox(spark, frame, tmp_path):
    """Return a factory that creates a Parquet file stream and a function to append rows to its source directory."""
    source_ids = count()

    def create_source(spec):
        source_dir = tmp_path / f"inbox{next(source_ids)}"
        source_dir.mkdir()
        stream = spark.readStream.schema(spec.schema).parquet(str(source_dir))
        return stream, lambda *rows: frame(spec.schema, *rows).write.parquet(
            str(source_dir), mode="append"
        )

    return create_source


def corrupt_partitions(table, *partitions):
    """Overwrite the partitions' files with invalid test data so that any read fails, and return their paths."""
    files = table.read(partitions).inputFiles()
    assert files
    for file in files:
        Path(file.removeprefix("file://")).write_text("not Parquet")
    return files


def test_stream_with_new_checkpoint_writes_its_rows(warehouse, frame, inbox, tmp_path):
    lookup_dfs = frame("order_id long", (1,)), frame("product_id long", (1,))
    for key in (1, 2):
        stream, add_rows = inbox(model.ORDER_ITEMS)
        add_rows((key, 1, 1, 1, PRICE))
        writer = lines.validate_lines(warehouse, stream, *lookup_dfs)
        replay.catch_up(
            writer.option("checkpointLocation", str(tmp_path / f"checkpoint{key}"))
        )
    assert sorted(
        row[0] for row in collect_tuples(warehouse.table(lines.ACCEPTED_LINES).read())
    ) == [1, 2]


def test_totals_are_not_overwritten_after_checkpoint_loss(warehouse, inbox, tmp_path):
    stream, add_rows = inbox(model.ORDERS)
    add_rows((1, 1, NOON, "SHIPPED"))
    writer = orders.count_daily_orders(warehouse, stream)
    replay.catch_up(writer)
    with pytest.raises(StreamingQueryException, match="restore its checkpoint"):
        replay.catch_up(writer.option("checkpointLocation", str(tmp_path / "new")))


def test_upsert_after_batch_load_ignores_stale_updates_and_prunes_partitions(
    warehouse, frame, inbox
):
    stream, add_rows = inbox(model.CUSTOMER_BATCHES)
    writer = customers.upsert_customers(warehouse, stream)
    dimension = warehouse.table(customers.LIVE_DIM_CUSTOMER)
    add_rows((1, date(2026, 12, 7), 1, "December", None, None, "PE"))
    replay.catch_up(writer)
    load_dim_customer(
        warehouse,
        frame(model.CUSTOMERS.schema, (20_000, "Other", None, None, "PE", NOON)),
    )
    add_placeholders(
        warehouse, frame(model.ORDERS.schema, (1, 40_000, NOON, "SHIPPED"))
    )
    unrelated_files = corrupt_partitions(dimension, 1, 2)
    add_rows(
        (2, date(2026, 7, 6), 1, "July", None, None, "PE"),
        (3, date(2026, 7, 6), 2, "New", None, None, "PE"),
    )
    replay.catch_up(writer)
    assert sorted(row[:3] for row in collect_tuples(dimension.read([0]))) == [
        (1, 1, "December"),
        (4, 2, "New"),
    ]
    assert set(unrelated_files) < set(dimension.read().inputFiles())


def test_lines_violating_constraints_are_quarantined(spark, awkward, frame, inbox):
    warehouse = create_prior_warehouse(Extracts(spark, awkward))
    customer, product = (
        warehouse.table(spec).read().first()[1]
        for spec in model.PRIOR_EXTRACTS.values()
    )
    stream, add_rows = inbox(model.ORDER_ITEMS)
    add_rows(
        (1, 5, product, 1, PRICE),
        (2, 5, product, None, PRICE),
        (3, 5, product, 2**31 - 1, Decimal("9999.00")),
    )
    replay.catch_up(
        lines.append_facts(
            warehouse, stream, frame(model.ORDERS.schema, (5, customer, NOON, None))
        )
    )
    fact = warehouse.table(lines.LIVE_FACT_SALES)
    assert collect_tuples(fact.read().select("order_item_id")) == [(1,)]
    quarantined_df = fact.quarantine().read().select("order_item_id", "broken_rule")
    assert sorted(collect_tuples(quarantined_df)) == [
        (2, "null_quantity"),
        (3, "null_line_total"),
    ]


def test_late_lines_read_only_matching_join_history_partitions(warehouse, inbox):
    (headers, add_headers), (items, add_items) = inbox(model.ORDERS), inbox(
        model.ORDER_ITEMS
    )
    writer = lines.join_orders_and_lines(warehouse, headers, items)
    arrivals = warehouse.table(lines.JOIN_ARRIVALS)
    add_headers(*((key, 1, NOON, None) for key in range(0, 160_000, 100)))
    replay.catch_up(writer)
    unrelated_files = corrupt_partitions(arrivals, *range(1, 9))
    add_items((1, 100, 1, 1, PRICE), (2, 159_900, 1, 1, PRICE))
    replay.catch_up(writer)
    assert sorted(
        row[:2] for row in collect_tuples(warehouse.table(lines.JOINED_LINES).read())
    ) == [(1, 100), (2, 159_900)]
    assert set(unrelated_files) < set(arrivals.read().inputFiles())


@pytest.mark.parametrize(
    "target", [lines.LIVE_FACT_SALES, lines.ACCEPTED_LINES], ids=["facts", "validation"]
)
def test_late_lines_read_only_matching_static_order_partitions(
    spark, awkward, frame, inbox, monkeypatch, target
):
    def store_with_corrupt_partitions(df, store_orders=lines.standing_orders):
        corrupt_partitions(table := store_orders(df), *range(1, 9))
        return table

    monkeypatch.setattr(lines, "standing_orders", store_with_corrupt_partitions)
    warehouse = create_prior_warehouse(Extracts(spark, awkward))
    customer, product = (
        warehouse.table(spec).read().first()[1]
        for spec in model.PRIOR_EXTRACTS.values()
    )
    orders_df = frame(
        model.ORDERS.schema,
        *((key, customer, NOON, None) for key in range(0, 160_000, 100)),
    )
    stream, add_rows = inbox(model.ORDER_ITEMS)
    add_rows((1, 100, product, 1, PRICE), (2, 159_900, product, 1, PRICE))
    if target is lines.LIVE_FACT_SALES:
        replay.catch_up(lines.append_facts(warehouse, stream, orders_df))
    else:
        replay.catch_up(
            lines.validate_lines(
                warehouse, stream, orders_df, frame("product_id long", (product,))
            )
        )
    assert sorted(
        collect_tuples(warehouse.table(target).read().select("order_id"))
    ) == [(100,), (159_900,)]


def test_reused_run_id_does_not_reprocess_full_history(warehouse, inbox):
    def make_event(event_id, month, status, run_id="manual"):
        return event_id, run_id, None, datetime(2026, month, event_id), status, None

    stream, add_rows = inbox(model.RUN_EVENTS)
    writer = runs.maintain_run_log(warehouse, stream)
    run_log = warehouse.table(runs.LIVE_RUN_LOG)
    add_rows(
        make_event(1, 1, "STARTED"),
        make_event(2, 1, "SUCCESS"),
        make_event(3, 1, "STARTED"),
        make_event(9, 6, "SUCCESS"),
    )
    replay.catch_up(writer)
    corrupt_partitions(warehouse.table(runs.EVENTS_BY_MONTH), 202601)
    january_files = corrupt_partitions(run_log, 202601)
    add_rows(make_event(5, 5, "FAILED"), make_event(6, 5, "STARTED"))
    replay.catch_up(writer)
    later_runs_df = run_log.read([202605, 202606, runs.OPEN_RUNS_PARTITION]).select(
        "start_event_id", "status"
    )
    assert sorted(collect_tuples(later_runs_df)) == [(3, "FAILED"), (6, "SUCCESS")]
    assert run_log.read([202601]).inputFiles() == january_files
