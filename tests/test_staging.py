from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from starload import model
from starload.cli import main
from starload.plans.provision import reset_warehouse, build_default_copy_config
from starload.plans.star import Shop, StagingError, load_staged, refresh, stage_all
from starload.runlog.calls import rebuild_log
from starload.runlog.log import RunLog
from starload.schema import Field, TableSpec
from starload.session import run_concurrently
from starload.sources.extracts import Extracts
from starload.sources.jdbc import session_database
from starload.sources.tables import MissingTable
from tests.seed import SHOP
from tests.support import collect_tuples, write_extracts


def count_staged_rows(warehouse):
    return [df.count() for df in Shop.staged(warehouse)]


def get_run_history(warehouse):
    return collect_tuples(
        RunLog(warehouse).history().select("run_id", "status", "rows_copied")
    )[::-1]


def test_first_end_event_closes_all_open_entries_for_run(warehouse):
    fixed_time = datetime(2026, 6, 1, 12)
    log = RunLog(warehouse, clock=lambda: fixed_time)
    log.start("a", "copy")
    log.start("a", "copy")
    log.end("a", "SUCCESS", 5)
    log.end("a", "FAILED")
    log.end("b", "FAILED")
    log.start("a", "copy")
    assert collect_tuples(log.history()) == [
        (3, "a", "copy", fixed_time, None, "STARTED", None),
        (2, "a", "copy", fixed_time, fixed_time, "SUCCESS", 5),
        (1, "a", "copy", fixed_time, fixed_time, "SUCCESS", 5),
    ]
    with pytest.raises(ValueError, match="not as 'DONE'"):
        log.end("a", "DONE")


def test_run_log_records_concurrent_jobs_and_is_append_only(spark, warehouse):
    def record_run(index):
        return RunLog(warehouse).record(f"run{index}", f"job{index}", lambda: index)

    def snapshot_files():
        return {
            path: path.read_bytes()
            for path in Path(warehouse.root).rglob("*")
            if path.is_file()
        }

    run_concurrently(spark, [partial(record_run, index) for index in range(8)])
    files_before = snapshot_files()
    record_run(8)
    assert (
        files_before.items() <= snapshot_files().items()
        and len(snapshot_files()) == len(files_before) + 2
    )
    assert sorted(get_run_history(warehouse)) == [
        (f"run{index}", "SUCCESS", index) for index in range(9)
    ]
    assert [RunLog(warehouse).last_status(job) for job in ("job3", "other")] == [
        "SUCCESS",
        None,
    ]


def test_rebuilt_log_accepts_new_events_and_is_cleared_on_reset(
    spark, warehouse, frame
):
    rebuild_log(
        warehouse,
        frame(
            model.RUN_EVENTS.schema,
            (7, "old", "copy", datetime(2020, 1, 1), "STARTED", None),
        ),
    )
    log = RunLog(warehouse)
    log.start("new", "load")
    log.end("old", "FAILED")
    assert collect_tuples(log.history().select("log_id", "run_id", "status")) == [
        (2, "new", "STARTED"),
        (1, "old", "FAILED"),
    ]
    assert log.last_status("copy") == "FAILED"
    reset_warehouse(warehouse, build_default_copy_config(spark))
    assert get_run_history(warehouse) == []


def test_no_truncation_flag_rejects_lossy_copy(spark, seed, warehouse):
    reset_warehouse(
        warehouse, build_default_copy_config(spark).filter("sink_table = 'orders'")
    )
    columns = [
        Field(name, model.DATE if name == "order_date" else model.TEXT)
        for name in model.ORDERS.columns
    ]
    sink = warehouse.table(TableSpec("staging", "orders", tuple(columns)))
    sink.drop()
    sink.create()
    with pytest.raises(SystemExit, match="order_date does not fit date"):
        main(
            [
                "stage",
                "--warehouse",
                warehouse.root,
                "--source",
                seed,
                "--no-truncation",
            ]
        )
    assert stage_all(Extracts(spark, seed), warehouse, "lenient") == 3


def test_missing_control_table_logs_failure_and_raises(spark, seed, warehouse):
    with pytest.raises(MissingTable):
        stage_all(Extracts(spark, seed), warehouse, "run")
    assert get_run_history(warehouse) == [("run", "FAILED", None)]


def test_empty_source_truncates_sink_unless_copy_is_inactive(
    spark, seed, empty, warehouse
):
    config_df = build_default_copy_config(spark)
    reset_warehouse(warehouse, config_df)
    assert stage_all(Extracts(spark, seed), warehouse, "full") == 17
    warehouse.table(model.COPY_CONFIG).replace(
        config_df.withColumn("is_active", config_df.sink_table != "orders")
    )
    assert stage_all(Extracts(spark, empty), warehouse, "empty") == 0
    assert count_staged_rows(warehouse) == [0, 0, 0, 3, 0]


def test_corrupt_source_fails_only_its_copy_and_blocks_load(spark, warehouse, tmp_path):
    write_extracts(tmp_path, SHOP)
    # Simulate a corrupt Parquet file.
    (tmp_path / "shop_customers.parquet").write_text("not Parquet")
    with pytest.raises(StagingError, match="staging.customers"):
        refresh(Extracts(spark, tmp_path), warehouse, "run")
    with pytest.raises(StagingError, match="stage again"):
        load_staged(warehouse, "run")
    assert count_staged_rows(warehouse) == [3, 4, 0, 3, 4]
    assert get_run_history(warehouse) == [("run", "FAILED", None)]
    assert warehouse.table(model.DIM_PRODUCT).read().isEmpty()


def test_stages_from_jdbc_source(spark, seed, warehouse):
    reset_warehouse(
        warehouse, build_default_copy_config(spark, source_schema="sales", prefix="")
    )
    with session_database(spark) as database:
        for name, spec in model.SHOP_EXTRACTS.items():
            database.replace(Extracts(spark, seed).read(name), spec.name, "sales")
        assert stage_all(database, warehouse, "run") == 17
        assert (
            database.query(
                'SELECT * FROM sales.order_items WHERE "quantity" = 1'
            ).count()
            == 3
        )
        with pytest.raises(ValueError, match="not a valid table name"):
            database.read("orders; DROP TABLE orders", "sales")
    assert [sorted(collect_tuples(df)) for df in Shop.staged(warehouse)] == list(
        SHOP.values()
    )


def test_cli_runs_warehouse_workflow_end_to_end(spark, seed, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="does not exist"):
        run_cli("status")
    assert "730" in run_cli("setup", "--last-day", "2027-12-31")
    run_cli("add-copy", "shop.shop_products", "pricing.products")
    assert (
        run_cli("stage", "--source", seed, "--run-id", "nightly") == "staged 21 rows\n"
    )
    assert (
        run_cli(
            "load", "--strict", "--by-day", "--enforce-widths", "--enforce-foreign-keys"
        )
        == "loaded 4 facts\n"
    )
    assert run_cli("compact", "warehouse.fact_sales") == "rewrote 4 rows\n"
    assert "1457.70" in run_cli(
        "sql", "SELECT sum(line_total) FROM warehouse_fact_sales"
    )
    assert "rules hold" in run_cli("audit")
    assert "nightly" in run_cli("status")
    assert "nightly" in run_cli("sql", "SELECT run_id FROM warehouse_etl_log")
    run_cli("status", "--output", str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2
    assert "fact_sales/starload_write=" in run_cli("unused")


def test_cli_writes_query_result(spark, seed, tmp_path):
    main(
        [
            "query",
            "table_row_counts",
            "--extracts",
            seed,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert (
        dict(collect_tuples(spark.read.parquet(str(tmp_path / "counts"))))[
            "shop_products"
        ]
        == 4
    )
