from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload import model
from starload.operators.constraints import ConstraintError
from starload.operators.ordered import number_rows
from starload.schema import Field, TableSpec
from starload.sources.files import HadoopFileSystem
from starload.sources.scratch import (
    iterate,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from starload.sources.tables import MicroBatch, MissingTable, Warehouse
from tests.support import collect_tuples

STOCK_SPEC = TableSpec(
    "shop",
    "stock",
    (
        Field("id", model.ID, required=True),
        Field("code", model.TEXT, width=2),
        Field("shelf", model.INT),
    ),
    primary_key="id",
    checks={"shelf": "shelf > 0"},
)


@pytest.fixture
def stock(frame):
    return lambda *rows: frame(STOCK_SPEC.schema, *rows)


def content(table, *partitions):
    return sorted(collect_tuples(table.read(partitions or None)))


def test_table_can_be_replaced_by_query_on_itself(warehouse, stock):
    table = warehouse.table(STOCK_SPEC)
    table.replace(stock((1, "a", 1), (5, "b", None)))
    snapshot_df = table.read()
    assert (
        table.replace(snapshot_df.filter("id = 1").withColumn("code", F.upper("code")))
        == 1
    )
    assert content(table) == [(1, "A", 1)]
    assert snapshot_df.count() == 2
    assert table.last_key() == 1


@pytest.mark.parametrize(
    ("row", "violations"),
    [
        ((None, "b", 1), {"null_id": 1}),
        ((2, "b", 0), {"bad_shelf": 1}),
        ((1, "b", 1), {"repeated_id": 2}),
    ],
)
def test_rejected_append_leaves_table_unchanged(warehouse, stock, row, violations):
    table = warehouse.table(STOCK_SPEC)
    table.replace(stock((1, "a", 1)))
    with pytest.raises(ConstraintError) as exc_info:
        table.append(stock((9, "ok", 1), row))
    assert (exc_info.value.violations, exc_info.value.offered_rows) == (violations, 2)
    assert content(table) == [(1, "a", 1)]
    assert table.last_key() == 1
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse, stock):
    table = warehouse.table(STOCK_SPEC)
    table.replace(stock((1, "a", 1)))
    failing_col = F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(spark.range(100, numPartitions=4).select(failing_col.alias("id")))
    assert content(table) == [(1, "a", 1)]


def test_column_widths_are_enforced_when_enabled(spark, warehouse, stock):
    assert warehouse.table(STOCK_SPEC).replace(stock((1, "long", 1))) == 1
    strict_table = Warehouse(spark, warehouse.root, enforce_widths=True).table(
        STOCK_SPEC
    )
    assert strict_table.replace(stock((1, "ab   ", 1))) == 1
    with pytest.raises(ConstraintError, match="long_code"):
        strict_table.replace(stock((1, "abc", 1)))


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, stock):
    table = warehouse.table(STOCK_SPEC.extended(partition_by="shelf"))
    table.replace(stock((1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 11)))
    untouched_files = table.read([3, 11]).inputFiles()
    table.replace_partitions([1, 2], stock((5, "e", 1)))
    assert content(table) == [(3, "c", 3), (4, "d", 11), (5, "e", 1)]
    assert content(table, 1, 2) == [(5, "e", 1)]
    assert set(untouched_files) < set(table.read().inputFiles())


def test_micro_batch_append_is_idempotent(warehouse, stock):
    table = warehouse.table(STOCK_SPEC)
    row_counts = [
        table.append(stock((batch_id, "a", 1)), batch=MicroBatch("feed", batch_id))
        for batch_id in (0, 0, 1, 1)
    ]
    assert row_counts == [1, 0, 1, 0]
    assert content(table) == [(0, "a", 1), (1, "a", 1)]


def test_table_is_found_case_insensitively_until_dropped(warehouse):
    with pytest.raises(MissingTable):
        warehouse.existing(STOCK_SPEC)
    warehouse.table(STOCK_SPEC).create()
    assert warehouse.find("SHOP", "Stock").read().schema == STOCK_SPEC.schema
    assert [table.spec.qualified_name for table in warehouse.tables()] == ["shop.stock"]
    warehouse.table(STOCK_SPEC).drop()
    assert warehouse.tables() == []


@pytest.mark.parametrize("name", ["", "..", "a/b", "a;b", "a\n", "1a"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="not a valid identifier"):
        warehouse.find("shop", name)


def test_version_file_is_never_overwritten(warehouse):
    path = f"{warehouse.root}/version.json"
    warehouse.files.create_text(path, "first")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text(path, "second")
    assert Path(path).read_text() == "first"


def test_scratch_scope_deletes_only_its_own_folders(spark):
    fs = HadoopFileSystem(spark, get_scratch_root(spark))
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = create_scratch_folder(spark, "inner")
        assert inner_dir.startswith(get_scratch_root(spark)) and fs.exists(inner_dir)
    assert fs.exists(outer_dir) and not fs.exists(inner_dir)


def test_compaction_preserves_rows_last_key_and_last_batch(warehouse, stock):
    table = warehouse.table(STOCK_SPEC)
    for batch_id in range(3):
        table.append(stock((batch_id, "a", 1)), batch=MicroBatch("feed", batch_id))
    assert warehouse.named("shop", "stock").compact() == 3
    assert len(table.read().inputFiles()) == 1
    assert table.append(stock((2, "a", 1)), batch=MicroBatch("feed", 2)) == 0
    assert table.append(stock((-5, "a", 1))) == 1
    assert table.last_key() == 2


def test_update_retries_after_write_conflict(warehouse, stock):
    table = warehouse.table(STOCK_SPEC)
    pending_appends = [stock((2, "b", 1))]

    def uppercase_with_conflict(df):
        if pending_appends:
            table.append(pending_appends.pop())
        return df.withColumn("code", F.upper("code"))

    table.replace(stock((1, "a", 1)))
    table.update(uppercase_with_conflict)
    assert content(table) == [(1, "A", 1), (2, "B", 1)]


def test_task_retries_preserve_row_counts_and_keys(spark, warehouse):
    @F.udf("int", useArrow=False)
    def fail_first_attempt(value):
        if value % 1000 == 700 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value + 1

    table = warehouse.table(STOCK_SPEC)
    df = spark.range(3000, numPartitions=3).withColumn(
        "shelf", fail_first_attempt("id")
    )
    assert table.replace(df) == 3000
    assert (
        table.append(number_rows(df.drop("id"), "id", after=table.last_key())) == 3000
    )
    assert table.append(df.drop("id"), keys_after=table.last_key()) == 3000
    assert [key for key, _, _ in content(table)] == list(range(9000))


def run_concurrently(*jobs):
    """Run jobs concurrently and return each job's exception, or None if it succeeded."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [future.exception() for future in [pool.submit(job) for job in jobs]]


def test_exactly_one_concurrent_file_creation_succeeds(warehouse):
    barrier = Barrier(4)

    def make_writer(path, text):
        return lambda: (barrier.wait(), warehouse.files.create_text(path, text))

    for attempt in range(40):
        path = f"{warehouse.root}/{attempt}.json"
        errors = run_concurrently(
            *(make_writer(path, str(writer_id)) for writer_id in range(4))
        )
        assert sum(isinstance(error, FileExistsError) for error in errors) == 3
        assert warehouse.files.read_text(path) == str(errors.index(None))


def test_exactly_one_of_two_concurrent_writers_commits(warehouse, stock, monkeypatch):
    table = warehouse.table(STOCK_SPEC)
    barrier = Barrier(2)
    publish = table._publish
    monkeypatch.setattr(
        table, "_publish", lambda version: (barrier.wait(60), publish(version))
    )
    rows = [(1, "a", 1), (2, "b", 1)]
    errors = run_concurrently(
        lambda: table.append(stock(rows[0])), lambda: table.append(stock(rows[1]))
    )
    assert isinstance(errors[1 - errors.index(None)], FileExistsError)
    assert content(table) == [rows[errors.index(None)]]


def test_keys_assigned_on_write_are_consecutive_and_stable(
    spark, warehouse, many_partitions
):
    table = warehouse.table(STOCK_SPEC.extended(partition_by="shelf"))
    df = spark.range(90, numPartitions=7).selectExpr(
        "string(id) AS code", "int(id % 3 + 1) AS shelf"
    )
    table.replace(df, keys_after=10)
    initial_rows = content(table)
    table.replace_partitions(
        [1], table.read([1]).unionByName(df, allowMissingColumns=True), keys_after=100
    )
    updated_rows = content(table)
    assert updated_rows[:90] == initial_rows and [
        key for key, _, _ in updated_rows
    ] == list(range(11, 191))
    assert table.last_key() == 190
    warehouse.named("shop", "stock").compact()
    assert content(table) == updated_rows and table.version().numbering is None


def test_foreign_key_and_width_checks_reject_or_quarantine_independently(
    spark, warehouse, stock, frame
):
    shelves_spec = TableSpec("shop", "shelves", (Field("shelf", model.INT),))
    warehouse.table(shelves_spec).replace(frame("shelf int", (1,), (1,), (None,)))
    spec = STOCK_SPEC.extended(foreign_keys={"shelf": shelves_spec})
    df = stock((1, "a", 1), (2, "b", None), (3, "c", 9), (4, "long", 1), (5, "long", 9))
    for setting, rule in (
        ("enforce_foreign_keys", "unknown_shelf"),
        ("enforce_widths", "long_code"),
    ):
        with pytest.raises(ConstraintError) as exc_info:
            Warehouse(spark, warehouse.root, **{setting: True}).table(spec).append(df)
        assert (exc_info.value.violations, exc_info.value.violating_rows) == (
            {rule: 2},
            2,
        )
    table = Warehouse(
        spark, warehouse.root, enforce_widths=True, enforce_foreign_keys=True
    ).table(spec)
    assert table.append(df, quarantine=True) == 2
    assert content(table) == [(1, "a", 1), (2, "b", None)]
    expected_quarantined = [
        (3, "c", 9, "unknown_shelf"),
        (4, "long", 1, "long_code"),
        (5, "long", 9, "long_code"),
    ]
    assert content(table.quarantine()) == expected_quarantined


def test_iterate_deletes_previous_iteration_output(spark):
    def count_iteration_dirs():
        return len(
            HadoopFileSystem(spark, get_scratch_root(spark)).names(
                f"{get_scratch_root(spark)}/starload-pass-*"
            )
        )

    initial_count = count_iteration_dirs()
    assert collect_tuples(
        iterate(
            spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), F.max("id") < 4
        )
    ) == [(4,)]
    assert count_iteration_dirs() == initial_count + 1
