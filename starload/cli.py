"""Set up, load and inspect a sales warehouse, or run one query on a folder of extracts."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starload import model
from starload.docs.export import VOLUME_BYTES, build_word_files
from starload.docs.folders import read_doc_folder, save_word_files
from starload.docs.manual import MANUAL_ELEMENTS, build_manuals
from starload.operators.constraints import ConstraintError
from starload.plans import provision, star
from starload.quality.scorecard import build_scorecard
from starload.runlog.log import RunLog
from starload.schema import split_name
from starload.sources.extracts import Extracts, Source
from starload.sources.jdbc import Database
from starload.sources.tables import MissingTable, Warehouse

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "runlog",
    "docs",
    "streaming",
    "learning",
)
SHOW_MAX_ROWS = 100
SHOW_TRUNCATE_WIDTH = 100


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each area's `queries` module."""
    modules = [import_module(f"starload.{area}.queries") for area in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create all tables afresh, empty but for the calendar and the control rows."""
    warehouse = _create_warehouse(spark, args)
    config = provision.build_default_copy_config(
        spark, args.source_schema, args.table_prefix
    )
    provision.reset_warehouse(warehouse, config, args.first_day, args.last_day)
    _write_or_show(provision.get_table_stats(warehouse))


def add_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a control row, so that staging copies one more table."""
    provision.add_copy(
        _create_warehouse(spark, args),
        args.source_table,
        args.sink_table,
        args.load_order,
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the control table's active copies in one logged run."""
    rows = star.stage_all(
        _create_source(spark, args),
        _create_warehouse(spark, args),
        args.run_id,
        not args.no_truncation,
    )
    print(f"staged {rows} rows")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dimensions and the fact from staging in one logged run."""
    print(
        f"loaded {star.load_staged(_create_warehouse(spark, args), args.run_id, _options(args))} facts"
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage and then load, setting the warehouse up first if it is new."""
    source = _create_source(spark, args)
    warehouse = _create_warehouse(spark, args)
    print(
        f"loaded {star.refresh(source, warehouse, args.run_id, _options(args), not args.no_truncation)} facts"
    )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size of every table, and the run log from its newest run on."""
    warehouse = _create_warehouse(spark, args)
    _write_or_show(provision.get_table_stats(warehouse))
    _write_or_show(RunLog(warehouse).history(), args.output)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored star against every declared rule, and fail if one is broken."""
    warehouse = _create_warehouse(spark, args)
    scores = build_scorecard(
        model.STAR_TABLES, lambda spec: warehouse.existing(spec).read()
    ).collect()
    if broken := [
        f"{table}.{rule} ({rows} rows)" for table, rule, rows in scores if rows
    ]:
        sys.exit(f"broken rules: {', '.join(broken)}")
    print(f"all {len(scores)} rules hold")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files that a stream has appended to a table as few large ones."""
    print(
        f"rewrote {_create_warehouse(spark, args).named(*split_name(args.table)).compact()} rows"
    )


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a retention job may remove once no load or reader is running."""
    for table in _create_warehouse(spark, args).tables():
        for folder in table.unused_folders():
            print(folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse, whose tables have names such as warehouse_fact_sales."""
    warehouse = _create_warehouse(spark, args)
    warehouse.register_views()
    RunLog(warehouse).runs().createOrReplaceTempView("warehouse_etl_log")
    _write_or_show(spark.sql(args.statement), args.output)


def manuals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build each project's manual from its dictionary, matrix and diagram files, and save it in Word format."""
    warehouse = _create_warehouse(spark, args)
    docs = read_doc_folder(spark, args.docs)
    size = build_manuals(warehouse, docs)
    projects = docs.select("project_id", "folder").distinct()
    elements = warehouse.table(MANUAL_ELEMENTS).read()
    files = save_word_files(
        build_word_files(
            elements, args.volume_bytes, projects.toDF("project_id", "name")
        ),
        args.output,
    )
    projects.orderBy("project_id").write.csv(f"{args.output}/projects", header=True)
    print(
        f"saved {files} files with {size.paragraphs} paragraphs and {size.tables} tables"
    )
    print(f"the folder of every project is listed in {args.output}/projects")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the library's queries on a folder of extracts."""
    _write_or_show(discover_queries()[args.name](spark, args.extracts), args.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Failures that an operator can act on end with a message instead of a traceback."""
    args = _build_parser().parse_args(arguments)
    spark = SparkSession.builder.appName("starload").getOrCreate()
    try:
        args.command(spark, args)
    except (ConstraintError, star.StagingError, MissingTable) as error:
        sys.exit(str(error))


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    at_warehouse, from_source, logged, loading, with_result = shared
    at_warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    from_source.add_argument(
        "--source", required=True, help="a folder of Parquet extracts, or a JDBC URL"
    )
    from_source.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of connector options, such as credentials",
    )
    from_source.add_argument(
        "--no-truncation",
        action="store_true",
        help="fail a copy that would round or cut a value",
    )
    logged.add_argument(
        "--run-id",
        default=str(uuid4()),
        help="the run's id in the log (default: a new one)",
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on unstorable lines; quarantine none",
    )
    loading.add_argument(
        "--enforce-widths",
        action="store_true",
        help="fail on text over its declared width",
    )
    loading.add_argument(
        "--enforce-foreign-keys",
        action="store_true",
        help="fail on a key without a parent row",
    )
    loading.add_argument(
        "--by-day",
        action="store_true",
        help="store the fact by day and rewrite only changed days",
    )
    loading.add_argument(
        "--extend-calendar",
        action="store_true",
        help="add the years that orders fall in",
    )
    loading.add_argument(
        "--placeholders",
        action="store_true",
        help="add a member for each unknown customer",
    )
    with_result.add_argument(
        "--output",
        help="a new folder for all rows as Parquet (default: show the first rows)",
    )

    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    parser.set_defaults(enforce_widths=False, enforce_foreign_keys=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        return options

    options = add(setup, at_warehouse)
    options.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=model.FIRST_DAY,
        help="of the calendar",
    )
    options.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=model.LAST_DAY,
        help="of the calendar",
    )
    options.add_argument(
        "--source-schema",
        default="shop",
        help="the schema of the five tables at the source",
    )
    options.add_argument(
        "--table-prefix", default="shop_", help="what their names start with there"
    )
    options = add(add_copy, at_warehouse)
    options.add_argument("source_table", help="schema.table at the source")
    options.add_argument("sink_table", help="schema.table in the warehouse")
    options.add_argument("--load-order", type=int, default=0)
    add(stage, at_warehouse, from_source, logged)
    add(load, at_warehouse, logged, loading)
    add(refresh, at_warehouse, from_source, logged, loading)
    add(status, at_warehouse, with_result)
    add(audit, at_warehouse)
    add(unused, at_warehouse)
    add(compact, at_warehouse).add_argument(
        "table", help="schema.table in the warehouse"
    )
    add(sql, at_warehouse, with_result).add_argument("statement")
    options = add(manuals, at_warehouse)
    options.add_argument(
        "--docs",
        required=True,
        help="a folder with one folder of documentation per project",
    )
    options.add_argument(
        "--output", required=True, help="a new folder for the Word files"
    )
    options.add_argument(
        "--volume-bytes",
        type=int,
        default=VOLUME_BYTES,
        help="of markup, before a new file begins",
    )
    options = add(query, with_result)
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--extracts", required=True, help="a folder of Parquet extracts"
    )
    return parser


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.enforce_widths, args.enforce_foreign_keys
    )


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return Database(
            spark,
            args.source,
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {},
        )
    return Extracts(spark, args.source, layouts=None)


def _options(args: argparse.Namespace) -> star.LoadOptions:
    return star.LoadOptions(
        args.strict, args.by_day, args.extend_calendar, args.placeholders
    )


def _write_or_show(rows: DataFrame, folder: str | None = None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(SHOW_MAX_ROWS, truncate=SHOW_TRUNCATE_WIDTH)
