"""Versioned warehouse tables on plain Parquet, using the write-audit-publish pattern.

Overwriting a Parquet folder loses the table if the job fails midway, and the job cannot read the data it
overwrites. Each load therefore writes a new folder, validates it, and only then commits it in a small
version file. Readers use the latest version file:

    <root>/<namespace>/<table>/starload_write=<id>/...parquet
    <root>/<namespace>/<table>/_versions/0000000007.json

If two writers start from the same version, the second to commit raises `FileExistsError`.
This module never deletes data: `Table.unused_folders` lists what a retention job may remove.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starload.functions.text import first_label
from starload.operators import constraints
from starload.operators.conform import conform_to_schema, quoted
from starload.operators.constraints import ConstraintError
from starload.schema import IDENTIFIER, Field, TableSpec
from starload.session import configure_session
from starload.sources.files import HadoopFileSystem
from starload.sources.literal import literal_rows
from starload.sources.numbering import Numbering
from starload.sources.scratch import materialize, create_scratch_folder, scratch_scope

UPDATE_ATTEMPTS = 20
_WRITE = "starload_write"


class MissingTable(LookupError):
    """Raised when a required table does not exist."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. `number` is unique only within a stream; a new checkpoint starts a new stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table as published: its columns (none if it does not exist), its folders and its greatest key, if known.

    `since` is the version that created it. `batches` has the last one taken from each stream, and
    `marks` whatever else a load noted of how far it had come.
    """

    number: int = 0
    schema: dict | None = None
    since: int = 0
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    last_key: int | None = None
    numbering: Numbering | None = None
    batches: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, fs: HadoopFileSystem, location: str) -> "Version":
        file_name = fs.last_name(f"{location}/_versions/*.json")
        metadata = (
            json.loads(fs.read_text(f"{location}/_versions/{file_name}"))
            if file_name
            else {}
        )
        version = cls(
            **{
                key: value
                for key, value in metadata.items()
                if key in cls.__dataclass_fields__
            }
        )
        return (
            replace(version, numbering=Numbering(**metadata["numbering"]))
            if version.numbering
            else version
        )

    def has_taken(self, batch: MicroBatch) -> bool:
        return batch.number <= self.batches.get(batch.stream, -1)

    def partitions(self) -> set[int]:
        return (
            {int(folder.rpartition("=")[2]) for folder in self.folders}
            if self.partition_by
            else set()
        )

    def folders_of(self, partitions: Collection[int]) -> list[str]:
        if self.folders and not self.partition_by:
            raise ValueError("the table was not written in partitions")
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


class Table:
    """A versioned table that enforces its `TableSpec`. Every write is atomic.

    Writes match columns by name and return the number of rows written. They accept these options:

    - `keys_after` fills null primary keys with consecutive keys after this value, in no particular order.
    - `check_keys=False` skips the uniqueness check when keys are unique by construction.
    - `batch` makes the write idempotent: a replayed micro-batch is a no-op.
    - `marks` are progress markers committed atomically with the write.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.location = warehouse.location_of(spec.namespace, spec.name)
        self._files = warehouse.files

    def version(self) -> Version:
        return Version.latest(self._files, self.location)

    def exists(self) -> bool:
        return self.version().schema is not None

    def as_stored(self) -> "Table":
        """Return this table with its stored partitioning and any extra columns written by another job."""
        stored_table = self.warehouse.find(self.spec.namespace, self.spec.name)
        if stored_table is None:
            return self
        extra_fields = (
            column
            for column in stored_table.spec.fields
            if column.name not in self.spec.columns
        )
        return self.warehouse.table(
            self.spec.extended(
                *extra_fields, partition_by=stored_table.spec.partition_by
            )
        )

    def quarantine(self) -> "Table":
        """Return the quarantine table, where `append` writes invalid rows with a `broken_rule` column."""
        spec = TableSpec.unconstrained(
            "quarantine", f"{self.spec.namespace}_{self.spec.name}", self.spec.schema
        )
        return self.warehouse.table(spec.extended(Field("broken_rule", StringType())))

    def last_key(self) -> int:
        """Return the maximum primary key written, or 0 if there is none. New keys start after this value."""
        current = self.version()
        if current.last_key is None and current.folders:
            return self._scan(current).agg(F.max(self.spec.primary_key)).first()[0] or 0
        return current.last_key or 0

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table with optional initial rows, unless it exists or a concurrent job creates it first."""
        current = self.version()
        if current.schema is not None:
            return
        with suppress(FileExistsError):
            if rows is None:
                self._publish(self._successor(current))
            else:
                self._change(current, [], rows)

    def drop(self) -> None:
        """Drop the table, if it exists."""
        current = self.version()
        if current.schema is not None:
            self._publish(Version(current.number + 1))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        current = self.version()
        return self._scan(
            current
            if partitions is None
            else replace(current, folders=current.folders_of(partitions))
        )

    def acceptable(self, rows: DataFrame) -> DataFrame:
        """Return the rows that satisfy every row-level constraint the table enforces."""
        return (
            self._with_broken_rule(rows)
            .filter(F.isnull("broken_rule"))
            .drop("broken_rule")
        )

    def replace(self, rows: DataFrame, **options) -> int:
        """Overwrite the whole table with `rows`."""
        return self._change(self.version(), [], rows, **options)

    def append(self, rows: DataFrame, quarantine: bool = False, **options) -> int:
        """Append `rows` without rewriting existing files.

        With `quarantine`, invalid rows are quarantined first; the rest fail validation only on a duplicate key.
        """
        current = self.version()
        if not quarantine:
            return self._change(current, current.folders, rows, **options)
        with scratch_scope():
            validated_df = materialize(self._with_broken_rule(rows))
            self.quarantine().append(
                validated_df.filter(F.isnotnull("broken_rule")), **options
            )
            return self.append(
                validated_df.filter(F.isnull("broken_rule")).drop("broken_rule"),
                **options,
            )

    def replace_partitions(
        self, partitions: Collection[int], rows: DataFrame, **options
    ) -> int:
        """Truncate the given partitions and append `rows`, without rewriting files in other partitions."""
        current = self.version()
        retained_folders = sorted(
            set(current.folders) - set(current.folders_of(partitions))
        )
        return self._change(current, retained_folders, rows, **options)

    def update(self, transform: Callable[[DataFrame], DataFrame], **options) -> int:
        """Overwrite the table with `transform` applied to its rows, with limited retries on commit conflicts."""
        for _ in range(UPDATE_ATTEMPTS):
            current = self.version()
            with suppress(FileExistsError):
                return self._change(
                    current, [], transform(self._scan(current)), **options
                )
        raise FileExistsError(f"other writers keep changing {self.spec.qualified_name}")

    def compact(self) -> int:
        """Compact the small files left by appends into larger ones, replacing draft keys with final keys."""
        return self.update(lambda rows: rows.hint("rebalance"), check_keys=False)

    def unused_folders(self) -> list[str]:
        """List folders from superseded, rejected or incomplete loads that the current version does not reference."""
        referenced_folders = {
            folder.partition("/")[0] for folder in self.version().folders
        }
        all_folders = self._files.names(f"{self.location}/{_WRITE}=*")
        return [
            f"{self.location}/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _change(
        self,
        current: Version,
        retained_folders: list[str],
        rows: DataFrame,
        keys_after: int | None = None,
        check_keys: bool = True,
        batch: MicroBatch | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> int:
        spec = self.spec
        if batch and current.has_taken(batch):
            # A stateful stream commits its state only if the batch is computed, even on replay.
            rows.write.save(format="noop", mode="append")
            return 0
        if retained_folders and current.partition_by != spec.partition_by:
            raise ValueError(
                f"{spec.qualified_name} is stored in another layout; replace it whole first"
            )
        numbering = current.numbering if retained_folders else None
        draft_numbering = (
            None if keys_after is None else numbering or Numbering(spec.primary_key, [])
        )
        new_folders, row_count, max_key = self._write(
            conform_to_schema(rows, spec.schema), draft_numbering
        )
        if draft_numbering and new_folders:
            new_numbering, last_assigned = draft_numbering.settled(
                self._scan(Version(folders=new_folders)), keys_after
            )
            if last_assigned > keys_after:
                numbering, max_key = new_numbering, (
                    last_assigned if max_key is None else max(max_key, last_assigned)
                )
        max_keys = [
            key
            for key, folders in (
                (current.last_key, retained_folders),
                (max_key, new_folders),
            )
            if folders
        ]
        next_version = self._successor(
            current,
            folders=retained_folders + new_folders,
            last_key=(
                max(max_keys, default=None)
                if all(isinstance(key, int) for key in max_keys)
                else None
            ),
            numbering=numbering,
            batches=current.batches | dict([batch] if batch else []),
            marks=current.marks | dict(marks or {}),
        )
        if check_keys and spec.unique_keys:
            duplicate_counts = constraints.count_duplicate_key_rows(
                self._scan(next_version), spec.unique_keys
            )
            ConstraintError.raise_for(spec, duplicate_counts, row_count)
        self._publish(next_version)
        return row_count

    def _with_rules(self, rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the rows with foreign key lookups added, and the violation condition for each enforced rule."""
        spec, warehouse = self.spec, self.warehouse
        foreign_keys = spec.foreign_keys if warehouse.enforce_foreign_keys else {}
        parent_dfs = {
            column: warehouse.existing(parent).read()
            for column, parent in foreign_keys.items()
        }
        flagged_df, foreign_key_rules = constraints.with_foreign_key_rules(
            rows, parent_dfs
        )
        width_rules = constraints.width_rules(spec) if warehouse.enforce_widths else {}
        return flagged_df, constraints.row_rules(spec) | width_rules | foreign_key_rules

    def _with_broken_rule(self, rows: DataFrame) -> DataFrame:
        flagged_df, rules = self._with_rules(conform_to_schema(rows, self.spec.schema))
        first_violation = first_label(rules) if rules else F.lit(None).cast("string")
        return flagged_df.select(
            *map(quoted, self.spec.columns), first_violation.alias("broken_rule")
        )

    def _write(
        self, rows: DataFrame, draft_numbering: Numbering | None
    ) -> tuple[list[str], int, int | None]:
        """Write rows to a new folder, validating in the same pass. Return the data folders, row count and max key."""
        spec = self.spec
        rows, rules = self._with_rules(rows)
        if draft_numbering:
            rules.pop(f"null_{spec.primary_key}", None)
        metrics = {
            "rows": F.count("*"),
            "greatest_key": F.max(spec.primary_key or F.lit(None).cast("bigint")),
        }
        metrics |= {
            name: F.count_if(is_violated) for name, is_violated in rules.items()
        }
        metrics["violating"] = F.count_if(constraints.any_of(rules.values()))
        if spec.partition_by:
            # Rebalance to write few files per partition while letting AQE split skewed partitions.
            rows = rows.hint("rebalance", spec.partition_by)
        folder = f"{_WRITE}={uuid4().hex}"
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        rows = rows.select(*map(quoted, spec.columns))
        rows = draft_numbering.with_drafts(rows) if draft_numbering else rows
        rows.write.parquet(f"{self.location}/{folder}", partitionBy=spec.partition_by)
        stats = observation.get
        ConstraintError.raise_for(
            spec,
            {name: stats[name] for name in rules},
            stats["rows"],
            stats["violating"],
        )
        if spec.partition_by:
            data_folders = [
                f"{folder}/{name}"
                for name in self._files.names(f"{self.location}/{folder}/*=*")
            ]
        else:
            data_folders = [folder] if stats["rows"] else []
        return data_folders, stats["rows"], stats["greatest_key"]

    def _successor(self, current: Version, **metadata) -> Version:
        since = current.number + 1 if current.schema is None else current.since
        return Version(
            current.number + 1,
            self.spec.schema.jsonValue(),
            since,
            self.spec.partition_by,
            **metadata,
        )

    def _publish(self, version: Version) -> None:
        self._files.create_text(
            f"{self.location}/_versions/{version.number:010}.json",
            json.dumps(asdict(version)),
        )

    def _scan(self, version: Version) -> DataFrame:
        if not version.folders:
            return literal_rows(self.spark, [], self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema.add(_WRITE, "string")).option(
            "basePath", self.location
        )
        paths = [f"{self.location}/{folder}" for folder in version.folders]
        df = reader.parquet(*paths).select(*map(quoted, self.spec.columns))
        return version.numbering.with_keys(df) if version.numbering else df


class Warehouse:
    """A catalog of tables under one root folder. String length and foreign key enforcement are each opt-in."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        enforce_widths: bool = False,
        enforce_foreign_keys: bool = False,
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.enforce_widths = enforce_widths
        self.enforce_foreign_keys = enforce_foreign_keys
        self.files = HadoopFileSystem(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession, **options: bool) -> "Warehouse":
        """Create an empty warehouse in a new scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), **options)

    def location_of(self, *names: str) -> str:
        """Return the path of a namespace or table. Names are case-insensitive and must be plain identifiers."""
        for name in names:
            if not re.fullmatch(IDENTIFIER, name):
                raise ValueError(f"{name!r} is not a valid identifier")
        return "/".join([self.root, *(name.lower() for name in names)])

    def create_namespace(self, namespace: str) -> None:
        self.files.make_folder(self.location_of(namespace))

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def existing(self, spec: TableSpec) -> Table:
        """Return a required input table. If missing, raise `MissingTable` rather than read it as empty."""
        table = self.table(spec)
        if not table.exists():
            raise MissingTable(f"{spec.qualified_name} does not exist in {self.root}")
        return table

    def tables(self) -> list[Table]:
        """List all existing tables, as returned by `find`."""
        return [
            table
            for namespace in self._children(self.root)
            for name in self._children(self.location_of(namespace))
            if (table := self.find(namespace, name))
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as the Spark SQL temporary view `<namespace>_<name>`."""
        for table in self.tables():
            table.read().createOrReplaceTempView(
                f"{table.spec.namespace}_{table.spec.name}"
            )

    def find(self, namespace: str, name: str) -> Table | None:
        """Return a table with its stored schema and no constraints, or None if it does not exist."""
        version = Version.latest(self.files, self.location_of(namespace, name))
        if version.schema is None:
            return None
        spec = TableSpec.unconstrained(
            namespace, name, StructType.fromJson(version.schema)
        )
        return self.table(spec.extended(partition_by=version.partition_by))

    def named(self, namespace: str, name: str) -> Table:
        """Look up a table with `find`, raising `MissingTable` if it does not exist."""
        table = self.find(namespace, name)
        if table is None:
            raise MissingTable(f"{namespace}.{name} does not exist in {self.root}")
        return table

    def sink(self, namespace: str, name: str, schema: StructType) -> Table:
        """Return the existing table with its stored schema, or a new table with the given schema."""
        return self.find(namespace, name) or self.table(
            TableSpec.unconstrained(namespace, name, schema)
        )

    def _children(self, folder: str) -> list[str]:
        return [
            name
            for name in self.files.names(f"{folder}/*")
            if re.fullmatch(IDENTIFIER, name)
        ]
