"""Table specs: column definitions and the constraints that Parquet cannot enforce."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql.types import DataType, StructField, StructType

IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"


def split_name(name: str) -> tuple[str, str]:
    """Split `namespace.table` into its parts. Both are used in paths and SQL, so they must be plain identifiers."""
    match = re.fullmatch(rf"({IDENTIFIER})\.({IDENTIFIER})", name)
    if not match:
        raise ValueError(f"{name!r} is not a valid table name")
    return match[1], match[2]


class GeneratedDefault(Enum):
    """Column defaults computed at insert time."""

    UTC_NOW = "utc_now"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `width` is the maximum string length in code points. `default` applies when an insert omits the column.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    `foreign_keys` maps a column to the parent table that has it as primary key, and `checks` maps a
    column to a SQL predicate. As with SQL CHECK constraints, false is a violation but null is not.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    business_key: str | None = None
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @classmethod
    def unconstrained(
        cls, namespace: str, name: str, schema: StructType
    ) -> "TableSpec":
        """Create a spec with the given schema and no constraints."""
        return cls(
            namespace,
            name,
            tuple(Field(column.name, column.dataType) for column in schema),
        )

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def widths(self) -> dict[str, int]:
        return {column.name: column.width for column in self.fields if column.width}

    @property
    def unique_keys(self) -> list[str]:
        return [key for key in (self.primary_key, self.business_key) if key]

    @property
    def generation(self) -> int:
        """Dependency depth: the length of the longest foreign key chain starting at this table."""
        return max(
            (parent.generation + 1 for parent in self.foreign_keys.values()), default=0
        )

    def extended(self, *fields: Field, **overrides) -> "TableSpec":
        """Return a copy of this spec with `fields` appended and `overrides` applied."""
        return replace(self, fields=self.fields + fields, **overrides)
