"""Schemas, constraints and keys for the room and student tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FieldType = Literal["integer", "timestamp", "text"]

SPARK_TYPES: dict[FieldType, DataType] = {
    "integer": LongType(),
    "timestamp": TimestampNTZType(),
    "text": StringType(),
}


@dataclass(frozen=True)
class Field:
    """A required column. Text holds up to ``max_length`` code points, or exactly that many if ``padded``."""

    name: str
    kind: FieldType
    max_length: int | None = None
    padded: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column that must reference the primary key of a row in ``parent``."""

    column: str
    parent: Table


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints, which loads and audits enforce because Parquet does not."""

    name: str
    fields: tuple[Field, ...]
    key: str = "id"
    foreign_key: ForeignKey | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The typed schema of the stored table."""
        return StructType(
            [StructField(field.name, SPARK_TYPES[field.kind]) for field in self.fields]
        )

    @property
    def text_schema(self) -> StructType:
        """The all-string schema of the raw, unvalidated input."""
        return StructType([StructField(name, StringType()) for name in self.columns])


ROOM = Table("room", (Field("id", "integer"), Field("name", "text", max_length=255)))

STUDENT = Table(
    "student",
    (
        Field("birthday", "timestamp"),
        Field("id", "integer"),
        Field("name", "text", max_length=255),
        Field("room", "integer"),
        Field("sex", "text", max_length=1, padded=True),
    ),
    foreign_key=ForeignKey("room", ROOM),
)

# In load order: a parent table comes before the tables that reference it.
TABLES = (ROOM, STUDENT)


def get_table(name: str) -> Table:
    """Look up a table definition by name."""
    by_name = {table.name: table for table in TABLES}
    if name not in by_name:
        raise ValueError(f"Unknown table {name!r}; choose from {', '.join(by_name)}.")
    return by_name[name]
