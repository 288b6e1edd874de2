"""Sorted, partitioned and bucketed Parquet layouts that speed up lookups in place of database indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from bunkhouse.concurrency import run_concurrently
from bunkhouse.functions.ages import start_of_day
from bunkhouse.operators.skew import HotKeys, find_hot_keys
from bunkhouse.schema import STUDENT, Table
from bunkhouse.storage import files
from bunkhouse.storage.results import save_table

# Parquet predicate pushdown does not apply to TIMESTAMP_NTZ, so the files also store each birthday as a date.
BIRTH_DATE = "birth_date"
_ROWS_PER_PAGE = 2000


@dataclass(frozen=True)
class Arrangement:
    """A sort order across files that enables data skipping through page-level min/max statistics.

    The last sort key is always ``id``, so that a skewed value is spread across many files and tasks.
    """

    name: str

    AS_LOADED: ClassVar[Arrangement]
    BY_ROOM: ClassVar[Arrangement]
    FOR_LOOKUPS: ClassVar[Arrangement]

    @classmethod
    def by(cls, table: Table, columns: Sequence[str]) -> Arrangement:
        """Create a layout sorted by ``columns``. Lookups can use any prefix of these columns."""
        if not columns or not set(columns) <= set(table.columns):
            raise ValueError(
                f"Cannot arrange {table.name} by {list(columns)}; choose from {table.columns}."
            )
        return cls("_".join(["by", *columns]))

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder in this sort order. The file count depends on the data size."""
        if sort_exprs := self._keys():
            # Add temporary columns only for computed keys, so existing columns are not shuffled twice.
            keys = [
                expr if expr in df.columns else f"_key_{index}"
                for index, expr in enumerate(sort_exprs)
            ]
            computed_keys = {
                name: F.expr(expr)
                for name, expr in zip(keys, sort_exprs)
                if name != expr
            }
            df = (
                df.withColumns(computed_keys)
                .repartitionByRange(*keys)
                .sortWithinPartitions(*keys)
                .select(df.columns)
            )
        writer = with_birth_date(df).write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )
        writer.parquet(path, compression=files.PARQUET_CODEC)

    def _keys(self) -> list[str]:
        if self == Arrangement.FOR_LOOKUPS:
            # Sort by sex and birth year, packed into one integer for speed, then by room. The first two
            # have low cardinality, so the order supports lookups on all three.
            return ["10000L * ascii(sex) + year(birthday)", "room", "id"]
        return (
            [] if self == Arrangement.AS_LOADED else [*self.name.split("_")[1:], "id"]
        )


Arrangement.AS_LOADED = Arrangement("as_loaded")
Arrangement.BY_ROOM = Arrangement("by_room")
Arrangement.FOR_LOOKUPS = Arrangement("for_lookups")


def with_birth_date(df: DataFrame) -> DataFrame:
    """Add ``birth_date`` to match the file schema if ``df`` has a ``birthday`` column."""
    return (
        df.withColumn(BIRTH_DATE, col("birthday").cast("date"))
        if "birthday" in df.columns
        else df
    )


def filter_by_birthday_range(students: DataFrame, start: date, end: date) -> DataFrame:
    """Filter a sorted copy or ``Database.for_lookups`` to birthdays in ``[start, end)``, skipping other pages."""
    birth_date = col(BIRTH_DATE)
    birthday = col("birthday")
    # Files added to the table by external writers have no birth_date column.
    may_be_in_range = birth_date.isNull() | (birth_date >= start) & (birth_date < end)
    return students.where(
        may_be_in_range
        & (birthday >= start_of_day(start))
        & (birthday < start_of_day(end))
    ).drop(BIRTH_DATE)


def save_sorted_copies(
    specs: Sequence[tuple[Table, DataFrame, Sequence[str]]], folder: str
) -> list[DataFrame]:
    """Write a sorted copy such as ``folder/student_by_name`` for each ``(table, df, lookup columns)`` spec.

    Return the copies. Previous ones are replaced only after all writes succeed, so an invalid spec changes nothing.
    """
    if not specs:
        return []
    spark = specs[0][1].sparkSession
    table_layouts = (
        (table, df, Arrangement.by(table, columns)) for table, df, columns in specs
    )
    copies = [
        (f"{table.name}_{layout.name}", df, layout)
        for table, df, layout in table_layouts
    ]
    with files.publishing(spark, folder) as staging:
        writes = {
            name: partial(layout.write, df, f"{staging}/{name}")
            for name, df, layout in copies
        }
        run_concurrently(spark, writes.values())
    return [
        spark.read.schema(with_birth_date(df).schema).parquet(f"{folder}/{name}")
        for name, df, _ in copies
    ]


def save_by_birthday(students: DataFrame, folder: str) -> DataFrame:
    """Write a copy sorted by birthday and return it for use with ``filter_by_birthday_range``."""
    return save_sorted_copies([(STUDENT, students, ["birthday"])], folder)[0]


def save_by_sex(students: DataFrame, folder: str) -> DataFrame:
    """Write a copy partitioned by sex, without a shuffle, and return it for use with ``filter_by_sex``.

    Partition values are code points, since folder names such as ``F``, ``f`` and a space are not
    distinct on every file system.
    """
    return save_table(
        students.withColumn("sex_code", F.ascii("sex")),
        f"{folder}/student_by_sex",
        ["sex_code"],
    )


def filter_by_sex(partitioned_df: DataFrame, sex: str) -> DataFrame:
    """Return the students of the given sex, using partition pruning to read only that partition."""
    return partitioned_df.where(
        (col("sex_code") == F.ascii(lit(sex))) & (col("sex") == sex)
    ).drop("sex_code")


@dataclass(frozen=True)
class RoomBucketedTables:
    """Co-bucketed ``rooms`` and ``students`` catalog tables, with the hot room keys in ``overfull``."""

    rooms: DataFrame
    students: DataFrame
    overfull: HotKeys

    @classmethod
    def save(
        cls, rooms: DataFrame, students: DataFrame, folder: str, buckets: int
    ) -> RoomBucketedTables:
        """Write both bucketed tables under ``folder`` so that a single-room lookup reads only one bucket."""
        hot_keys = find_hot_keys(students, col("room"))
        salt = pmod(F.hash("id"), hot_keys.slices(col("room")))
        tables = run_concurrently(
            rooms.sparkSession,
            [
                lambda: _save_bucketed(
                    rooms, folder, "room_by_id", "id", buckets, lit(0)
                ),
                lambda: _save_bucketed(
                    students, folder, "student_by_room", "room", buckets, salt
                ),
            ],
        )
        return cls(*tables, hot_keys)

    def joined(self) -> DataFrame:
        """Join students to rooms to add ``room_name``, without a shuffle.

        Each bucket is read by a single task, so hot keys are excluded from the bucketed join. Their students
        are scanned in parallel and broadcast-joined with just those few rooms.
        """
        room_names = self.rooms.select(
            col("id").alias("room"), col("name").alias("room_name")
        )
        if not self.overfull.rows:
            return self.students.join(room_names, "room")
        is_hot_key = self.overfull.holds(col("room"))
        skewed_df = self.students.where(is_hot_key).join(
            broadcast(room_names.where(is_hot_key)), "room"
        )
        return (
            self.students.where(~is_hot_key)
            .join(room_names, "room")
            .unionByName(skewed_df)
        )


def _save_bucketed(
    df: DataFrame, folder: str, name: str, column: str, buckets: int, salt: Column
) -> DataFrame:
    """Write a bucketed table with one task per bucket, salting hot keys across the subsequent tasks.

    Each run writes to a new subfolder. The table name includes a hash of ``folder`` to avoid overwriting other tables.
    """
    table_name = f"{name}_{files.catalog_name_for_path(folder)}"
    repartitioned_df = df.repartitionById(buckets, pmod(F.hash(column), buckets) + salt)
    writer = repartitioned_df.write.bucketBy(buckets, column).sortBy(column)
    writer.saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=f"{folder}/{name}/{files.unique_name()}",
    )
    return df.sparkSession.table(table_name)
