"""Shared helpers for snapshot jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from bunkhouse.concurrency import run_concurrently
from bunkhouse.schema import STUDENT, TABLES, Table
from bunkhouse.sources.snapshot import Snapshot
from bunkhouse.storage import files
from bunkhouse.storage.database import Database
from bunkhouse.storage.layouts import Arrangement
from bunkhouse.storage.scratch import create_scratch_folder

STUDENT_COLUMNS = ("id", "birthday", "name", "room", "sex")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch directory if it is not set."""
    return out_dir or create_scratch_folder(spark)


def get_or_create_database(
    spark: SparkSession, out_dir: str | None, name: str | None = None
) -> Database:
    """Get or create the database at ``out_dir/database``. The default name is derived from that path."""
    location = files.qualify_path(
        spark, f"{resolve_output_dir(spark, out_dir)}/database"
    )
    return Database(
        spark, name or f"bunkhouse_{files.catalog_name_for_path(location)}", location
    ).create()


def get_or_create_working_copy(
    snapshot: Snapshot,
    out_dir: str | None = None,
    tables: Sequence[Table] = TABLES,
    name: str | None = None,
    student_order: Arrangement | None = None,
) -> Database:
    """Return a database seeded from the snapshot's stored tables. Later jobs with the same ``out_dir`` reuse it."""
    database = get_or_create_database(snapshot.spark, out_dir, name)
    if student_order:
        database.ensure_arranged(STUDENT, student_order)
    run_concurrently(
        snapshot.spark,
        (
            partial(database.start_from, table, snapshot.stored(table))
            for table in tables
        ),
    )
    return database


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Decimals are only needed while their scale matters."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
