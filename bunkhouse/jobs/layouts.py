"""Jobs that copy the stored tables into a layout optimized for one access pattern, then run a matching query."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from bunkhouse.jobs.common import STUDENT_COLUMNS, resolve_output_dir
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.schema import get_table
from bunkhouse.sources.snapshot import Snapshot
from bunkhouse.storage import layouts


def layout_by_room(
    spark: SparkSession,
    data_dir: str,
    buckets: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Bucket both tables by room, and join each student to the room's name without a shuffle.

    ``buckets`` defaults to the number of shuffle partitions.
    """
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_tables = layouts.RoomBucketedTables.save(
        snapshot.rooms, snapshot.students, base_dir, buckets
    )
    return bucketed_tables.joined().select(*STUDENT_COLUMNS, "room_name")


def layout_by_birthday(
    spark: SparkSession,
    data_dir: str,
    born_from: date = date(2003, 1, 1),
    born_before: date = date(2004, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Write a copy of the student table sorted by birthday, and run a birthday range query on it."""
    sorted_df = layouts.save_by_birthday(
        Snapshot(spark, data_dir).students, resolve_output_dir(spark, out_dir)
    )
    return layouts.filter_by_birthday_range(sorted_df, born_from, born_before).select(
        *STUDENT_COLUMNS
    )


def write_layout_copies(
    snapshot: Snapshot, specs: Sequence[tuple[str, Sequence[str]]], out_dir: str
) -> list[DataFrame]:
    """Write and return a sorted table copy for each ``(table name, lookup columns)`` pair in ``specs``."""
    tables = [(get_table(name), columns) for name, columns in specs]
    return layouts.save_sorted_copies(
        [(table, snapshot.stored(table), columns) for table, columns in tables], out_dir
    )


def layout_by_chosen_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write copies of both tables sorted by name and one of the students sorted by sex and birthday; query each.

    For other tables and columns, call ``write_layout_copies`` directly.
    """
    specs = [
        ("room", ["name"]),
        ("student", ["name"]),
        ("student", ["sex", "birthday"]),
    ]
    rooms, by_name, by_sex = write_layout_copies(
        Snapshot(spark, data_dir), specs, resolve_output_dir(spark, out_dir)
    )
    results = {
        1: rooms.where(col("name").isin("Annex", "Spare room")).unionByName(
            by_name.limit(0), True
        ),
        2: by_name.where((col("name") >= "K") & (col("name") < "M")),
        3: layouts.filter_by_birthday_range(
            by_sex.where(col("sex") == "F"), date(2001, 7, 1), date(2002, 7, 1)
        ),
    }
    return union_with_label(
        "request_no",
        {number: df.select(*STUDENT_COLUMNS) for number, df in results.items()},
    )


def layout_by_sex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the student table partitioned by sex, and return summary statistics per partition."""
    partitioned_df = layouts.save_by_sex(
        Snapshot(spark, data_dir).students, resolve_output_dir(spark, out_dir)
    )
    return partitioned_df.groupBy("sex").agg(
        count("*").alias("students"),
        count_distinct("room").alias("rooms"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
