"""Per-room statistics used by all reports.

Students are aggregated to one row per room before the join to the room table. Only partial aggregates
are shuffled and the join is one-to-one, so a very large room causes no skew. Catalyst prunes the
aggregates that a report does not select, along with their input columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    size,
    when,
    xxhash64,
)

from bunkhouse.functions.ages import TICKS_PER_YEAR, age_ticks, age_years
from bunkhouse.functions.numbers import divide_to_decimal

SUMMARY_COLUMNS = (
    "id",
    "name",
    "students",
    "sexes",
    "min_age",
    "max_age",
    "average_age",
    "age_difference",
)


def is_mixed(sex: Column) -> Column:
    """Return an aggregate expression that is true if a group has more than one distinct non-null ``sex``.

    Single characters have no hash collisions, and unlike strings, hashes let Spark use fast hash aggregation.
    """
    sex_hash = when(sex.isNotNull(), xxhash64(sex))
    return ~F.min(sex_hash).eqNullSafe(F.max(sex_hash))


def count_students_per_room(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Return every room with the statistics that need no report date: ``students`` and ``mixed``."""
    counts = students.groupBy(col("room").alias("id")).agg(
        count("*").alias("students"), is_mixed(col("sex")).alias("mixed")
    )
    return rooms.join(counts, "id", "left").fillna({"students": 0, "mixed": False})


def compute_room_stats(students: DataFrame, as_of: date) -> DataFrame:
    """Compute exact aggregates per occupied room ``id``, which ``merge_room_stats`` can combine.

    ``sex_values`` stays small for any room size, because ``sex`` is a single character.
    """
    ages = students.select(
        col("room").alias("id"),
        "sex",
        age_years("birthday", as_of).alias("age"),
        age_ticks("birthday", as_of).alias("ticks"),
    )
    return ages.groupBy("id").agg(
        count("*").alias("students"),
        F.sum("age").alias("age_total"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.min("ticks").alias("min_ticks"),
        F.max("ticks").alias("max_ticks"),
        count_distinct("sex").alias("sexes"),
        expr("collect_list(DISTINCT sex)").alias("sex_values"),
        is_mixed(col("sex")).alias("mixed"),
    )


def merge_room_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge rows by room ``id``. Each input row holds the room's ``name``, partial aggregates, or both."""
    merged = partial_stats.groupBy("id").agg(
        F.max("name").alias("name"),
        *(F.sum(name).alias(name) for name in ("students", "age_total")),
        *(F.min(name).alias(name) for name in ("min_age", "min_ticks")),
        *(F.max(name).alias(name) for name in ("max_age", "max_ticks")),
        array_distinct(flatten(collect_set("sex_values"))).alias("sex_values"),
    )
    return merged.withColumns(
        {"sexes": size("sex_values").cast("long"), "mixed": size("sex_values") > 1}
    )


def finalize_summary(rooms_with_stats: DataFrame) -> DataFrame:
    """Derive ``SUMMARY_COLUMNS`` and ``mixed`` from rooms and their statistics, which are null for empty rooms."""
    return rooms_with_stats.select(
        "id",
        "name",
        coalesce("students", lit(0)).alias("students"),
        coalesce("sexes", lit(0)).alias("sexes"),
        "min_age",
        "max_age",
        divide_to_decimal(col("age_total"), col("students")).alias("average_age"),
        divide_to_decimal(col("max_ticks") - col("min_ticks"), TICKS_PER_YEAR).alias(
            "age_difference"
        ),
        coalesce("mixed", lit(False)).alias("mixed"),
    )


def summarize_rooms(rooms: DataFrame, students: DataFrame, as_of: date) -> DataFrame:
    """Return counts and age statistics at ``as_of`` for every room. Students with an unknown room are excluded."""
    return finalize_summary(
        rooms.join(compute_room_stats(students, as_of), "id", "left")
    )
