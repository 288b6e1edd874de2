"""Room analytics beyond the standard reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count_if,
    datediff,
    desc,
    explode,
    first,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from bunkhouse.functions.ages import age_years
from bunkhouse.functions.numbers import integer_divide
from bunkhouse.operators.histograms import build_histogram, median, with_ranks
from bunkhouse.operators.sizes import estimate_expansion_partitions
from bunkhouse.operators.skew import lookup_join
from bunkhouse.plans.summary import count_students_per_room, summarize_rooms
from bunkhouse.storage.scratch import materialize

# Pairwise sums for a large room can overflow a 64-bit integer.
_WIDE_INTEGER = "decimal(38,0)"


def rank_rooms(rooms: DataFrame, students: DataFrame, as_of: date) -> DataFrame:
    """Compute ``size_rank``, ``youth_rank`` and ``gap_rank`` for each occupied room. Tied rooms share a rank."""
    summary = summarize_rooms(rooms, students, as_of).select(
        "id", "students", "average_age", "age_difference"
    )
    return with_ranks(
        materialize(summary.where("students > 0")),
        "id",
        size_rank=-F.col("students"),
        youth_rank=F.col("average_age"),
        gap_rank=-F.col("age_difference"),
    )


def size_distribution(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Count rooms, mixed rooms and students per ``room_size``, with the cumulative share of students.

    The unpartitioned window stays small: it has one row per size, and n students yield fewer than 1 + sqrt(2n) sizes.
    """
    sizes = (
        count_students_per_room(rooms, students)
        .groupBy(F.col("students").alias("room_size"))
        .agg(
            F.count("*").alias("rooms"),
            count_if("mixed").alias("mixed_rooms"),
            F.sum("students").alias("students"),
        )
    )
    student_sum = F.sum("students")
    share = try_divide(
        student_sum.over(Window.orderBy("room_size")),
        student_sum.over(Window.partitionBy()),
    )
    return sizes.withColumn("cumulative_share", share)


def totals_by_age_and_sex(students: DataFrame, as_of: date) -> DataFrame:
    """Count students and distinct rooms at each grouping ``level``: 'age_sex', 'age', 'sex' and 'all'.

    Even a large room has few distinct ages and sexes. Counts are repartitioned by room before being
    exploded per level, and the partition count scales with the table to keep task size bounded.
    """
    counts = students.groupBy(
        "room", age_years("birthday", as_of).alias("age"), "sex"
    ).count()
    partitioned = counts.repartition(estimate_expansion_partitions(students), "room")
    exploded = partitioned.withColumn(
        "level", explode(lit(["age_sex", "age", "sex", "all"]))
    )
    group_cols = (
        when(F.col("level").isin("age_sex", name), F.col(name)).alias(name)
        for name in ("age", "sex")
    )
    per_room = exploded.groupBy("room", "level", *group_cols).agg(
        F.sum("count").alias("count")
    )
    return per_room.groupBy("level", "age", "sex").agg(
        F.sum("count").alias("students"), F.count("room").alias("rooms")
    )


def oldest_and_youngest(students: DataFrame) -> DataFrame:
    """Return each room's oldest and youngest student and their age gap in days. Ties go to the lower id."""
    extremes = students.groupBy("room").agg(
        F.min(struct("birthday", "id", "name")).alias("oldest"),
        F.max(struct("birthday", bitwise_not("id"), "id", "name")).alias("youngest"),
    )
    return extremes.select(
        "room",
        *(
            F.col(f"{col}.{attr}").alias(f"{col}_{attr}")
            for col in ("oldest", "youngest")
            for attr in ("id", "name")
        ),
        datediff("youngest.birthday", "oldest.birthday").alias("gap_days"),
    )


def find_age_outliers(
    students: DataFrame, as_of: date, threshold_years: int = 10, min_students: int = 3
) -> DataFrame:
    """Return students whose age is more than ``threshold_years`` from their room's exact median.

    Rooms with fewer than ``min_students`` students are skipped.
    """
    ages = students.select("id", "room", age_years("birthday", as_of).alias("age"))
    outlier_ages = (
        build_histogram(ages, ["room"], "age")
        .where(F.col("total") >= min_students)
        .select("room", "age", median(["room"], "age").alias("median_age"))
        .where(F.abs(F.col("age") - F.col("median_age")) > threshold_years)
    )
    return lookup_join(ages, outlier_ages, ["room", "age"], spread_by=["id"]).select(
        "id", "room", "age", "median_age"
    )


def find_minority_sex_students(students: DataFrame) -> DataFrame:
    """Return students whose sex differs from their room's ``majority_sex``. Ties go to the lowest code point."""
    window = Window.partitionBy("room").orderBy(desc("count"), "sex")
    minority_sexes = (
        students.groupBy("room", "sex")
        .count()
        .withColumns(
            {
                "majority_sex": first("sex").over(window),
                "majority_count": first("count").over(window),
            }
        )
        .where("sex <> majority_sex")
    )
    return lookup_join(
        students, minority_sexes, ["room", "sex"], spread_by=["id"]
    ).select("id", "room", "sex", "majority_sex", "majority_count")


def pairwise_age_gaps(students: DataFrame, close_days: int = 365) -> DataFrame:
    """Compute roommate ``pairs``, ``close_pairs`` (born within ``close_days``) and ``mean_gap_days`` per room.

    No self-join is needed. In the sum of all gaps, a birth date is added once for each older
    roommate and subtracted once for each younger one, so counts per room and date are enough.
    """
    birth_dates = students.select(
        "room", unix_date(F.col("birthday").cast("date")).alias("day")
    )
    count = F.col("count")
    older_count = F.col("below")
    younger_count = F.col("total") - older_count - count
    rolling_count = F.sum(count).over(
        Window.partitionBy("room")
        .orderBy("day")
        .rangeBetween(-close_days, Window.currentRow)
    )
    histogram = (
        build_histogram(birth_dates, ["room"], "day")
        .withColumn("shortly_before", rolling_count - count)
        .where("total > 1")
    )
    same_day_pairs = integer_divide(count * (count - 1), 2)
    stats = histogram.groupBy("room").agg(
        F.sum(count * older_count + same_day_pairs).alias("pairs"),
        F.sum(count * F.col("shortly_before") + same_day_pairs).alias("close_pairs"),
        F.sum(
            (count * F.col("day")).cast(_WIDE_INTEGER) * (older_count - younger_count)
        ).alias("gap_total"),
    )
    return stats.withColumn(
        "mean_gap_days", F.col("gap_total").cast("double") / F.col("pairs")
    ).drop("gap_total")
