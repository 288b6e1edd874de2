"""The four standard reports, each derived from the room summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull

from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans.summary import summarize_rooms
from bunkhouse.storage.scratch import materialize

TOP_ROOMS = 5


def occupancy(summary: DataFrame) -> DataFrame:
    """Report 1: return the student count for every room, ordered by id."""
    return summary.select("id", "name", col("students").alias("count")).orderBy("id")


def youngest(summary: DataFrame, top: int = TOP_ROOMS) -> DataFrame:
    """Report 2: return the rooms with the lowest average age. Empty rooms sort last; ties go to the lower id."""
    return (
        summary.select("id", "name", "average_age")
        .orderBy(asc_nulls_last("average_age"), "id")
        .limit(top)
    )


def widest_age_gap(summary: DataFrame, top: int = TOP_ROOMS) -> DataFrame:
    """Report 3: return the occupied rooms with the largest age difference. Ties go to the lower id."""
    occupied = summary.select("id", "name", "age_difference").where(
        isnotnull("age_difference")
    )
    return occupied.orderBy(desc("age_difference"), "id").limit(top)


def mixed_sex(summary: DataFrame) -> DataFrame:
    """Report 4: return the mixed-sex rooms, ordered by id."""
    return summary.where("mixed").select("id", "name").orderBy("id")


def standard_reports(
    rooms: DataFrame, students: DataFrame, as_of: date
) -> list[DataFrame]:
    """Build reports 1 to 4 with a single scan of the students."""
    summary = materialize(
        summarize_rooms(rooms, students, as_of).drop("sexes", "min_age", "max_age")
    )
    return [
        report(summary) for report in (occupancy, youngest, widest_age_gap, mixed_sex)
    ]


def rank_age_reports(summary: DataFrame) -> DataFrame:
    """Rank and union reports 2 and 3 as ``report, place, id, name, value``.

    The unpartitioned windows only process each report's top rooms.
    """

    def with_rank(top_rooms: DataFrame, sort_order: str) -> DataFrame:
        rank_expr = f"row_number() OVER (ORDER BY value {sort_order}, id) AS place"
        return top_rooms.toDF("id", "name", "value").selectExpr(
            rank_expr, "id", "name", "double(value) AS value"
        )

    reports = {
        2: with_rank(youngest(summary), "NULLS LAST"),
        3: with_rank(widest_age_gap(summary), "DESC"),
    }
    return union_with_label("report", reports)
