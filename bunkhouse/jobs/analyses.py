"""Analyses of the stored rooms and students that go beyond the standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.common import cast_decimals_to_double
from bunkhouse.plans import rooms
from bunkhouse.plans.duplicates import find_duplicate_groups
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot


def room_rankings(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank all occupied rooms by occupancy, lowest average age and age gap, including ties that a top five omits."""
    snapshot = Snapshot(spark, data_dir)
    return cast_decimals_to_double(
        rooms.rank_rooms(snapshot.rooms, snapshot.students, as_of)
    )


def occupancy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of rooms, mixed-sex rooms and students by room occupancy."""
    snapshot = Snapshot(spark, data_dir)
    return rooms.size_distribution(snapshot.rooms, snapshot.students)


def age_sex_totals(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count students and distinct rooms by age and sex, with subtotals and a grand total."""
    return rooms.totals_by_age_and_sex(Snapshot(spark, data_dir).students, as_of)


def room_oldest_and_youngest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest and youngest student in each room."""
    return rooms.oldest_and_youngest(Snapshot(spark, data_dir).students)


def age_outliers_in_rooms(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find students more than ten years from their room's median age, which often indicates an incorrect birthday."""
    return rooms.find_age_outliers(Snapshot(spark, data_dir).students, as_of)


def mixed_room_minorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of students who would have to move out to make every room single-sex."""
    return rooms.find_minority_sex_students(Snapshot(spark, data_dir).students)


def roommate_age_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pairwise age gaps per room, which are less sensitive to one incorrect birthday than the maximum gap."""
    return rooms.pairwise_age_gaps(Snapshot(spark, data_dir).students)


def duplicate_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of likely duplicate students: the same person stored under multiple ids."""
    return find_duplicate_groups(Snapshot(spark, data_dir).students)
