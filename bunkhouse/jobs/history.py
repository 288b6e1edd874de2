"""Jobs that derive record changes and room moves by comparing the student feed with the stored students."""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.common import resolve_output_dir
from bunkhouse.plans import history
from bunkhouse.schema import STUDENT
from bunkhouse.sources.feeds import valid_records
from bunkhouse.sources.snapshot import Snapshot
from bunkhouse.storage.results import save_table


def skipped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that a first-wins load silently drops."""
    return history.find_dropped_changes(
        *_read_students_and_valid_records(spark, data_dir)
    )


def student_room_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each student's room assignments with their validity intervals (SCD Type 2)."""
    room_history = history.build_room_history(
        *_read_students_and_valid_records(spark, data_dir)
    )
    return save_table(
        room_history, f"{resolve_output_dir(spark, out_dir)}/room_history"
    )


def occupancy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's occupancy for every day on which a student moves in or out."""
    return history.daily_occupancy(
        history.build_room_history(*_read_students_and_valid_records(spark, data_dir))
    )


def linked_room_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of rooms linked by student moves; their counts should be checked together."""
    return history.group_rooms_by_moves(
        *_read_students_and_valid_records(spark, data_dir)
    )


def _read_students_and_valid_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.students, valid_records(snapshot.feed(STUDENT), STUDENT)
