"""Jobs for the standard reports and their underlying metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bunkhouse.functions.ages import (
    age_between,
    age_fractional,
    age_parts,
    get_current_date,
)
from bunkhouse.jobs.common import resolve_output_dir, cast_decimals_to_double
from bunkhouse.plans import reports
from bunkhouse.plans.backfill import age_reports_by_date
from bunkhouse.plans.consistency import filter_plausible_birthdays
from bunkhouse.plans.rosters import roster
from bunkhouse.plans.summary import (
    SUMMARY_COLUMNS,
    count_students_per_room,
    summarize_rooms,
)
from bunkhouse.schema import STUDENT
from bunkhouse.sources.feeds import valid_records
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.storage.results import overwrite_partitions
from bunkhouse.storage.scratch import materialize


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: return the student count for every room."""
    snapshot = Snapshot(spark, data_dir)
    return reports.occupancy(count_students_per_room(snapshot.rooms, snapshot.students))


def youngest_rooms(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    top: int = reports.TOP_ROOMS,
) -> DataFrame:
    """Report 2: return the ``top`` rooms with the lowest average age, using ages in whole years."""
    return cast_decimals_to_double(
        reports.youngest(_summary(spark, data_dir, as_of), top)
    )


def widest_age_gap_rooms(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    top: int = reports.TOP_ROOMS,
) -> DataFrame:
    """Report 3: return the ``top`` rooms with the largest age range, using fractional ages."""
    return cast_decimals_to_double(
        reports.widest_age_gap(_summary(spark, data_dir, as_of), top)
    )


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: return the rooms with students of different sexes."""
    snapshot = Snapshot(spark, data_dir)
    return reports.mixed_sex(count_students_per_room(snapshot.rooms, snapshot.students))


def room_summary(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the metrics of all four reports for every room, without a top-N limit."""
    return cast_decimals_to_double(
        _summary(spark, data_dir, as_of).select(*SUMMARY_COLUMNS)
    )


def credible_age_reports(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return reports 2 and 3, excluding future and suspiciously frequent birthdays that would dominate both."""
    snapshot = Snapshot(spark, data_dir)
    summary_df = summarize_rooms(
        snapshot.rooms, filter_plausible_birthdays(snapshot.students, as_of), as_of
    )
    return reports.rank_age_reports(
        materialize(summary_df.select("id", "name", "average_age", "age_difference"))
    )


def room_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms joined to their students, including empty rooms."""
    snapshot = Snapshot(spark, data_dir)
    return roster(snapshot.rooms, snapshot.students)


def student_ages(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each student's calendar age in years, months and days, and in fractional years."""
    return Snapshot(spark, data_dir).students.select(
        "id",
        *age_parts("birthday", as_of),
        age_fractional("birthday", as_of).alias("fractional_age"),
    )


def student_ages_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's calendar age as of the run's start date, even if the run passes midnight."""
    as_of = get_current_date(spark)
    return Snapshot(spark, data_dir).students.select(
        "id", "birthday", lit(as_of).alias("report_date"), *age_parts("birthday", as_of)
    )


def ages_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student's calendar age at ``received_at`` for each valid student feed record."""
    valid_df = valid_records(Snapshot(spark, data_dir).feed(STUDENT), STUDENT)
    return valid_df.select("seq", "id", *age_between("birthday", "received_at"))


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    months: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill both age reports for the first day of each of the last ``months`` months.

    Output is partitioned by report date. A rerun overwrites only the partitions it recomputes.
    """
    snapshot = Snapshot(spark, data_dir)
    end_month = 12 * as_of.year + as_of.month - 1
    dates = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - months + 1, end_month + 1)
    ]
    rankings_df = age_reports_by_date(snapshot.rooms, snapshot.students, dates)
    stored_df = overwrite_partitions(
        rankings_df, f"{resolve_output_dir(spark, out_dir)}/age_reports", "report_date"
    )
    return stored_df.where(col("report_date").isin(dates))


def _summary(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return summarize_rooms(snapshot.rooms, snapshot.students, as_of)
