"""Factories that connect each streaming job to a database and its input directories. Jobs are returned unstarted.

Feeds arrive as Parquet files. Move a file into its inbox only after it is fully written.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from bunkhouse.loading.first_wins import LoadBatch
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.storage.database import Database
from bunkhouse.streaming.awaited_rooms import LateArrivingRoomsJob
from bunkhouse.streaming.base import read_feed_stream
from bunkhouse.streaming.followers import LiveAgeReports, LiveOccupancy, MixedRoomAlerts
from bunkhouse.streaming.intake import HourlyIngestionJob
from bunkhouse.streaming.loads import FolderLoad, StreamingLoad
from bunkhouse.streaming.resends import ResentIdsJob
from bunkhouse.streaming.room_updates import RoomUpsertJob


@dataclass(frozen=True)
class LiveReports:
    """Reports that are updated as the student feed is loaded."""

    occupancy: LiveOccupancy
    age_reports: LiveAgeReports
    alerts: MixedRoomAlerts


def build_live_reports(database: Database, out_dir: str, as_of: date) -> LiveReports:
    """Return the reports stored under ``out_dir``, initializing them from the database on the first call."""
    rooms = database.read(ROOM)
    students = database.read(STUDENT)
    return LiveReports(
        LiveOccupancy(f"{out_dir}/occupancy", rooms, students),
        LiveAgeReports(f"{out_dir}/age_reports", rooms, students, as_of),
        MixedRoomAlerts(f"{out_dir}/mixed_rooms", students),
    )


def room_files(database: Database, inbox: str, out_dir: str) -> FolderLoad:
    """Build a job that loads room JSON files as they arrive."""
    return FolderLoad(ROOM, inbox, f"{out_dir}/room_file_load", database)


def student_files(database: Database, inbox: str, out_dir: str) -> FolderLoad:
    """Build a job that loads student JSON files as they arrive."""
    return FolderLoad(STUDENT, inbox, f"{out_dir}/student_file_load", database)


def student_feed(
    database: Database, inbox: str, out_dir: str, as_of: date
) -> StreamingLoad:
    """Build a job that loads the student feed and updates the occupancy report, age reports and mixed-room alerts."""
    reports = build_live_reports(database, out_dir, as_of)

    def update_reports(batch_id: int, inserted: DataFrame) -> None:
        rooms = database.read(ROOM)
        reports.occupancy.add_students(batch_id, inserted, rooms)
        reports.age_reports.add_students(batch_id, inserted, rooms)
        reports.alerts.add_students(batch_id, inserted)

    incoming = LoadBatch.of_feed(
        STUDENT, read_feed_stream(database.spark, inbox, STUDENT)
    )
    return StreamingLoad(
        incoming, f"{out_dir}/student_feed_load", database, [update_reports]
    )


def hourly_intake(database: Database, inbox: str, out_dir: str) -> HourlyIngestionJob:
    """Build a job that counts total, invalid and late student feed records per hour."""
    return HourlyIngestionJob(
        read_feed_stream(database.spark, inbox, STUDENT), f"{out_dir}/intake", STUDENT
    )


def resent_ids(database: Database, inbox: str, out_dir: str) -> ResentIdsJob:
    """Build a job that reports student ids delivered repeatedly within a week."""
    return ResentIdsJob(
        read_feed_stream(database.spark, inbox, STUDENT), f"{out_dir}/resent_ids"
    )


def awaited_rooms(
    database: Database, room_inbox: str, student_inbox: str, out_dir: str
) -> LateArrivingRoomsJob:
    """Build a job that matches student feed records with rooms arriving on a separate feed."""
    feeds = read_feed_stream(database.spark, room_inbox, ROOM), read_feed_stream(
        database.spark, student_inbox, STUDENT
    )
    return LateArrivingRoomsJob(*feeds, f"{out_dir}/awaited_rooms", database.read(ROOM))


def room_updates(database: Database, inbox: str, out_dir: str) -> RoomUpsertJob:
    """Build a job that upserts a feed of new and renamed rooms into a copy of the room table."""
    return RoomUpsertJob(
        read_feed_stream(database.spark, inbox, ROOM),
        f"{out_dir}/room_updates",
        database.read(ROOM),
    )


STREAMS = (
    room_files,
    student_files,
    student_feed,
    hourly_intake,
    resent_ids,
    awaited_rooms,
    room_updates,
)
