"""Daily loads that handle late-arriving rooms by deferring the student records that reference them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, greatest, lit, when

from bunkhouse.loading.keys import (
    get_first_new_records,
    read_existing_keys,
    drop_existing_keys,
)
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.feeds import (
    FEED_ORDER,
    select_feed_keys,
    parse_valid_rows,
    valid_records,
)
from bunkhouse.storage.database import Database
from bunkhouse.storage.results import save_table
from bunkhouse.storage.scratch import materialize


@dataclass(frozen=True)
class DailyLoadResult:
    """The inserted records with ``load_date`` and ``waited_days``, and the pending records whose room is missing."""

    inserted: DataFrame
    waiting: DataFrame


def load_daily(
    database: Database,
    room_feed_df: DataFrame,
    student_feed_df: DataFrame,
    pending_df: DataFrame | None = None,
) -> DailyLoadResult:
    """Load any number of days in a single pass, with the same result as one load per arrival date, rooms first.

    A record becomes ready on the later of its own arrival date and its room's. For each id, the first
    record to become ready is inserted. Records of the remaining new ids are written to the
    ``waiting_students`` log. Pass them as ``pending_df`` to the next run to retry them.
    """
    received_date = col("received_at").cast("date")
    room_records_df = parse_valid_rows(room_feed_df, ROOM).withColumn(
        "room_date", received_date
    )
    new_rooms_df = materialize(
        get_first_new_records(
            room_records_df, database.read(ROOM), "id", ["room_date", "seq"]
        )
    )
    rooms_df = database.read(ROOM).unionByName(new_rooms_df, allowMissingColumns=True)
    room_dates_df = rooms_df.select(
        col("id").alias("room"), "room_date", lit(True).alias("room_exists")
    )

    students_df = valid_records(student_feed_df, STUDENT)
    keys_df = select_feed_keys(student_feed_df, STUDENT)
    if pending_df is not None:
        students_df = students_df.unionByName(pending_df).dropDuplicates(["seq"])
        keys_df = keys_df.union(pending_df.select(keys_df.columns))
    joined_df = lookup_join(
        students_df,
        room_dates_df,
        "room",
        "left",
        spread_by=FEED_ORDER,
        sample_from=keys_df,
    )
    load_date = when(col("room_exists"), greatest(received_date, "room_date"))
    dated_df = materialize(
        joined_df.select(*students_df.columns, load_date.alias("load_date"))
    )
    ready_df = dated_df.where("load_date IS NOT NULL")
    inserted_df = materialize(
        get_first_new_records(
            ready_df,
            read_existing_keys(database, STUDENT, ready_df),
            "id",
            ["load_date", "seq"],
        )
    )
    database.append(ROOM, new_rooms_df)
    database.append(STUDENT, inserted_df)

    unmatched_df = dated_df.where("load_date IS NULL").drop("load_date")
    still_pending_df = drop_existing_keys(
        unmatched_df,
        read_existing_keys(database, STUDENT, unmatched_df),
        "id",
        FEED_ORDER,
    )
    return DailyLoadResult(
        inserted_df.withColumn("waited_days", datediff("load_date", received_date)),
        save_table(still_pending_df, database.new_log_path("waiting_students")),
    )
