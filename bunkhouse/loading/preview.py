"""Dry run of the standard load that does not modify tables or write a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from bunkhouse.loading.keys import get_first_new_records, with_foreign_key_check
from bunkhouse.operators.checks import check, filter_valid
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans.summary import is_mixed
from bunkhouse.schema import ROOM, STUDENT, Table
from bunkhouse.sources.feeds import FEED_ORDER, select_feed_keys, valid_records
from bunkhouse.sources.json_files import FILE_ORDER, scan_files
from bunkhouse.storage.scratch import materialize


def get_insertable_records(
    feed: DataFrame, table: Table, stored: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Return the typed feed records that would be inserted into ``stored``, checking foreign keys against ``parents``."""
    records = valid_records(feed, table)
    feed_keys = select_feed_keys(feed, table)
    candidates = with_foreign_key_check(
        records, table, parents, FEED_ORDER, sample_from=feed_keys
    ).where("parent_known")
    existing_keys = prefilter_by_keys(stored.select(table.key), feed_keys, [table.key])
    return get_first_new_records(
        candidates, existing_keys, table.key, FEED_ORDER
    ).select(records.columns)


def preview_load(
    rooms: DataFrame,
    students: DataFrame,
    room_files: DataFrame,
    student_files: DataFrame,
) -> DataFrame:
    """Return before and after statistics for each room that loading the files would create or add students to."""
    room_records = filter_valid(check(scan_files(room_files, ROOM), ROOM))
    all_rooms = _union_with_new_flag(
        rooms, materialize(get_first_new_records(room_records, rooms, "id", FILE_ORDER))
    )

    student_records = materialize(
        filter_valid(check(scan_files(student_files, STUDENT), STUDENT)).drop(
            "birthday", "name"
        )
    )
    candidates = with_foreign_key_check(
        student_records, STUDENT, all_rooms, FILE_ORDER
    ).where("parent_known")
    existing_keys = prefilter_by_keys(students.select("id"), student_records, ["id"])
    all_students = _union_with_new_flag(
        students.select("room", "sex"),
        get_first_new_records(candidates, existing_keys, "id", FILE_ORDER),
    )

    room_stats = all_students.groupBy(col("room").alias("id")).agg(
        count_if(~col("is_new")).alias("count_before"),
        count("*").alias("count_after"),
        is_mixed(when(~col("is_new"), col("sex"))).alias("mixed_before"),
        is_mixed(col("sex")).alias("mixed_after"),
    )
    return (
        all_rooms.join(room_stats, "id", "left")
        .fillna(
            {
                "count_before": 0,
                "count_after": 0,
                "mixed_before": False,
                "mixed_after": False,
            }
        )
        .where("is_new OR count_after > count_before")
    )


def _union_with_new_flag(stored: DataFrame, new: DataFrame) -> DataFrame:
    return union_with_label(
        "is_new", {False: stored, True: new.select(stored.columns)}
    ).select(*stored.columns, "is_new")
