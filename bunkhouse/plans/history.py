"""Change history derived from the student feed: dropped updates, room stays and moves.

``records`` must always be valid, typed and deduplicated feed records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from bunkhouse.operators.components import connected_components
from bunkhouse.operators.key_windows import KeyWindow, apply_key_window
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.operators.skew import lookup_join
from bunkhouse.sources.feeds import FEED_ORDER, event_time
from bunkhouse.storage.scratch import materialize

_COMPARED_COLUMNS = ("birthday", "name", "room", "sex")


def find_dropped_changes(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return records that differ from the row a first-write-wins load retains for their id, with a diff flag per field.

    ``kept_seq`` identifies the retained feed record, and is null if a stored row is retained instead.
    """
    values = struct(*_COMPARED_COLUMNS)
    records = materialize(records.select("seq", "id", *_COMPARED_COLUMNS))
    stored = prefilter_by_keys(students, records, ["id"]).select(
        "id", values.alias("stored")
    )
    kept_seq = when(isnull("stored"), col("seq"))
    retained = (
        first_per_key(records, ["id"], FEED_ORDER)
        .join(stored, "id", "left")
        .select(
            "id", kept_seq.alias("kept_seq"), coalesce("stored", values).alias("kept")
        )
    )
    diff_flags = (
        (col(name) != col(f"kept.{name}")).alias(f"{name}_differs")
        for name in _COMPARED_COLUMNS
    )
    joined = lookup_join(records, retained, "id", spread_by=FEED_ORDER)
    return joined.where(values != col("kept")).select(
        "seq", "id", "kept_seq", *diff_flags
    )


def build_room_history(students: DataFrame, records: DataFrame) -> DataFrame:
    """Build each student's SCD Type 2 room history: ``id``, ``stay_no``, ``room``, ``valid_from`` and ``valid_to``.

    The stored row comes first, with a null ``valid_from``. Feed records, including late arrivals, follow by event time.
    """

    def build_stays(events: DataFrame, window: KeyWindow) -> DataFrame:
        room_changes = window.with_previous(events, "room", "previous_room").where(
            "NOT room <=> previous_room"
        )
        stays = window.with_next(
            window.with_row_number(room_changes, "stay_no"), "valid_from", "valid_to"
        )
        return stays.select("id", "stay_no", "room", "valid_from", "valid_to")

    feed_events = materialize(
        records.select("id", "room", event_time().alias("valid_from"), "seq")
    )
    all_events = students.select("id", "room").unionByName(
        feed_events, allowMissingColumns=True
    )
    return apply_key_window(all_events, "id", ["valid_from", "seq"], build_stays)


def daily_occupancy(stays: DataFrame) -> DataFrame:
    """Return move-ins, move-outs and end-of-day ``occupants`` per room and ``move_date``."""
    boundary_dates = array("valid_from", "valid_to").cast("array<date>")
    moves = stays.select("room", posexplode(boundary_dates).alias("end", "move_date"))
    # Stored students have a null start date, which sorts first and initializes the running total.
    daily_moves = moves.groupBy("room", "move_date").agg(
        count_if(col("end") == 0).alias("moved_in"),
        count_if((col("end") == 1) & isnotnull("move_date")).alias("moved_out"),
    )
    running_total = F.sum(col("moved_in") - col("moved_out")).over(
        Window.partitionBy("room").orderBy("move_date")
    )
    return daily_moves.withColumn("occupants", running_total).where(
        isnotnull("move_date")
    )


def group_rooms_by_moves(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``room``, ``group_id`` and ``group_size`` for rooms transitively connected by shared student ids.

    Each student's rooms are linked to a single anchor room, which yields the same components as linking all pairs.
    """
    assignments = materialize(records.select("id", "room").distinct())
    anchors = (
        assignments.groupBy("id")
        .agg(F.min("room").alias("lowest_room"))
        .join(
            prefilter_by_keys(students.select("id", "room"), assignments, ["id"]),
            "id",
            "left",
        )
        .select("id", coalesce("room", "lowest_room").alias("anchor"))
    )
    edges = lookup_join(assignments, anchors, "id", spread_by=["room"]).select(
        "room", "anchor"
    )
    return connected_components(edges).withColumnRenamed("node", "room")
