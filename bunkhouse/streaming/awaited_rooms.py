"""Match student records with late-arriving rooms from a separate stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from bunkhouse.loading.keys import drop_existing_keys
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.skew import lookup_join
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.feeds import FEED_ORDER, parse_valid_rows
from bunkhouse.storage.batches import KeyedTable, no_rows
from bunkhouse.storage.scratch import materialized
from bunkhouse.streaming.base import StreamingJob

_ARRIVAL_SCHEMA = "room BIGINT, arrived_at TIMESTAMP_NTZ, room_seq BIGINT"
_STATUS_SCHEMA = "seq BIGINT, received_at TIMESTAMP_NTZ, id BIGINT, room BIGINT, status STRING, room_seq BIGINT"
_RECORD_COLUMNS = ("seq", "received_at", "id", "room")


class LateArrivingRoomsJob(StreamingJob):
    """Assign a ``status`` to each valid student record whose room is not in the stored ``rooms``.

    The status is 'ready' if the room had already arrived, 'waited' if it arrived within ``max_wait``, and
    'unmatched' otherwise. It is recomputed when an earlier arrival of the room is processed. Unlike
    a watermarked join, this drops no records, no matter how far one stream lags behind the other.
    """

    def __init__(
        self,
        room_feed: DataFrame,
        student_feed: DataFrame,
        folder: str,
        rooms: DataFrame,
        max_wait: timedelta = timedelta(hours=72),
    ) -> None:
        room_records = parse_valid_rows(room_feed, ROOM).withColumn("room", col("id"))
        student_records = parse_valid_rows(student_feed, STUDENT)
        combined_df = union_with_label(
            "kind",
            {
                "room": room_records.select(*_RECORD_COLUMNS),
                "student": student_records.select(*_RECORD_COLUMNS),
            },
        )
        super().__init__(combined_df, folder)
        self._stored_rooms = rooms.select(col("id").alias("room"))
        self._patience = max_wait
        self._arrivals = KeyedTable.create(
            f"{folder}/arrivals", "room", no_rows(rooms.sparkSession, _ARRIVAL_SCHEMA)
        )
        self._verdicts = KeyedTable.create(
            f"{folder}/verdicts", "seq", no_rows(rooms.sparkSession, _STATUS_SCHEMA)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert room arrivals, then compute statuses for new students and those whose room's arrival changed."""
        unresolved_df = drop_existing_keys(
            batch.distinct(), self._stored_rooms, "room", FEED_ORDER, sample_from=batch
        )
        with materialized(unresolved_df) as records:
            self._note_arrivals(batch_id, records.where("kind = 'room'"))
            changed_rooms = self._arrivals.changes.read([batch_id]).select("room")
            affected_df = lookup_join(
                self._verdicts.read(),
                changed_rooms,
                "room",
                "left_semi",
                spread_by=FEED_ORDER,
            )
            pending_df = affected_df.select(*_RECORD_COLUMNS).union(
                records.where("kind = 'student'").select(*_RECORD_COLUMNS)
            )
            self._verdicts.apply(
                batch_id, self._judge(pending_df, records.select("room")).distinct()
            )

    def read(self) -> DataFrame:
        """Return ``seq``, ``id``, ``room``, ``status`` and ``room_seq`` as of the latest micro-batch."""
        return self._verdicts.read().drop("received_at")

    def _note_arrivals(self, batch_id: int, room_records: DataFrame) -> None:
        incoming = room_records.selectExpr(
            "room", "received_at AS arrived_at", "seq AS room_seq"
        )
        candidates = union_with_label(
            "is_new",
            {False: self._arrivals.rows_for(incoming.select("room")), True: incoming},
        )
        earliest = first_per_key(
            candidates, ["room"], ["arrived_at", "room_seq", "is_new"]
        )
        self._arrivals.apply(batch_id, earliest.where("is_new").drop("is_new"))

    def _judge(self, records: DataFrame, room_keys: DataFrame) -> DataFrame:
        arrived_at = col("arrived_at")
        received_at = col("received_at")
        is_on_time = arrived_at <= received_at + lit(self._patience)
        status = (
            when(arrived_at <= received_at, "ready")
            .when(is_on_time, "waited")
            .otherwise("unmatched")
        )
        joined_df = lookup_join(
            records,
            self._arrivals.rows_for(room_keys),
            "room",
            "left",
            spread_by=FEED_ORDER,
        )
        return joined_df.select(
            *_RECORD_COLUMNS,
            status.alias("status"),
            when(is_on_time, col("room_seq")).alias("room_seq"),
        )
