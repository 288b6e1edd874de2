"""Reports updated incrementally from a ``StreamingLoad`` of students, or ``AcceptedRecordsJob`` if no load is needed.

Initialize each report from the current tables before the stream first starts, and register its
``add_students`` as a batch callback. Each batch updates only the affected rooms.
Students inserted outside the stream after initialization are not counted.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, row_number

from bunkhouse.loading.stored_summary import MaterializedSummary
from bunkhouse.operators.picking import first_per_key
from bunkhouse.plans.reports import rank_age_reports
from bunkhouse.storage.batches import BatchLog, KeyedTable

_RANKING_SCHEMA = "report INT, place INT, id BIGINT, name STRING, value DOUBLE"
_ALERT_SCHEMA = (
    "room BIGINT, seq BIGINT, student_id BIGINT, sex STRING, received_at TIMESTAMP_NTZ"
)


class LiveOccupancy:
    """Incrementally updated occupancy report with the ``id``, ``name`` and ``count`` of every room."""

    def __init__(self, output_dir: str, rooms: DataFrame, students: DataFrame) -> None:
        # Keep counts for unknown rooms in rows with a null name, in case the room arrives later.
        self._report = KeyedTable.create(
            output_dir,
            "id",
            rooms.join(_count_by_room(students), "id", "full").fillna(0),
        )

    def add_students(
        self, batch_id: int, inserted: DataFrame, rooms: DataFrame | None = None
    ) -> None:
        """Increment the counts of rooms with new students. Pass all ``rooms`` if there may be new ones."""
        deltas = _count_by_room(inserted)
        if rooms is not None:
            new_rooms = rooms.join(
                self._report.read().dropna(subset="name"), "id", "left_anti"
            )
            deltas = deltas.unionByName(
                new_rooms.withColumn("count", lit(0)), allowMissingColumns=True
            )
        combined = self._report.rows_for(deltas.select("id")).unionByName(
            deltas, allowMissingColumns=True
        )
        merged = combined.groupBy("id").agg(
            F.max("name").alias("name"), F.sum("count").alias("count")
        )
        self._report.apply(batch_id, merged)

    def read(self) -> DataFrame:
        """Return the report as of the latest batch, ordered by id."""
        return self._report.read().dropna(subset="name").orderBy("id")


class LiveAgeReports:
    """Rankings of the youngest rooms and the widest age gaps at ``as_of``, persisted after each batch.

    A room can drop out of a ranking and be replaced by any other, so aggregates are stored for all rooms.
    """

    def __init__(
        self, output_dir: str, rooms: DataFrame, students: DataFrame, as_of: date
    ) -> None:
        self._summary = MaterializedSummary(
            f"{output_dir}/summary", rooms, students, as_of
        )
        self._lists = BatchLog(
            rooms.sparkSession,
            f"{output_dir}/lists/{as_of.isoformat()}",
            _RANKING_SCHEMA,
        )

    def add_students(
        self, batch_id: int, inserted: DataFrame, rooms: DataFrame | None = None
    ) -> None:
        """Update the aggregates and write both rankings. Pass all ``rooms`` if there may be new ones."""
        self._summary.add_students(batch_id, inserted, rooms)
        self._lists.write_once(batch_id, rank_age_reports(self._summary.read()))

    def read(self) -> DataFrame:
        """Return both rankings as of the latest batch, with columns ``report, place, id, name, value``."""
        if batch_ids := self._lists.batch_ids():
            return self._lists.read([max(batch_ids)]).drop("batch")
        return rank_age_reports(self._summary.read())


class MixedRoomAlerts:
    """Emits one alert per room, for the feed record that first makes the room mixed-sex."""

    def __init__(self, output_dir: str, students: DataFrame) -> None:
        self._sexes = KeyedTable.create(
            f"{output_dir}/sexes", "room", _sexes_by_room(students)
        )
        self._alerts = BatchLog(
            students.sparkSession, f"{output_dir}/alerts", _ALERT_SCHEMA
        )

    def add_students(self, batch_id: int, inserted: DataFrame) -> None:
        """Write the batch's alerts before updating the per-room state, so a failure in between loses no alerts."""
        existing = self._sexes.rows_for(inserted.select("room")).select(
            "room", explode("sexes").alias("sex")
        )
        incoming = inserted.select(
            "room", "seq", col("id").alias("student_id"), "sex", "received_at"
        )
        # Sexes already present in the room have a null seq, so they sort first.
        earliest = first_per_key(
            incoming.unionByName(existing, allowMissingColumns=True),
            ["room", "sex"],
            ["seq"],
        )
        ranked = earliest.withColumn(
            "sex_no", row_number().over(Window.partitionBy("room").orderBy("seq"))
        )
        self._alerts.write_once(
            batch_id, ranked.where("sex_no = 2 AND seq IS NOT NULL").drop("sex_no")
        )
        self._sexes.apply(
            batch_id,
            _sexes_by_room(existing.unionByName(inserted.select("room", "sex"))),
        )

    def read(self) -> DataFrame:
        """Return all alerts, with columns ``room``, ``seq``, ``student_id``, ``sex`` and ``received_at``."""
        return self._alerts.read().drop("batch")


def _count_by_room(students: DataFrame) -> DataFrame:
    return students.groupBy(col("room").alias("id")).count()


def _sexes_by_room(students: DataFrame) -> DataFrame:
    return students.groupBy("room").agg(collect_set("sex").alias("sexes"))
