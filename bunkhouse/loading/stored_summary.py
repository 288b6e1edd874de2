"""Materialized room summary, updated incrementally from the rows each load inserts."""

from datetime import date

from pyspark.sql import DataFrame

from bunkhouse.plans.summary import (
    finalize_summary,
    merge_room_stats,
    compute_room_stats,
)
from bunkhouse.storage.batches import KeyedTable


class MaterializedSummary:
    """Exact per-room totals, rounded only on read so that rounding errors do not accumulate.

    ``rooms`` and ``students`` are read only if ``folder`` has no summary for ``as_of`` yet. Ages
    depend on the report date, so each date has its own summary. Batch ids must be increasing, and
    replaying a batch has no effect.
    """

    def __init__(
        self, folder: str, rooms: DataFrame, students: DataFrame, as_of: date
    ) -> None:
        self._as_of = as_of
        # Keep statistics for unknown rooms in rows with a null name, in case those rooms arrive late.
        initial_stats = rooms.join(compute_room_stats(students, as_of), "id", "full")
        self._table = KeyedTable.create(
            f"{folder}/{as_of.isoformat()}", "id", initial_stats
        )

    def add_rooms(self, batch_id: int, new_rooms: DataFrame) -> None:
        """Add newly inserted rooms to the summary."""
        self._merge(batch_id, new_rooms.select("id", "name"))

    def add_students(
        self, batch_id: int, new_students: DataFrame, rooms: DataFrame | None = None
    ) -> None:
        """Add newly inserted students to the room totals. Pass all ``rooms`` if the summary may be missing some."""
        delta = compute_room_stats(new_students, self._as_of)
        if rooms is not None:
            delta = delta.unionByName(
                rooms.join(self.read(), "id", "left_anti"), allowMissingColumns=True
            )
        self._merge(batch_id, delta)

    def read(self) -> DataFrame:
        """Return the summary, which matches a full recomputation from the source tables."""
        return finalize_summary(self._table.read().dropna(subset="name"))

    def _merge(self, batch_id: int, delta: DataFrame) -> None:
        if not self._table.has_applied(batch_id):
            current_stats = self._table.rows_for(delta.select("id"))
            self._table.apply(
                batch_id,
                merge_room_stats(
                    current_stats.unionByName(delta, allowMissingColumns=True)
                ),
            )
