"""Streaming upserts of new and renamed rooms into a room table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bunkhouse.operators.checks import check, violations
from bunkhouse.operators.picking import last_per_key
from bunkhouse.schema import ROOM
from bunkhouse.sources.feeds import event_time
from bunkhouse.storage.batches import KeyedTable
from bunkhouse.storage.results import save_table
from bunkhouse.streaming.base import StreamingJob


class RoomUpsertJob(StreamingJob):
    """Upserts each batch into a room table initialized from ``rooms``.

    Every row carries the ``seq`` and ``changed_at`` of its source record, so a late record cannot
    overwrite a newer one. Both are null for the initial rows, so any valid record supersedes them.
    Invalid records are written to ``output_dir/refused``.
    """

    def __init__(self, feed: DataFrame, output_dir: str, rooms: DataFrame) -> None:
        super().__init__(feed, output_dir)
        null_version_cols = {
            "seq": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
        self._rooms = KeyedTable.create(
            f"{output_dir}/room", "id", rooms.withColumns(null_version_cols)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine invalid records and upsert the latest version of each room in the batch."""
        validated = check(batch, ROOM)
        rejected = (
            validated.where("NOT valid")
            .select("seq", "received_at", violations(ROOM), "raw")
            .distinct()
        )
        save_table(rejected, f"{self.folder}/refused/batch={batch_id}")
        updates = validated.where("valid").select(
            "id", "name", "seq", event_time().alias("changed_at")
        )
        candidates = self._rooms.rows_for(updates.select("id")).unionByName(updates)
        self._rooms.apply(
            batch_id, last_per_key(candidates, ["id"], ["changed_at", "seq"])
        )

    def read(self) -> DataFrame:
        """Return the room table as of the latest batch."""
        return self._rooms.read()
