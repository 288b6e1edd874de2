"""Consume the student feed without loading it, for reports that must not modify the tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bunkhouse.loading.preview import get_insertable_records
from bunkhouse.schema import STUDENT
from bunkhouse.storage.batches import KeyedTable, no_rows
from bunkhouse.streaming.base import BatchSubscriber, StreamingJob

_ACCEPTED_SCHEMA = "seq BIGINT, received_at TIMESTAMP_NTZ, birthday TIMESTAMP_NTZ, id BIGINT, room BIGINT, sex STRING"


class AcceptedRecordsJob(StreamingJob):
    """Notify subscribers of the records in each micro-batch that a load would insert into ``students``.

    The feed must arrive in order. Accepted records are persisted per batch, so their ids are retained
    indefinitely and a replayed batch delivers the same records to the subscribers.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        rooms: DataFrame,
        students: DataFrame,
        subscribers: Sequence[BatchSubscriber],
    ) -> None:
        super().__init__(feed, folder)
        self._rooms = rooms
        self._students = students
        self._followers = subscribers
        self._admitted = KeyedTable.create(
            f"{folder}/admitted", "id", no_rows(feed.sparkSession, _ACCEPTED_SCHEMA)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Persist the micro-batch's accepted records and pass them to each subscriber."""
        existing_ids = self._students.select("id").union(
            self._admitted.read().select("id")
        )
        accepted_df = get_insertable_records(batch, STUDENT, existing_ids, self._rooms)
        self._admitted.apply(batch_id, accepted_df.drop("name", "sent_at"))
        for subscriber in self._followers:
            subscriber(batch_id, self._admitted.changes.read([batch_id]))
