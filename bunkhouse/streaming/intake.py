"""Hourly ingestion metrics for a feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

from bunkhouse.operators.checks import check
from bunkhouse.schema import Table
from bunkhouse.sources.feeds import event_time
from bunkhouse.storage.batches import KeyedTable, no_rows
from bunkhouse.streaming.base import StreamingJob

_RECORD_SCHEMA = "seq BIGINT, hour_start TIMESTAMP_NTZ, valid BOOLEAN, late BOOLEAN"
_HOURLY_SCHEMA = "hour_start TIMESTAMP_NTZ, records BIGINT, invalid_records BIGINT, late_records BIGINT"


class HourlyIngestionJob(StreamingJob):
    """Counts ``records``, ``invalid_records`` and ``late_records`` per event-time hour (``hour_start``).

    Each record is counted exactly once in its own hour, however late it or a duplicate arrives. No watermark
    allows unbounded lateness, so counted records are stored in a table instead of an ever-growing state store.
    """

    def __init__(
        self,
        feed: DataFrame,
        output_dir: str,
        table: Table,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        is_late = col("received_at") > col("sent_at") + lit(late_after)
        records = check(feed, table).select(
            "seq", window(event_time(), "1 hour"), "valid", is_late.alias("late")
        )
        super().__init__(
            records.select(
                "seq", col("window.start").alias("hour_start"), "valid", "late"
            ),
            output_dir,
        )
        self._counted = KeyedTable.create(
            f"{output_dir}/counted", "seq", no_rows(feed.sparkSession, _RECORD_SCHEMA)
        )
        self._hours = KeyedTable.create(
            f"{output_dir}/hours",
            "hour_start",
            no_rows(feed.sparkSession, _HOURLY_SCHEMA),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch against already counted records, store the new ones and update the hourly counts."""
        # The feed is roughly ordered by seq, so this range filter lets Parquet skip almost all earlier batches.
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        already_counted = self._counted.read().where(
            col("seq").between(min_seq, max_seq)
        )
        self._counted.apply(
            batch_id,
            batch.dropDuplicates(["seq"]).join(already_counted, "seq", "left_anti"),
        )

        metrics = {
            "records": lit(True),
            "invalid_records": ~col("valid"),
            "late_records": col("late"),
        }
        new_records = self._counted.changes.read([batch_id])
        deltas = new_records.groupBy("hour_start").agg(
            *(count_if(cond).alias(name) for name, cond in metrics.items())
        )
        combined = self._hours.rows_for(deltas.select("hour_start")).unionByName(deltas)
        self._hours.apply(
            batch_id,
            combined.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
        )

    def read(self) -> DataFrame:
        """Return the hourly counts as of the latest batch."""
        return self._hours.read()
