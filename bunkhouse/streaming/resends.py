"""Detection of ids that a feed delivers repeatedly, which indicates a stuck sender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, lit, struct, weekday

from bunkhouse.storage.batches import KeyedTable, no_rows
from bunkhouse.streaming.base import StreamingJob

_COUNT_SCHEMA = "key STRUCT<week_start: DATE, raw_id: STRING>, deliveries BIGINT"


class ResentIdsJob(StreamingJob):
    """Reports raw ids delivered at least ``min_deliveries`` times in a week, including duplicates and invalid records.

    A duplicate keeps its original ``received_at``, so a watermark would drop exactly the rows that a stuck
    sender resends. Counts are stored in a table instead, and a row counts toward its week however late it arrives.
    """

    def __init__(
        self, feed: DataFrame, output_dir: str, min_deliveries: int = 4
    ) -> None:
        day = col("received_at").cast("date")
        key = struct(
            date_sub(day, weekday(day)).alias("week_start"), col("id").alias("raw_id")
        )
        super().__init__(
            feed.where(isnotnull("id")).select(key.alias("key")), output_dir
        )
        self._at_least = min_deliveries
        self._counts = KeyedTable.create(
            f"{output_dir}/counts", "key", no_rows(feed.sparkSession, _COUNT_SCHEMA)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's rows to the delivery counts per week and id."""
        combined = self._counts.rows_for(batch).unionByName(
            batch.withColumn("deliveries", lit(1))
        )
        self._counts.apply(
            batch_id,
            combined.groupBy("key").agg(F.sum("deliveries").alias("deliveries")),
        )

    def read(self) -> DataFrame:
        """Return ``week_start`` (a Monday), ``raw_id`` and ``deliveries`` for resent ids as of the latest batch."""
        return (
            self._counts.read()
            .where(col("deliveries") >= self._at_least)
            .select("key.*", "deliveries")
        )
