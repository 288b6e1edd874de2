"""Shared stream readers and the base class for starting and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bunkhouse.schema import Table
from bunkhouse.sources.feeds import feed_schema
from bunkhouse.sources.json_files import ARCHIVE_SCHEMA
from bunkhouse.sources.json_pieces import read_fragments

# Called with a batch id and the students that batch inserted. A batch may be redelivered after a restart.
BatchSubscriber = Callable[[int, DataFrame], None]

# Session config: maximum input bytes per micro-batch. A larger backlog is processed in order of modification time.
BYTES_PER_BATCH_CONF = "spark.bunkhouse.bytesPerBatch"

_DEFAULT_BYTES_PER_BATCH = 2**40
# By default Spark ignores files a week older than the newest, and moving a file preserves its modification time.
_UNLIMITED_FILE_AGE = "3650000d"


def read_feed_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream feed records from the Parquet files that arrive in ``folder``."""
    return _create_stream_reader(spark).schema(feed_schema(table)).parquet(folder)


def read_json_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fragments of the JSON files that arrive in ``folder``. Files are never split across micro-batches."""
    return read_fragments(spark, _create_stream_reader(spark), folder)


def read_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the source files that are appended to the archive in ``folder``."""
    return _create_stream_reader(spark).schema(ARCHIVE_SCHEMA).parquet(folder)


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and results under ``folder``, which all executors must share.

    A job recreated with the same folder resumes from its checkpoint. Spark then replays the last
    uncommitted micro-batch with the same id, so ``process`` must be idempotent.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and persist the results."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.foreachBatch(self.process)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    max_bytes = spark.conf.get(BYTES_PER_BATCH_CONF, str(_DEFAULT_BYTES_PER_BATCH))
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_bytes
    )
