"""Spark sessions for tests."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.operators.skew import ROWS_PER_SLICE_CONF
from bunkhouse.sources.json_files import assemble_files
from bunkhouse.sources.json_pieces import read_fragments
from bunkhouse.storage.documents import ROWS_PER_DOCUMENT_CONF
from bunkhouse.storage.scratch import checkpoint, materialize


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session that stores its files under ``base_dir`` and is tuned for many small queries."""
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that disables auto-broadcast and partition coalescing, and splits keys with over five rows.

    Its time zone observes daylight saving time to expose unintended conversions through zoned timestamps.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set(ROWS_PER_SLICE_CONF, "5")
    session.conf.set(ROWS_PER_DOCUMENT_CONF, "7")
    return session


def read_in_splits(spark: SparkSession, input_dir: Path, split_bytes: int) -> DataFrame:
    """Read the JSON files in ``input_dir`` in splits of ``split_bytes``. Later steps use the default split size."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    fragments = checkpoint(
        read_fragments(spark, spark.read, str(input_dir)).coalesce(3)
    )
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return assemble_files(fragments, materialize)
