"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.storage import files

# Writer options for large datasets. Lookup tables omit them, since on-disk size determines whether they are broadcast.
COMPRESSION_OPTIONS = {"compression": files.PARQUET_CODEC}


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine gets a default."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = files.create_temp_folder(spark, tempfile.gettempdir(), "bunkhouse")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    return files.create_temp_folder(spark, checkpoint_root(spark), "bunkhouse")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves row order and supports any column names."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back. Row order is not preserved.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the planner size statistics.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", options
    )


@contextmanager
def materialized(
    rows: DataFrame, options: Mapping[str, object] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the context exits, as long-running streams require."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, checkpoint_root(spark)) as folder:
        yield _write_and_reload(rows, f"{folder}/rows", options)


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, object] | None
) -> DataFrame:
    # Disabling dictionary encoding speeds up the write and improves the size estimate for broadcast joins.
    rows.write.option("parquet.enable.dictionary", False).options(
        **options or {}
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
