"""Write result tables that are overwritten on rerun."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bunkhouse.storage import files


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    folder, name = posixpath.split(path.rstrip("/"))
    with files.publishing(spark, folder or ".") as staging:
        df.write.partitionBy(*partition_by).parquet(
            f"{staging}/{name}", compression=files.PARQUET_CODEC
        )
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table at ``path``."""
    spark = df.sparkSession
    with files.publishing(spark, path) as staging:
        df.write.mode("append").partitionBy(partition_column).parquet(staging)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
