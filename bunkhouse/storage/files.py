"""File and folder utilities for any Hadoop-compatible file system.

Results are written to a staging folder and renamed into place, so a failed job leaves previous
results intact. This module only deletes files created by the current run.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

PARQUET_CODEC = "zstd"

_HIDDEN_PREFIXES = ("_", ".")

_log = logging.getLogger(__name__)


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def catalog_name_for_path(path: str) -> str:
    """Return a short, deterministic hash of ``path`` for use in catalog identifiers."""
    return sha256(path.encode()).hexdigest()[:12]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a folder's entry names to their sizes, sorted by name and excluding those Spark treats as hidden."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {
        name: sizes[name]
        for name in sorted(sizes)
        if not name.startswith(_HIDDEN_PREFIXES)
    }


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def drop_empty_first_part(spark: SparkSession, written: str) -> int:
    """Delete the file Spark just wrote for an empty first partition and return the remaining part file count."""
    file_system, first_part_glob = _resolve_filesystem(
        spark, f"{written}/part-00000-*c000.*"
    )
    for status in file_system.globStatus(first_part_glob):
        if status.getLen() == 0:
            file_system.delete(status.getPath(), False)
    return len(
        file_system.globStatus(_resolve_filesystem(spark, f"{written}/part-*")[1])
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    file_system, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a SQL script."""
    return read_bytes(spark, path).decode("utf-8-sig")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. ``path`` must not already exist."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. ``path`` must not already exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{label}-{unique_name()}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden folder under ``parent`` that is deleted when the context exits."""
    path = f"{parent}/_staging-{unique_name()}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def publishing(
    spark: SparkSession, folder: str, also_replacing: str | None = None
) -> Iterator[str]:
    """Yield a staging folder and move its entries into ``folder`` on success.

    Existing entries that have the same name or match the ``also_replacing`` regex are backed up
    under ``_replaced``. Other entries are left unchanged.
    """
    with temporary_folder(spark, folder) as staging:
        yield staging
        staged = list_entries(spark, staging)
        outdated = {name for name in staged if exists(spark, f"{folder}/{name}")}
        if also_replacing:
            outdated |= {
                name
                for name in list_entries(spark, folder)
                if re.fullmatch(also_replacing, name)
            }
        backup_dir = f"{folder}/_replaced/{unique_name()}"
        for name in sorted({*staged, *outdated}):
            if name in outdated:
                make_folder(spark, backup_dir)
                move(spark, f"{folder}/{name}", f"{backup_dir}/{name}")
            if name in staged:
                move(spark, f"{staging}/{name}", f"{folder}/{name}")
                _log.info("Published %s/%s", folder, name)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
