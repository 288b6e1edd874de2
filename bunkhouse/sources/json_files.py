"""Readers for JSON input: files containing a single array of records, and JSON Lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from bunkhouse.functions.json_text import extract_field_texts, single_object
from bunkhouse.operators.json_arrays import explode_arrays
from bunkhouse.operators.sizes import repartition_for_parallelism
from bunkhouse.schema import Table
from bunkhouse.sources.json_pieces import assemble_chunks, read_fragments
from bunkhouse.storage import files
from bunkhouse.storage.scratch import materialize

# An archive is a Parquet table with one input file per row; file_id increases in arrival order.
# A null body means the file could not be opened.
ARCHIVE_SCHEMA = "file_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"

FILE_ORDER = ("file_id", "record_no")
LINE_ORDER = ("file_id", "split_start", "line_key")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read input files as ``file_id``, ``received_at`` and ``body``, for use with ``scan_files``.

    ``path`` is an archive if it ends in ``.parquet``. Otherwise it is a JSON file, a directory or a
    glob. In that case each file's path is its id, so files load in name order, and large files are
    split into multiple rows.
    """
    if path.rstrip("/").endswith(".parquet"):
        return repartition_for_parallelism(
            spark.read.schema(ARCHIVE_SCHEMA).parquet(path), "file_id"
        )
    fragments = read_fragments(spark, spark.read, path)
    return assemble_files(fragments, materialize).unionByName(
        find_empty_files(spark, path)
    )


def assemble_files(
    fragments: DataFrame, materialize_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Reassemble file contents from fragments, storing intermediate results with ``materialize_fn``."""
    return assemble_chunks(fragments, materialize_fn).select(
        _file_id("path"), "received_at", "body", "records_before"
    )


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files. Spark's readers skip them, which would hide an interrupted transfer."""
    listing = spark.read.format("binaryFile").load(path)
    # No content is read, so coalesce to avoid launching a task for every few files.
    non_empty = listing.select(_file_id("_metadata.file_path")).coalesce(
        spark.sparkContext.defaultParallelism
    )
    empty = (
        files.input_paths(listing)
        .select(_file_id("path"))
        .join(non_empty, "file_id", "left_anti")
    )
    return empty.selectExpr(
        "file_id",
        "NULL::TIMESTAMP_NTZ AS received_at",
        "'' AS body",
        "0L AS records_before",
    )


def scan_files(input_files: DataFrame, table: Table) -> DataFrame:
    """Parse files into records: ``file_id``, 1-based ``record_no``, ``readable`` and the table's columns as strings.

    An empty or unreadable file produces one row with a null ``record_no``.
    """
    return explode_arrays(
        input_files.drop("received_at"), table.text_schema, _make_field_extractor(table)
    )


def scan_json_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Parse each non-blank line into a row: ``LINE_ORDER``, ``readable`` and the table's columns as strings.

    A line's position is defined by its file, the byte offset of its split and a key that increases
    monotonically within the split.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_key"),
        col("value").alias("body"),
    )
    non_blank = lines.where(col("body").rlike(r"\S"))
    return explode_arrays(
        non_blank, table.text_schema, _make_field_extractor(table), single_object
    ).drop("record_no")


def _make_field_extractor(table: Table) -> Callable[[list[dict]], list[list]]:
    return lambda objects: [
        extract_field_texts(objects, name) for name in table.columns
    ]


def _file_id(uri_col: str) -> Column:
    """Normalize either of Spark's file URI encodings to Hadoop's path format."""
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"^(\w+):///", "$1:/").alias("file_id")
