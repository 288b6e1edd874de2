"""Read JSON array files of any size in parallel and split them into small arrays (chunks).

Tasks read byte ranges as blocks and summarize each one: its quote count, and its record boundaries
for both possible start states (outside or inside a string). Running sums over those summaries resolve
each block's actual state and the number of preceding records. Complete records within a block are
processed in place, and only records that span blocks are shuffled for reassembly. A task therefore
holds one block or one record at a time, never a whole file.
"""

import re
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    inline,
    lit,
    sort_array,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from bunkhouse.operators.json_arrays import explode_arrays
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import COMPRESSION_OPTIONS
from bunkhouse.workers import ship_library

# Session config: the number of bytes between two closing braces at which a file is reported as unreadable.
# A task may hold several times that much in memory, so without a limit one such file would fail the whole load.
BYTES_PER_RECORD_CONF = "spark.bunkhouse.bytesPerRecord"

_DEFAULT_BYTES_PER_RECORD = 32 << 20
_BLOCK_KEY = ["path", "split_start", "block_no"]
_BLOCK_SCHEMA = (
    "path STRING, split_start BIGINT, block_no BIGINT, size BIGINT, received_at TIMESTAMP_NTZ, data BINARY, "
    "bytes BIGINT, opens BOOLEAN, quotes BIGINT, "
    "readings ARRAY<STRUCT<rise: BIGINT, lowest: BIGINT, ends: BIGINT, first_end: INT, last_end: INT>>"
)
# Rows are about 1 MB each, so use small row groups to write and read only a few at a time.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    **COMPRESSION_OPTIONS,
}

_ARRAY_START = re.compile(rb"\s*\[\s*[]{]")
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{}' for byte in range(256))
_DEPTH_CHANGE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def read_fragments(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read files as fragments delimited by closing braces, in file order within each split.

    An oversized fragment is left empty, and the missing bytes later identify its file as corrupt.
    """
    byte_limit = int(
        spark.conf.get(BYTES_PER_RECORD_CONF, str(_DEFAULT_BYTES_PER_RECORD))
    )
    return (
        reader.option("mapreduce.input.linerecordreader.line.maxlength", byte_limit)
        .text(path, lineSep="}")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_size AS size",
            "cast(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
            f"binary(if(octet_length(value) < {byte_limit}, value, '')) AS data",
        )
    )


def assemble_chunks(
    fragments: DataFrame, materialize_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Assemble fragments into chunks with ``path``, ``received_at``, ``body`` and ``records_before``.

    Each file produces either a single row, which may be unreadable, or chunks that are all readable.
    Intermediate results are stored with ``materialize_fn``.
    """
    ship_library(fragments.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    blocks = materialize_fn(
        fragments.mapInArrow(lambda batches: _blocks(batches, schema), _BLOCK_SCHEMA),
        _SMALL_ROW_GROUP_OPTIONS,
    )
    whole_files = blocks.where("bytes = size").select(
        "path", "received_at", _decode_utf8(col("data")).alias("body")
    )
    whole_files = whole_files.withColumn("records_before", lit(0).cast("long"))
    file_parts = blocks.where("bytes <> size")
    if file_parts.isEmpty():
        return whole_files

    states = materialize_fn(_compute_block_states(file_parts))
    chunks = materialize_fn(
        _split_into_chunks(
            file_parts.select(*_BLOCK_KEY, "data").join(
                states.where("sound"), _BLOCK_KEY
            )
        ),
        _SMALL_ROW_GROUP_OPTIONS,
    )
    invalid = explode_arrays(chunks, StructType(), lambda _: []).where("NOT readable")
    file_cols = ["path", "received_at"]
    corrupt_files = materialize_fn(
        invalid.select(file_cols)
        .union(states.where("NOT sound").select(file_cols))
        .distinct()
    )
    valid_chunks = lookup_join(
        chunks,
        corrupt_files.select("path"),
        "path",
        "left_anti",
        spread_by=["records_before"],
    )
    return whole_files.unionByName(valid_chunks).union(
        corrupt_files.select(*file_cols, lit(""), lit(0))
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments into one block per split, restoring the closing braces."""
    block_counter, previous_block = count(), None
    for batch in batches:
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("path", "split_start")
        ]
        blocks = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(pc.or_(*key_changes)) + 1, len(batch)]
        ):
            (block,) = batch.drop_columns("data").slice(start, 1).to_pylist()
            starts_file = block["split_start"] == 0 and block != previous_block
            data = b"}".join(
                [b""] * (not starts_file) + batch["data"][start:stop].to_pylist()
            )
            blocks.append(
                {
                    **block,
                    "block_no": next(block_counter),
                    "data": data,
                    **_summary(data),
                }
            )
            previous_block = block
        yield pa.RecordBatch.from_pylist(blocks, schema)


def _summary(data: bytes) -> dict:
    """Summarize a block's quotes, nesting depth and candidate record boundaries for both start states.

    In a valid file, records end at the closing braces with the minimum nesting depth.
    """
    masked = _ESCAPE.sub(b"__", data)
    offsets = np.flatnonzero(np.frombuffer(masked.translate(_IS_STRUCTURAL_BYTE), bool))
    tokens = np.frombuffer(masked, np.uint8)[offsets]
    quote_parity = np.logical_xor.accumulate(tokens == ord('"'))
    candidates = []
    for outside_string in (~quote_parity, quote_parity):
        depth_changes = _DEPTH_CHANGE[tokens] * outside_string
        is_closing_brace = outside_string & (tokens == ord("}"))
        candidate = {"rise": depth_changes.sum()}
        depths = np.cumsum(depth_changes)[is_closing_brace]
        if len(depths):
            ends = offsets[is_closing_brace][depths == depths.min()] + 1
            candidate |= {
                "lowest": depths.min(),
                "ends": len(ends),
                "first_end": ends[0],
                "last_end": ends[-1],
            }
        candidates.append(candidate)
    quote_count = masked.count(b'"')
    return {
        "bytes": len(data),
        "opens": bool(_ARRAY_START.match(data)),
        "quotes": quote_count,
        "readings": candidates,
    }


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Resolve each block's record boundaries and the number of preceding records.

    ``sound`` is true if the block's file passes the structural checks required to split it.
    """
    running_window = Window.partitionBy("path").orderBy("split_start", "block_no")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(running_window) - col(name)

    reaches_array_depth = sum_preceding("reading.rise") + col("reading.lowest") == 1
    is_splittable = (
        first("opens").over(file_window)
        & (F.sum("bytes").over(file_window) == col("size"))
        & (F.sum("quotes").over(file_window) % 2 == 0)
        & (F.sum("reading.rise").over(file_window) == 0)
    )
    return (
        blocks.withColumn(
            "reading", get("readings", (sum_preceding("quotes") % 2).cast("int"))
        )
        .withColumn("ends", when(reaches_array_depth, col("reading.ends")).otherwise(0))
        .select(
            *_BLOCK_KEY,
            *("received_at", "ends", "reading.first_end", "reading.last_end"),
            sum_preceding("ends").alias("records_before"),
            (sum_preceding("bytes") + col("bytes") == col("size")).alias("is_last"),
            is_splittable.alias("sound"),
        )
    )


def _split_into_chunks(blocks: DataFrame) -> DataFrame:
    """Build one chunk for the complete records in each block, and one for each byte range between those chunks."""
    chunk_keys = ["path", "received_at", "records_before"]
    inner_chunks = blocks.where("ends > 1").selectExpr(
        "path",
        "received_at",
        "records_before + 1",
        "substr(data, first_end + 1, last_end - first_end)",
        "false",
    )
    boundary_segments = expr(
        """if(ends = 0,
              array((records_before, data, is_last)),
              array((records_before, substr(data, 1, first_end) AS data, false AS is_last),
                    (records_before + ends AS records_before, substr(data, last_end + 1) AS data, is_last)))"""
    )
    sorted_segments = sort_array(
        collect_list(expr("(split_start, block_no, string(data) AS data)"))
    )
    boundary_chunks = (
        blocks.select(*_BLOCK_KEY, "received_at", inline(boundary_segments))
        .groupBy(chunk_keys)
        .agg(
            array_join(sorted_segments["data"], "").cast("binary").alias("data"),
            bool_or("is_last").alias("is_last"),
        )
    )
    json_array = expr(
        "concat(if(records_before > 0, '[{}', ''), string(data), if(is_last, '', ']'))"
    )
    return boundary_chunks.union(inner_chunks).select(
        *chunk_keys, _decode_utf8(json_array).alias("body")
    )


def _decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8. Invalid input becomes an empty string, which is treated as unreadable."""
    return coalesce(try_validate_utf8(data.cast("string")), lit(""))
