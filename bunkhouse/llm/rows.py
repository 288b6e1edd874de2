"""Helpers for adding result columns to a DataFrame while passing through its other columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunkhouse.llm.arrays import chunk_ranges
from bunkhouse.workers import ship_library

MEGABYTE = 1 << 20


def quoted_col(name: str) -> Column:
    """Return the top-level column ``name``, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack(df: DataFrame, text: str, /, **inputs: Column) -> DataFrame:
    """Alias the text column as ``text`` and nest the other columns in a ``row`` struct to avoid name collisions."""
    # A placeholder preserves the text column's position without duplicating its data.
    fields = (
        lit(True).alias(name) if name.lower() == text.lower() else quoted_col(name)
        for name in df.columns
    )
    columns = {"row": struct(*fields), "text": quoted_col(text), **inputs}
    return df.select(*(column.alias(name) for name, column in columns.items()))


def unpack(packed_df: DataFrame, text: str, /, **results: Column) -> DataFrame:
    """Reverse ``pack``. Each result replaces the original column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name)
        for name, column in {text: col("text"), **results}.items()
    }
    return packed_df.select(*columns.values())


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    result_ddl: str,
    chunk_size: int = 2 * MEGABYTE,
) -> DataFrame:
    """Add the columns declared in ``result_ddl``, replacing any existing columns of the same name.

    ``compute`` receives one Arrow array per column in ``input_cols`` and returns the values of each result column.
    Each call gets at most ``chunk_size`` bytes or list elements of the first input, or a single oversized row.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i
        for i, name in enumerate(names)
        if name not in {c.lower() for c in result_schema.names}
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *result_schema]
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, input_indices[0], chunk_size):
            results = compute(*(chunk.column(i) for i in input_indices))
            columns = [
                *(chunk.column(i) for i in passthrough_indices),
                *map(_as_arrow, results, result_types),
            ]
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    return map_batches(
        df.toDF(*(f"c{i}" for i in range(len(names)))), annotate_batches, output_schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunks(
    batches: Iterator[pa.RecordBatch], column: int | str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_size`` bytes or elements in a text or list ``column``.

    A row that exceeds the limit is yielded as its own chunk.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in chunk_ranges(lengths.fill_null(0).to_numpy(), max_size):
            yield batch.slice(start, stop - start)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _as_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
