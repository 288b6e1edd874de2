"""Parse JSON text and explode its records into rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_validate_utf8
from pyspark.sql.types import BooleanType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from bunkhouse.functions.json_text import json_objects
from bunkhouse.workers import ship_library

_RECORDS_PER_BATCH = 20_000
_PARSE_STATUS_SCHEMA = (
    StructType().add("record_no", LongType()).add("readable", BooleanType())
)


def explode_arrays(
    files: DataFrame,
    fields: StructType,
    extract: Callable[[list[dict]], Sequence[list]],
    parse: Callable[[str | None], list[dict] | None] = json_objects,
) -> DataFrame:
    """Explode each ``body`` into rows with a 1-based ``record_no``, ``readable`` and the ``fields`` from ``extract``.

    An empty or unreadable file produces one row with a null ``record_no``, so a single parse accounts
    for every file. A body with non-zero ``records_before`` is a continuation chunk of a file. Its first
    object is a placeholder for the preceding records and is skipped.
    """
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", lit(0))
    passthrough_schema = files.drop("body", "records_before").schema
    parsed_schema = StructType([*_PARSE_STATUS_SCHEMA, *fields])
    passthrough_names = passthrough_schema.names
    arrow_schema = to_arrow_schema(parsed_schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = []
            record_numbers = []
            readable = []
            records = []
            for row_index, (body, offset) in enumerate(
                zip(batch["body"], batch["records_before"].to_pylist())
            ):
                parsed = parse(body.as_py())
                objects = (parsed or [])[bool(offset) :]
                record_numbers += range(offset + 1, offset + len(objects) + 1)
                if parsed is None or not (objects or offset):
                    objects = [{}]
                    record_numbers.append(None)
                row_indices += [row_index] * len(objects)
                readable += [parsed is not None] * len(objects)
                records += objects
                if len(records) >= _RECORDS_PER_BATCH or row_index == len(batch) - 1:
                    passthrough_columns = (
                        batch.select(passthrough_names)
                        .take(np.array(row_indices, np.int64))
                        .columns
                    )
                    parsed_columns = map(
                        _to_arrow_array,
                        [record_numbers, readable, *extract(records)],
                        arrow_schema.types,
                    )
                    yield pa.record_batch(
                        [*passthrough_columns, *parsed_columns],
                        [*passthrough_names, *arrow_schema.names],
                    )
                    row_indices = []
                    record_numbers = []
                    readable = []
                    records = []

    ship_library(files.sparkSession)
    return files.withColumn("body", try_validate_utf8("body")).mapInArrow(
        explode_batches, StructType([*passthrough_schema, *parsed_schema])
    )


def _to_arrow_array(values: list, kind: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, kind)
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [value and value.encode(errors="replace") for value in values], kind
        )
