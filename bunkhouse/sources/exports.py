"""Read exported documents back into DataFrames, for verification or use in downstream jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    ltrim,
    map_from_arrays,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    split_part,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bunkhouse.functions.json_text import extract_field_texts
from bunkhouse.functions.rendering import xml_name
from bunkhouse.operators.json_arrays import explode_arrays
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.schema import ROOM
from bunkhouse.storage.documents import output_name, part_file_sort_key

# The third column of each standard report.
_REPORT_VALUE_COLUMNS = {
    1: "count",
    2: "average_age",
    3: "age_difference",
    4: "no_value",
}


def read_export(
    spark: SparkSession, path: str, output_format: str, schema: StructType
) -> DataFrame:
    """Read an export with the given schema, failing on malformed files. XML values are read as trimmed strings."""
    reader = spark.read.option("mode", "FAILFAST")
    if output_format == "xml":
        return reader.xml(
            path, rowTag="row", schema=_string_schema(map(xml_name, schema.names))
        )
    return reader.json(path, schema=schema, multiLine=output_format == "json")


def read_json_object_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each object in exported JSON arrays into a ``json`` column."""
    lines = spark.read.text(path).where(~col("value").isin("[", "]"))
    return lines.select(ltrim("value", lit(",")).alias("json"))


def read_reports(spark: SparkSession, out_dir: str, output_format: str) -> DataFrame:
    """Read the four exported reports as ``report, id, name, value``, plus ``_place`` for ``with_row_no``.

    ``value`` is a report's third column: numeric for JSON, a string for XML, and null for report 4.
    """

    def read_report(report_no: int, value_col: str) -> DataFrame:
        schema = ROOM.schema.add(value_col, DoubleType())
        df = _with_scan_position(
            read_export(
                spark, f"{out_dir}/{output_name(report_no)}", output_format, schema
            )
        )
        return df.selectExpr(
            "_place", "bigint(id) AS id", "name", f"{value_col} AS value"
        )

    return union_with_label(
        "report",
        {
            report_no: read_report(report_no, value_col)
            for report_no, value_col in _REPORT_VALUE_COLUMNS.items()
        },
    )


def read_combined_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``<Row>`` of a combined document as ``report`` and raw ``xml``, plus ``_place`` for ``with_row_no``."""
    fragments = _with_scan_position(
        spark.read.text(path, lineSep="</Row>", recursiveFileLookup=True)
    )
    return fragments.where(col("value").startswith("<Row>")).select(
        split_part("_place.file", lit("-"), lit(2)).try_cast("int").alias("report"),
        "_place",
        concat("value", lit("</Row>")).alias("xml"),
    )


def read_cells(
    spark: SparkSession, out_dir: str, output_format: str, schemas: Sequence[StructType]
) -> DataFrame:
    """Read numbered outputs with the given ``schemas`` and unpivot them to ``output, row_no, column_name, value``."""

    def read_output(output_no: int, schema: StructType) -> DataFrame:
        path = f"{out_dir}/{output_name(output_no)}"
        if output_format == "json":
            df = _read_json_texts(spark, path, schema.names)
        else:
            df = _with_scan_position(
                read_export(spark, path, output_format, _string_schema(schema.names))
            )
        values = array(
            *("`" + name.replace("`", "``") + "`" for name in df.columns[:-1])
        )
        return df.select(
            "_place", map_from_arrays(lit(schema.names), values).alias("cells")
        )

    outputs = union_with_label(
        "output",
        {
            output_no: read_output(output_no, schema)
            for output_no, schema in enumerate(schemas, start=1)
        },
    )
    return with_row_no(outputs, "output").select(
        "output", "row_no", explode("cells").alias("column_name", "value")
    )


def with_row_no(df: DataFrame, output_col: str = "report") -> DataFrame:
    """Replace ``_place`` with ``row_no``, the 1-based row number within each ``output_col`` group.

    Row keys are consecutive within a split, so each split only needs an offset and the window
    processes just one row per split.
    """
    flattened = df.select("*", "_place.*")
    split_keys = [output_col, "file", "split_start"]
    split_stats = flattened.groupBy(split_keys).agg(
        count("*").alias("rows"), F.max("row_key").alias("last_key")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy(output_col).orderBy(
            part_file_sort_key("file"), "split_start"
        )
    )
    offsets = split_stats.select(
        *split_keys, (running_count - col("last_key")).alias("offset")
    )
    data_cols = [name for name in df.columns if name not in (output_col, "_place")]
    return flattened.join(offsets, split_keys).select(
        output_col, (col("offset") + col("row_key")).alias("row_no"), *data_cols
    )


def with_partition_position(checkpointed: DataFrame) -> DataFrame:
    """Add ``_place`` for ``with_row_no`` to a checkpointed DataFrame whose partitions preserve its row order."""
    position = struct(
        lit("").alias("file"),
        spark_partition_id().alias("split_start"),
        monotonically_increasing_id().alias("row_key"),
    )
    return checkpointed.select("*", position.alias("_place"))


def _read_json_texts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read ``keys`` from exported JSON arrays as string columns, followed by ``_place``. Fail on malformed files.

    Spark's multiline JSON reader would go back to the file for every number it has to return as a string.
    """
    schema = _string_schema(f"value_{index}" for index in range(len(keys)))
    documents = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name AS file", "value AS body"
    )
    records = explode_arrays(
        documents,
        schema,
        lambda objects: [extract_field_texts(objects, key) for key in keys],
    )
    parse_error = raise_error(concat(lit("Not a JSON array of objects: "), "file"))
    numbered = records.withColumn(
        "row_key", when(col("readable"), col("record_no")).otherwise(parse_error)
    )
    position = struct("file", lit(0).alias("split_start"), "row_key")
    return numbered.where(isnotnull("row_key")).select(
        *schema.names, position.alias("_place")
    )


def _with_scan_position(scan: DataFrame) -> DataFrame:
    position = struct(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_key"),
    )
    return scan.select("*", position.alias("_place"))


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
