"""Data quality reports on delivered JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, isnull, nullif, when
from pyspark.sql.types import StructType

from bunkhouse.functions.json_text import keys_and_types
from bunkhouse.operators.checks import check, violations
from bunkhouse.operators.json_arrays import explode_arrays
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.sources.json_files import FILE_ORDER, scan_files
from bunkhouse.storage.scratch import materialize


def violations_in_files(delivered: DataFrame, table: Table) -> DataFrame:
    """Return ``file_id``, ``record_no``, ``field`` and ``rule`` for every record field that fails validation."""
    invalid = check(scan_files(delivered, table), table).where(
        "record_no IS NOT NULL AND NOT valid"
    )
    return invalid.select(*FILE_ORDER, inline(violations(table)))


def file_intake(delivered: DataFrame, table: Table) -> DataFrame:
    """Summarize each archived file: ``status``, ``size_bytes``, ``records``, ``invalid_records`` and ``copy_of``.

    Duplicate files are detected by SHA-256 digest to avoid shuffling their contents.
    """
    digests = materialize(
        delivered.selectExpr(
            "file_id", "octet_length(body) AS size", "sha2(body, 256) AS digest"
        )
    )
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    record_counts = (
        check(scan_files(delivered, table), table)
        .groupBy("file_id", "readable")
        .agg(
            count("record_no").alias("records"),
            count_if("valid").alias("valid_records"),
        )
    )
    status = (
        when(isnull("digest"), "missing")
        .when(col("readable"), "readable")
        .otherwise("unreadable")
    )
    return (
        lookup_join(digests, originals, "digest", "left", spread_by=["file_id"])
        .join(record_counts, "file_id")
        .select(
            "file_id",
            status.alias("status"),
            col("size").cast("long").alias("size_bytes"),
            "records",
            (col("records") - col("valid_records")).alias("invalid_records"),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def key_usage(delivered: DataFrame, table: Table) -> DataFrame:
    """Profile each JSON key and type in readable files: whether it is in the schema, its counts and when first seen."""
    schema = StructType.fromDDL(
        "members ARRAY<STRUCT<json_key: STRING, json_type: STRING>>"
    )
    objects = explode_arrays(
        delivered, schema, lambda records: [list(map(keys_and_types, records))]
    )
    members = objects.select("file_id", "received_at", inline("members"))
    per_file = members.groupBy(
        "file_id", "received_at", "json_key", "json_type"
    ).count()
    return per_file.groupBy("json_key", "json_type").agg(
        col("json_key").isin(table.columns).alias("declared"),
        F.sum("count").alias("records"),
        count("*").alias("files"),
        F.min("received_at").alias("first_received"),
    )
