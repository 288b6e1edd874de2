"""Jobs that run user-supplied SQL, defaulting to a script bundled with this package."""

from collections.abc import Sequence
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bunkhouse.jobs.common import resolve_output_dir
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans.custom_sql import SqlRunner
from bunkhouse.sources import exports
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.sources.sql_files import read_statements, split_statements
from bunkhouse.storage.documents import export_combined_xml


def sql_batch(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run statements that each return a label and a total, and union the results tagged with ``statement_no``.

    For other result schemas, call ``SqlRunner.run`` directly.
    """
    results = _create_workspace(spark, data_dir, as_of).run(
        _read_bundled_script("census.sql") if statements is None else statements
    )
    totals_by_statement = {
        statement_no: df.toDF("label", "total").select(
            col("label").cast("string"), col("total").cast("long")
        )
        for statement_no, df in enumerate(results, start=1)
    }
    return union_with_label("statement_no", totals_by_statement)


def sql_age_ordering(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run statements that sort, compare or aggregate ages, and union the results with a per-statement ``row_no``.

    Each must return an id and an age as years, months and days. For other schemas, call ``SqlRunner.run`` directly.
    """
    statements = (
        _read_bundled_script("age_ordering.sql") if statements is None else statements
    )
    casts = (
        "bigint(id) AS id",
        "int(years) AS years",
        "int(months) AS months",
        "int(days) AS days",
    )
    ages_by_statement = {
        statement_no: exports.with_partition_position(
            df.toDF("id", "years", "months", "days").selectExpr(*casts)
        )
        for statement_no, df in enumerate(
            _create_workspace(spark, data_dir, as_of).run(statements), start=1
        )
    }
    return exports.with_row_no(
        union_with_label("statement_no", ages_by_statement), "statement_no"
    )


def export_custom_sql(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None = None,
    output_format: str = "json",
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export result N of a SQL file to ``output_N`` and return all cells. Write nothing if any statement fails."""
    output_path = resolve_output_dir(spark, out_dir)
    schemas = _create_workspace(spark, data_dir, as_of).export(
        _read_script(spark, sql_file), output_path, output_format
    )
    return exports.read_cells(spark, output_path, output_format, schemas)


def export_custom_combined_xml(
    spark: SparkSession,
    data_dir: str,
    sql_file: str | None = None,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all results of a SQL file to ``results`` as one XML document and return the exported rows."""
    output_path = resolve_output_dir(spark, out_dir)
    export_combined_xml(
        _create_workspace(spark, data_dir, as_of).run(_read_script(spark, sql_file)),
        output_path,
        "results",
    )
    exported_df = exports.with_row_no(
        exports.read_combined_xml(spark, f"{output_path}/results")
    )
    return exported_df.withColumnRenamed("report", "output")


def export_scripted_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the four reports as JSON using ``standard_reports.sql``, the template for custom reports."""
    output_path = resolve_output_dir(spark, out_dir)
    _create_workspace(spark, data_dir, as_of).export(
        _read_bundled_script("standard_reports.sql"), output_path, "json"
    )
    return exports.with_row_no(exports.read_reports(spark, output_path, "json"))


def _read_script(spark: SparkSession, sql_file: str | None) -> list[str]:
    return (
        _read_bundled_script("census.sql")
        if sql_file is None
        else read_statements(spark, sql_file)
    )


def _read_bundled_script(name: str) -> list[str]:
    return split_statements(
        resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    )


def _create_workspace(spark: SparkSession, data_dir: str, as_of: date) -> SqlRunner:
    snapshot = Snapshot(spark, data_dir)
    return SqlRunner(snapshot.rooms, snapshot.students, as_of)
