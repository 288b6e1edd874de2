"""Run user-supplied Spark SQL against the ``room`` and ``student`` tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bunkhouse.functions.ages import register_age_functions
from bunkhouse.functions.rendering import with_unique_column_names
from bunkhouse.sources.sql_files import is_blank_statement
from bunkhouse.storage.documents import output_name, stage_outputs, get_writer
from bunkhouse.storage.scratch import checkpoint

Result = TypeVar("Result")


class StatementError(Exception):
    """Raised when a statement fails and aborts the batch. Chained from the underlying Spark error."""

    def __init__(self, number: int, statement: str) -> None:
        super().__init__(f"Statement {number} failed: {statement}")
        self.number = number
        self.statement = statement


@dataclass(frozen=True)
class SqlRunner:
    """Runs SQL statements after registering the ``room`` and ``student`` views and the age functions for ``as_of``."""

    rooms: DataFrame
    students: DataFrame
    as_of: date

    def run(self, statements: Iterable[str]) -> list[DataFrame]:
        """Return one result per non-blank statement, preserving its column names and row order.

        Each result is materialized before the next statement starts, so data errors also abort the batch.
        """
        return self._each(statements, lambda _, df: checkpoint(df))

    def export(
        self, statements: Iterable[str], out_dir: str, output_format: str
    ) -> list[StructType]:
        """Write result N to ``out_dir/output_N`` and return the schemas. Nothing is written if any statement fails.

        Duplicate column names get a numeric suffix, as in ``name``, ``name_2``.
        """
        write = get_writer(output_format)
        with stage_outputs(self.rooms.sparkSession, out_dir) as staging_dir:

            def write_result(number: int, df: DataFrame) -> StructType:
                df = with_unique_column_names(df)
                write(df, f"{staging_dir}/{output_name(number)}")
                return df.schema

            return self._each(statements, write_result)

    def _each(
        self,
        statements: Iterable[str],
        handle_result: Callable[[int, DataFrame], Result],
    ) -> list[Result]:
        spark = self.rooms.sparkSession
        to_run = [text for text in statements if not is_blank_statement(text)]
        if not to_run:
            raise ValueError("There is no statement to run.")
        self.rooms.createOrReplaceTempView("room")
        self.students.createOrReplaceTempView("student")
        register_age_functions(spark, self.as_of)
        results = []
        for number, statement in enumerate(to_run, start=1):
            try:
                results.append(handle_result(number, spark.sql(statement)))
            except (PySparkException, Py4JJavaError, ValueError) as error:
                raise StatementError(number, statement) from error
        return results
