"""Reader for a snapshot: a directory with the stored tables and all input received since they were loaded."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.schema import ROOM, STUDENT, Table
from bunkhouse.sources.feeds import feed_schema
from bunkhouse.sources.json_files import read_files

# Default report date for snapshot jobs. It is fixed so that the same
# snapshot always produces the same ages.
SNAPSHOT_DATE = date(2024, 3, 10)


@dataclass(frozen=True)
class Snapshot:
    """Reads ``TABLE.parquet``, ``TABLE_files.parquet`` and ``TABLE_feed.parquet`` with explicit schemas."""

    spark: SparkSession
    folder: str

    @property
    def rooms(self) -> DataFrame:
        """The stored room table."""
        return self.stored(ROOM)

    @property
    def students(self) -> DataFrame:
        """The stored student table."""
        return self.stored(STUDENT)

    def stored(self, table: Table) -> DataFrame:
        """Read the rows written by previous loads."""
        return self.spark.read.schema(table.schema).parquet(self.stored_path(table))

    def feed(self, table: Table) -> DataFrame:
        """Read the table's feed of individually delivered records."""
        return self.spark.read.schema(feed_schema(table)).parquet(
            f"{self.folder}/{table.name}_feed.parquet"
        )

    def files(self, table: Table) -> DataFrame:
        """Read the table's archived JSON input files, one per row."""
        return read_files(self.spark, self.files_path(table))

    def stored_path(self, table: Table) -> str:
        """Return the path of the stored table."""
        return f"{self.folder}/{table.name}.parquet"

    def files_path(self, table: Table) -> str:
        """Return the path of the table's input file archive."""
        return f"{self.folder}/{table.name}_files.parquet"
