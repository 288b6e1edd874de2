"""Manage the room and student tables as a database in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from bunkhouse.operators.bloom import split_by_keys
from bunkhouse.schema import TABLES, Table
from bunkhouse.storage import files
from bunkhouse.storage.layouts import Arrangement, with_birth_date

# A partial rewrite renames files one at a time. Above this threshold, a full rewrite is faster.
_MAX_FILES_REPLACED = 10_000
_MOST_LOAD_FOLDERS = 32


@dataclass(frozen=True)
class Database:
    """Parquet tables under ``location``, registered in the catalog as ``name.room`` and ``name.student``.

    Each table is stored in a versioned folder such as ``student/00002-by_room``, with one partition per
    load. A rewrite writes the next version and then updates the table location. The current version is
    derived from folder names alone, so an application with an empty catalog can recover the tables.
    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and underscores, unlike {self.name!r}."
            )

    def create(self) -> Database:
        """Create the database and its tables if they do not exist, preserving existing data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {self._literal(self.location)}"
        )
        catalog_location = unquote(
            self.spark.catalog.getDatabase(f"`{self.name}`").locationUri
        )
        if files.qualify_path(self.spark, catalog_location) != files.qualify_path(
            self.spark, self.location
        ):
            raise ValueError(
                f"The database {self.name} already exists at {catalog_location}, not at {self.location}."
            )
        for table in TABLES:
            folder = self.folder(table)
            files.make_folder(self.spark, folder)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({table.schema.toDDL()})"
                f" USING parquet OPTIONS (recursiveFileLookup true) LOCATION {self._literal(folder)}"
            )
            # This also recovers a rewrite or file swap that was interrupted after its data was written.
            self._point_at(table, folder)
            self._finish_exchange(table, folder)
        return self

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, including rows appended by other sessions."""
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def for_lookups(self, table: Table) -> DataFrame:
        """Read with the full file schema, which ``layouts.filter_by_birthday_range`` needs for data skipping."""
        schema = with_birth_date(self.read(table)).schema
        return self.spark.read.schema(schema).parquet(
            self.folder(table), recursiveFileLookup=True
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append validated rows with new keys, using the table's current sort layout.

        The rows are committed with a single rename. Writing directly to the table folder would also
        commit any files that a killed job left in ``_temporary``, duplicating its rows.
        """
        _, layout = self._generation(table)
        with files.publishing(self.spark, self.folder(table)) as staging:
            layout.write(df.to(table.schema), f"{staging}/{_new_load_partition()}")
        self.spark.catalog.refreshTable(self._qualified(table))

    def start_from(self, table: Table, df: DataFrame) -> None:
        """Seed the table with ``df`` only if it has never been written to."""
        if not files.list_entries(self.spark, self.folder(table)):
            self.append(table, df)

    def replace_rows(
        self, table: Table, keys: DataFrame, df: DataFrame | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, rewriting only the affected files.

        An interrupted update either has no effect or is completed by the next ``create``. Readers
        may miss rows while the files are being renamed.
        """
        existing_df = self.read(table)
        keys = keys.select(table.key).distinct()
        new_df = existing_df.limit(0) if df is None else df.select(table.columns)
        key_files = existing_df.select(
            table.key, substring_index("_metadata.file_path", "/", -2).alias("file")
        )
        affected = (
            key_files.join(keys, table.key, "left_semi")
            .select("file")
            .distinct()
            .take(_MAX_FILES_REPLACED + 1)
        )
        if len(affected) > _MAX_FILES_REPLACED:
            self.rewrite(
                table, _exclude_keys(existing_df, keys, table.key).unionByName(new_df)
            )
        elif affected:
            names = [unquote(row.file) for row in affected]
            retained_df = _exclude_keys(self._rows_in(table, names), keys, table.key)
            self._exchange(table, names, retained_df.unionByName(new_df))
        elif not new_df.isEmpty():
            self.append(table, new_df)

    def fold_loads(self, table: Table) -> None:
        """Compact the smaller half of the load partitions once there are too many. Large ones are rarely rewritten."""
        folder = self.folder(table)
        if (
            len(partitions := files.list_entries(self.spark, folder))
            > _MOST_LOAD_FOLDERS
        ):
            by_size = sorted(
                partitions,
                key=lambda name: files.total_bytes(self.spark, f"{folder}/{name}"),
            )
            small_partitions = by_size[: -_MOST_LOAD_FOLDERS // 2]
            self._exchange(
                table, small_partitions, self._rows_in(table, small_partitions)
            )

    def rewrite(
        self, table: Table, df: DataFrame, layout: Arrangement | None = None
    ) -> None:
        """Overwrite the table. Readers see the previous version until the write completes."""
        version, current_layout = self._generation(table)
        layout = layout or current_layout
        with files.publishing(self.spark, f"{self.location}/{table.name}") as staging:
            path = (
                f"{staging}/{_folder_name(version + 1, layout)}/{_new_load_partition()}"
            )
            layout.write(df.to(table.schema), path)
        self._point_at(table, self.folder(table))

    def compact(self, table: Table, layout: Arrangement) -> None:
        """Rewrite the table with ``layout`` so that the file count depends only on the data size."""
        self.rewrite(table, self.read(table), layout)

    def ensure_arranged(self, table: Table, layout: Arrangement) -> None:
        """Apply ``layout`` unless the table already uses it. Later appends use the same layout."""
        version, current_layout = self._generation(table)
        if current_layout == layout:
            return
        if files.list_entries(self.spark, self.folder(table)):
            self.compact(table, layout)
        else:
            files.make_folder(
                self.spark,
                f"{self.location}/{table.name}/{_folder_name(version + 1, layout)}",
            )
            self._point_at(table, self.folder(table))

    def folder(self, table: Table) -> str:
        """Return the path of the table's current version."""
        return f"{self.location}/{table.name}/{_folder_name(*self._generation(table))}"

    def log_path(self, log_name: str) -> str:
        """Return the root path of a log, such as rejected records, which has one Parquet partition per load."""
        return f"{self.location}/logs/{log_name}"

    def new_log_path(self, log_name: str) -> str:
        """Return a unique partition path for one load's entries in the given log."""
        return f"{self.log_path(log_name)}/{_new_load_partition()}"

    def _rows_in(self, table: Table, names: Sequence[str]) -> DataFrame:
        folder = self.folder(table)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{folder}/{name}" for name in names)
        )

    def _exchange(self, table: Table, names: Sequence[str], df: DataFrame) -> None:
        """Replace the given files or load partitions with ``df``. The swap is committed once ``_exchange`` exists."""
        folder = self.folder(table)
        with files.temporary_folder(self.spark, folder) as staging:
            self._generation(table)[1].write(
                df.to(table.schema), f"{staging}/change/{_new_load_partition()}"
            )
            files.write_text(
                self.spark, f"{staging}/change/_outdated.json", json.dumps(names)
            )
            files.move(self.spark, f"{staging}/change", f"{folder}/_exchange")
        self._finish_exchange(table, folder)

    def _finish_exchange(self, table: Table, folder: str) -> None:
        """Complete any pending file swap, moving outdated files to ``_replaced``. Every step is idempotent."""
        pending_dir = f"{folder}/_exchange"
        if not files.exists(self.spark, pending_dir):
            return
        for index, name in enumerate(
            json.loads(files.read_text(self.spark, f"{pending_dir}/_outdated.json"))
        ):
            if files.exists(self.spark, f"{folder}/{name}"):
                files.move(self.spark, f"{folder}/{name}", f"{pending_dir}/_{index}")
        for name in files.list_entries(self.spark, pending_dir):
            files.move(self.spark, f"{pending_dir}/{name}", f"{folder}/{name}")
        files.make_folder(self.spark, f"{folder}/_replaced")
        files.move(self.spark, pending_dir, f"{folder}/_replaced/{files.unique_name()}")
        self.spark.catalog.refreshTable(self._qualified(table))

    def _generation(self, table: Table) -> tuple[int, Arrangement]:
        name_parts = (
            name.split("-")
            for name in files.list_entries(self.spark, f"{self.location}/{table.name}")
        )
        version, layout_name = max(
            ((int(version), suffix) for version, suffix in name_parts),
            default=(0, "as_loaded"),
        )
        return version, Arrangement(layout_name)

    def _point_at(self, table: Table, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET LOCATION {self._literal(folder)}"
        )

    def _qualified(self, table: Table) -> str:
        return f"`{self.name}`.`{table.name}`"

    def _literal(self, path: str) -> str:
        # The catalog would resolve a relative path against the warehouse instead of the working directory.
        return (
            "'"
            + files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
            + "'"
        )


def _exclude_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    candidates_df, unmatched_df = split_by_keys(df, keys, key)
    return unmatched_df.unionByName(candidates_df.join(keys, key, "left_anti"))


def _folder_name(version: int, layout: Arrangement) -> str:
    return f"{version:05d}-{layout.name}"


def _new_load_partition() -> str:
    return f"load={files.unique_name()}"
