"""Primary key and foreign key checks shared by all loaders."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import materialized


def read_parent_table(database: Database, table: Table) -> DataFrame | None:
    """Read the table referenced by the foreign key, or return None if there is no foreign key."""
    return database.read(table.foreign_key.parent) if table.foreign_key else None


def with_foreign_key_check(
    records: DataFrame,
    table: Table,
    parents: DataFrame | None,
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``parent_known`` column indicating whether each record satisfies the table's foreign key.

    ``sample_from`` is a cheaper DataFrame to compute that contains every foreign key value in ``records``.
    """
    if table.foreign_key is None:
        return records.withColumn("parent_known", lit(True))
    fk_column = table.foreign_key.column
    parent_keys = parents.select(col(table.foreign_key.parent.key).alias(fk_column))
    key_source = records if sample_from is None else sample_from
    parent_lookup = prefilter_by_keys(parent_keys, key_source, [fk_column]).withColumn(
        "parent_known", lit(True)
    )
    joined = lookup_join(
        records,
        parent_lookup,
        fk_column,
        "left",
        spread_by=order,
        sample_from=key_source,
    )
    return joined.select(
        *records.columns, isnotnull("parent_known").alias("parent_known")
    )


@contextmanager
def doubtful_keys(
    records: DataFrame,
    table: Table,
    stored: DataFrame,
    parents: DataFrame | None,
    order: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the keys of records that are duplicated, already stored or orphaned. All others are safe to insert."""
    key = table.key
    counts = (
        records.groupBy(key)
        .count()
        .join(stored.select(key, lit(True).alias("was_stored")), key, "left")
    )
    conflicts = counts.where("count > 1 OR was_stored").select(key)
    with ExitStack() as stack:
        if table.foreign_key:
            fk_column = table.foreign_key.column
            parent_keys = parents.select(
                col(table.foreign_key.parent.key).alias(fk_column)
            )
            missing_parents = (
                records.groupBy(fk_column)
                .count()
                .join(parent_keys, fk_column, "left_anti")
                .select(fk_column)
            )
            missing_parents = stack.enter_context(materialized(missing_parents))
            conflicts = conflicts.union(
                lookup_join(
                    records, missing_parents, fk_column, "left_semi", spread_by=order
                ).select(key)
            )
        yield stack.enter_context(materialized(conflicts.distinct()))


def read_existing_keys(
    database: Database, table: Table, records: DataFrame
) -> DataFrame:
    """Read the stored keys that occur in ``records``. The result may also include other stored keys."""
    return prefilter_by_keys(
        database.read(table).select(table.key), records, [table.key]
    )


def drop_existing_keys(
    records: DataFrame,
    stored: DataFrame,
    key: str,
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Drop records whose key already exists in ``stored``."""
    new_records = lookup_join(
        records,
        stored.select(key),
        key,
        "left_anti",
        spread_by=order,
        sample_from=sample_from,
    )
    return new_records.select(records.columns)


def get_first_new_records(
    records: DataFrame, stored: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the first record for each key that does not exist in ``stored``."""
    return first_per_key(records, [key], order).join(
        stored.select(key), key, "left_anti"
    )
