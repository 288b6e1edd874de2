"""Jobs that compute sketches, approximate statistics and samples of a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bunkhouse.jobs.common import resolve_output_dir
from bunkhouse.operators.bloom import BloomFilter
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans import estimates
from bunkhouse.plans.summary import count_students_per_room
from bunkhouse.schema import STUDENT, TABLES
from bunkhouse.sources.feeds import valid_records
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.storage.results import save_table


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return approximate percentiles of age in days for each sex."""
    return estimates.estimate_age_quantiles(Snapshot(spark, data_dir).students, as_of)


def approx_distinct_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one id sketch per day of the feed, and estimate daily and cumulative distinct student counts."""
    sketches = estimates.daily_id_sketches(
        valid_records(Snapshot(spark, data_dir).feed(STUDENT), STUDENT)
    )
    return estimates.distinct_ids_by_day(
        save_table(sketches, f"{resolve_output_dir(spark, out_dir)}/daily_id_sketches")
    )


def frequent_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the feed's student ids and rooms, e.g. from a stuck producer or an overfull room."""
    feed = Snapshot(spark, data_dir).feed(STUDENT)
    return union_with_label(
        "field",
        {
            field: estimates.find_frequent_values(feed, field)
            for field in ("id", "room")
        },
    )


def known_id_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored ids, and use only that filter to identify definitely new incoming ids."""
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    BloomFilter.build(snapshot.students, "id").save(base_dir)
    id_counts = (
        valid_records(snapshot.feed(STUDENT), STUDENT)
        .groupBy("id")
        .agg(count("*").alias("records"))
    )
    return BloomFilter.load(spark, base_dir).screen(id_counts, "id", "maybe_stored")


def sample_rooms_with_students(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a sample of rooms and all their students as a snapshot; return the student count per sampled room."""
    snapshot = Snapshot(spark, data_dir)
    sample = Snapshot(spark, f"{resolve_output_dir(spark, out_dir)}/sample")
    for table, df in zip(
        TABLES,
        estimates.sample_rooms(snapshot.rooms, snapshot.students, fraction, seed),
    ):
        save_table(df, sample.stored_path(table))
    return count_students_per_room(sample.rooms, sample.students).select(
        "id", "name", "students"
    )
