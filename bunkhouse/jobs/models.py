"""Jobs that train a model, save it under ``out_dir`` for later loads and run inference with it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.functions.ages import age_years
from bunkhouse.jobs.common import resolve_output_dir
from bunkhouse.learning.age_from_roommates import AgeFromRoommates
from bunkhouse.learning.room_types import RoomTypes, build_room_profiles
from bunkhouse.learning.sex_from_name import SexFromName
from bunkhouse.learning.student_matching import (
    EVIDENCE,
    StudentMatcher,
    find_candidates,
)
from bunkhouse.loading.keys import drop_existing_keys
from bunkhouse.operators.checks import check
from bunkhouse.schema import STUDENT
from bunkhouse.sources.feeds import FEED_ORDER, select_feed_keys, valid_records
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.storage.scratch import materialize


def room_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster rooms into five types; return each room's profile and assigned type."""
    profiles = materialize(
        build_room_profiles(Snapshot(spark, data_dir).students, as_of)
    )
    model = RoomTypes.fit(profiles)
    model.save(spark, resolve_output_dir(spark, out_dir))
    return model.assign(profiles)


def suggest_missing_sex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the stored names; return the predicted and stated sex for each feed record with a name."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = resolve_output_dir(spark, out_dir)
    SexFromName.fit(snapshot.students).save(spark, model_dir)
    records = (
        snapshot.feed(STUDENT).selectExpr("seq", "sex AS stated", "name").distinct()
    )
    return SexFromName.load(spark, model_dir).suggest(records, "seq").drop("name")


def estimate_missing_age(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Train an age model on stored roommates; return the predicted and stated age for each record with a new id."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = resolve_output_dir(spark, out_dir)
    AgeFromRoommates.fit(snapshot.students, as_of).save(spark, model_dir)
    feed = snapshot.feed(STUDENT)
    keyed_records = check(feed, STUDENT).dropna(subset=["id", "room"])
    ages = keyed_records.select(
        "seq", "id", "room", age_years("birthday", as_of).alias("stated_age")
    ).distinct()
    new_records = drop_existing_keys(
        ages,
        snapshot.students,
        "id",
        FEED_ORDER,
        sample_from=select_feed_keys(feed, STUDENT),
    )
    return AgeFromRoommates.load(spark, model_dir).estimate(
        materialize(new_records.drop("id")), "seq"
    )


def learned_student_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each valid record with a new id to its most likely stored student, with the match probability and evidence.

    A record with no candidate match has a null ``student_id`` and a ``p_match`` of 0.
    """
    snapshot = Snapshot(spark, data_dir)
    records = materialize(valid_records(snapshot.feed(STUDENT), STUDENT))
    candidates = materialize(find_candidates(snapshot.students, records))
    matcher = StudentMatcher.fit(candidates)
    matcher.save(spark, resolve_output_dir(spark, out_dir))
    new_records = drop_existing_keys(
        records.select("seq", "id"), snapshot.students, "id", FEED_ORDER
    )
    matched = new_records.join(
        matcher.best_matches(candidates).drop("id"), "seq", "left"
    )
    return matched.select("seq", "id", "student_id", "p_match", *EVIDENCE).fillna(
        {"p_match": 0.0}
    )
