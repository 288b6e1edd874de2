"""Evaluate models on held-out records against simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from operator import ge
from statistics import mean, median

import numpy as np
import pytest

from bunkhouse.jobs import models
from bunkhouse.jobs.common_sql import FEED_TABLES, with_age_columns
from bunkhouse.learning.room_types import RoomTypes
from bunkhouse.learning.sex_from_name import SexFromName
from bunkhouse.learning.student_matching import StudentMatcher, find_candidates
from bunkhouse.schema import STUDENT
from bunkhouse.sources.feeds import valid_records
from bunkhouse.sources.snapshot import Snapshot
from tests.comparing import (
    assert_matches_sql,
    query_duckdb_rows,
    rows_of,
    sorted_rows,
    within_one_edit,
)
from tests.snapshots import (
    make_feed_row,
    create_table_df,
    make_student_record,
    write_snapshot,
)

ROOM_PROFILES_SQL = f"""
    SELECT room, count(*) AS students, avg(years) AS mean_age, max(years) - min(years) AS age_range,
           avg((sex = 'F')::INT) AS female_share
    FROM {with_age_columns("student")} GROUP BY room"""
NAMED_RECORDS_SQL = (
    "SELECT DISTINCT seq, sex AS stated FROM student_feed WHERE name IS NOT NULL"
)
ASSIGNED_NEW_STUDENTS_SQL = f"""
    WITH {FEED_TABLES}
    SELECT seq, room, years AS stated_age FROM {with_age_columns("student_records")}
    WHERE room IS NOT NULL AND id IS NOT NULL AND id NOT IN (SELECT id FROM student)"""
VALID_NEW_STUDENTS_SQL = f"WITH {FEED_TABLES} SELECT seq, id FROM valid_student WHERE id NOT IN (SELECT id FROM student)"


@pytest.mark.parametrize("snapshot", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "exact_part", "width", "learned"),
    [
        pytest.param(
            models.room_profile_clusters,
            ROOM_PROFILES_SQL,
            5,
            "cluster",
            id="room types",
        ),
        pytest.param(
            models.suggest_missing_sex, NAMED_RECORDS_SQL, 2, "p_female", id="sex"
        ),
        pytest.param(
            models.estimate_missing_age,
            ASSIGNED_NEW_STUDENTS_SQL,
            3,
            "estimated_age",
            id="age",
        ),
        pytest.param(
            models.learned_student_matching,
            VALID_NEW_STUDENTS_SQL,
            2,
            "p_match",
            id="matching",
        ),
    ],
)
def test_every_row_has_a_prediction(
    request, strained, snapshot, job, exact_part, width, learned
):
    data_dir = request.getfixturevalue(snapshot)
    result = job(strained, data_dir)
    assert_matches_sql(
        result.dropna(subset=learned).select(result.columns[:width]),
        exact_part,
        data_dir,
    )


def test_most_rooms_are_assigned_to_nearest_centroid(
    spark, larger_sample_dir, tmp_path
):
    clustered_df = models.room_profile_clusters(
        spark, larger_sample_dir, out_dir=str(tmp_path)
    )
    matrix = np.array(
        rows_of(
            clustered_df.selectExpr(
                "ln(students)", "mean_age", "age_range", "female_share", "cluster"
            )
        )
    )
    features, clusters = matrix[:, :4], matrix[:, 4]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = np.linalg.norm(
        scaled_features[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.97
    assert sorted_rows(
        RoomTypes.load(spark, str(tmp_path)).assign(clustered_df.drop("cluster"))
    ) == sorted_rows(clustered_df)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, tmp_path, profiles):
    students = [
        (room, datetime(2000 - min(room, profiles - 1), 1, 1), "", room, "F")
        for room in range(300)
    ]
    clustered_df = models.room_profile_clusters(
        spark, write_snapshot(tmp_path, student=students)
    )
    assignments = set(rows_of(clustered_df, "mean_age", "cluster"))
    assert sorted(cluster for _, cluster in assignments) == list(range(profiles))


def test_sex_prediction_accuracy_meets_first_name_majority_baseline(
    spark, larger_sample_dir
):
    first_name_sql = "split_part(name, ' ', 1)"
    counts = Counter(
        query_duckdb_rows(
            f"SELECT {first_name_sql}, sex FROM student", larger_sample_dir
        )
    )
    query = f"SELECT DISTINCT seq, {first_name_sql}, sex FROM student_feed WHERE name IS NOT NULL AND sex IN ('F', 'M')"
    eval_rows = query_duckdb_rows(query, larger_sample_dir)
    predictions = dict(
        rows_of(
            models.suggest_missing_sex(spark, larger_sample_dir), "seq", "suggested"
        )
    )
    baseline_accuracy = mean(
        (counts[name, "F"] >= counts[name, "M"]) == (sex == "F")
        for _, name, sex in eval_rows
    )
    assert (
        mean(predictions[seq] == sex for seq, _, sex in eval_rows) >= baseline_accuracy
    )


def test_sex_prediction_uses_suffix_for_unseen_names_and_majority_for_known_names(
    spark,
):
    # The names are synthetic.
    sex_by_name = {
        "Lina X": "F",
        "Tina X": "F",
        "Mina X": "F",
        "Gina X": "M",
        "Borek X": "M",
        "Marek X": "M",
        "Ek X": "f",
    }
    students = [
        (i, datetime(2000, 1, 1), name, 1, sex)
        for i, (name, sex) in enumerate(sex_by_name.items())
    ]
    input_df = spark.sql(
        "SELECT posexplode(array('Zina Y', 'Darek', 'Gina Y', NULL)) AS (seq, name)"
    )
    predictions = SexFromName.fit(create_table_df(spark, "student", students)).suggest(
        input_df, "seq"
    )
    assert sorted_rows(predictions, "seq", "suggested") == [
        (0, "F"),
        (1, "M"),
        (2, "M"),
    ]


def test_age_estimate_error_is_close_to_room_median_baseline(spark, larger_sample_dir):
    ages_by_room = defaultdict(list)
    for room, age in query_duckdb_rows(
        f"SELECT room, years FROM {with_age_columns('student')}", larger_sample_dir
    ):
        ages_by_room[room].append(age)
    room_medians = {room: median(ages) for room, ages in ages_by_room.items()}
    global_median = median(age for ages in ages_by_room.values() for age in ages)
    eval_rows = rows_of(models.estimate_missing_age(spark, larger_sample_dir).dropna())
    baseline_mae = mean(
        abs(stated - room_medians.get(room, global_median))
        for _, room, stated, _ in eval_rows
    )
    assert (
        mean(abs(stated - estimated) for _, _, stated, estimated in eval_rows)
        <= 1.05 * baseline_mae
    )


def test_candidate_features_are_correct_and_no_stronger_match_is_missed(
    strained, awkward_dir
):
    feed_name_sql, stored_name_sql = (
        f"trim(regexp_replace(lower({alias}.name), ' +', ' ', 'g'), ' ')"
        for alias in "rs"
    )
    all_pairs_sql = f"""
        WITH {FEED_TABLES}
        SELECT seq, s.id, {feed_name_sql}, {stored_name_sql}, r.birthday::DATE = s.birthday::DATE, r.room = s.room, r.sex = s.sex
        FROM valid_student r, student s"""
    expected_features = {}
    for (
        seq,
        student_id,
        name,
        stored_name,
        same_birth_date,
        same_room,
        same_sex,
    ) in query_duckdb_rows(all_pairs_sql, awkward_dir):
        similar_name = name == stored_name or (
            (same_birth_date or same_room) and within_one_edit(name, stored_name)
        )
        if similar_name or (same_birth_date and same_room):
            expected_features[seq, student_id] = [
                name == stored_name,
                similar_name,
                same_birth_date,
                same_room,
                same_sex,
            ]

    snapshot = Snapshot(strained, awkward_dir)
    features_by_seq = defaultdict(list)
    candidates = find_candidates(
        snapshot.students, valid_records(snapshot.feed(STUDENT), STUDENT)
    )
    for seq, student_id, *features in rows_of(candidates.drop("id", "lookalikes")):
        assert features == expected_features[seq, student_id]
        features_by_seq[seq].append(features)
    assert features_by_seq
    for (seq, _), expected in expected_features.items():
        assert any(
            all(map(ge, features, expected)) for features in features_by_seq[seq]
        )


def test_matcher_links_misspelled_students_with_new_ids_but_not_roommates(
    spark, larger_sample_dir, tmp_path
):
    models.learned_student_matching(spark, larger_sample_dir, str(tmp_path))
    query = """
        SELECT id, birthday, name, room, sex FROM student WHERE length(name) BETWEEN 10 AND 40
        QUALIFY count(*) OVER (PARTITION BY birthday::DATE, left(lower(name), 1)) = 1 ORDER BY id LIMIT 600"""
    students = query_duckdb_rows(query, larger_sample_dir)
    rng = random.Random(0)
    # Build two synthetic records per stored student: a true match with one character dropped from
    # the name, and a non-match with the same room, sex and birthday.
    feed = []
    for i, (_, birthday, name, room, sex) in enumerate(students):
        typo_pos = rng.randrange(len(name))
        for seq, feed_name in (
            (2 * i, name[:typo_pos] + name[typo_pos + 1 :]),
            (2 * i + 1, name[::-1]),
        ):
            feed.append(
                make_feed_row(
                    seq,
                    make_student_record(
                        -1 - seq, room, birthday=birthday, name=feed_name, sex=sex
                    ),
                )
            )
    records = valid_records(create_table_df(spark, "student_feed", feed), STUDENT)
    candidates = find_candidates(Snapshot(spark, larger_sample_dir).students, records)
    matches = StudentMatcher.load(spark, str(tmp_path)).best_matches(candidates)
    matched_ids = dict(rows_of(matches.where("p_match >= 0.5"), "seq", "student_id"))
    assert (
        mean(matched_ids.get(2 * i) == student[0] for i, student in enumerate(students))
        >= 0.98
    )
    assert mean(2 * i + 1 in matched_ids for i in range(len(students))) <= 0.02


def test_roommates_sharing_only_last_name_generate_no_pattern_keys(spark, monkeypatch):
    names = [f"{letter * 3} Lindenbaumgarten" for letter in "abcdefghijklmnopqrst"]
    students = [
        (i, datetime(1999, 9, 9), name, 7, "F") for i, name in enumerate(names[:10])
    ]
    feed = [
        make_feed_row(seq, make_student_record(50 + seq, 7, name=name))
        for seq, name in enumerate(names[10:])
    ]
    row_counts = []

    def materialize_and_count(df):
        checkpointed_df = df.localCheckpoint()
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(
        "bunkhouse.learning.student_matching.materialize", materialize_and_count
    )
    records = valid_records(create_table_df(spark, "student_feed", feed), STUDENT)
    assert find_candidates(
        create_table_df(spark, "student", students), records
    ).isEmpty()
    assert max(row_counts) == 5 * len(feed)


def test_similar_name_in_same_room_is_candidate_despite_different_birth_date(spark):
    students = create_table_df(
        spark, "student", [(1, datetime(1999, 9, 9), "Anna Lind", 7, "F")]
    )
    feed = [
        make_feed_row(room, make_student_record(50, room, name="Ana Lind"))
        for room in (7, 8)
    ]
    candidates = find_candidates(
        students, valid_records(create_table_df(spark, "student_feed", feed), STUDENT)
    )
    features = rows_of(
        candidates,
        "seq",
        "student_id",
        "same_name",
        "similar_name",
        "same_birth_date",
        "same_room",
    )
    assert features == [(7, 1, False, True, False, True)]
