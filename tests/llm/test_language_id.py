"""Tests for language identification, evaluated on held-out texts."""

import random

import pytest

from bunkhouse.llm.language_id import LanguageIdentifier
from bunkhouse.llm.queries import document_languages, read_table
from bunkhouse.llm.sampling import sample_by_label
from tests.llm.corpora import (
    SYLLABLES,
    create_docs_df,
    collect_by_doc_id,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "null text"), ("123", "no letters"), (generate_text(rng, 40), None)]
    return LanguageIdentifier.fit(
        spark.createDataFrame(rows, "text STRING, lang STRING"), updates=120
    )


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    predictions = document_languages(spark, larger_sample_dir).join(
        read_table(spark, larger_sample_dir, "documents"), "doc_id"
    )
    correct = [
        row.lang == row.lang_pred
        for row in predictions.where("held_out").select("lang", "lang_pred").collect()
    ]
    assert len(correct) > 150 and sum(correct) / len(correct) > 0.98


def test_scores_all_bytes_of_long_mixed_language_text(spark, model):
    rng = random.Random(1)
    prefix = generate_text(rng, 30_000, "aa")
    suffix = generate_text(rng, 50_000, "bb")
    ((language, score, shares),) = collect_by_doc_id(
        model.identify(create_docs_df(spark, [prefix + suffix])),
        "lang_pred",
        "score",
        "byte_shares",
    )
    expected_share = len(suffix.encode()) / len((prefix + suffix).encode())
    assert language == "bb" and (score, shares["bb"], shares["aa"]) == pytest.approx(
        (expected_share, expected_share, 1 - expected_share), abs=0.02
    )


def test_byte_labels_locate_language_boundary(spark, model):
    prefix = "kalo mina " * 20
    suffix = "приветда кому " * 20
    null_runs, runs, short_runs = collect_by_doc_id(
        model.label_bytes(create_docs_df(spark, [None, prefix + suffix, "kalo"])),
        "lang_runs",
    )
    (_, _, boundary), _ = runs
    assert (
        runs == [("aa", 0, boundary), ("cc", boundary, len((prefix + suffix).encode()))]
        and abs(boundary - 200) < 40
    )
    assert (null_runs, short_runs) == ([], [("aa", 0, 4)])


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    mixed_text = "".join(
        generate_text(random.Random(2), 200, language)
        .encode()[:900]
        .decode(errors="ignore")
        for language in SYLLABLES
    )
    docs = create_docs_df(spark, [None, "", "12 🌱 !", "привет", mixed_text])
    assert model.languages == list(SYLLABLES)
    assert (
        collect_by_doc_id(model.identify(docs), "lang_pred", "score", "byte_shares")[:3]
        == [("und", 0, {})] * 3
    )
    assert collect_by_doc_id(model.keep_identified(docs), "text") == ["привет"]


def test_score_is_independent_of_other_texts_in_batch(spark, model):
    single_scores = collect_by_doc_id(
        model.identify(create_docs_df(spark, ["ka ö"])), "score"
    )
    batch_scores = collect_by_doc_id(
        model.identify(create_docs_df(spark, ["да", "ka ö", "pf"]).coalesce(1)), "score"
    )
    assert single_scores[0] == pytest.approx(batch_scores[1], abs=1e-6)


@pytest.mark.parametrize(("label", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_fit_handles_zero_or_one_language(spark, label, expected):
    docs = spark.createDataFrame(
        [(1, "kalo", label)], "doc_id BIGINT, text STRING, lang STRING"
    )
    model = LanguageIdentifier.fit(docs)
    assert collect_by_doc_id(model.identify(docs), "lang_pred", "score") == [expected]
    assert collect_by_doc_id(
        model.keep_identified(create_docs_df(spark, ["kalo", "12", None])), "text"
    ) == ["kalo"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id", "repeat(concat(id, ' '), 50) AS text", "id < 3 AS label"
    )
    first, second = (
        sample_by_label(df.select("id", "text"), df.select("id", "label"), 20, 30)
        for df in (docs, docs.repartition(7))
    )
    assert first == second and [
        (len(stratum.texts), stratum.rows) for stratum in first.values()
    ] == [(20, 497), (3, 3)]
    assert {len(text) for text in first[False].texts} == {30}
