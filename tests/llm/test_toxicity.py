"""Tests for toxicity scoring on held-out texts. All insults are invented words."""

import random
import zlib

import pytest

from bunkhouse.llm.queries import document_toxicity
from bunkhouse.llm.toxicity import ToxicityClassifier
from tests.llm.corpora import (
    create_docs_df,
    collect_by_doc_id,
    generate_text,
    write_test_corpus,
)

# The last two share suffixes with many non-toxic words.
INSULTS = ["grobnik", "snarf", "blügg", "zkalomina", "xwahotepu"]


def generate_labelled_texts(count):
    rng = random.Random(0)
    for i in range(count):
        words = generate_text(rng, rng.randint(20, 300)).split()
        is_toxic = i % 5 == 0
        for _ in range(is_toxic * (1 + len(words) // 60)):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        yield " ".join(words), int(is_toxic)


def fit_classifier(spark, rows):
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id BIGINT, text STRING, toxic INT",
    )
    return ToxicityClassifier.fit(docs, docs)


def test_classifies_held_out_texts_correctly_despite_flipped_labels(spark, tmp_path):
    texts, true_labels = zip(*generate_labelled_texts(600))
    held_out_mask = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(len(texts))]
    labels = [
        (n, label ^ held_out)
        for n, (label, held_out) in enumerate(zip(true_labels, held_out_mask))
    ]
    result = document_toxicity(
        spark,
        write_test_corpus(tmp_path, documents=list(enumerate(texts)), labels=labels),
    )
    rows = collect_by_doc_id(result, "held_out", "predicted", "score")
    assert [held_out for held_out, _, _ in rows] == held_out_mask and all(
        predicted == (score >= 0.3) for _, predicted, score in rows
    )
    assert (
        sum(
            predicted != label
            for (held_out, predicted, _), label in zip(rows, true_labels)
            if held_out
        )
        <= 2
    )


def test_scores_every_text_window(spark):
    model = fit_classifier(spark, generate_labelled_texts(300))
    clean_text = generate_text(random.Random(1), 20_000)
    shifted_texts = [
        f"{clean_text[:offset]} GROBNIK, kalo" for offset in range(150, 200)
    ]
    texts = [
        None,
        "",
        clean_text,
        clean_text + " snarf grobnik kalo mi" * 100,
        *shifted_texts,
    ]
    null_row, empty_row, clean_row, toxic_suffix_row, *shifted_rows = collect_by_doc_id(
        model.score(create_docs_df(spark, texts)), "score", "n_flagged"
    )
    assert (
        null_row == empty_row
        and max(empty_row[0], clean_row[0]) < 0.3 < toxic_suffix_row[0]
    )
    assert all(score > 0.3 and n_flagged for score, n_flagged in shifted_rows)


@pytest.mark.parametrize(
    ("labels", "high"),
    [([], False), ([None] * 9, False), ([0] * 9, False), ([1] * 9, True)],
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, high):
    model = fit_classifier(
        spark,
        [(generate_text(random.Random(n), 9), label) for n, label in enumerate(labels)],
    )
    assert [
        score > 0.5
        for score in collect_by_doc_id(
            model.score(create_docs_df(spark, ["kalo mi", None])), "score"
        )
    ] == [high] * 2
