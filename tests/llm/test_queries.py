"""Shared tests for all queries, operators and stages: SQL parity, empty input and passthrough columns."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bunkhouse.llm import queries, queries_sql
from bunkhouse.llm.decontamination import find_contamination
from bunkhouse.llm.language_id import LanguageIdentifier
from bunkhouse.llm.pseudonyms import pseudonymize
from bunkhouse.llm.secret_scan import scan_secrets
from bunkhouse.llm.toxicity import ToxicityClassifier
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    SYLLABLES,
    assert_matches_sql,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
    write_test_corpus,
)

QUERIES_WITH_SQL = [
    "benchmark_contamination",
    "nearest_embeddings",
    "near_duplicate_components",
]
PER_DOCUMENT_QUERIES = [
    "pseudonymized_documents",
    "document_languages",
    "document_secrets",
    "document_toxicity",
    "document_tokens",
]
OPERATORS = {
    "pii": lambda docs: pseudonymize(docs, "made-up key"),
    "score": lambda docs: LanguageIdentifier.fit(docs).identify(docs),
    "secrets": lambda docs: scan_secrets(docs, owner="source", repository="doc_id"),
    "n_flagged": lambda docs: ToxicityClassifier.fit(docs, docs, label="n_chars").score(
        docs
    ),
    "spans": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "token_ids": lambda docs: queries.load_tokenizer(docs.sparkSession).encode(docs),
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "found",
    "values",
    "owner",
    "suspect",
    "live",
    "label",
    "key",
    "c0",
    "text_hash",
    "a.b `c`",
]


@pytest.fixture(scope="module")
def clashing(spark):
    """Return duplicated edge-case documents and a null row, plus columns that collide with operators' internal names."""
    rows = [
        (doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    )
    return docs.select("*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize(
    "name", [*PER_DOCUMENT_QUERIES, "document_likelihoods", "archived_pages"]
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert rows_of(getattr(queries, name)(spark, empty_corpus)) == []


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_input_and_overwrites_only_output_columns(clashing, result):
    annotated_df = OPERATORS[result](clashing.withColumn(result.upper(), lit("mine")))
    num_input_cols = len(clashing.columns)
    column_names = [name.lower() for name in annotated_df.columns]
    assert (
        column_names[:num_input_cols] == clashing.columns
        and column_names.count(result) == 1
    )
    rows = rows_of(annotated_df)
    assert Counter(row[:num_input_cols] for row in rows) == Counter(
        rows_of(clashing)
    ) and all("mine" not in row for row in rows)


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [10, 11, 17, 23, 23])),
)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, clashing, odd_corpus, stage, rows
):
    docs = clashing.withColumns(
        {
            name: lit(0)
            for name in ("score", "lang_pred", "component_id", "n_hit", "secrets")
        }
    )
    result = stage(spark, docs, odd_corpus)
    assert (
        result.drop("token_ids", "n_tokens", "lossless").dtypes == docs.dtypes
        and len(rows_of(result)) == rows
    )


def test_pipeline_returns_no_rows_for_empty_tables(spark, empty_corpus):
    assert rows_of(corpus_pipeline.run(spark, empty_corpus)) == []


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        (generate_text(rng, 120, language), language)
        for language in SYLLABLES
        for _ in range(6)
    ]
    benchmark_text = generate_text(rng, 30)
    # This is a fake credential for testing.
    text_with_secret = f'{generate_text(rng, 80)} token = "0f1e2d3c4b5a69788796a5b4"'
    dirty_texts = [
        text_with_secret,
        f"{generate_text(rng, 80)} {benchmark_text.upper()}",
        clean_docs[0][0],
        apply_random_edits(rng, clean_docs[1][0], 1),
        "12 34 !?",
        None,
    ]
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(
            clean_docs + [(t, None) for t in dirty_texts]
        )
    ]
    result = corpus_pipeline.run(
        spark,
        write_test_corpus(
            tmp_path / "in", documents=rows, benchmark=[(1, benchmark_text)]
        ),
        str(tmp_path),
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert [sorted(rows_of(stage_df, "doc_id")) for stage_df in stage_dfs] == [
        [(doc_id,) for doc_id in range(expected_count)]
        for expected_count in (22, 20, 19, 19, 19)
    ]
    assert all(
        stage_df.columns == SCHEMAS["documents"].names for stage_df in stage_dfs[:-1]
    )
    expected_texts = [
        *(text for text, _ in clean_docs),
        text_with_secret.replace("0f1e2d3c4b5a69788796a5b4", "[SECRET]"),
    ]
    assert collect_by_doc_id(
        queries.load_tokenizer(spark).decode(result), "decoded", "n_chars"
    ) == [(text, len(text)) for text in expected_texts]
