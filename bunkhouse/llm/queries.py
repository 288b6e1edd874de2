"""Queries that apply each operator to the full tables of a corpus directory, called as (spark, data_dir).

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
Queries that train a model hold out one fold of the documents so that the model can be evaluated from the result.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from bunkhouse.llm.decontamination import find_contamination
from bunkhouse.llm.jaccard_join import JaccardJoin
from bunkhouse.llm.language_id import LanguageIdentifier
from bunkhouse.llm.language_model import LanguageModel
from bunkhouse.llm.pieces import PieceTokenizer
from bunkhouse.llm.pseudonyms import pseudonymize
from bunkhouse.llm.secret_scan import BASE_KINDS, scan_secrets
from bunkhouse.llm.top_k import top_k_search
from bunkhouse.llm.toxicity import ToxicityClassifier
from bunkhouse.llm.warc import read_archive, write_archive
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize, create_scratch_folder

# Session config for the pseudonymization key. The default key is public and only suitable for trial runs.
PSEUDONYM_SECRET = "spark.bunkhouse.pseudonymSecret"

_PUBLIC_KEY = "not a secret"
_TOXIC_FROM = 0.3
# Pages have no capture timestamp. A fixed one keeps the output byte-identical across runs.
_CAPTURED_AT = datetime(1970, 1, 1)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    docs = _read_documents(spark, data_dir, "text")
    result_df = pseudonymize(docs, spark.conf.get(PSEUDONYM_SECRET, _PUBLIC_KEY))
    return result_df.select(
        "doc_id",
        "text",
        _array_size("pii").alias("n_pii"),
        _format_spans(col("pii")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents with one of five folds held out."""
    is_held_out = _in_fold(0, 5)
    model = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").where(~is_held_out)
    )
    scored_df = model.identify(_read_documents(spark, data_dir, "text"))
    byte_share = coalesce(try_element_at("byte_shares", "lang_pred"), lit(0.0))
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        byte_share.alias("byte_share"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets in each document, treating the document as a repository owned by its source.

    For base kinds the span covers the full match, so an assignment's span starts at the name being assigned.
    """
    scanned_df = scan_secrets(
        _read_documents(spark, data_dir, "text", "source"),
        owner="source",
        repository="doc_id",
    )

    def build_span(finding: Column, index: Column) -> Column:
        start = when(
            finding["kind"].isin(*BASE_KINDS), finding["match_start"]
        ).otherwise(finding["start"])
        fields = (
            finding[name].alias(name) for name in ("kind", "end", "verdict", "owners")
        )
        return struct(start.alias("start"), index.alias("place"), *fields)

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    return scanned_df.withColumn(
        "secrets", sort_array(transform("secrets", build_span))
    ).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_secrets("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
        _format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        _format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
        coalesce(array_max("secrets.owners"), lit(0)).alias("most_owners"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training the language model with one of five folds held out."""
    docs = _read_documents(spark, data_dir, "text")
    is_held_out = _in_fold(1, 5)
    scored_df = LanguageModel.fit(docs.where(~is_held_out)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labelled documents with one of four folds held out."""
    is_held_out = _in_fold(2, 4)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", "toxic")
    )
    model = ToxicityClassifier.fit(read_table(spark, data_dir, "documents"), labels_df)
    scored_df = model.score(_read_documents(spark, data_dir, "text"))
    predicted = (col("score") >= _TOXIC_FROM).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_flagged",
        "n_windows",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir, "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = load_tokenizer(spark, model_path).encode(
        _read_documents(spark, data_dir, "text")
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "lossless")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        embeddings_df, embeddings_df.where(col("vec_id") % 50 == 0), k=5
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata for each page."""
    archive_dir = out_dir or create_scratch_folder(spark)
    write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=_CAPTURED_AT
    )
    records_df = materialize(
        read_archive(spark, archive_dir, payloads=False).drop("file", "url", "payload")
    )
    responses_df = (
        records_df.where("record_type = 'response'")
        .select("record_id", "page_id")
        .toDF("refers_to", "original")
    )
    return lookup_join(
        records_df, responses_df, "refers_to", "left", spread_by=["record_id"]
    ).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original").alias("refers_to"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTokenizer:
    """The given model, or ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return PieceTokenizer.load(
        spark, model_path or f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", *columns)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
