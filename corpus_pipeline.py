"""Five-stage pipeline from raw documents to training tokens. Each stage processes the previous stage's full output.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory. All but the
last preserve their input columns, regardless of column names. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.llm.decontamination import drop_contaminated
from bunkhouse.llm.jaccard_join import JaccardJoin
from bunkhouse.llm.language_id import LanguageIdentifier
from bunkhouse.llm.queries import load_tokenizer, read_table
from bunkhouse.llm.secret_scan import redact_secrets
from bunkhouse.storage.results import save_table
from bunkhouse.storage.scratch import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and keep texts whose predicted language has probability above 0.5.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes its row from training;
    if no row is labeled, all remaining texts are kept. Duplicate rows are all kept or all dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates, only once if its row is repeated.

    Texts without words and rows with a null id are not clustered and are kept.
    """
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials found in only a few sources, leaving widely copied examples intact. No rows are dropped.

    ``n_chars`` is updated when the text changes. Null sources count as one source, and a null text stays null.
    """
    return redact_secrets(docs, owner="source", repository="doc_id", length="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding or replacing ``token_ids``, ``n_tokens`` and ``lossless`` (null for a null text)."""
    return load_tokenizer(spark).encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_live_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next stage.

    Outputs are stored by stage name under ``out_dir``, or in the shared checkpoint directory by default.
    """
    base_dir = out_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
