"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        [
            ("doc_id", _ID),
            ("text", _TEXT),
            ("lang", _TEXT),
            ("source", _TEXT),
            ("n_chars", _ID),
        ]
    ),
    "labels": pa.schema([("doc_id", _ID), ("toxic", pa.int32())]),
    "benchmark": pa.schema([("item_id", _ID), ("text", _TEXT)]),
    "embeddings": pa.schema([("vec_id", _ID), ("embedding", pa.list_(pa.float32()))]),
    "pages": pa.schema([("page_id", _ID), ("url", _TEXT), ("html", _TEXT)]),
}

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "te", "wa", "ho"],
    "bb": ["sch", "ung", "ver", "ätz", "ich", "pf", "ber", "ö"],
    "cc": ["при", "вет", "да", "нь", "ко", "му", "ли", "ще"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "A",
    "É é",
    "12 34 !?",
    "🌱 \x00 🌱",
    "no break",
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate a text of random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", generate_text(rng, 1)])
    return " ".join(words)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` (sequential from 0) and ``text`` columns."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")


def collect_by_doc_id(result: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by ``doc_id``."""
    rows = sorted(result.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_test_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a corpus directory and return its path. Unspecified tables are written empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result matches the DuckDB result of ``sql`` on a corpus directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_same_rows(result.toArrow(), connection.sql(sql).to_arrow_table())
