"""Shared corpus directory fixtures."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
    write_test_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An edge-case corpus with nulls in every non-id column, empty and long texts, duplicates and ties."""
    rng = random.Random(0)
    samples = [
        (generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(8)
    ]
    samples += [
        samples[0],
        (apply_random_edits(rng, samples[1][0], 1), None),
        (generate_text(rng, 20_000), "aa"),
    ]
    texts = [
        *samples,
        *((text, rng.choice(["aa", None])) for text in EDGE_CASE_TEXTS * 2),
    ]
    vectors = [[rng.choice([-0.5, 0, 0.5]) for _ in range(4)] for _ in range(120)]
    vectors[50], vectors[3], vectors[4], vectors[5] = (
        None,
        [1, None, 1, 1],
        [float("nan")] * 4,
        [float("inf")] * 4,
    )
    return write_test_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (n, text, lang, rng.choice(["web", None]), None)
            for n, (text, lang) in enumerate(texts)
        ],
        labels=[(n, rng.choice([0, 0, 1, None])) for n in range(len(texts) + 2)],
        benchmark=[
            (10, samples[2][0][:150]),
            (9, samples[2][0][80:]),
            (3, "a"),
            (4, None),
            (5, "?!"),
            (6, "12, 34"),
        ],
        embeddings=list(enumerate(vectors)),
        pages=[
            (n, rng.choice(["http://a.example/", None]), text)
            for n, (text, _) in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus with empty tables."""
    return write_test_corpus(tmp_path_factory.mktemp("empty_corpus"))
