"""Tests that token IDs match the sentencepiece package and decode back to the original text."""

import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from bunkhouse.llm.pieces import PieceTokenizer
from bunkhouse.llm.queries import document_tokens, load_tokenizer, read_table
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_by_doc_id,
    generate_text,
)

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


def write_model(path, model_type, scores):
    """Write a minimal SentencePiece model from synthetic piece scores, without byte pieces, and return its path."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((text, score, 1) for text, score in scores.items()),
    ]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )
    return str(path)


def test_sample_documents_match_sentencepiece_without_shuffle(
    spark, library, larger_sample_dir
):
    texts = collect_by_doc_id(read_table(spark, larger_sample_dir, "documents"), "text")
    result = document_tokens(spark, larger_sample_dir)
    assert collect_by_doc_id(result, "token_ids", "n_tokens", "lossless") == [
        (ids, len(ids), True) for ids in library.encode(texts)
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_edge_cases_and_random_piece_sequences_match_sentencepiece(
    spark, library, tokenizer
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 70 + "a" + " " * 33,
        "=" * 99,
        "<s> <0x41> 𪚥\U0010ffff",
        generate_text(rng, 50_000, "bb"),
    ]
    texts += [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=12))
        for _ in range(3000)
    ]
    encoded = collect_by_doc_id(
        tokenizer.encode(create_docs_df(spark, [*texts, "a▁b", None])),
        "token_ids",
        "lossless",
    )
    assert encoded == [
        *((ids, True) for ids in library.encode(texts)),
        (library.encode("a b"), False),
        (None, None),
    ]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_models_with_arbitrary_scores_and_unknown_characters(spark, tmp_path, kind):
    rng = random.Random(kind)
    pieces = [
        *"▁abc",
        *(
            rng.choice(["▁", ""]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(90)
        ),
    ]
    path = write_model(
        tmp_path / "made_up.model",
        kind,
        {piece: -rng.randrange(1, 2**14) / 1024 for piece in pieces},
    )
    texts = [
        "".join(rng.choices("aaabbcc  ?", k=rng.randint(0, 25))) for _ in range(1000)
    ]
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = PieceTokenizer.load(spark, path)
    result = tokenizer.decode(tokenizer.encode(create_docs_df(spark, texts)))
    assert collect_by_doc_id(result, "token_ids", "decoded") == [
        (ids, reference.decode(ids)) for ids in reference.encode(texts)
    ]


def test_decode_handles_special_and_invalid_token_ids(spark, library, tokenizer):
    (word_id,) = library.encode("word")
    expected = {
        (1, word_id, word_id, 2): "word word",
        (): "",
        (3 + 0x20, word_id): "  word",
        (3 + 0xFF,): "�",
    }
    expected[(None, -5, 10**6)] = " ⁇ " * 3
    tokens_df = spark.createDataFrame(
        list(enumerate([*map(list, expected), None])),
        "doc_id BIGINT, token_ids ARRAY<INT>",
    )
    assert collect_by_doc_id(tokenizer.decode(tokens_df), "decoded") == [
        *expected.values(),
        None,
    ]


def test_rejects_unsupported_model_type(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceTokenizer.load(
            spark, write_model(tmp_path / "made_up.model", WORD, {"a": -1})
        )
