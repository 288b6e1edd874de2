"""SentencePiece encoding with a batched Viterbi search, and the corresponding decoding.

Each task splits its texts into words at boundaries that no piece can span, and encodes each distinct
word once. Words of equal length are batched: at each position, the hashes of the substrings ending
there are looked up in the sorted piece keys, and a vectorised argmax selects the backpointers. The
sentencepiece package is only used to normalise the text. Documents are never shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from bunkhouse.llm.arrays import lengths_to_offsets, concat_ranges
from bunkhouse.llm.piece_model import PieceModel, code_points, extend_hashes
from bunkhouse.llm.rows import (
    MEGABYTE,
    annotate,
    to_binary_array,
    to_python_strings,
    texts_to_bytes,
)
from bunkhouse.storage import files

_WORD_BATCH_SIZE = 8192
_NO_PIECE = -1


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer backed by a broadcast ``PieceModel``. Its token ids match those of the sentencepiece package."""

    model: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceTokenizer":
        """Load and broadcast a unigram or BPE ``.model`` file. Executors do not need access to the file."""
        return cls(
            spark.sparkContext.broadcast(PieceModel(files.read_bytes(spark, path)))
        )

    def encode(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``lossless``, which is true if the ids decode to the original text.

        No BOS or EOS token is added. Unknown characters use byte fallback, or the unknown piece if the
        model has no byte pieces. Normalisation is not reversible, and the distinction between
        ``▁`` and a space is lost. Empty text has no tokens; null text gives null in all three columns.
        """
        result_schema = "token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN"
        return annotate(
            docs,
            [text],
            partial(_encode_and_check, self.model),
            result_schema,
            MEGABYTE,
        )

    def decode(self, df: DataFrame, *, ids: str = "token_ids") -> DataFrame:
        """Decode the token ids into a ``decoded`` column, which is null if the id array is null.

        Control pieces are dropped. Null and out-of-vocabulary ids are treated as the unknown piece, and
        invalid UTF-8 bytes are replaced with U+FFFD.
        """
        model = self.model
        return annotate(
            df,
            [ids],
            lambda id_lists: [_decode(model.value, id_lists)],
            "decoded STRING",
        )


def _encode_and_check(
    model: Broadcast, texts: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array]:
    ids = _encode(model.value, texts)
    return ids, pc.list_value_length(ids), pc.equal(_decode(model.value, ids), texts)


def _encode(model: PieceModel, texts: pa.Array) -> pa.Array:
    normalized = [model.normalizer.normalize(text) for text in to_python_strings(texts)]
    text_offsets = lengths_to_offsets(np.array(list(map(len, normalized))))
    characters = code_points("".join(normalized))
    is_boundary = np.ones(len(characters) + 1, bool)
    is_boundary[1:-1] = ~model.may_join(characters)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(characters, word_offsets).dictionary_encode()

    data, byte_offsets = texts_to_bytes(words.dictionary)
    ids, id_offsets = _encode_words(
        model, data.view(np.uint32), byte_offsets // characters.itemsize
    )
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(id_offsets)[word_indices]
    ids = ids[concat_ranges(id_offsets[word_indices], token_counts)]
    offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(word_offsets, text_offsets)
    ]
    if not len(model.byte_ids):
        ids, offsets = _collapse_unknown_runs(ids, offsets, model.unknown_id)
    return pa.LargeListArray.from_arrays(offsets, ids, mask=texts.is_null())


def _encode_words(
    model: PieceModel, characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the offsets of each word's ids."""
    lengths = np.diff(offsets)
    pieces = np.empty(len(characters), np.int32)
    for length in np.unique(lengths):
        starts = offsets[:-1][lengths == length]
        for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
            positions = (
                starts[batch_start : batch_start + _WORD_BATCH_SIZE]
                + np.arange(length)[:, None]
            )
            pieces[positions] = _viterbi(model, characters[positions])

    # Each unknown character forms its own word. These are the only words with no piece at their last position.
    unknown = offsets[1:][pieces[offsets[1:] - 1] == _NO_PIECE] - 1
    pieces[unknown] = model.unknown_id
    counts = (pieces != _NO_PIECE).astype(np.int64)
    if not len(model.byte_ids):
        return np.repeat(pieces, counts), lengths_to_offsets(counts)[offsets]
    encoded = [chr(character).encode() for character in characters[unknown]]
    counts[unknown] = list(map(len, encoded))
    ids = np.repeat(pieces, counts)
    positions = lengths_to_offsets(counts)
    ids[concat_ranges(positions[unknown], counts[unknown])] = model.byte_ids[
        np.frombuffer(b"".join(encoded), np.uint8)
    ]
    return ids, positions[offsets]


def _viterbi(model: PieceModel, words: np.ndarray) -> np.ndarray:
    """Return the piece ending at each position on each word's best path, or ``_NO_PIECE`` if there is none.

    ``words`` is indexed by (position, word). Ties are broken in favour of the longer last piece.
    """
    length, n_words = words.shape
    word_indices = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    last_piece = np.full((length + 1, n_words), _NO_PIECE, np.int32)
    backpointers = np.zeros((length + 1, n_words), np.int64)
    hashes = np.zeros((length, n_words), np.uint64)
    for end in range(1, length + 1):
        starts = slice(max(0, end - model.longest), end)
        hashes[starts] = extend_hashes(hashes[starts], words[end - 1])
        matched, key_indices = model.keys.probe(hashes[starts].ravel())
        pieces = model.keys.order[key_indices]
        if model.merges:
            prev_pieces = last_piece[starts].ravel()[matched]
            allowed = prev_pieces == _NO_PIECE
            non_initial = np.flatnonzero(~allowed)
            allowed[non_initial] = model.merges.allow(
                prev_pieces[non_initial], pieces[non_initial]
            )
            matched = matched[allowed]
            pieces = pieces[allowed]
        path_scores = np.full(hashes[starts].shape, -np.inf)
        candidates = np.full(path_scores.shape, _NO_PIECE, np.int32)
        path_scores.ravel()[matched] = (
            best_scores[starts].ravel()[matched] + model.scores[pieces]
        )
        candidates.ravel()[matched] = pieces
        best_starts = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end] = (
            path_scores[best_starts, word_indices],
            candidates[best_starts, word_indices],
        )
        backpointers[end] = starts.start + best_starts

    path = np.full(words.shape, _NO_PIECE, np.int32)
    ends = np.full(n_words, length)
    while len(word_indices):
        path[ends - 1, word_indices] = last_piece[ends, word_indices]
        ends = backpointers[ends, word_indices]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return path


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown tokens within each text into a single token."""
    is_repeat = np.append((ids == unknown_id) & (np.roll(ids, 1) == unknown_id), False)
    is_repeat[offsets] = False
    keep_indices = np.flatnonzero(~is_repeat[:-1])
    return ids[keep_indices], np.searchsorted(keep_indices, offsets)


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, byte_offsets = texts_to_bytes(model.surfaces.take(ids))
    text_offsets = byte_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    # Strip the model's dummy prefix space from the first non-empty piece, unless it is a byte or unknown piece.
    first_pieces = np.append(ids, model.unknown_id)[
        np.searchsorted(byte_offsets, text_offsets[:-1], "right") - 1
    ]
    has_dummy_prefix = model.adds_space & ~np.isin(
        first_pieces, [model.unknown_id, *model.byte_ids]
    )
    decoded = to_python_strings(to_binary_array(data, text_offsets))
    texts = [
        text.removeprefix(" ") if has_prefix else text
        for text, has_prefix in zip(decoded, has_dummy_prefix)
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
