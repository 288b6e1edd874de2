"""Parses a SentencePiece model file into numpy lookup tables for encoding and decoding."""

import struct
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from bunkhouse.llm.arrays import GOLDEN_RATIO_64, SortedHashIndex

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _DUMMY_PREFIX = 3, 24, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_SURFACE_FORM = " ⁇ "
_CODE_POINTS = 0x110000
_TABLE_BITS = 20


class PieceModel:
    """A unigram or BPE model. In its lookup tables, id -1 is a sentinel for no piece and has a score of -inf."""

    def __init__(self, model_proto: bytes) -> None:
        self.normalizer = SentencePieceProcessor(model_proto=model_proto)
        model = _fields(model_proto)
        trainer_spec, normalizer_spec = (
            _fields(b"".join(model[field])) for field in (_TRAINER, _NORMALIZER)
        )
        entries = [_fields(entry) for entry in model[_PIECES]]
        texts = [entry[_PIECE_TEXT][0].decode() for entry in entries]
        types = [_last_or_default(entry[_PIECE_TYPE], _NORMAL) for entry in entries]
        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if types[piece_id] == _NORMAL
        }
        model_type = _last_or_default(trainer_spec[_MODEL_TYPE], _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _last_or_default(
            trainer_spec[_SPACE_AS_SUFFIX], False
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported."
            )
        if not set(types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        } or not ids.keys() >= set("".join(ids)):
            raise ValueError(
                "Pieces must not be user-defined or unused, or hold characters that are not pieces."
            )

        self.adds_space = bool(_last_or_default(normalizer_spec[_DUMMY_PREFIX], True))
        self.unknown_id = types.index(_UNKNOWN)
        self.byte_ids = np.array(
            sorted(np.flatnonzero(np.equal(types, _BYTE)), key=texts.__getitem__),
            np.int32,
        )
        self.surfaces = pa.array(
            list(map(_surface_form, texts, types)), pa.large_binary()
        )
        self.longest = max(map(len, ids))
        self.scores = np.full(len(texts) + 1, -np.inf)
        for piece_id in ids.values():
            (self.scores[piece_id],) = struct.unpack(
                "<f", _last_or_default(entries[piece_id][_PIECE_SCORE], bytes(4))
            )
        self.hashes = np.array(list(map(_hash, texts)), np.uint64)
        self.keys = SortedHashIndex(self.hashes)

        self._known = np.zeros(_CODE_POINTS, bool)
        self._known[code_points("".join(ids))] = True
        self._adjacent = np.zeros(1 << _TABLE_BITS, bool)
        bigrams = code_points(
            "".join(
                {first + second for text in ids for first, second in pairwise(text)}
            )
        )
        self._adjacent[_pair_slots(bigrams[::2], bigrams[1::2])] = True
        self.merges = MergeRules(self, texts, ids) if model_type == _BPE else None

    def may_join(self, text: np.ndarray) -> np.ndarray:
        """Return whether a piece may span each pair of adjacent code points. May give false positives."""
        in_vocab = self._known[text]
        return (
            in_vocab[:-1]
            & in_vocab[1:]
            & self._adjacent[_pair_slots(text[:-1], text[1:])]
        )


class MergeRules:
    """Determines which pieces may be adjacent in a BPE model, whose scores rank merges and cannot be summed.

    A piece sequence is the BPE encoding of its text if and only if the same holds for every adjacent
    pair on its own. Disallowing all other transitions therefore leaves one path: the model's encoding.
    """

    def __init__(
        self, model: PieceModel, texts: Sequence[str], ids: dict[str, int]
    ) -> None:
        self._model = model
        self._shifts = GOLDEN_RATIO_64 ** np.array(list(map(len, texts)), np.uint64)
        # For each piece and merge step: the first and last sub-pieces, and the score of the next merge.
        self._firsts, self._lasts = np.zeros((2, len(texts) * model.longest), np.int32)
        self._next_scores = np.full(len(texts) * model.longest, -np.inf)
        self._verdicts = np.empty(0, np.int64)
        scores = {text: float(model.scores[piece_id]) for text, piece_id in ids.items()}
        for text, piece_id in ids.items():
            parts = list(text)
            for step in range(piece_id * model.longest, (piece_id + 1) * model.longest):
                self._firsts[step], self._lasts[step] = ids[parts[0]], ids[parts[-1]]
                merge_scores = [
                    scores.get(left + right, -np.inf) for left, right in pairwise(parts)
                ]
                self._next_scores[step] = best_score = max(
                    merge_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) > 1:
                model.scores[piece_id] = -np.inf

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE keeps the boundary in each pair of pieces. Results are cached in a fixed-size table."""
        if not len(self._verdicts):
            self._verdicts = np.full(1 << _TABLE_BITS, -1)
        slots = _pair_slots(left.view(np.uint32), right.view(np.uint32))
        keys = left.astype(np.int64) << 31 | right
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        entries[misses] = self._verdicts[slots[misses]] = keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in score order and check that no cross-boundary merge takes priority."""
        model = self._model
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * model.longest
        right = right * model.longest
        while len(pending):
            before = self._lasts[left]
            after = self._firsts[right]
            cross_score = model.scores[
                model.keys.find(
                    model.hashes[before] * self._shifts[after] + model.hashes[after]
                )
            ]
            left_score = self._next_scores[left]
            right_score = self._next_scores[right]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return is_valid


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string hashes to zero."""
    return (hashes + (characters + 1)) * GOLDEN_RATIO_64


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * int(GOLDEN_RATIO_64) % 2**64
    return value


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(0x85EBCA6B) + second) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - _TABLE_BITS)


def _surface_form(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {
        _NORMAL: text.replace(SPACE_MARK, " "),
        _UNKNOWN: _UNKNOWN_SURFACE_FORM,
        _CONTROL: "",
    }[kind].encode()


def _last_or_default(values: list, default: object) -> object:
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field].append(read_varint())
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field].append(message[offset : offset + length])
            offset += length
    return fields
