"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Each task hashes its documents' n-grams,
probes the index and verifies every hit against the actual words, so documents are never shuffled and
hash collisions cannot cause false positives. Matching ignores ASCII case and punctuation.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    substring,
    when,
    zip_with,
)

from bunkhouse.llm.arrays import SortedHashIndex
from bunkhouse.llm.rows import MEGABYTE, annotate, pack, unpack
from bunkhouse.llm.words import Words, build_normalization_table
from bunkhouse.storage.scratch import checkpoint

WINDOW_WORDS = 10

_FOLDING = build_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, words: BIGINT>>"
)
_RESULT_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Items are indexed as n-grams of ``window``
    words, and a shorter item as a single n-gram. ``n_hit`` counts the document words covered by a
    matching n-gram. ``spans`` are the contiguous runs of those words, with ``start`` and exclusive
    ``end`` in code points. ``item_ids`` are the distinct ids of the matched items, sorted as strings.

    Null or empty text in either table has no words. Items with a null id still match but are omitted
    from ``item_ids``. At most ``broadcast_bytes`` of benchmark text are broadcast at once; a larger
    benchmark is split into chunks of that size, each requiring one pass over the documents.
    """
    spark = docs_df.sparkSession
    annotated_df = docs_df.withColumns(
        {"item_ids": array().cast("ARRAY<STRING>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for chunk_idx, items in enumerate(_chunk_benchmark(benchmark, broadcast_bytes)):
        index = spark.sparkContext.broadcast(_NgramIndex(items, window))
        annotated_df = annotate(
            checkpoint(annotated_df) if chunk_idx else annotated_df,
            [text, "item_ids", "spans"],
            lambda *columns, index=index: _merge_hits(index.value, *columns),
            _RESULT_SCHEMA,
        )
    return annotated_df


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, keeping the original columns."""
    return unpack(
        find_contamination(pack(docs_df, text), benchmark, **options).where(
            "n_hit = 0"
        ),
        text,
    )


def cut_contamination(
    docs_df: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: int
) -> DataFrame:
    """Remove contaminated spans from the text, keeping all rows and the original columns. Null text stays null."""
    cleaned_text = when(
        col("text").isNotNull(), _remove_spans(col("text"), col("spans"))
    )
    return unpack(
        find_contamination(pack(docs_df, text), benchmark, **options).withColumn(
            "text", cleaned_text
        ),
        text,
    )


class _NgramIndex:
    """Hash index of benchmark n-grams, with the words needed to verify matches."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        self.words = Words.of(
            pa.array([text for _, text in items], pa.large_binary()), _FOLDING
        )
        self.lengths = np.minimum(self.words.counts, window)
        starts, hashes, _ = self.words.windows(window)
        self.hashes = SortedHashIndex(hashes)
        self.firsts = starts[self.hashes.order].astype(np.int32)

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the document index, start word index, length and item ids of each verified n-gram match."""
        lengths = set(np.unique(self.lengths).tolist())
        ids_by_phrase: dict[bytes, frozenset] = {}
        for length, hashes in words.window_hashes(max(lengths, default=0)):
            if length not in lengths:
                continue
            starts, positions = self.hashes.probe(hashes)
            doc_indices = words.texts_of(starts)
            in_bounds = starts + length <= words.offsets[doc_indices + 1]
            for doc_idx, start, position in zip(
                doc_indices[in_bounds].tolist(),
                starts[in_bounds].tolist(),
                positions[in_bounds].tolist(),
            ):
                phrase = words.phrase(start, length)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(phrase, position)
                if ids_by_phrase[phrase]:
                    yield doc_idx, start, length, ids_by_phrase[phrase]

    def _items_with(self, phrase: bytes, position: int) -> frozenset:
        keys = self.hashes.keys
        starts = self.firsts[position : np.searchsorted(keys, keys[position], "right")]
        return frozenset(
            self.item_ids[item_idx]
            for start, item_idx in zip(starts, self.words.texts_of(starts))
            if self.words.phrase(start, self.lengths[item_idx]) == phrase
        )


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in chunks of at most ``max_bytes``.

    An oversized item gets its own chunk. An empty benchmark yields one empty chunk.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    chunk, chunk_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += len(text) + len(item_id or "")
    yield chunk


def _merge_hits(
    index: _NgramIndex,
    texts: pa.Array,
    previous_ids: pa.Array,
    previous_spans: pa.Array,
) -> tuple:
    """Merge the matches from one benchmark chunk with those from previous chunks."""
    words = Words.of(texts, _FOLDING)
    ranges_by_doc = defaultdict(list)
    id_sets_by_doc = defaultdict(set)
    for doc_idx, start, length, matched_ids in index.hits(words):
        ranges_by_doc[doc_idx].append((start - words.offsets[doc_idx], length))
        id_sets_by_doc[doc_idx].add(matched_ids)
    item_ids = previous_ids.to_pylist()
    spans = previous_spans.to_pylist()
    for doc_idx, word_ranges in ranges_by_doc.items():
        item_ids[doc_idx] = sorted(
            set(item_ids[doc_idx]).union(*id_sets_by_doc[doc_idx]) - {None}
        )
        spans[doc_idx] = _build_spans(
            words,
            doc_idx,
            word_ranges
            + [(span["first_word"], span["words"]) for span in spans[doc_idx]],
        )
    return (
        words.counts,
        [sum(span["words"] for span in doc_spans) for doc_spans in spans],
        item_ids,
        spans,
    )


def _build_spans(
    words: Words, text: int, word_ranges: list[tuple[int, int]]
) -> list[dict[str, int]]:
    word_starts, lengths = np.array(sorted(word_ranges)).T
    running_max_end = np.maximum.accumulate(word_starts + lengths)
    is_span_start = np.append(True, word_starts[1:] > running_max_end[:-1])
    word_starts, word_ends = (
        word_starts[is_span_start],
        running_max_end[np.roll(is_span_start, -1)],
    )

    byte_offset = words.byte_offsets[text]
    word_offset = words.offsets[text]
    doc_bytes = np.frombuffer(words.folded, np.uint8)[
        byte_offset : words.byte_offsets[text + 1]
    ]
    continuation_offsets = np.flatnonzero(doc_bytes >> 6 == 0b10)
    byte_bounds = (
        np.stack(
            [
                words.starts[word_offset + word_starts],
                words.ends[word_offset + word_ends - 1],
            ]
        )
        - byte_offset
    )
    starts, ends = byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
    return [
        {
            "start": start,
            "end": end,
            "first_word": word_start,
            "words": word_end - word_start,
        }
        for start, end, word_start, word_end in zip(
            starts, ends, word_starts, word_ends
        )
    ]


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return array_join(clean_segments, "")
