"""Find and remove benchmark text in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The benchmark's word n-gram
hashes are broadcast, every document n-gram is looked up in them, and each hash match is verified by comparing the
words. The documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from statharbor.llm.batches import (
    ARROW_SPANS_TYPE,
    LOWERCASE_ALNUM_TABLE,
    SPANS_TYPE,
    Span,
    TokenizedTexts,
    chunk_rows,
    merge_spans,
    rolling_hashes,
    without_spans,
)
from statharbor.llm.columns import text_bytes, unique_column_name
from statharbor.sources.workspace import materialize

NGRAM_WORDS = 10
# Approximate amount of benchmark text per broadcast. Larger benchmarks are split, with one corpus pass per chunk.
BROADCAST_BYTES = 16 << 20

_BLOOM_FILTER_BITS = 22
_OVERLAP_TYPE = f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"
_ARROW_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": ARROW_SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def _bloom_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BLOOM_FILTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class _WindowSet:
    """Index of benchmark n-grams sorted by hash, each with its item index and byte offsets into `buffer`.

    `sieve` is a Bloom filter that avoids most binary searches.
    """

    widths: list[int]
    sieve: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray
    buffer: bytes
    item_ids: list[str | None]

    @classmethod
    def build(cls, items: pa.Table, window_words: int) -> "_WindowSet":
        words = TokenizedTexts(items["text"].to_pylist(), LOWERCASE_ALNUM_TABLE)
        item, position = words.places()
        width = np.minimum(words.counts, window_words)[item]
        start = np.flatnonzero(position + width <= words.counts[item])
        width = width[start]
        hashes = np.zeros(len(start), np.uint64)
        word_hashes = words.hashes()
        widths = np.unique(width).tolist()
        for n in widths:
            hashes[width == n] = rolling_hashes(word_hashes, n)[start[width == n]]
        entries = np.column_stack(
            [item[start], words.starts[start], words.ends[start + width - 1]]
        ).astype(np.uint32)
        bloom_filter = np.zeros(1 << _BLOOM_FILTER_BITS, bool)
        order = np.argsort(hashes)
        bloom_filter[_bloom_filter_slots(hashes)] = True
        return cls(
            widths,
            bloom_filter,
            hashes[order],
            entries[order],
            words.buffer,
            items["item_id"].to_pylist(),
        )

    def scan(
        self, words: TokenizedTexts
    ) -> tuple[dict[int, list[Span]], dict[int, set[str | None]]]:
        """Return the spans of n-grams found in the benchmark and the matching item ids, both keyed by text index."""
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        ids_by_ngram = {}
        for text_idx, first_word, width, entries in self._hits(words):
            ngram = tuple(
                words.buffer[
                    words.starts[first_word] : words.ends[first_word + width - 1]
                ].split()
            )
            if ngram not in ids_by_ngram:
                matches = (
                    item
                    for item, start, end in entries
                    if tuple(self.buffer[start:end].split()) == ngram
                )
                ids_by_ngram[ngram] = {self.item_ids[item] for item in matches}
            if ids_by_ngram[ngram]:
                position = first_word - int(words.text_offsets[text_idx])
                spans[text_idx].append((position, position + width))
                item_ids[text_idx] |= ids_by_ngram[ngram]
        return spans, item_ids

    def _hits(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield `(text index, first word index, width, matching entries)` for each n-gram whose hash is indexed."""
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = rolling_hashes(word_hashes, width)
            starts = np.flatnonzero(self.sieve[_bloom_filter_slots(hashes)])
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            text_idx = np.searchsorted(words.text_offsets, starts, "right") - 1
            for hit in np.flatnonzero(
                (low < high) & (starts + width <= words.text_offsets[text_idx + 1])
            ):
                yield int(text_idx[hit]), int(starts[hit]), width, self.entries[
                    low[hit] : high[hit]
                ]


def _as_spans(structs: Sequence[dict]) -> list[Span]:
    return [(span["start"], span["end"]) for span in structs]


def _accumulate_overlap(
    text: Column, previous_overlap: Column, broadcast_index: Broadcast
) -> Column:
    """Compute a text's overlap with the broadcast n-gram index and merge it with the results of previous passes."""

    @arrow_udf(_OVERLAP_TYPE)
    def find_overlaps(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
        ngram_index = _WindowSet(**broadcast_index.value)
        overlaps = []
        for rows in chunk_rows(texts):
            words = TokenizedTexts(texts[rows].to_pylist(), LOWERCASE_ALNUM_TABLE)
            spans, item_ids = ngram_index.scan(words)
            for row, (n_words, previous) in enumerate(
                zip(words.counts.tolist(), previous_overlaps[rows].to_pylist())
            ):
                if previous:
                    spans[row] += _as_spans(previous["spans"])
                    item_ids[row].update(previous["item_ids"])
                overlaps.append(
                    (n_words, merge_spans(spans[row]), sorted(item_ids[row] - {None}))
                )
        return pa.array(overlaps, _ARROW_OVERLAP_TYPE)

    return find_overlaps(text, previous_overlap)


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes n-gram overlap between documents and `benchmark(item_id, text)`.

    An n-gram is `window_words` consecutive words of an item. A shorter item forms a single n-gram, and an item without
    words has none. Items that share an id count as one; items with a null id still match but are omitted from
    `item_ids`. Each document row is checked independently on its full text, so null and duplicate ids are allowed and
    a null text never matches. An empty benchmark matches nothing, and an empty input produces an empty output.
    """

    benchmark: DataFrame
    window_words: int = NGRAM_WORDS
    broadcast_bytes: int = BROADCAST_BYTES
    text_column: str = "text"

    def find(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return each row's id, `n_words`, `n_hit`, matched `spans` (half-open word ranges) and sorted `item_ids`."""
        annotated, overlap = self._mark(docs.select(id_column, self.text_column))
        n_hit = aggregate(
            overlap.spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        )
        fields = {
            "n_words": overlap.n_words,
            "n_hit": n_hit,
            "spans": overlap.spans,
            "item_ids": overlap.item_ids,
        }
        return annotated.select(
            id_column, *(field.alias(name) for name, field in fields.items())
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows with no benchmark overlap, preserving all columns."""
        annotated, overlap = self._mark(docs)
        return annotated.filter(size(overlap.spans) == 0).drop(overlap)

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words from the text, preserving all rows and columns. Only the original text is matched."""

        @arrow_udf("binary")
        def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), map(_as_spans, spans.to_pylist()))
            return pa.array(
                [
                    without_spans(text, hits, LOWERCASE_ALNUM_TABLE)
                    for text, hits in pairs
                ],
                pa.binary(),
            )

        annotated, overlap = self._mark(docs)
        cleaned_text = strip_spans(
            col(self.text_column).cast("binary"), overlap.spans
        ).cast("string")
        return annotated.withColumn(self.text_column, cleaned_text).drop(overlap)

    def _mark(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        """Add a temporary overlap column to `docs` and return the DataFrame along with that column."""
        items = self.benchmark.select(
            col("item_id").cast("string"), text_bytes("text").alias("text")
        ).distinct()
        n_chunks = max(
            1,
            math.ceil(
                (items.agg(F.sum(length("text"))).first()[0] or 0)
                / self.broadcast_bytes
            ),
        )
        name = unique_column_name(docs, "overlap")
        annotated = docs.withColumn(name, lit(None).cast(_OVERLAP_TYPE))
        for chunk_id in range(n_chunks):
            chunk = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_chunks)) == chunk_id
            ).toArrow()
            index = docs.sparkSession.sparkContext.broadcast(
                vars(_WindowSet.build(chunk, self.window_words))
            )
            annotated = materialize(annotated, "overlaps") if chunk_id else annotated
            annotated = annotated.withColumn(
                name,
                _accumulate_overlap(text_bytes(self.text_column), col(name), index),
            )
        return annotated, col(name)
