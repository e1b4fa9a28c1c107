"""Substring deduplication by relative Lempel-Ziv parsing of each document against all earlier documents.

Each document also serves as reference text, split into overlapping blocks so that every word window fits entirely in
one block. A distributed index of window hashes identifies the blocks in which a document may have a long match (an LZ
factor). Those blocks are joined to the document, which is then parsed greedily against them. Hashes only select
candidate blocks; matches are verified word by word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
)

from statharbor.llm.batches import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    CASE_SENSITIVE_TABLE,
    Span,
    TokenizedTexts,
    coalesce_batches,
    merge_spans,
    rebatch_by_bytes,
    rolling_hashes,
    without_spans,
)
from statharbor.llm.columns import text_bytes
from statharbor.sources.workspace import materialize

BLOCK_WORDS = 64
# Bytes of input text per index bucket, or about one million windows.
BUCKET_BYTES = 6 << 20
MAX_WINDOWS_PER_BATCH = 1_500_000

_POSTING_COLUMNS = ("window", "id", "block")


def find_long_matches(
    words: Sequence[bytes], blocks: Sequence[Sequence[bytes]], min_words: int
) -> Iterator[Span]:
    """Yield the spans of matches of at least `min_words` words from a greedy parse of `words` against `blocks`.

    A greedy match can end inside a window that occurs elsewhere in the reference. Parsing therefore resumes at the
    last window that crosses the end of the match and occurs in the reference, or at the match's end if there is none.
    """
    window_index = defaultdict(list)
    for block in blocks:
        for offset, window in enumerate(
            zip(*(block[shift:] for shift in range(min_words)))
        ):
            window_index[window].append((block, offset))
    words = tuple(words)

    def find_match_end(start: int, block: Sequence[bytes], offset: int) -> int:
        length = min_words
        max_length = min(len(words) - start, len(block) - offset)
        while length < max_length and words[start + length] == block[offset + length]:
            length += 1
        return start + length

    start = 0
    while start <= len(words) - min_words:
        if occurrences := window_index.get(words[start : start + min_words]):
            end = max(
                find_match_end(start, block, offset) for block, offset in occurrences
            )
            yield start, end
            overlap_starts = range(end - 1, end - min_words, -1)
            start = next(
                (
                    pos
                    for pos in overlap_starts
                    if words[pos : pos + min_words] in window_index
                ),
                end,
            )
        else:
            start += 1


def _build_postings(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Build one posting (window hash, document id, block number) per window."""
    words = TokenizedTexts(batch["text"].to_pylist(), CASE_SENSITIVE_TABLE)
    text_indices, positions = words.places()
    window_starts = np.flatnonzero(positions + min_words <= words.counts[text_indices])
    window_hashes = rolling_hashes(words.hashes(), min_words)[window_starts].view(
        np.int64
    )
    blocks = (positions[window_starts] // BLOCK_WORDS).astype(np.int32)
    return pa.record_batch(
        [window_hashes, batch["id"].to_numpy()[text_indices[window_starts]], blocks],
        names=_POSTING_COLUMNS,
    )


def _link_to_previous_postings(postings: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Flag the first posting of each window and link each later document to the previous one with that window.

    Any earlier occurrence is a valid reference. Using the nearest one avoids skew: a passage shared by a million
    documents forms a chain in which no block is requested more often than any other.
    """
    windows, ids, blocks = (postings[name].to_numpy() for name in _POSTING_COLUMNS)
    order = np.argsort(windows)
    equals_next = np.diff(windows[order]) == 0
    duplicates = order[np.append(equals_next, False) | np.append(False, equals_next)]
    duplicates = duplicates[
        np.lexsort((blocks[duplicates], ids[duplicates], windows[duplicates]))
    ]
    is_repeat = np.diff(windows[duplicates]) == 0
    is_first = np.ones(len(windows), bool)
    is_first[duplicates[1:][is_repeat]] = False
    is_cross_document = is_repeat & (ids[duplicates[1:]] != ids[duplicates[:-1]])
    reader_rows = duplicates[1:][is_cross_document]
    source_rows = duplicates[:-1][is_cross_document]
    references = pa.table(
        {
            "reader": ids[reader_rows],
            "id": ids[source_rows],
            "block": blocks[source_rows],
        }
    )
    return is_first, references.group_by(
        references.column_names, use_threads=False
    ).aggregate([])


def _pack_by_bucket(table: pa.Table, buckets: np.ndarray, key: str) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket, which is much cheaper to shuffle than one row per entry."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(bucket_starts, len(order)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, table[name].to_numpy()[order])
        for name in (key, "id", "block")
    ]
    resolved = np.full(len(bucket_ids), key == "reader")
    return pa.record_batch(
        [bucket_ids.astype(np.int64), resolved, *list_columns],
        ["bucket", "resolved", "key", "id", "block"],
    )


def _find_reference_blocks(
    texts: DataFrame, min_words: int, bucket_bytes: int
) -> DataFrame:
    """Find a reference block for each window that document `reader` shares with an earlier document.

    Returns `(reader, id, block)` rows. Each task resolves duplicates locally and emits only first occurrences to the
    index, so a frequent window is shuffled at most once per `MAX_WINDOWS_PER_BATCH` windows of the corpus.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_buckets(values: np.ndarray) -> np.ndarray:
        return (values % num_buckets).astype(np.min_scalar_type(num_buckets))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in coalesce_batches(
            (_build_postings(batch, min_words) for batch in rebatch_by_bytes(batches)),
            MAX_WINDOWS_PER_BATCH,
        ):
            is_first, references = _link_to_previous_postings(postings)
            yield _pack_by_bucket(
                references, assign_buckets(references["reader"].to_numpy()), "reader"
            )
            postings = postings.filter(is_first)
            yield _pack_by_bucket(
                postings, assign_buckets(postings["window"].to_numpy() >> 24), "window"
            )

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        def unpack_entries(resolved: bool, names: Sequence[str]) -> pa.Table:
            rows = bucket.filter(pc.equal(bucket["resolved"], resolved))
            return pa.table(
                [pc.list_flatten(rows[name]) for name in ("key", "id", "block")],
                names=names,
            )

        references = unpack_entries(True, ("reader", "id", "block"))
        postings = unpack_entries(False, _POSTING_COLUMNS)
        return (
            pa.concat_tables([references, _link_to_previous_postings(postings)[1]])
            if len(postings)
            else references
        )

    packed_entries = texts.filter(col("id").isNotNull()).mapInArrow(
        emit_postings,
        "bucket bigint, resolved boolean, key array<bigint>, id array<bigint>, block array<int>",
    )
    return packed_entries.groupBy("bucket").applyInArrow(
        resolve_bucket, "reader bigint, id bigint, block int"
    )


def _build_dictionaries(
    texts: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    """Collect the reference `blocks` for each reader `id`. Both collected arrays are bounded by document length."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            reader_ids, blocks = [], []
            for text, requests in zip(
                batch["text"].to_pylist(), batch["requests"].to_pylist()
            ):
                words = text.split()
                for request in requests:
                    start = request["block"] * BLOCK_WORDS
                    reader_ids.append(request["reader"])
                    blocks.append(
                        b" ".join(words[start : start + BLOCK_WORDS + min_words - 1])
                    )
            yield pa.record_batch(
                {
                    "id": pa.array(reader_ids, pa.int64()),
                    "block": pa.array(blocks, pa.binary()),
                }
            )

    requests = references.groupBy("id").agg(
        collect_set(struct("reader", "block")).alias("requests")
    )
    blocks = texts.join(requests, "id").mapInArrow(
        extract_blocks, "id bigint, block binary"
    )
    return blocks.groupBy("id").agg(collect_list("block").alias("blocks"))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in a document with a smaller id.

    Returns one row per input row: its id, `n_words`, `n_removed`, the removed `spans` (half-open word offsets) and
    `kept_text`, which preserves the original spacing. Words are split on ASCII whitespace and compared exactly.
    Texts are never truncated.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Rows with
    a null id are neither modified nor used as references. Other columns are ignored, and empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive; got {min_words}")

    @arrow_udf(f"n_words bigint, spans {SPANS_TYPE}, kept binary")
    def parse_udf(texts: pa.Array, dictionaries: pa.Array) -> pa.Array:
        word_counts, spans, kept_texts = [], [], []
        for text_scalar, dictionary in zip(texts, dictionaries):
            text = text_scalar.as_py()
            blocks = [block.split() for block in set(dictionary.as_py() or ())]
            words = text.split()
            word_counts.append(len(words))
            spans.append(
                merge_spans(find_long_matches(words, blocks, min_words))
                if blocks
                else []
            )
            kept_texts.append(
                without_spans(text, spans[-1], CASE_SENSITIVE_TABLE)
                if spans[-1]
                else None
            )
        fields = [
            pa.array(word_counts, pa.int64()),
            pa.array(spans, ARROW_SPANS_TYPE),
            pa.array(kept_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "kept"])

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    references = materialize(
        _find_reference_blocks(texts, min_words, bucket_bytes), "references"
    )
    dictionaries = materialize(
        _build_dictionaries(texts, references, min_words), "dictionaries"
    )
    parsed = texts.join(dictionaries, "id", "left").withColumn(
        "parsed", parse_udf("text", "blocks")
    )
    removed_count = aggregate(
        "parsed.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return parsed.select(
        col("id").alias(id_column),
        "parsed.n_words",
        removed_count.alias("n_removed"),
        "parsed.spans",
        coalesce("parsed.kept", "text").cast("string").alias("kept_text"),
    )
