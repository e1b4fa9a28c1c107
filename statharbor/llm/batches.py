"""Executor-side array helpers for size-bounded batching, word tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
# Fibonacci hashing constant: the odd number nearest to 2^64 / golden ratio. Multiplying mixes low bits into high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Translation tables for `bytes.translate` that map separators to spaces and normalize all other bytes.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LOWERCASE_ALNUM_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` in double precision. Segments must be non-empty."""
    return np.add.reduceat(values, offsets[:-1], dtype=np.float64)


def chunk_rows(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of about `chunk_bytes` each. Texts are never split, so a slice may be larger."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // chunk_bytes, return_index=True
    )[1]
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds about `chunk_bytes`."""
    for batch in batches:
        for row_slice in chunk_rows(batch["text"], chunk_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables, flushing each once it reaches `min_rows` rows. The last may be smaller."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(buffered).combine_chunks()


class TokenizedTexts:
    """Word tokens for a batch of texts, indexed across the batch and stored as offsets into one normalized buffer."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.buffer = b" ".join(texts).translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(self.buffer, np.uint8) != 0x20,
                prepend=False,
                append=False,
            )
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.text_offsets)

    def array(self, end_marks: bool = False) -> pa.LargeBinaryArray:
        """Return the words in order as an Arrow array. With `end_marks`, append an empty token after each text."""
        lengths = self.ends - self.starts
        if end_marks:
            lengths = np.insert(lengths, self.text_offsets[1:], 0)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(self.buffer.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.buffer.split()),
            np.uint64,
            len(self.starts),
        )

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        return (
            text_indices,
            np.arange(len(text_indices)) - self.text_offsets[text_indices],
        )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` values, indexed by the window's start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= HASH_MULTIPLIER
    return window_hashes


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def without_spans(
    text: bytes, spans: Sequence[Span], translation_table: bytes
) -> bytes:
    """Remove the words in `spans`, along with their trailing separators. The spans must already be merged."""
    if not spans:
        return text
    word_starts = np.append(TokenizedTexts([text], translation_table).starts, len(text))
    cut_points = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
    )
