"""Tokenize documents with a pretrained `tokenizers` vocabulary and split the token ids into pieces."""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from statharbor.llm.batches import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from statharbor.llm.columns import text_bytes

WORD_CACHE_BYTES = 160 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENTRY_OVERHEAD_BYTES = 120
_WORDS_PER_CALL = 256
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,:;!?](?<=[A-Za-z].)")


class _WholeTextEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class _CachingWordEncoder(_WholeTextEncoder):
    """Encoder that caches token ids per distinct word. Punctuation after a letter starts a new word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known, self._held_bytes = {}, 0

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._held_bytes > WORD_CACHE_BYTES:
            self._known, self._held_bytes = {}, 0
        words = TokenizedTexts(
            [_PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in texts],
            CASE_SENSITIVE_TABLE,
        )
        dict_encoded = words.array().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for uncached_words in batched(
            filterfalse(self._known.__contains__, distinct_words), _WORDS_PER_CALL
        ):
            self._learn(uncached_words)
        ids = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.large_binary()
        ).take(dict_encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(words.text_offsets, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _learn(self, words: Sequence[bytes]) -> None:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
        word_starts = lengths_to_offsets([len(word) + 1 for word in decoded])
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        self._known.update(
            zip(
                words,
                (
                    ids[start:end]
                    for start, end in pairwise(
                        (token_offsets * _TOKEN_ID_DTYPE.itemsize).tolist()
                    )
                ),
            )
        )
        self._held_bytes += (
            len(ids) + sum(map(len, words)) + _ENTRY_OVERHEAD_BYTES * len(words)
        )


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns the document id, `piece` (zero-based), `start`, `length`, `ids_crc32` (computed over the little-endian
    32-bit ids) and, if `with_ids` is set, `ids`. `tokenizer_file` is read on the driver and broadcast.

    `by_word` enables per-word caching, which produces the same ids much faster. Use it only if the tokenizer discards
    whitespace and never merges across whitespace or between a letter and a following character in `.,:;!?`.

    A null or empty text produces one piece containing only `end_id`. Rows with null or duplicate ids are tokenized
    normally. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    metadata_fields = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for input_batch in rebatch_by_bytes(batches):
            encoder = encoder or (
                _CachingWordEncoder if by_word else _WholeTextEncoder
            )(tokenizer_broadcast.value)
            row_indices, metadata, pieces = [], [], []
            for row_index, encoded in enumerate(
                encoder.encode(input_batch["text"].to_pylist())
            ):
                ids = np.frombuffer(
                    encoded + end_id.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little"),
                    _TOKEN_ID_DTYPE,
                )
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    row_indices.append(row_index)
                    pieces.append(ids[start : start + capacity])
                    metadata.append(
                        (piece_index, start, len(pieces[-1]), zlib.crc32(pieces[-1]))
                    )
            batch = pa.RecordBatch.from_struct_array(
                pa.array(metadata, pa.struct(metadata_fields))
            )
            batch = batch.add_column(0, "id", input_batch["id"].take(row_indices))
            yield (
                batch.append_column("ids", pa.array(pieces).cast(pa.list_(pa.int32())))
                if with_ids
                else batch
            )

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
    return pieces.withColumnRenamed("id", id_column)
