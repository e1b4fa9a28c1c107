import math
import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statharbor.llm import queries
from statharbor.llm.packing import assemble_sequences, pack_lengths, pack_pieces
from statharbor.llm.tokenizing import tokenize_pieces
from tests.llm.corpus import (
    documents,
    generate_text,
    get_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows, capacity=4096, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            ), chunk


def validate_and_count_sequences(placements, capacity):
    """Assert that `(sequence, offset, length)` rows have no gaps or overflow, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@given(st.lists(st.integers(0, 30), max_size=60).map(sorted))
def test_no_two_bins_can_be_merged(lengths):
    bins, offsets = pack_lengths(lengths, 30)
    num_bins = validate_and_count_sequences(zip(bins, offsets, lengths), 30)
    loads = sorted(
        sum(
            length
            for length, assigned_bin in zip(lengths, bins)
            if assigned_bin == bin_id
        )
        for bin_id in range(num_bins)
    )
    assert num_bins < 2 or sum(loads[:2]) > 30


def test_per_word_tokenization_matches_full_text_tokenization_around_punctuation(spark):
    fragments = [*"aZé7.,:;!?'-< \n\u0301\u00a0Σ", "'s", "'ll", "word", "<|endoftext|>"]
    rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n % 40)))
        for n in range(1_500)
    ]
    assert_rows(
        tokenize_pieces(documents(spark, rows), tokenizer_path(), 1, by_word=True),
        reference_chunks(rows),
    )


def test_large_items_pair_with_largest_fitting_item_and_small_items_use_best_fit():
    lengths = [2, 4, 11, 12, 15, 16]
    assert pack_lengths(lengths, 30) == ([0, 1, 1, 0, 1, 0], [28, 26, 15, 16, 0, 0])


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packed_sequences(spark, name, by_word):
    edge_case_text = (
        "It's  ΟΔΟΣ İstanbul é ́x y\x1f z 12,5 <|endoftext|>a <|ENDOFTEXT|> 😀字\0  "
    )
    rows = [
        (1, None),
        (2, ""),
        (None, edge_case_text),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 20_000)),
        (5, "a " * 511),
        (6, "a " * 512),
    ]
    chunks_df = tokenize_pieces(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path(name),
        1,
        512,
        by_word,
    ).cache()
    expected = list(reference_chunks(rows, 512, name))
    assert_rows(chunks_df, expected)
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 512, group_pieces=40)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(chunks_df, packed_df).collect()
    }
    assert_rows(
        [
            (*row[:5], sequences[row.sequence_id][row.offset :][: row.length])
            for row in packed_df.collect()
        ],
        expected,
    )
    chunks_df.unpersist()


def test_duplicate_rows_spread_across_groups_and_packing_is_independent_of_partitioning(
    spark,
):
    chunks_df = spark.createDataFrame(
        [(7,)] * 900 + [(None,), (3,), (10,)], "length bigint"
    )
    packed_rows = pack_pieces(chunks_df, 70, ["length"], group_pieces=100).collect()
    assert (
        len(packed_rows) == 903
        and len({row.sequence_id >> 32 for row in packed_rows}) == 10
    )
    assert_rows(
        pack_pieces(chunks_df.repartition(5), 70, ["length"], group_pieces=100),
        packed_rows,
    )
    with pytest.raises(ValueError, match="lengths must lie"):
        pack_pieces(chunks_df, 9, ["length"])


def test_empty_input(spark):
    assert queries.plan_sequences(documents(spark, [])).isEmpty()


def test_query_matches_reference_chunks_and_packs_near_optimally(spark, generated):
    rows = queries.packed_pieces(spark, generated.path).collect()
    assert_rows(
        [row[:5] for row in rows],
        [chunk[:5] for chunk in reference_chunks(get_document_texts(generated))],
    )
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in rows], 4096
        )
        <= min_sequences + 1
    )
