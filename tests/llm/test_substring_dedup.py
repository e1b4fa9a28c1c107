import random

from hypothesis import given
from hypothesis import strategies as st

from statharbor.llm import queries
from statharbor.llm.substring_dedup import find_long_matches, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    get_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


def collect_normalized_rows(cleaned_df):
    return [
        (*row[:3], " ".join(brute_force.WORD.findall(row.kept_text)))
        for row in cleaned_df.collect()
    ]


@given(WORD_LISTS, st.lists(WORD_LISTS, max_size=4), st.integers(1, 6))
def test_matches_cover_exactly_the_ngrams_found_in_reference(words, blocks, ngram_size):
    reference_ngrams = {
        ngram
        for block in blocks
        for ngram in brute_force.word_ngrams(block, ngram_size)
    }
    starts = [
        start
        for start, ngram in enumerate(brute_force.word_ngrams(words, ngram_size))
        if ngram in reference_ngrams
    ]
    covered = {
        position
        for start, end in find_long_matches(words, blocks, ngram_size)
        for position in range(start, end)
    }
    assert covered == {
        start + offset for start in starts for offset in range(ngram_size)
    }


def test_finds_ngram_spanning_greedy_match_boundary():
    assert list(
        find_long_matches("a b c d e".split(), ["a b c d".split(), "c d e".split()], 3)
    ) == [(0, 4), (2, 5)]


def test_dense_overlaps_match_brute_force_over_many_buckets(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in rng.sample(range(-99, 99), 80)
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), bucket_bytes=500)
    assert_rows(
        collect_normalized_rows(cleaned_df), brute_force.repeated_passages(rows)
    )


def test_handles_edge_case_documents(spark):
    passage = generate_text(1, 13)
    long_text = generate_text(2, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, passage),
        (4, passage),
        (5, f"{generate_text(3, 13)} " * 2),
        (None, passage),
    ]
    rows += [
        (6, "first\n" + passage.replace(" ", "\v\r") + "  é last"),
        (7, passage.upper()),
        (8, generate_text(1, 12)),
    ]
    rows += [
        (2**62, f"x {long_text} y"),
        (9, long_text),
        *((100 + i, passage) for i in range(200)),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    assert_rows(
        collect_normalized_rows(cleaned_df), brute_force.repeated_passages(rows)
    )
    assert_rows(
        cleaned_df.filter("doc_id = 6").select("spans", "kept_text"),
        [([(1, 14)], "first\né last")],
    )
    cleaned_df.unpersist()


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, generated):
    expected = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in brute_force.repeated_passages(get_document_texts(generated))
    ]
    assert_rows(
        queries.repeated_passages(spark, generated.path).drop("spans"), expected
    )
