import random
from functools import partial
from itertools import combinations, product
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, lit

from statharbor.llm import edit_join, line_dedup, queries
from statharbor.llm.edit_distance import edit_distance
from statharbor.llm.edit_join import similar_pairs
from statharbor.llm.edit_patterns import find_earlier_neighbours
from statharbor.llm.line_dedup import dedup_lines
from statharbor.sources.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    get_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan


def edited(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


def distance_up_to(left, right, most=2):
    """Return the edit distance if it is at most `most`, or some larger value otherwise.

    Recursively tries a substitution, deletion and insertion at the first mismatch.
    """
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and most):
        return max(len(left), len(right))
    return 1 + min(
        distance_up_to(left[i:], right[j:], most - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_bit_parallel_distance_matches_reference_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("a😀", repeat=length)
    ]
    pairs = [
        *product(short_texts, short_texts),
        *(
            (generate_text(n, 20), edited(generate_text(n, 20), n % 7, rng))
            for n in range(150)
        ),
    ]
    distances = [brute_force.levenshtein(*pair) for pair in pairs]
    expected = [
        (*pair, distance if distance <= max_edits else None)
        for pair, distance in zip(pairs, distances)
    ]
    df = spark.createDataFrame([*pairs, ("a", None)], "a string, b string")
    assert_rows(
        df.select("*", edit_distance(col("a"), col("b"), max_edits)),
        [*expected, ("a", None, None)],
    )


@pytest.mark.parametrize("max_edits, crowd_size", [(1, 3), (2, 0), (2, 1_000), (3, 3)])
def test_similarity_join_finds_all_pairs_with_and_without_hot_buckets(
    spark, max_edits, crowd_size
):
    rng = random.Random(7)
    texts = sorted(
        {
            edited(generate_text(seed, 2 + seed), rng.randrange(4), rng)
            for seed in range(5)
            for _ in range(35)
        }
    )
    texts = [text for text in texts if len(text) > max_edits]
    strings_df = spark.createDataFrame(
        [(n, text, len(text)) for n, text in enumerate(texts)],
        "id bigint, text string, length int",
    )
    distances = (
        (i, j, brute_force.levenshtein(a, b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    )
    assert_rows(
        similar_pairs(strings_df, max_edits, crowd_size),
        [row for row in distances if row[2] <= max_edits],
    )


def make_strings_df(spark, texts):
    rows = [(n, text, len(text), n) for n, text in enumerate(texts)]
    return materialize(
        spark.createDataFrame(rows, "id bigint, text string, length int, order bigint"),
        "strings",
    )


def find_near_duplicate_pairs(texts, max_edits):
    indexed_pairs = combinations(enumerate(texts), 2)
    return {
        (i, j)
        for (i, a), (j, b) in indexed_pairs
        if distance_up_to(a, b, max_edits) <= max_edits
    }


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_patterns_find_one_earlier_neighbour_per_near_duplicate(spark, max_edits):
    rng = random.Random(max_edits)
    base_texts = [
        "".join(rng.choices("aaé😀b", k=rng.randrange(4, 24))) for _ in range(90)
    ]
    texts = list(
        dict.fromkeys(
            edited(base_text, rng.randrange(max_edits + 2), rng)
            for base_text in base_texts * 3
        )
    )
    actual_rows = find_earlier_neighbours(
        make_strings_df(spark, texts), max_edits
    ).collect()
    expected_pairs = find_near_duplicate_pairs(texts, max_edits)
    assert sorted(row.id for row in actual_rows) == sorted(
        {later_id for _, later_id in expected_pairs}
    )
    assert {(row.other, row.id) for row in actual_rows} <= expected_pairs


def test_oversized_bucket_yields_all_pairs_when_tiled_and_fewer_when_ordered(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_join, "THRONG_SHARE", 0)
    texts = [
        f"You are visitor number {n} today"
        for n in random.Random(9).sample(range(20_000), 400)
    ]
    strings_df = make_strings_df(spark, texts)
    all_pairs = find_near_duplicate_pairs(texts, 2)
    assert_rows(similar_pairs(strings_df, tile_rows=40).drop("distance"), all_pairs)
    pruned_pairs = {
        row[:2]
        for row in similar_pairs(
            strings_df, crowd_size=1, tile_rows=1, order=col("order")
        ).collect()
    }
    assert (
        pruned_pairs <= all_pairs
        and len(pruned_pairs) < len(texts) < len(all_pairs) / 4
    )
    assert {later_id for _, later_id in pruned_pairs} == {
        later_id for _, later_id in all_pairs
    }


def test_templated_and_hot_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = [
        f"Posted on day {rng.randrange(400)} by reader {rng.randrange(30)}"
        for _ in range(150)
    ]
    lines += ["Accept all cookies to continue reading"] * 150 + [
        " Short line\r",
        "Short line",
        "Short lime",
        "Yes.",
        "",
    ] * 5
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[n::40]))
        for n, doc_id in enumerate(rng.sample(range(-50, 50), 40))
    ]
    deduplicated_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_exact", "n_near"
    )
    assert_rows(deduplicated_df, brute_force.deduplicate_lines(rows))


def test_removes_short_exact_duplicates_and_keeps_blank_lines(spark):
    rows = [(1, "Menu\n\nx\nx\n \nx"), (2, " Menu\r\n\nHello\n \ny")]
    deduplicated_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_exact", "n_near"
    )
    assert_rows(
        deduplicated_df, [(1, "Menu\n\nx\n ", 2, 0), (2, "\nHello\n \ny", 1, 0)]
    )


def test_edit_threshold_depends_on_longer_line(spark):
    cases = [
        (10, 9, 1),
        (9, 10, 1),
        (9, 8, 0),
        (20, 19, 1),
        (20, 18, 1),
        (18, 20, 1),
        (19, 18, 1),
        (19, 17, 0),
    ]
    rows = [
        (n, "\n".join(chr(97 + n) * length for length in case[:2]))
        for n, case in enumerate(cases)
    ]
    deduplicated_df = dedup_lines(documents(spark, rows)).select("doc_id", "n_near")
    assert_rows(
        deduplicated_df, [(n, n_near) for n, (_, _, n_near) in enumerate(cases)]
    )


def test_oversized_buckets_of_short_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "THRONG_SHARE", 0)
    monkeypatch.setattr(
        line_dedup, "similar_pairs", partial(similar_pairs, crowd_size=0, tile_rows=1)
    )
    rng = random.Random(10)
    base_texts = [
        "".join(rng.choices("abcé", k=length))
        for length in (8, 9, 10, 11, 17, 18, 19, 20, 21)
    ]
    rows = list(
        enumerate(
            edited(base_text, rng.randrange(4), rng) for base_text in base_texts * 30
        )
    )
    deduplicated_df = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_exact", "n_near"
    )
    assert_rows(
        deduplicated_df, brute_force.deduplicate_lines(rows, distance=distance_up_to)
    )


def test_edge_case_documents(spark):
    line = generate_text(1, 10)
    long_line = generate_text(2, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (2**63 - 1, f"Yes.\n{line}"),
        (-(2**63), long_line),
    ]
    rows += [
        (4, f"x{long_line}y\n{generate_text(3, 10)}\n{generate_text(3, 10)}"),
        (5, f"xx{long_line}zz"),
    ]
    deduplicated_df = dedup_lines(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "N_LINES", lit("replaced")
        )
    )
    expected = [
        (1, None, 0, 0, 0, False),
        (2, "", 1, 0, 0, False),
        (2**63 - 1, "Yes.", 2, 1, 0, False),
    ]
    expected += [(*row, 1, 0, 0, False) for row in (*rows[2:5], rows[6], rows[8])] + [
        (4, generate_text(3, 10), 3, 1, 1, False)
    ]
    actual_df = deduplicated_df.select(
        "doc_id",
        "text",
        "n_lines",
        "n_exact",
        "n_near",
        "emptied",
        *CONFLICTING_COLUMNS,
    )
    assert_rows(actual_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_without_python_udfs(spark, generated, monkeypatch):
    plans = []

    def record_plan(df, label):
        plans.append(physical_plan(df))
        return materialize(df, label)

    for module in (edit_join, line_dedup):
        monkeypatch.setattr(module, "materialize", record_plan)
    deduplicated_df = record_plan(
        queries.deduplicated_lines(spark, generated.path), "result"
    )
    assert_rows(
        deduplicated_df.drop("emptied"),
        brute_force.deduplicate_lines(
            get_document_texts(generated), distance=distance_up_to
        ),
    )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )
