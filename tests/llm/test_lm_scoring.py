import math
import random

import numpy as np
import pytest

from statharbor.llm import queries
from statharbor.llm.lm_scoring import (
    MAX_BROADCAST_TOKEN_BYTES,
    OUTPUT_CLASSES,
    score_documents,
    train_language_model,
)
from statharbor.llm.log_bilinear import NOISE_SAMPLES, Network, NetworkShape
from statharbor.operators.joins import ROWS_PER_SALT
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    get_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows

SHAPE = NetworkShape(inputs=5, outputs=4, context=2, dimensions=3)
SHARES = np.array([0.4, 0.3, 0.2, 0.1])


def random_state():
    return (
        np.random.default_rng(1)
        .standard_normal(len(SHAPE.initial_state()))
        .astype(np.float32)
    )


def test_probabilities_sum_to_one_for_any_context():
    network = Network(SHAPE, random_state(), SHARES)
    for context in ([0, 0], [4, 1]):
        assert (
            10 ** network.log10_probabilities(np.array([context] * 4), np.arange(4))
        ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(2)
    contexts = rng.integers(5, size=(6, 2))
    targets = rng.integers(4, size=6)
    noise = rng.integers(4, size=(2, NOISE_SAMPLES))

    def objective(weights):
        inputs, positions, outputs = (
            part.reshape(shape)
            for part, shape in zip(np.split(weights, [15, 33]), SHAPE.matrices())
        )
        odds = (
            np.exp(
                inputs[contexts].reshape(6, -1) @ positions @ outputs[:, :-1].T
                + outputs[:, -1]
            )
            / NOISE_SAMPLES
        )
        noise_odds = np.take_along_axis(odds, noise.repeat(3, axis=0), axis=1)
        return (
            -np.log1p(1 / odds[np.arange(6), targets]).sum()
            - np.log1p(noise_odds).sum()
        )

    weights = np.split(random_state(), 2)[0].astype(float)
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert np.allclose(
        Network(SHAPE, random_state(), SHARES).gradient(contexts, targets, noise),
        numerical_gradient,
        atol=1e-3,
    )


def test_model_learns_word_order_and_is_normalised_over_full_vocabulary(spark):
    cycle = [f"w{i}" for i in range(20)]
    rare_words = sorted(set(generate_text(1, 1500).split()))
    model = train_language_model(
        documents(
            spark,
            [(n, " ".join(cycle * (100 + n) + rare_words[n::40])) for n in range(40)],
        )
    )
    shuffled_words = random.Random(1).sample(cycle * 5, 100)
    ordered_row, shuffled_row = sorted(
        score_documents(
            documents(spark, enumerate(map(" ".join, (cycle * 5, shuffled_words)))),
            model,
        ).collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < ordered_row.score - 50
    mass = model.lexicon.value["mass"]
    assert mass.min() > 0 and mass.sum() == pytest.approx(
        model.total + 0.5 * (model.distinct + OUTPUT_CLASSES)
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 300])
def test_edge_case_documents_get_exact_counts_regardless_of_broadcast_limit(
    spark, broadcast_tokens
):
    training_rows = [
        (1, generate_text(1, 150_000)),
        (2, None),
        (3, "É é The\tthe " + "x" * 5000),
        (3, "É é The\tthe " + "x" * 5000),
    ]
    rows = [
        *training_rows,
        (4, ""),
        (None, " \n"),
        (5, "never seen before " + generate_text(2, 50)),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_rows)),
        broadcast_tokens=broadcast_tokens,
    )
    scores = score_documents(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert_rows(
        [row[:4] for row in scores],
        brute_force.unigram_scores([text for _, text in training_rows], rows),
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_hot_token_outside_broadcast_lexicon_is_counted_once_per_occurrence(spark):
    hot_token = " " + "x" * (MAX_BROADCAST_TOKEN_BYTES + 1)
    rows = [
        (n, generate_text(n, 20) + hot_token * (ROWS_PER_SALT // 10)) for n in range(40)
    ]
    docs_df = documents(spark, rows)
    scores_df = score_documents(docs_df, train_language_model(docs_df)).drop("score")
    assert_rows(scores_df, brute_force.unigram_scores([text for _, text in rows], rows))


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "a b")]), model).first()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0


def test_query_has_exact_base_scores_and_outperforms_them_on_held_out_documents(
    spark, generated
):
    rows = get_document_texts(generated)
    scores = queries.language_model_scores(spark, generated.path).collect()
    expected = brute_force.unigram_scores(
        [text for doc_id, text in rows if not brute_force.in_fold(doc_id, 5, 1)], rows
    )
    assert_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores],
        expected,
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
