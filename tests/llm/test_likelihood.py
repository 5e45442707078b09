"""Tests for the masked language model."""

import math
import random

import numpy as np
import pytest

from partledger.llm import queries
from partledger.llm.likelihood import fit_language_model, score_likelihood
from partledger.llm.window_network import NetworkShape, ForwardPass, initialize_weights
from tests.llm.support import make_documents, generate_prose
from tests.support.tables import values

SMALL_NETWORK = NetworkShape(reach=2, embedding=3, hidden=4, groups=3)
GRAMMAR = [
    "the a",
    "red old big",
    "cat dog bird",
    "sees eats finds",
    "some many",
    "seeds bones mice",
    ".",
]


def generate_sentences(seed, num_sentences=30):
    rng = random.Random(seed)
    return [rng.choice(choices.split()) for choices in GRAMMAR * num_sentences]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(
        spark, [(seed, " ".join(generate_sentences(seed))) for seed in range(120)]
    )
    return fit_language_model(docs_df, rounds=2, batch_tokens=64)


@pytest.fixture
def weights():
    initial_weights = initialize_weights(SMALL_NETWORK, np.arange(9.0))
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.5, len(initial_weights)
    )


def test_masked_symbol_probabilities_sum_to_one(weights):
    windows = np.array(
        [[4, 0, symbol, 7, 2] for symbol in range(SMALL_NETWORK.symbols)]
    )
    log_probs = ForwardPass(
        SMALL_NETWORK, weights, windows.ravel(), np.arange(2, windows.size, 5)
    ).log_probabilities()
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_context_is_bidirectional_within_document_boundaries(weights):
    def score_first_doc(*symbols):
        return ForwardPass(
            SMALL_NETWORK,
            weights,
            *SMALL_NETWORK.pad(np.array(symbols), np.array([0, 3, 4])),
        ).log_probabilities()[:3]

    assert (
        score_first_doc(5, 2, 3, 4)[1]
        != score_first_doc(1, 2, 3, 4)[1]
        != score_first_doc(1, 2, 5, 4)[1]
    )
    assert score_first_doc(1, 2, 3, 4) == pytest.approx(score_first_doc(1, 2, 3, 8))


def test_backpropagation_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    padded_inputs = SMALL_NETWORK.pad(
        rng.integers(SMALL_NETWORK.symbols, size=40), np.array([0, 15, 40])
    )
    gradient = ForwardPass(SMALL_NETWORK, weights, *padded_inputs).gradient()
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        log_prob_plus, log_prob_minus = (
            ForwardPass(SMALL_NETWORK, weights + sign * step, *padded_inputs)
            .log_probabilities()
            .mean()
            for sign in (1, -1)
        )
        assert gradient @ step == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-3
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    tokens = generate_sentences(999)
    docs_df = make_documents(
        spark,
        [
            (1, " ".join(tokens)),
            (2, " ".join(random.Random(0).sample(tokens, len(tokens)))),
        ],
    )
    (_, ordered_perplexity), (_, shuffled_perplexity) = values(
        score_likelihood(docs_df, model), "doc_id", "perplexity"
    )
    assert ordered_perplexity < 3 and shuffled_perplexity > 30


def test_scores_are_independent_of_broadcast_size(spark):
    docs_df = (
        make_documents(spark, [(seed, generate_prose(seed, 300)) for seed in range(20)])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    shape = NetworkShape(groups=17)
    models = [
        fit_language_model(docs_df, shape, rounds=1, broadcast_tokens=size)
        for size in (40, 10**5)
    ]
    partial_broadcast_scores, full_broadcast_scores = (
        np.array(values(score_likelihood(docs_df, fitted_model)))
        for fitted_model in models
    )
    assert partial_broadcast_scores == pytest.approx(full_broadcast_scores)


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "the red cat"),
        (3, "The RED cat"),
        (None, "unheard of"),
    ]
    rows.append((4, "a old dog . " * 50_000))
    oov_row, null_row, blank_row, first_variant, second_variant, long_row = values(
        score_likelihood(make_documents(spark, rows), model)
    )
    assert null_row[1:] == blank_row[1:] == (
        0,
        0.0,
        None,
    ) and first_variant == pytest.approx(second_variant)
    assert (
        oov_row[1] == 2
        and long_row[1] == 200_000
        and all(-math.inf < row[2] < 0 for row in (oov_row, first_variant, long_row))
    )


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_language_model(make_documents(spark, []), rounds=1)
    assert score_likelihood(make_documents(spark, []), model).isEmpty()
    assert score_likelihood(
        make_documents(spark, [(1, "any words")]), model
    ).first().perplexity == pytest.approx(1024)


def test_trained_model_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    baseline_scores = np.array(
        values(score_likelihood(docs_df, fit_language_model(docs_df, epochs=0)))
    )
    trained_scores = np.array(values(queries.pseudo_likelihoods(spark, sample_dir)))
    assert np.array_equal(trained_scores[:, :2], baseline_scores[:, :2])
    assert (trained_scores[:, 2] - baseline_scores[:, 2]).sum() / trained_scores[
        :, 1
    ].sum() > 0.2
