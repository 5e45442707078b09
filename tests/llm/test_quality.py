"""Tests for the quality classifier: scoring formula, held-out accuracy and edge cases."""

import numpy as np
import pytest

from partledger.llm import quality, queries
from partledger.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    measure,
    score_quality,
)
from tests.llm.support import (
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support.tables import values


def generate_low_quality_text(seed):
    """Generate text that is all uppercase, symbol-heavy or a single repeated word."""
    tokens = words(seed, 40 + seed % 90)
    return [
        "!! ".join(tokens).upper(),
        "$$$ ".join(tokens),
        " ".join(tokens[:1] * len(tokens)),
    ][seed % 3]


ROWS = [(seed, generate_prose(seed, 40 + seed)) for seed in range(90)] + [
    (seed, generate_low_quality_text(seed)) for seed in range(90, 120)
]
LABELS = [(seed, int(seed < 90)) for seed in range(120)]


def make_labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    ignored_labels = [(0, 1), (0, None), (None, 0), (1, 7), (999, 0)]
    return fit_quality_model(
        make_documents(spark, [*ROWS, (None, None)]),
        make_labels(spark, LABELS + ignored_labels),
    )


def test_scores_match_regularized_discriminant_analysis_formula(spark, model):
    features = measure([text for _, text in ROWS])
    is_high_quality = np.arange(120) < 90
    features_by_class = [features[~is_high_quality], features[is_high_quality]]
    covariances = [np.cov(rows.T, bias=True) for rows in features_by_class]
    pooled_cov = 0.25 * covariances[0] + 0.75 * covariances[1]
    log_joints = []
    test_texts = [
        generate_prose(500, 60)[length:] + " " + generate_low_quality_text(501)[:length]
        for length in range(0, 800, 20)
    ]
    for rows, class_cov in zip(features_by_class, covariances):
        blended_cov = (1 - quality.POOLING) * class_cov + quality.POOLING * pooled_cov
        shrunk_cov = (1 - quality.SHRINKAGE) * blended_cov + np.diag(
            quality.SHRINKAGE * features.var(axis=0) + 1e-6
        )
        centered = measure(test_texts) - rows.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        log_joints.append(
            np.log(len(rows) + 1)
            - (np.linalg.slogdet(shrunk_cov)[1] + squared_distances) / 2
        )
    scored_df = score_quality(make_documents(spark, enumerate(test_texts)), model)
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(
        1 / (1 + np.exp(log_joints[0] - log_joints[1])), rel=1e-6
    )
    assert scores[0] > 0.9 and scores[-1] < 0.1


def test_predicts_held_out_labels_in_sample_corpus(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scored_df.filter("held_out").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    true_labels, predictions = np.array(values(held_out_df, "quality", "predicted")).T
    assert (
        predictions[true_labels == 1].mean() >= 0.97
        and predictions[true_labels == 0].mean() <= 0.1
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "", "a b a b a", "b", generate_prose(1)]
    assert np.array_equal(
        measure(texts), np.vstack([measure([text]) for text in texts])
    )


def test_score_quality_handles_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
        (None, generate_prose(3)),
        (4, generate_prose(4, 80_000)),
        (5, "😀" * 9),
    ]
    scores = [
        score
        for _, score in values(
            score_quality(make_documents(spark, rows), model), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and len(scores) == len(rows)
    assert scores[1] == pytest.approx(scores[2]) and scores[3:5] == pytest.approx(
        [scores[0]] * 2
    )


def test_filter_returns_only_high_quality_documents_unchanged(spark, model):
    high_quality_rows = [(seed, generate_prose(seed, 70)) for seed in range(200, 230)]
    docs_df = make_documents(
        spark,
        high_quality_rows
        + [(seed, generate_low_quality_text(seed)) for seed in range(300, 330)],
    )
    assert values(filter_by_quality(docs_df, model)) == values(
        make_documents(spark, high_quality_rows)
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), (LABELS[:8], 0.9)])
def test_scores_are_constant_when_training_class_is_missing(spark, known, score):
    docs_df = make_documents(spark, ROWS)
    scores = values(
        score_quality(docs_df, fit_quality_model(docs_df, make_labels(spark, known))),
        "score",
    )
    assert [value for (value,) in scores] == pytest.approx([score] * len(ROWS))


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, make_labels(spark, LABELS))
    ).isEmpty()
