"""Score document quality by regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over the transformed statistics. Spark sums the moments over all labelled documents, so
fitting needs no sampling. High-quality prose forms one tight cluster, while low-quality text is heterogeneous and
widely spread. Per-class covariances can separate the two, whereas a shared covariance cannot.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.llm.arrays import (
    count_per_segment,
    offsets_to_segment_ids,
    find_run_starts,
    mix64,
    to_lists,
)
from partledger.llm.tasks import make_text_udf
from partledger.llm.words import SPACE, SYMBOL, Characters, Words
from partledger.operators.joins import join_summary

# Ratio features and their approximate values in typical prose, used as smoothing priors.
PROSE_RATIOS = {
    "letters_per_word": 5.0,
    "lines_per_word": 0.02,
    "spaces_per_word": 1.0,
    "symbols_per_word": 0.15,
    "capitals_per_word": 0.1,
    "short_word_share": 0.35,
    "repeated_word_share": 0.2,
    "top_word_share": 0.05,
    "repeated_trigram_share": 0.0,
}
STATISTICS = ("words", *PROSE_RATIOS)
KEEP_THRESHOLD = 0.3
POOLING = 0.1
SHRINKAGE = 0.3

_PRIOR_WORDS = 20
_SHORT_WORD_LENGTH = 3
_SEGMENT_ID_BITS = 24
_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. ``whitener`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_distances = np.square((statistics - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit both classes to all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the variances of all
    labelled documents by ``shrinkage``. Null ids and other labels are ignored. Labels are deduplicated, but document
    rows are not, and a document with both labels counts in both classes. If either class is empty, the model gives
    every text the same score: the Laplace-smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    stats_df = docs.select(
        "doc_id", text_statistics(docs.sparkSession, "text").alias("statistics")
    )
    size = len(STATISTICS) + 1
    terms = [F.lit(1.0), *[F.col("statistics")[index] for index in range(size - 1)]]
    upper_indices = np.triu_indices(size)
    sums = F.array(
        *[F.sum(terms[row] * terms[column]) for row, column in zip(*upper_indices)]
    )
    moments = np.zeros((2, size, size))
    for label, values in (
        join_summary(stats_df, valid_labels, "doc_id")
        .groupBy("quality")
        .agg(sums)
        .collect()
    ):
        moments[label][upper_indices] = moments[label].T[upper_indices] = values
    return _model_from_moments(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full text and no other column.

    Null texts are scored as empty strings, and identical texts get the same score. All rows and columns are
    preserved, except that an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _score(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= threshold)


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return an array column with the ``STATISTICS`` of each text."""
    return make_text_udf(spark, _compute_statistics_lists, "array<double>")(text)


def measure(texts: list[str]) -> np.ndarray:
    """Compute a row of ``STATISTICS`` for each text, transformed to be closer to Gaussian.

    The word count is log-transformed and the ratios are square-root-transformed. Each ratio is smoothed with
    pseudocounts from typical prose; otherwise sampling noise would make every very short text an outlier.
    """
    characters = Characters.of(texts)
    words = Words.of(characters)
    text_ids = offsets_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    word_count = np.diff(words.bounds)

    repeated_words, top_word_repeats = _count_repeats(
        words.hashes, text_ids, len(texts)
    )
    within_text = text_ids[:-2] == text_ids[2:]
    trigrams = mix64(words.hashes[:-2] * 5 + words.hashes[1:-1] * 3 + words.hashes[2:])
    repeated_trigrams, _ = _count_repeats(
        trigrams[within_text], text_ids[2:][within_text], len(texts)
    )

    counts = {
        "letters_per_word": np.bincount(text_ids, lengths, len(texts)),
        "lines_per_word": count_per_segment(
            characters.points == ord("\n"), characters.bounds
        ),
        "spaces_per_word": count_per_segment(
            characters.kinds == SPACE, characters.bounds
        ),
        "symbols_per_word": count_per_segment(
            characters.kinds == SYMBOL, characters.bounds
        ),
        "capitals_per_word": count_per_segment(
            characters.points != characters.lowered, characters.bounds
        ),
        "short_word_share": count_per_segment(
            lengths <= _SHORT_WORD_LENGTH, words.bounds
        ),
        "repeated_word_share": repeated_words,
        "top_word_share": top_word_repeats,
        "repeated_trigram_share": repeated_trigrams,
    }
    smoothed_counts = np.array(
        [counts[name] + _PRIOR_WORDS * prior for name, prior in PROSE_RATIOS.items()]
    )
    return np.column_stack(
        [np.log1p(word_count), *np.sqrt(smoothed_counts / (word_count + _PRIOR_WORDS))]
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, in total and for the most frequent hash. First occurrences are excluded."""
    packed_keys = np.sort(
        text_ids.astype(np.uint64) << 64 - _SEGMENT_ID_BITS | hashes >> _SEGMENT_ID_BITS
    )
    run_starts = find_run_starts(packed_keys)
    repeats = np.diff(run_starts, append=len(packed_keys)) - 1
    max_repeats = np.zeros(text_count, np.int64)
    np.maximum.at(max_repeats, text_ids[run_starts], repeats)
    return np.bincount(text_ids[run_starts], repeats, text_count), max_repeats


def _compute_statistics_lists(texts: list[str]) -> pa.Array:
    return to_lists(measure(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS))


def _score(spark: SparkSession, model: QualityModel) -> Column:
    return make_text_udf(
        spark, partial(_compute_quality_scores, model=model), "double"
    )("text")


def _compute_quality_scores(texts: list[str], model: QualityModel) -> np.ndarray:
    return model.probabilities(measure(texts))


def _model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from ``moments``, the per-class sums of the outer product of (1, statistics) with itself."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        return QualityModel(
            *[
                ClassDensity.of(np.zeros(len(STATISTICS)), identity, prior)
                for prior in priors
            ]
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    variances = _mean_and_covariance(moments.sum(axis=0))[1] * identity
    blended_covariances = (1 - pooling) * np.array(
        covariances
    ) + pooling * pooled_covariance
    shrunk_covariances = (
        (1 - shrinkage) * blended_covariances
        + shrinkage * variances
        + _VARIANCE_FLOOR * identity
    )
    return QualityModel(*map(ClassDensity.of, means, shrunk_covariances, priors))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
