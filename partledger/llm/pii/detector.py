"""Classify candidate PII spans using boosted trees and calibrated thresholds."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np

from partledger.llm.learning import sigmoid
from partledger.llm.pii.boosting import BoostedTrees, fit_platt_scaling
from partledger.llm.pii.examples import Example, generate_synthetic_examples
from partledger.llm.pii.features import extract_span_features
from partledger.llm.pii.patterns import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
)

SYNTHETIC_EXAMPLES = 6000
RECALL_WEIGHT = 2.0

_CALIBRATION_STRIDE = 4
_THRESHOLD_GRID = np.linspace(0.8, 0.2, 13)
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """Boosted trees with Platt scaling parameters and a probability threshold for redacting each kind of PII."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], recall_weight: float = RECALL_WEIGHT
    ) -> "Detector":
        """Fit the trees to three quarters of the examples and calibrate on the rest.

        Each PII kind's threshold maximises the F-beta score on the calibration set, with ``recall_weight`` as beta.
        """
        train_examples = [
            example
            for index, example in enumerate(examples)
            if index % _CALIBRATION_STRIDE
        ]
        features, labels, _ = _label_candidates(train_examples)
        trees = BoostedTrees.fit(features, labels)
        features, labels, kinds = _label_candidates(examples[::_CALIBRATION_STRIDE])
        margins = trees.margins(features)
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = [
            _select_threshold(
                probs[kinds == kind], labels[kinds == kind], recall_weight
            )
            for kind in KINDS
        ]
        return cls(trees, slope, intercept, dict(zip(KINDS, thresholds)))

    def find(self, texts: Sequence[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield each text's pattern-matched base spans and the additional spans detected by the model."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        candidates = (
            (index, span)
            for index, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            margins = self.trees.margins(
                np.array(
                    [extract_span_features(texts[index], span) for index, span in batch]
                )
            )
            for (index, span), prob in zip(
                batch, sigmoid(self.slope * margins + self.intercept)
            ):
                if prob >= self.thresholds[span.kind]:
                    accepted[index].append((prob, span))
        for text, scored_spans in zip(texts, accepted):
            base_spans = list(find_base_spans(text))
            yield base_spans, (
                _select_additional_spans(base_spans, scored_spans, len(text))
                if scored_spans
                else []
            )


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic sentences. Training is deterministic across runs."""
    return Detector.fit(list(generate_synthetic_examples(SYNTHETIC_EXAMPLES)))


def _label_candidates(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of every candidate. Only exact matches with a gold span are positive."""
    rows = [
        (extract_span_features(text, span), span in gold_spans, span.kind)
        for text, gold_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not rows:
        raise ValueError(
            "The examples are too few: both training and calibration need candidates."
        )
    features, labels, kinds = zip(*rows)
    return np.array(features), np.array(labels), np.array(kinds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, taking the middle one if several tie."""
    predictions = probs >= _THRESHOLD_GRID[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        recall_weight**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = _THRESHOLD_GRID[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _select_additional_spans(
    base_spans: list[Span], scored_spans: list[tuple[float, Span]], text_length: int
) -> list[Span]:
    """Greedily select non-overlapping candidates by expected PII coverage (probability times length).

    Selected spans that are already fully covered by base spans are omitted from the result.
    """
    base_mask = np.zeros(text_length, bool)
    selected_mask = np.zeros(text_length, bool)
    additional_spans = []
    for span in base_spans:
        base_mask[span.start : span.end] = True
    for _, span in sorted(
        (prob * (span.start - span.end), span) for prob, span in scored_spans
    ):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            if not base_mask[span.start : span.end].all():
                additional_spans.append(span)
    return additional_spans
