"""Learn record-linkage weights without labels.

Implements the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969), fitted by expectation maximization.
It needs only the frequency of each field agreement pattern: a few dozen counts, regardless of how many pairs Spark
compared to produce them.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping

# The agreement level of each compared field. None marks a missing value, which is no evidence for or against a match.
Pattern = tuple[str | None, ...]

_PSEUDOCOUNT = 0.5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def estimate_match_probabilities(
    counts: Mapping[Pattern, float], is_initial_match: Callable[[Pattern], bool]
) -> dict[Pattern, float]:
    """Estimate the match probability of each pattern, using ``is_initial_match`` for the initial assignment."""
    posterior = {pattern: float(is_initial_match(pattern)) for pattern in counts}
    for _ in range(_MAX_ITERATIONS):
        matches = _compute_expected_counts(
            {pattern: counts[pattern] * posterior[pattern] for pattern in counts}
        )
        non_matches = _compute_expected_counts(
            {pattern: counts[pattern] * (1 - posterior[pattern]) for pattern in counts}
        )
        previous = posterior
        posterior = {
            pattern: matches[pattern] / (matches[pattern] + non_matches[pattern])
            for pattern in counts
        }
        if all(
            abs(posterior[pattern] - previous[pattern]) < _TOLERANCE
            for pattern in counts
        ):
            break
    return posterior


def _compute_expected_counts(counts: Mapping[Pattern, float]) -> dict[Pattern, float]:
    """Compute the expected count of each pattern within one class, assuming the fields are independent."""
    level_counts: dict[int, dict[str, float]] = defaultdict(
        lambda: defaultdict(lambda: _PSEUDOCOUNT)
    )
    for pattern, count in counts.items():
        for field, level in enumerate(pattern):
            if level is not None:
                level_counts[field][level] += count

    def get_likelihood(field: int, level: str | None) -> float:
        return (
            1.0
            if level is None
            else level_counts[field][level] / sum(level_counts[field].values())
        )

    total = sum(counts.values()) + _PSEUDOCOUNT
    return {
        pattern: total
        * math.prod(get_likelihood(*entry) for entry in enumerate(pattern))
        for pattern in counts
    }
