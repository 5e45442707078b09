"""Iterative DataFrame computations with data-dependent termination.

Each pass is checkpointed to shared storage. This keeps query plans short, avoids recomputation, and limits the work
lost in an executor failure to the current pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.operators.frames import union_all
from partledger.scratch import IterationCheckpointer, materialize_with_count

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_PASS = 4


def iterate_until_converged(
    state: DataFrame,
    step: Step,
    unsettled: Callable[[int], Column],
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Apply ``step`` until no row matches the predicate ``unsettled(n)``, where ``n`` is the number of steps applied.

    A step must leave a converged state unchanged. The steps of a pass share one shuffle of the edges, but a step that
    reads its input more than once requires ``steps_per_pass=1``.
    """
    checkpointer = IterationCheckpointer()
    step_count = 0
    while True:
        for _ in range(steps_per_pass):
            state = step(state)
        step_count += steps_per_pass
        state, unconverged_count = checkpointer.store(state, unsettled(step_count))
        if not unconverged_count:
            return state


def expand_levels(
    seed: DataFrame, step: Step, max_levels: int | None = None
) -> DataFrame:
    """Union ``seed``, ``step(seed)`` and so on with a 1-based ``level``, up to an empty level or ``max_levels``."""
    if max_levels is not None and max_levels < 1:
        raise ValueError(f"The number of levels must be at least 1, not {max_levels}.")
    levels = [seed]
    while len(levels) != max_levels:
        levels[-1], row_count = materialize_with_count(levels[-1])
        if not row_count:
            break
        levels.append(step(levels[-1]))
    return union_all(
        df.withColumn("level", F.lit(level)) for level, df in enumerate(levels, 1)
    )
