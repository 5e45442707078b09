"""Split a backlog into batches for incremental merging."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.dates import local_timestamp

BATCHES = 2


def split_into_arrival_batches(
    df: DataFrame, arrival_col: str, num_batches: int = BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal intervals of the non-null timestamp ``arrival_col``, oldest first."""
    if num_batches < 1:
        raise ValueError(f"There must be at least one batch, not {num_batches}.")
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return []
    start_conditions = [
        F.col(arrival_col)
        >= local_timestamp(min_ts + (max_ts - min_ts) * i / num_batches)
        for i in range(num_batches)
    ]
    return [
        df.filter(started & ~next_started)
        for started, next_started in pairwise([*start_conditions, F.lit(False)])
    ]
