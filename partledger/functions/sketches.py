"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partledger.functions import ColumnOrName, as_column

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few data types and would ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_REGISTERS
    )
