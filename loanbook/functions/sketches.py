"""Sketches for approximate distinct counts in constant space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers give a standard error of about 0.6 percent.
LOG_REGISTERS = 15


def distinct_sketch(value: Column) -> Column:
    """Aggregate function: build a HyperLogLog sketch of the non-null values.

    Values are hashed first to support any data type and to count empty strings, which the sketch would skip.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), LOG_REGISTERS)
