"""Helpers for the ``is_valid`` flag, which uses three-valued logic: a missing input leaves it null rather than false."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid(rules: dict[str, Column]) -> Column:
    """Combine an entity's validation rules with a three-valued AND."""
    return reduce(and_, rules.values())


def filter_valid(staged_df: DataFrame) -> DataFrame:
    """Return the rows where ``is_valid`` is true. Rows with a false or null flag remain in staging, unused."""
    return staged_df.filter(F.col("is_valid"))
