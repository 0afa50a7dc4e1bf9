"""Partitioning helpers for transformations that are expensive relative to their input size."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key across all shuffle partitions, before a step that explodes rows.

    Adaptive query execution sizes tasks by their input and would otherwise run that step in too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)
