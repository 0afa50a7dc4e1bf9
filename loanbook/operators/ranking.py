"""Top-k selection and deduplication, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank: str = "ranking"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. The limit is applied first, so the window sees only ``k`` rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank, F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "ranking",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank, row_number).filter(F.col(rank) <= k)
    return top_rows.withColumn(rank, F.col(rank).cast("long"))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order."""
    return top_k_per_group(df, keys, order_by, 1, rank="_position").drop("_position")


def keep_latest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the latest ``time_col`` (nulls last).

    Ties are broken by the remaining columns in schema order, ascending with nulls last, so
    the result is independent of row order and partitioning.
    """
    return keep_first(
        df,
        keys,
        [F.desc_nulls_last(time_col), *_tie_break_order(df, [*keys, time_col])],
    )


def keep_earliest(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Keep the row with the earliest ``time_col`` (nulls first) per key, breaking ties as in :func:`keep_latest`."""
    return keep_first(
        df,
        keys,
        [F.asc_nulls_first(time_col), *_tie_break_order(df, [*keys, time_col])],
    )


def first_by_precedence(
    value: Column, precedence: Column, tie_break_cols: Sequence[str]
) -> Column:
    """Aggregate to the ``value`` of the row with the lowest ``precedence``, breaking ties as in :func:`keep_latest`."""
    tie_breakers = (
        expr for name in tie_break_cols for expr in (F.col(name).isNull(), F.col(name))
    )
    return F.min_by(value, F.struct(precedence, *tie_breakers))


def _tie_break_order(df: DataFrame, exclude_cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in df.columns if name not in exclude_cols]
