"""Skew-tolerant many-to-one joins between child and parent tables."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.sieves import sieve

BROADCAST_SETTING = "spark.loanbook.broadcastBytes"
BROADCAST_BYTES = 16 << 20
LISTED_KEYS = 200

# Per-row overhead in a broadcast hash table, in bytes.
_ROW_OVERHEAD = 32
# Parquet pushes down IN lists up to this size value by value; longer lists prune pages only by min/max range.
_VALUES_PER_LIST = 10


def lookup(
    children: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``children`` to ``parents``, which has few rows per key. The first join key must be a string.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. Deduplicating or
    aggregating the parents by the same key just before the join breaks the first condition, and a
    subsequent ``groupBy`` or join breaks the second. Appending a join-specific suffix to the key on
    both sides matches the same rows while giving the join a partitioning that no other step shares.

    No broadcast hint is added, so Spark broadcasts a side only if it finds it small enough.
    For one-to-one joins, a plain join is cheaper.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    parent_keys = {key: f"_parent_{key}" for key in (first_key, *other_keys)}
    # Derive the suffix from the input plans so identical joins can still reuse their shuffles.
    suffix = F.lit(
        f"{hash((children.semanticHash(), parents.semanticHash())) % 16**5:x}"
    )
    conditions = [
        F.concat(first_key, suffix) == F.concat(parent_keys[first_key], suffix)
    ]
    conditions += [F.col(key) == F.col(parent_keys[key]) for key in other_keys]
    if where is not None:
        conditions.append(where)
    return children.join(parents.withColumnsRenamed(parent_keys), conditions, how).drop(
        *parent_keys.values()
    )


def filter_with_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` exists in ``parents``."""
    return lookup(children, parents.select(key), key, "left_semi")


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` is null or missing from ``parents``."""
    return lookup(children, parents.select(key), key, "left_anti")


def join_with_parent_flag(
    children: DataFrame, parents: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Left join ``children`` to ``parents`` and add a boolean ``flag_col`` indicating whether a parent matched."""
    joined = lookup(children, parents.withColumn(flag_col, F.lit(True)), on, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured uncompressed size of ``df`` is within the threshold.

    Larger DataFrames are returned unchanged and use a shuffle join. Measuring the size scans ``df``,
    so it should be materialized or cached.
    """
    size = df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD)
    ).first()[0]
    return F.broadcast(df) if _can_broadcast(df, size) else df


class KeySet:
    """A set of string keys from a materialized DataFrame, sized once to choose a strategy for filtering tables.

    Up to about ``LISTED_KEYS`` keys become an IN predicate that prunes buckets, row groups and pages. Larger
    sets are broadcast if they fit, which avoids shuffling the table. Otherwise, an approximate pre-filter
    limits the rows that are shuffled.
    """

    def __init__(self, df: DataFrame, column: str):
        values = df.select(column).dropna()
        row_bytes = F.octet_length(column) + _ROW_OVERHEAD
        approx_count, size = values.agg(
            F.approx_count_distinct(column), F.sum(row_bytes)
        ).first()
        self.column = column
        self._distinct = values.distinct()
        self._is_small = _can_broadcast(df, size)
        self.listed = (
            sorted(value for (value,) in self._distinct.collect())
            if approx_count <= LISTED_KEYS
            else None
        )
        self._values, self.estimate, self.are_few = (
            values,
            approx_count,
            self._is_small or self.listed is not None,
        )

    @cached_property
    def may_hold(self) -> Column:
        """An approximate membership predicate with few false positives and no false negatives."""
        return sieve(self._values, self.column)

    def flag(
        self, df: DataFrame, keep_layout: bool = False
    ) -> tuple[DataFrame, Column]:
        """Return ``df``, joined to the keys if needed, and a predicate that tests each row's key for membership.

        With ``keep_layout``, the join uses the existing partitioning of ``df`` and does not split skewed keys.
        """
        if self.listed is not None:
            offsets = range(0, len(self.listed), _VALUES_PER_LIST)
            predicates = (
                F.col(self.column).isin(self.listed[offset : offset + _VALUES_PER_LIST])
                for offset in offsets
            )
            return df, reduce(or_, predicates, F.lit(False))
        flag_col = f"_has_{self.column}"
        keys_df = (
            F.broadcast(self._distinct) if self._is_small else self._distinct
        ).withColumn(flag_col, F.lit(True))
        use_plain_join = keep_layout or self._is_small
        joined = (
            df.join(keys_df, self.column, "left")
            if use_plain_join
            else lookup(df, keys_df, self.column, "left")
        )
        return joined, F.col(flag_col).isNotNull()


def filter_by_keys(
    df: DataFrame, *key_sets: KeySet, keep_layout: bool = False
) -> DataFrame:
    """Return the rows that match any of the key sets, in a single pass over ``df``."""
    flagged, conditions = df, []
    if not keep_layout and not all(key_set.are_few for key_set in key_sets):
        flagged = df.filter(reduce(or_, (key_set.may_hold for key_set in key_sets)))
    for key_set in key_sets:
        flagged, condition = key_set.flag(flagged, keep_layout)
        conditions.append(condition)
    return flagged.filter(reduce(or_, conditions)).select(*df.columns)


def _can_broadcast(df: DataFrame, size: int | None) -> bool:
    return (size or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
