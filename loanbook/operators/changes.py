"""Merge versions of a keyed table and detect changes between them."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.text import concat_flag_names
from loanbook.operators.sieves import may_lack_parent


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null."""
    return df.filter(F.col(key).isNotNull())


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows in full. Unmatched target rows are kept."""
    return source.unionByName(target.join(source.select(key), key, "left_anti"))


def get_change_candidates(
    before: DataFrame, after: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return rows of ``after`` with no match in ``before`` on ``compare_cols``, plus a few false positives.

    Both tables are scanned together, and only a 128-bit fingerprint is shuffled per row.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*compare_cols, *(F.col(name).isNull() for name in compare_cols)]
    hash_cols = {
        f"_fingerprint_{seed}": F.xxhash64(F.lit(seed), *hash_inputs)
        for seed in range(2)
    }
    hashed = after.withColumns(hash_cols)
    return hashed.filter(
        may_lack_parent(hashed, before.withColumns(hash_cols), *hash_cols)
    ).drop(*hash_cols)


def classify_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    null_keys: bool = False,
) -> DataFrame:
    """Add ``changed_columns`` and ``action`` to ``after`` by comparing it with ``before``.

    The action is inserted, changed or unchanged. Value comparisons are always null-safe. Set
    ``null_keys`` to make the join on the keys null-safe too.
    """
    previous = before.select(
        *(F.col(key).alias(f"_before_{key}") for key in keys),
        F.struct(*compare_cols).alias("_before"),
    )
    old_values = F.col("_before")
    keys_equal = F.equal_null if null_keys else eq
    joined = after.join(
        previous,
        [keys_equal(F.col(key), F.col(f"_before_{key}")) for key in keys],
        "left",
    )
    changed_columns = concat_flag_names(
        {name: ~F.col(name).eqNullSafe(old_values[name]) for name in compare_cols}
    )
    action = (
        F.when(old_values.isNull(), "inserted")
        .when(F.col("changed_columns") != "", "changed")
        .otherwise("unchanged")
    )
    return (
        joined.withColumn(
            "changed_columns",
            F.when(old_values.isNull(), "").otherwise(changed_columns),
        )
        .withColumn("action", action)
        .drop(*previous.columns)
    )
