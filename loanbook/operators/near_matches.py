"""Link all strings within edit distance 1, without pairwise comparisons or missed matches.

Split a string at some position, optionally deleting the code point there. Two strings are within one
edit if and only if some split gives both the same prefix and suffix. All strings that share a split
match each other, so linking each to the minimum ID keeps them connected.

To avoid quadratic output for long strings, split positions are first checked in ranges. A range is
expanded into individual positions only if another string has the same text before and after it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.joins import lookup
from loanbook.sources.scratch import materialize


def link_within_one_edit(df: DataFrame) -> DataFrame:
    """Return edges (``left``, ``right``) connecting rows in the same block whose texts are within one edit.

    ``df`` must have non-null string columns ``id``, ``block`` and ``text``. Every edge is a true
    match, and any two matching rows are connected by a path.
    """
    df = materialize(df.select("id", "block", "text"))
    distinct_texts = df.groupBy("block", "text").agg(F.min("id").alias("id"))
    splits = materialize(
        _split_at_edit_positions(_find_candidate_edit_ranges(distinct_texts))
    )
    return _link_to_min_id(df, ["block", "text"]).unionByName(
        _link_to_min_id(splits, ["block", "head", "tail"])
    )


def _find_candidate_edit_ranges(texts: DataFrame) -> DataFrame:
    """Find ranges of split positions (``first`` to ``last``) whose prefix and suffix match another string's."""
    text, retained_length, first, last = (
        F.col(name) for name in ("text", "kept", "first", "last")
    )
    width = F.ceil(F.sqrt(retained_length + 1) * 2).cast("int")
    ranges = (
        texts.withColumn(
            "kept",
            F.explode(
                F.sequence(F.greatest(F.length(text) - 1, F.lit(0)), F.length(text))
            ),
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0), retained_length, width)))
        .withColumn("last", F.least(first + width - 1, retained_length))
        # Hash collisions are harmless: they only add candidates for the exact comparison.
        .withColumn(
            "outside",
            F.xxhash64(
                retained_length,
                first,
                F.left(text, first),
                F.right(text, retained_length - last),
            ),
        )
    )
    keys = ["block", "outside"]
    shared_keys = ranges.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return lookup(ranges, shared_keys, keys, "left_semi")


def _split_at_edit_positions(ranges: DataFrame) -> DataFrame:
    text, position = F.col("text"), F.col("position")
    return ranges.withColumn("position", F.explode(F.sequence("first", "last"))).select(
        "id",
        "block",
        F.left(text, position).alias("head"),
        F.right(text, F.col("kept") - position).alias("tail"),
    )


def _link_to_min_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("right"), F.count("*").alias("members")
    )
    linked = lookup(df, groups.filter(F.col("members") > 1), keys)
    return linked.select(F.col("id").alias("left"), "right").filter(
        F.col("left") != F.col("right")
    )
