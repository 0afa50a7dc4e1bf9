"""DataFrame helpers for reading text columns and adding results without temporary column name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.joins import broadcast_if_small
from loanbook.sources.scratch import materialize

# A run of letters, combining marks and digits, in any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def coerce_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_digest(column: str) -> Column:
    """Return a 128-bit content hash. Unlike an id, it is never null and is effectively unique to each text."""
    return F.substring(F.sha2(coerce_text(column), 256), 1, 32)


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers without floating-point precision loss, truncating towards zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Iterable[str]
) -> DataFrame:
    """Compute a struct once per row and add the named fields as columns."""
    struct_col = unique_column_name(df, "_result")
    return (
        df.withColumn(struct_col, struct_expr)
        .withColumns({name: F.col(struct_col)[name] for name in field_names})
        .drop(struct_col)
    )


def join_with_defaults(
    df: DataFrame, key: Column, lookup_df: DataFrame, **defaults: Column
) -> DataFrame:
    """Left join ``lookup_df`` by matching ``key`` to its first column, which must be unique.

    ``defaults`` maps the columns to add to their values for unmatched rows. A small lookup table is
    broadcast to avoid shuffling ``df``. A large one uses a shuffle join, where AQE handles the key
    skew caused by heavily duplicated rows.
    """
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_findings")
    lookup_struct_df = broadcast_if_small(materialize(lookup_df)).select(
        F.struct("*").alias(struct_col)
    )
    joined_df = df.withColumn(key_col, key).join(
        lookup_struct_df,
        F.col(key_col) == F.col(struct_col)[lookup_df.columns[0]],
        "left",
    )
    new_columns = {
        name: F.coalesce(F.col(struct_col)[name], default)
        for name, default in defaults.items()
    }
    return joined_df.withColumns(new_columns).drop(key_col, struct_col)
