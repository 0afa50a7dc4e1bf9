"""Single-pass column profiling for any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import or_zero
from loanbook.functions.sketches import distinct_sketch
from loanbook.functions.text import strip_text
from loanbook.schemas import COUNT, TEXT


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return exact null, blank and whitespace-padded counts and an approximate distinct count per column."""
    stripped_aliases = {
        field.name: f"_stripped_{field.name}"
        for field in df.schema
        if field.dataType == TEXT
    }
    stripped_df = df.select(
        "*",
        *(strip_text(name).alias(alias) for name, alias in stripped_aliases.items()),
    )
    column_metrics = F.array(
        *(_profile_column(name, stripped_aliases.get(name)) for name in df.columns)
    )
    profiles_df = stripped_df.agg(
        F.count("*").alias("row_count"), column_metrics.alias("columns")
    )
    exploded_df = profiles_df.select(
        F.lit(table_name).alias("table_name"), "row_count", F.inline("columns")
    )
    return exploded_df.select(
        "table_name", "column_name", "row_count", *exploded_df.columns[3:]
    )


def _profile_column(name: str, stripped_name: str | None) -> Column:
    value = F.col(name)
    text_metrics = dict.fromkeys(
        ("blank_count", "padded_count", "max_length"), F.lit(None)
    )
    if stripped_name:
        stripped = F.col(stripped_name)
        text_metrics = {
            "blank_count": F.count_if(stripped == ""),
            "padded_count": F.count_if((stripped != "") & (stripped != value)),
            "max_length": or_zero(F.max(F.length(value))),
        }
    return F.struct(
        F.lit(name).alias("column_name"),
        (F.count("*") - F.count(value)).alias("null_count"),
        *(
            metric.cast(COUNT).alias(metric_name)
            for metric_name, metric in text_metrics.items()
        ),
        F.hll_sketch_estimate(distinct_sketch(value)).alias("distinct_estimate"),
    )
