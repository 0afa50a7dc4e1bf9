"""Detection of spelling variants that split a city across report groups, since reports match staged text exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Under this collation, strings that differ only in case or accents compare equal.
_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def find_city_spelling_variants(customers_df: DataFrame) -> DataFrame:
    """Return staged city names that differ only in accents from their most frequent spelling, ``usual_city``."""
    city_counts_df = (
        customers_df.filter(F.col("city") != "")
        .groupBy("city")
        .agg(F.count("*").alias("customer_count"))
    )
    city_window = Window.partitionBy(
        F.collate("city", _ACCENT_INSENSITIVE_COLLATION)
    ).orderBy(F.desc("customer_count"), "city")
    variants_df = city_counts_df.select(
        "city",
        "customer_count",
        F.first("city").over(city_window).alias("usual_city"),
        F.first("customer_count").over(city_window).alias("usual_count"),
    )
    return variants_df.filter(F.col("city") != F.col("usual_city"))
