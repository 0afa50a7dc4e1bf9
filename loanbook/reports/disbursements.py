"""Disbursement reports: the daily mart and a cube with subtotals."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import ratio, total
from loanbook.functions.text import concat_flag_names
from loanbook.operators.joins import lookup
from loanbook.sources.buckets import get_bucket_count
from loanbook.staging.validity import filter_valid

DISBURSEMENT_GRAIN = ("disbursement_date", "city", "segment", "product_type")
CUBE_DIMENSIONS = ("cohort", "city", "segment", "product_type")


def loans_with_customer(
    loans: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich loans with the borrower's name, city, segment and income."""
    borrowers = customers.select(
        "customer_id", "full_name", "city", "segment", "monthly_income"
    )
    return lookup(loans, borrowers, "customer_id", how)


def disbursed_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the valid loans of valid customers, including closed loans."""
    return loans_with_customer(filter_valid(loans), filter_valid(customers))


def disbursement_totals(entries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Roll up finer-grained rows into the loan count and the sum, mean, min and max principal per group."""
    return entries.groupBy(*group_by).agg(
        F.sum("loan_count").alias("loan_count"),
        total("total_disbursed").alias("total_disbursed"),
        ratio(F.sum("total_disbursed"), F.sum("loan_count")).alias("avg_disbursed"),
        F.min("min_disbursed").alias("min_disbursed"),
        F.max("max_disbursed").alias("max_disbursed"),
    )


def daily_disbursements(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate disbursed principal by day, city, segment and product.

    With bucketed tables, loans are pre-aggregated by customer, day and product. This costs an extra shuffle
    but removes customer skew, so a regular join can use the customers table's bucketing.
    """
    amounts = dict.fromkeys(
        ["total_disbursed", "min_disbursed", "max_disbursed"], F.col("principal_amount")
    )
    columns = {
        "disbursement_date": F.col("origination_date"),
        "loan_count": F.lit(1),
        **amounts,
    }
    valid_loans = filter_valid(loans)
    borrowers = filter_valid(customers).select("customer_id", "city", "segment")
    if get_bucket_count(loans.sparkSession):
        per_day = disbursement_totals(
            valid_loans.withColumns(columns),
            ["customer_id", "disbursement_date", "product_type"],
        )
        entries = per_day.join(borrowers, "customer_id")
    else:
        entries = lookup(valid_loans, borrowers, "customer_id").withColumns(columns)
    return disbursement_totals(entries, DISBURSEMENT_GRAIN)


def disbursement_cube(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute volume, borrower count and principal-weighted rate and term for every subset of the dimensions.

    ``grouped_by`` identifies the grouping set, which distinguishes a subtotal from a null city or product.

    A customer has one city and one segment, so borrower counts are additive over those dimensions. Only cohort
    and product need a row per customer and grouping set, so four copies of the loans are shuffled instead of 16.
    """
    principal = F.col("principal_amount").cast("double")
    per_customer = _subtotals(
        filter_valid(loans).withColumnRenamed("loan_cohort", "cohort"),
        ["customer_id"],
        ["cohort", "product_type"],
        F.count("*").alias("loans"),
        F.sum("principal_amount").alias("principal"),
        F.sum(F.col("annual_rate") * principal).alias("weighted_rate"),
        F.sum(F.col("term_months") * principal).alias("weighted_term"),
    )
    metrics = {
        "loan_count": F.sum("loans"),
        "customer_count": F.count("*"),
        "total_disbursed": total("principal"),
        "avg_rate": ratio(F.sum("weighted_rate"), F.sum("principal")),
        "avg_term": ratio(F.sum("weighted_term"), F.sum("principal")),
    }
    cube = _subtotals(
        loans_with_customer(per_customer, filter_valid(customers)),
        ["cohort", "by_cohort", "product_type", "by_product_type"],
        ["city", "segment"],
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    grouped_by = concat_flag_names(
        {name: F.col(f"by_{name}") for name in CUBE_DIMENSIONS}
    )
    return cube.select(grouped_by.alias("grouped_by"), *CUBE_DIMENSIONS, *metrics)


def _subtotals(
    df: DataFrame, keys: Sequence[str], dimensions: Sequence[str], *metrics: Column
) -> DataFrame:
    """Group by ``keys`` and each subset of ``dimensions``; ``by_<name>`` flags the dimensions in the subset."""
    subsets = [
        [*keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    flags = [(F.grouping(name) == 0).alias(f"by_{name}") for name in dimensions]
    return df.groupingSets(subsets, *keys, *dimensions).agg(*flags, *metrics)
