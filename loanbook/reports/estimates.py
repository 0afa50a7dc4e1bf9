"""Approximate reports built on mergeable sketches, whose size doesn't grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import days_between, month_cohort, month_end, month_number
from loanbook.functions.sketches import distinct_sketch
from loanbook.operators.joins import lookup
from loanbook.reports.cash import applied_payments
from loanbook.schemas import MONEY
from loanbook.sources.scratch import materialize

PERCENTILES = (10, 50, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000

_MAX_CENT_PRECISE_DOUBLE = 1e13


def _dated_payments_with_loan_column(book: Book, loan_column: str) -> DataFrame:
    dated_payments = applied_payments(book.payments, book.installments).filter(
        F.col("payment_date").isNotNull()
    )
    return lookup(
        dated_payments, book.loans.select("loan_id", loan_column), "loan_id", "left"
    )


def approx_active_payers(book: Book) -> DataFrame:
    """Estimate distinct paying customers per month, over a rolling three months and to date.

    One HyperLogLog sketch is built per month; the longer windows merge those sketches.
    """
    monthly_sketches = (
        _dated_payments_with_loan_column(book, "customer_id")
        .groupBy(month_number("payment_date").alias("month"))
        .agg(
            F.count("*").alias("payment_count"),
            distinct_sketch(F.col("customer_id")).alias("sketch"),
        )
    )

    def estimate_payers(frame_start: int) -> Column:
        window = Window.orderBy("month").rangeBetween(frame_start, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return monthly_sketches.select(
        month_cohort(month_end(F.col("month"))).alias("payment_month"),
        "payment_count",
        estimate_payers(0).alias("payers"),
        estimate_payers(-2).alias("payers_3m"),
        estimate_payers(Window.unboundedPreceding).alias("payers_to_date"),
    )


def approx_payment_quantiles(
    book: Book, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate payment amount and delay percentiles per product. Results are observed values, not interpolated."""
    payments = _dated_payments_with_loan_column(book, "product_type").withColumn(
        "size", F.col("payment_amount").cast("double")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    delay = days_between("payment_date", "due_date")
    per_product = payments.groupBy("product_type").agg(
        F.count("*").alias("payment_count"),
        F.lit(list(percentiles)).cast("array<long>").alias("percentile"),
        F.percentile_approx("size", probabilities, QUANTILE_ACCURACY).alias("size"),
        F.percentile_approx(delay, probabilities, QUANTILE_ACCURACY).alias(
            "delay_days"
        ),
    )
    # Materialize the estimates because recomputing them may merge the sketches in a different order.
    estimates = materialize(
        per_product.select(
            "product_type",
            "payment_count",
            F.inline(F.arrays_zip("percentile", "size", "delay_days")),
        )
    )
    with_amounts = _restore_exact_amounts(estimates, payments)
    return with_amounts.select(
        "product_type", "percentile", "payment_count", "amount", "delay_days"
    )


def _restore_exact_amounts(estimates: DataFrame, payments: DataFrame) -> DataFrame:
    """Convert each double ``size`` back to a decimal ``amount``, joining to payments if a cast could lose cents."""
    if estimates.filter(F.col("size") >= _MAX_CENT_PRECISE_DOUBLE).isEmpty():
        return estimates.withColumn("amount", F.col("size").cast(MONEY))
    join_key = F.struct("product_type", "size").alias("estimate")
    amounts = payments.groupBy(join_key).agg(F.min("payment_amount").alias("amount"))
    return estimates.select("*", join_key).join(amounts, "estimate")
