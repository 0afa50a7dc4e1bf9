"""Credit exposure reports: concentration by borrower and city, and borrower payment capacity."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date, month_number
from loanbook.functions.money import ratio, total
from loanbook.operators.running import RunningWindow
from loanbook.reports.portfolio import is_delinquent, with_positions
from loanbook.sources.scratch import materialize
from loanbook.staging.loans import filter_open_loans
from loanbook.staging.validity import filter_valid

BURDEN_LIMIT = Decimal("0.40")


def borrower_totals(book: Book, as_of: date | None = None) -> DataFrame:
    """Aggregate each valid customer's exposure on valid open loans. Null balances count as 0."""
    per_customer = (
        with_positions(filter_open_loans(book.loans), book, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(is_delinquent()).alias("delinquent_count"),
            total("principal_amount").alias("total_principal"),
            total("outstanding").alias("exposure"),
            F.max("days_overdue").alias("max_days_overdue"),
            total("outstanding", where=is_delinquent()).alias("delinquent_exposure"),
        )
    )
    return per_customer.join(
        filter_valid(book.customers).select("customer_id", "city"), "customer_id"
    )


def customer_exposure(book: Book, as_of: date | None = None) -> DataFrame:
    """Rank all borrowers by descending exposure and compute their cumulative share of the portfolio."""
    borrowers = borrower_totals(book, as_of).drop("delinquent_exposure", "city")
    ranked = RunningWindow(sliced=True).sums(
        borrowers,
        [],
        [F.desc("exposure"), "customer_id"],
        exposure_rank=F.lit(1),
        so_far=F.col("exposure"),
    )
    total_exposure = ranked.agg(F.sum("exposure")).scalar()
    return ranked.withColumn("cumulative_share", ratio("so_far", total_exposure)).drop(
        "so_far"
    )


def regional_concentration(book: Book, as_of: date | None = None) -> DataFrame:
    """Compute each city's share of the portfolio and the Herfindahl index of its borrowers."""
    per_city = materialize(
        borrower_totals(book, as_of)
        .groupBy("city")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("loan_count").alias("loan_count"),
            total("exposure").alias("exposure"),
            total("delinquent_exposure").alias("delinquent_exposure"),
            F.sum(F.pow("exposure", 2)).alias("squares"),
        )
    )
    return per_city.withColumns(
        {
            "portfolio_share": ratio(
                "exposure", per_city.agg(F.sum("exposure")).scalar()
            ),
            "borrower_concentration": ratio("squares", F.pow("exposure", 2)),
        }
    ).drop("squares")


def payment_capacity(
    book: Book, as_of: date | None = None, burden_limit: Decimal = BURDEN_LIMIT
) -> DataFrame:
    """Compute each customer's amount due and payment-to-income ratio for the calendar month after ``as_of``."""
    per_loan = (
        filter_valid(book.installments)
        .filter(month_number("due_date") == month_number(as_of_date(as_of)) + 1)
        .groupBy("loan_id")
        .agg(F.sum("total_due").alias("due"))
    )
    per_customer = (
        per_loan.join(filter_open_loans(book.loans), "loan_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("loan_count"), total("due").alias("monthly_due"))
    )
    return per_customer.join(filter_valid(book.customers), "customer_id").select(
        "customer_id",
        "segment",
        "monthly_income",
        "loan_count",
        "monthly_due",
        ratio("monthly_due", "monthly_income").alias("burden"),
        (
            F.col("monthly_due") > F.col("monthly_income") * Decimal(str(burden_limit))
        ).alias("over_limit"),
    )
