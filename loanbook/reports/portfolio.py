"""Portfolio status reports based on ``installment_status``.

The as-of date changes the days overdue, not the statuses or balances. See :mod:`loanbook.reports.arrears`
for arrears based on payment dates, and :mod:`loanbook.reports.history` for historical snapshots.
"""

from collections.abc import Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date, days_between
from loanbook.functions.money import (
    floor_at_zero,
    sum_or_null,
    or_zero,
    rounded_quotient,
    safe_pct,
    total,
)
from loanbook.operators.changes import union_all
from loanbook.operators.joins import join_with_parent_flag
from loanbook.operators.ranking import top_k, top_k_per_group
from loanbook.operators.sieves import is_large, sieve
from loanbook.reports.disbursements import loans_with_customer
from loanbook.schemas import (
    INSTALLMENTS,
    LOANS,
    MONEY_TOTAL,
    PAYMENTS,
    UNSETTLED_STATUSES,
)
from loanbook.staging.loans import is_open, filter_open_loans
from loanbook.staging.payments import effective_payments
from loanbook.staging.validity import filter_valid

TOP_LOANS = 10
POSITION_FIGURES = (
    "installment_count",
    "late_installments",
    "days_overdue",
    "outstanding",
    "recovered",
)


def paid_per_installment(payments: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate effective payments by installment. The as-of cutoff applies only to ``last_payment``."""
    payment = F.struct("payment_date", "payment_id", "payment_amount")
    return (
        effective_payments(payments)
        .groupBy("installment_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_amount").alias("paid"),
            F.max(F.when(F.col("payment_date") <= as_of_date(as_of), payment)).alias(
                "last_payment"
            ),
        )
    )


def installments_with_paid(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add payment totals and ``balance`` to each installment. Overpayments are not carried forward."""
    paid = or_zero("paid")
    return installments.join(
        paid_per_installment(payments, as_of), "installment_id", "left"
    ).withColumns(
        {
            "payment_count": or_zero("payment_count"),
            "paid": paid,
            "balance": floor_at_zero(F.col("total_due") - paid).cast(MONEY_TOTAL),
        }
    )


def installment_balances(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each installment's amount due, amount paid and balance (null if the amount due is unknown)."""
    return installments_with_paid(installments, payments).select(
        "installment_id",
        "loan_id",
        "due_date",
        "installment_status",
        "total_due",
        "payment_count",
        "paid",
        "balance",
    )


def _is_unsettled() -> Column:
    return F.col("installment_status").isin(*UNSETTLED_STATUSES).eqNullSafe(True)


@lru_cache(maxsize=1)
def _may_be_unsettled(installments: DataFrame) -> Column:
    """Build a pre-filter for unsettled installment IDs, cached for reuse across views of the same book."""
    return sieve(installments.filter(_is_unsettled()), "installment_id")


def loan_totals(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute metrics for each loan that has installments. Spark prunes any unused aggregates.

    Only LATE installments count toward days overdue. ``recovered`` is the amount billed on PAID
    installments, not the amount received.
    """
    status = F.col("installment_status")
    days_since_due = days_between(as_of_date(as_of), "due_date")
    is_unsettled = _is_unsettled()
    # Only unsettled installments need a balance, so avoid shuffling the other installments and their payments.
    candidate_payments = (
        payments.filter(_may_be_unsettled(installments))
        if is_large(payments)
        else payments
    )
    unsettled_balances = installments_with_paid(
        installments.filter(is_unsettled), candidate_payments, as_of
    )
    totals = (
        union_all([unsettled_balances, installments.filter(~is_unsettled)])
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("installment_count"),
            F.count_if(status == "LATE").alias("late_installments"),
            F.max(F.when(status == "LATE", days_since_due).otherwise(0)).alias(
                "days_overdue"
            ),
            sum_or_null(F.when(is_unsettled, F.col("balance")).otherwise(0)).alias(
                "outstanding"
            ),
            sum_or_null(
                F.when(status == "PAID", F.col("total_due")).otherwise(0)
            ).alias("recovered"),
        )
    )
    per_loan = installments_with_paid(installments, payments, as_of).groupBy("loan_id")
    return totals.join(
        per_loan.agg(F.max("last_payment").alias("last_payment")), "loan_id", "left"
    )


def with_positions(
    loans: DataFrame, book: Book, as_of: date | None = None
) -> DataFrame:
    """Add position metrics and ``portfolio_status`` to a subset of the book's loans.

    A loan is delinquent if it is in default or has a LATE installment. Metrics are 0 for loans
    without installments.
    """
    joined = loans.join(
        loan_totals(book.installments, book.payments, as_of), "loan_id", "left"
    )
    unbilled = F.col("installment_count").isNull()
    delinquent = (F.col("loan_status") == "DEFAULT") | (F.col("late_installments") > 0)
    return joined.withColumns(
        {
            "portfolio_status": F.when(delinquent, "DELINQUENT").otherwise("CURRENT"),
            **{
                name: F.when(unbilled, 0).otherwise(F.col(name))
                for name in POSITION_FIGURES
            },
        }
    )


def is_delinquent() -> Column:
    """Return a predicate that matches delinquent loan positions."""
    return F.col("portfolio_status") == "DELINQUENT"


def _is_collectable() -> Column:
    return is_delinquent() & (F.col("installment_count") > 0)


def loan_positions(book: Book, as_of: date | None = None) -> DataFrame:
    """Return the position of every staged loan, regardless of status or validity."""
    return with_positions(book.loans, book, as_of).select(
        "loan_id", "portfolio_status", *POSITION_FIGURES
    )


def open_portfolio(book: Book, as_of: date | None = None) -> DataFrame:
    """Return positions for valid open loans that belong to valid customers."""
    positions = with_positions(
        filter_open_loans(book.loans), book, as_of
    ).withColumnRenamed("loan_cohort", "cohort")
    return loans_with_customer(positions, filter_valid(book.customers))


def portfolio_totals(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate loan counts, balances, days overdue and delinquency rate by ``group_cols``."""
    loan_count = F.count("*")
    delinquent_count = F.count_if(is_delinquent())
    return positions.groupBy(*group_cols).agg(
        loan_count.alias("loan_count"),
        delinquent_count.alias("delinquent_count"),
        total("principal_amount").alias("total_principal"),
        sum_or_null("outstanding").alias("total_outstanding"),
        total("outstanding", where=is_delinquent()).alias("delinquent_outstanding"),
        rounded_quotient(F.sum("days_overdue"), loan_count, 1)
        .cast("decimal(18,1)")
        .alias("avg_days_overdue"),
        F.max("days_overdue").alias("max_days_overdue"),
        rounded_quotient(delinquent_count * 100, loan_count, 2)
        .cast("decimal(27,2)")
        .alias("delinquency_pct"),
    )


def cohort_status(book: Book, as_of: date | None = None) -> DataFrame:
    """Summarize the open portfolio by origination month, segment and delinquency status, as of today by default.

    Delinquency status is a grouping key, so the rate is always 0 or 100. See :func:`cohort_totals` for
    the combined rate.
    """
    totals = portfolio_totals(
        open_portfolio(book, as_of), ["cohort", "segment", "portfolio_status"]
    )
    return totals.drop("delinquent_count", "delinquent_outstanding")


def cohort_totals(book: Book, as_of: date | None = None) -> DataFrame:
    """Compute the delinquency rate and balance at risk by origination month and segment."""
    return portfolio_totals(open_portfolio(book, as_of), ["cohort", "segment"])


def delinquent_loans(book: Book, as_of: date | None = None) -> DataFrame:
    """Return valid open delinquent loans with installments and a matching customer, even an invalid one."""
    collectable = with_positions(filter_open_loans(book.loans), book, as_of).filter(
        _is_collectable()
    )
    return loans_with_customer(collectable, book.customers).withColumnRenamed(
        "full_name", "customer_name"
    )


def _most_overdue_first() -> list[Column]:
    return [F.desc("days_overdue"), F.desc_nulls_last("outstanding"), F.asc("loan_id")]


def top_delinquent_loans(
    book: Book, as_of: date | None = None, n: int = TOP_LOANS
) -> DataFrame:
    """Return the top ``n`` delinquent loans by days overdue, breaking ties by largest balance."""
    return top_k(delinquent_loans(book, as_of), _most_overdue_first(), n).select(
        "ranking",
        "loan_id",
        "customer_id",
        "customer_name",
        "city",
        "segment",
        "product_type",
        F.col("loan_cohort").alias("cohort"),
        F.col("origination_date").alias("disbursement_date"),
        "principal_amount",
        "loan_status",
        "late_installments",
        "days_overdue",
        "outstanding",
        "recovered",
        safe_pct("outstanding", "principal_amount").alias("outstanding_pct"),
    )


def top_delinquent_by_city(
    book: Book, as_of: date | None = None, n: int = TOP_LOANS
) -> DataFrame:
    """Return the ``n`` most overdue loans in each city, with each loan's latest payment."""
    return top_k_per_group(
        delinquent_loans(book, as_of), ["city"], _most_overdue_first(), n
    ).select(
        "city",
        "ranking",
        "loan_id",
        "customer_id",
        "customer_name",
        "days_overdue",
        "outstanding",
        F.col("last_payment.payment_date").alias("last_payment_date"),
        F.col("last_payment.payment_amount").alias("last_payment_amount"),
    )


def delinquency_movements(
    before: Book, as_of_before: date, after: Book, as_of: date | None = None
) -> DataFrame:
    """Return loans that entered or left :func:`delinquent_loans` between two snapshots of a book.

    ``movement`` is entered, closed, cured or excluded (filtered out by a data quality issue).
    """
    if is_large(after.payments):
        # Payments do not affect which loans are delinquent, so compute balances only for loans that changed.
        changed = sieve(
            _compute_movements(
                _without_payments(before), as_of_before, _without_payments(after), as_of
            ),
            "loan_id",
        )
        before = _filter_book_by_loans(before, changed)
        after = _filter_book_by_loans(after, changed)
    return _compute_movements(before, as_of_before, after, as_of)


def _without_payments(book: Book) -> Book:
    return book.with_table(PAYMENTS, book.payments.limit(0))


def _filter_book_by_loans(book: Book, predicate: Column) -> Book:
    """Filter loans and installments by a predicate on ``loan_id``.

    Payments are not filtered because a payment's ``loan_id`` may differ from its installment's.
    """
    return book.with_table(LOANS, book.loans.filter(predicate)).with_table(
        INSTALLMENTS, book.installments.filter(predicate)
    )


def _compute_movements(
    before: Book, as_of_before: date, after: Book, as_of: date | None
) -> DataFrame:
    delinquent_before = delinquent_loans(before, as_of_before).select(
        "loan_id",
        F.col("days_overdue").alias("days_overdue_before"),
        F.col("outstanding").alias("outstanding_before"),
    )
    positions = with_positions(after.loans, after, as_of).join(
        delinquent_before, "loan_id", "left"
    )
    was_listed = F.col("days_overdue_before").isNotNull()
    candidates = positions.filter(was_listed | is_delinquent())
    loans = join_with_parent_flag(
        candidates, after.customers.select("customer_id"), "customer_id", "has_customer"
    )

    is_listed = (is_open() & _is_collectable() & F.col("has_customer")).eqNullSafe(True)
    movement = (
        F.when(is_listed, "entered")
        .when(F.col("loan_status") == "CLOSED", "closed")
        .when(is_open() & ~is_delinquent(), "cured")
        .otherwise("excluded")
    )
    metrics = (
        "days_overdue_before",
        "outstanding_before",
        "days_overdue",
        "outstanding",
    )
    return loans.filter(is_listed != was_listed).select(
        "loan_id", "customer_id", movement.alias("movement"), *metrics
    )
