"""Report job entry points. Each reads a folder containing either a warehouse or an initial delivery.

Jobs that persist their output write to the warehouse at ``root``, which defaults to a temporary one.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanbook.periods import BOOK_DATE, FIRST_MONTH_END
from loanbook.reports import (
    accounting,
    arrears,
    collections,
    disbursements,
    estimates,
    exposure,
    history,
    ledger,
    portfolio,
    provisions,
    schedule,
)
from loanbook.reports.published import (
    MARTS,
    VIEWS,
    register_temp_view,
    publish,
    replace_mart,
)
from loanbook.schemas import INSTALLMENTS
from loanbook.session import run_concurrently
from loanbook.sources.deliveries import read_side_table
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.layer import open_raw, open_staged, open_materialized


def _publish_view(
    spark: SparkSession, folder: str, name: str, as_of: date | None
) -> DataFrame:
    if (warehouse := Warehouse(spark, folder)).exists():
        return publish(warehouse, as_of, [name])[name]
    return register_temp_view(
        spark, name, VIEWS[name](open_staged(spark, folder), as_of)
    )


def daily_disbursements(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the mart of disbursed principal by day, city, segment and product."""
    mart_df = MARTS["daily_disbursements"](open_staged(spark, folder))
    return replace_mart(Warehouse.at(spark, root), "daily_disbursements", mart_df)


def daily_collections(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the mart of daily on-time and late collections."""
    mart_df = MARTS["daily_collections"](open_staged(spark, folder))
    return replace_mart(Warehouse.at(spark, root), "daily_collections", mart_df)


def cohort_status(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Publish the view of the open portfolio by cohort, segment and delinquency status."""
    return _publish_view(spark, folder, "cohort_status", as_of)


def top_delinquent_loans(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Publish the view of the ten most overdue loans."""
    return _publish_view(spark, folder, "top_delinquent_loans", as_of)


def installment_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billed, paid and outstanding amounts for each installment."""
    book = open_staged(spark, folder)
    return portfolio.installment_balances(book.installments, book.payments)


def loan_positions(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Return each loan's delinquency status, days overdue, balance and amount recovered."""
    return portfolio.loan_positions(open_staged(spark, folder), as_of)


def cohort_totals(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute the delinquency rate and balance at risk by cohort and segment."""
    book = open_staged(spark, folder)
    # Installments are read up to three times, so materialize them once, in parallel with pre-filtering payments.
    installments, _ = run_concurrently(
        spark,
        lambda: open_materialized(spark, folder).installments,
        lambda: book.payments,
    )
    return portfolio.cohort_totals(book.with_table(INSTALLMENTS, installments), as_of)


def top_delinquent_by_city(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Return the ten most overdue loans in each city as a collections worklist."""
    return portfolio.top_delinquent_by_city(open_staged(spark, folder), as_of)


def disbursement_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lending volume and pricing by every combination of month, city, segment and product."""
    book = open_staged(spark, folder)
    return disbursements.disbursement_cube(book.loans, book.customers)


def collections_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly collections, reversals and pending payments by channel."""
    return collections.collections_by_channel(open_staged(spark, folder).payments)


def collections_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate total and late collections by month, customer segment and product."""
    return collections.collections_by_segment(open_staged(spark, folder))


def collection_efficiency(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute how much of each month's billing was collected on time, within 30 days and to date."""
    book = open_staged(spark, folder)
    return collections.collection_efficiency(book.installments, book.payments, as_of)


def daily_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cash inflows and outflows, with rolling totals and the net position."""
    return collections.daily_cash_flow(open_staged(spark, folder))


def collections_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes to each month's collections after month-end close."""
    raw = open_raw(spark, folder)
    return collections.collections_restatement(raw.payments, raw.installments)


def installment_arrears(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute each installment's exact days in arrears from actual payments."""
    book = open_staged(spark, folder)
    return arrears.installment_arrears(book.installments, book.payments, as_of)


def ageing_buckets(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Aggregate the open portfolio's unpaid amounts by product and arrears band."""
    return arrears.ageing_buckets(open_staged(spark, folder), as_of)


def first_payment_defaults(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute the share of loans whose first installment was over 30 days late, by cohort and product."""
    return arrears.first_payment_defaults(open_staged(spark, folder), as_of)


def loans_granted_in_arrears(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Return loans originated while the customer was in arrears on another loan."""
    return arrears.loans_granted_in_arrears(open_staged(spark, folder), as_of)


def regulatory_provisions(
    spark: SparkSession,
    folder: str,
    as_of: date | None = BOOK_DATE,
    scale: Sequence[provisions.Grade] = provisions.CONSUMER_SCALE,
) -> DataFrame:
    """Compute each open loan's risk category and loss provision."""
    return provisions.regulatory_provisions(open_staged(spark, folder), as_of, scale)


def secured_provisions(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute each open loan's collateral-adjusted provision using the regulatory risk grades."""
    appraisals, rules = (
        read_side_table(spark, folder, name)
        for name in ("collateral_appraisals", "risk_grades")
    )
    return provisions.secured_provisions(
        open_staged(spark, folder), appraisals, rules, as_of
    )


def early_payoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's prepaid principal and the resulting term reduction and interest savings."""
    return schedule.early_payoffs(
        open_staged(spark, folder).loans,
        read_side_table(spark, folder, "loan_prepayments"),
    )


def amortization_schedule(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write each loan's theoretical amortization schedule."""
    schedule_df = schedule.amortization_schedule(open_staged(spark, folder).loans)
    return replace_mart(Warehouse.at(spark, root), "amortization_schedule", schedule_df)


def schedule_reconciliation(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Return scheduled installments with missing, duplicate or mismatched billing."""
    book = open_staged(spark, folder)
    return schedule.schedule_reconciliation(book.loans, book.installments, as_of)


def expected_collections(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Forecast monthly principal and interest collections from active loans."""
    book = open_staged(spark, folder)
    return schedule.expected_collections(book.loans, book.installments, as_of)


def principal_interest_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each open loan's payments and balance into principal and interest."""
    return accounting.principal_interest_split(open_staged(spark, folder))


def accrued_loan_balance(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute each open loan's book balance, with interest accrued on the actual unpaid amount."""
    return accounting.accrued_loan_balance(open_staged(spark, folder), as_of)


def realized_loan_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effective annual yield realized on each closed loan."""
    return accounting.realized_loan_yield(open_staged(spark, folder))


def loan_statement(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Build each loan's account statement, with a running balance."""
    book = open_staged(spark, folder)
    return ledger.loan_statement(book.installments, book.payments, as_of)


def payment_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate each loan's payments to its oldest installments first (FIFO)."""
    book = open_staged(spark, folder)
    return ledger.payment_waterfall(book.installments, book.payments)


def loan_month_snapshots(
    spark: SparkSession,
    folder: str,
    since: date = FIRST_MONTH_END,
    as_of: date | None = BOOK_DATE,
) -> DataFrame:
    """Return each loan's arrears state at every past month end."""
    return history.loan_month_snapshots(open_staged(spark, folder), since, as_of)


def roll_rates(
    spark: SparkSession,
    folder: str,
    since: date = FIRST_MONTH_END,
    as_of: date | None = BOOK_DATE,
) -> DataFrame:
    """Compute month-over-month transition rates between arrears bands."""
    return history.roll_rates(open_staged(spark, folder), since, as_of)


def delinquency_projection(
    spark: SparkSession,
    folder: str,
    since: date = FIRST_MONTH_END,
    as_of: date | None = BOOK_DATE,
) -> DataFrame:
    """Project the state distribution of existing loans over the next 24 months using historical roll rates."""
    return history.delinquency_projection(open_staged(spark, folder), since, as_of)


def vintage_curves(
    spark: SparkSession,
    folder: str,
    since: date = FIRST_MONTH_END,
    as_of: date | None = BOOK_DATE,
) -> DataFrame:
    """Compute the share of each cohort that has ever been over 30 days past due, by months on book."""
    return history.vintage_curves(open_staged(spark, folder), since, as_of)


def cohort_recovery_curves(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute each cohort's cumulative collections by months on book."""
    return history.cohort_recovery_curves(open_staged(spark, folder), as_of)


def customer_exposure(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Rank all borrowers by outstanding balance."""
    return exposure.customer_exposure(open_staged(spark, folder), as_of)


def regional_concentration(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Compute each city's portfolio share and borrower concentration."""
    return exposure.regional_concentration(open_staged(spark, folder), as_of)


def payment_capacity(
    spark: SparkSession,
    folder: str,
    as_of: date | None = BOOK_DATE,
    limit: Decimal = exposure.BURDEN_LIMIT,
) -> DataFrame:
    """Compare each customer's installments for the coming month with their income."""
    return exposure.payment_capacity(open_staged(spark, folder), as_of, limit)


def approx_active_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct paying customers per month, per three-month period and to date."""
    return estimates.approx_active_payers(open_staged(spark, folder))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of payment amounts and delays by product."""
    return estimates.approx_payment_quantiles(open_staged(spark, folder))
