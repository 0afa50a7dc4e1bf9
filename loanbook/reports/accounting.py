"""Loan accounting reports: principal and interest allocation, book balance and realized yield."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date, days_between, month_number
from loanbook.functions.money import floor_at_zero, monthly_interest, or_zero, total
from loanbook.operators.partitioning import repartition_by_key
from loanbook.reports.cash import daily_cash_per_loan
from loanbook.reports.portfolio import installments_with_paid
from loanbook.reports.schedule import plannable_loans
from loanbook.schemas import MONEY_TOTAL, UNSETTLED_STATUSES
from loanbook.staging.loans import filter_open_loans
from loanbook.staging.validity import filter_valid

DAYS_PER_YEAR = 365
# The yield factor search range is 1/100 to 100; 30 bisection iterations give a relative precision of 1e-8.
MAX_YIELD_FACTOR = 100
_BISECTION_ITERATIONS = 30
# Wide enough for the maximum principal compounding at the maximum rate over the maximum term.
_BALANCE_TYPE = "decimal(34,2)"


def cash_split_per_loan(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Split each loan's paid and outstanding amounts on valid installments into interest, principal and excess.

    Within an installment, payments are allocated to interest first. Overpayments do not carry over.
    """
    paid = F.col("paid")
    interest = F.col("interest_due")
    principal = F.col("principal_due")
    interest_paid = F.least(paid, interest)
    principal_paid = F.least(paid - interest_paid, principal)
    is_unsettled = F.col("installment_status").isin(*UNSETTLED_STATUSES)
    return (
        installments_with_paid(filter_valid(installments), payments)
        .groupBy("loan_id")
        .agg(
            total(interest_paid).alias("interest_paid"),
            total(principal_paid).alias("principal_paid"),
            total(floor_at_zero(paid - F.col("total_due"))).alias("excess_paid"),
            total(interest - interest_paid, where=is_unsettled).alias(
                "interest_outstanding"
            ),
            total(principal - principal_paid, where=is_unsettled).alias(
                "principal_outstanding"
            ),
        )
    )


def principal_interest_split(book: Book) -> DataFrame:
    """Return :func:`cash_split_per_loan` for valid open loans."""
    allocations = cash_split_per_loan(book.installments, book.payments)
    return allocations.join(filter_open_loans(book.loans).select("loan_id"), "loan_id")


def accrued_loan_balance(book: Book, as_of: date | None = None) -> DataFrame:
    """Roll each open loan's balance forward monthly, accruing interest on the unpaid balance.

    Each period adds a month's interest, then subtracts its payments. Any overpayment is refunded.
    """
    elapsed_periods = floor_at_zero(
        F.least(_whole_months_until(as_of_date(as_of)), "term_months")
    )
    loans = plannable_loans(filter_open_loans(book.loans)).withColumn(
        "periods", elapsed_periods
    )
    loan_columns = ("loan_id", "principal_amount", "annual_rate", "periods")
    period = floor_at_zero(_whole_months_until(F.date_sub("payment_date", 1))) + 1
    is_elapsed = F.col("period") <= F.col("periods")
    per_loan = (
        repartition_by_key(loans, "loan_id")
        .join(daily_cash_per_loan(book.payments, book.installments), "loan_id", "left")
        .groupBy(*loan_columns, period.alias("period"))
        .agg(total("cash").alias("cash"))
        .groupBy(*loan_columns)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_elapsed, F.struct("period", "cash")))
            ).alias("cash_by_period"),
            total("cash", where=is_elapsed).alias("cash_received"),
        )
    )

    def build_state(net: Column, refunded: Column) -> Column:
        return F.struct(
            net.cast(_BALANCE_TYPE).alias("net"),
            refunded.cast(_BALANCE_TYPE).alias("refunded"),
        )

    # ``net`` is the balance after a period's payments; a negative value is an overpayment not yet refunded.
    def get_balance(state: Column) -> Column:
        return floor_at_zero(state["net"])

    def get_refunds(state: Column) -> Column:
        return state["refunded"] + floor_at_zero(-state["net"])

    def close_period(state: Column, cash: Column) -> Column:
        balance = get_balance(state)
        return build_state(
            balance
            + _monthly_interest_wide_decimal(balance, F.col("annual_rate"))
            - cash,
            get_refunds(state),
        )

    period_payments = F.transform(
        F.array_repeat(F.lit(0), F.col("periods").cast("int")),
        lambda _, index: or_zero(F.try_element_at("cash_by_period", index + 1)),
    )
    initial_state = build_state(F.col("principal_amount"), F.lit(0))
    rolled_forward = per_loan.withColumn(
        "final", F.aggregate(period_payments, initial_state, close_period)
    )
    balance = get_balance(F.col("final"))
    refunded = get_refunds(F.col("final")).cast(MONEY_TOTAL)
    interest = balance + (F.col("cash_received") - refunded - F.col("principal_amount"))
    return rolled_forward.select(
        "loan_id",
        "periods",
        interest.cast("decimal(38,2)").alias("interest_accrued"),
        "cash_received",
        refunded.alias("refunded"),
        balance.cast("decimal(38,2)").alias("book_balance"),
    )


def _whole_months_until(end_date: Column) -> Column:
    """Count a loan's monthly anniversaries on or before ``end_date``."""
    months = month_number(end_date) - month_number("origination_date")
    return months - (F.add_months("origination_date", months) > end_date).cast("int")


def _monthly_interest_wide_decimal(balance: Column, annual_rate: Column) -> Column:
    """Compute :func:`monthly_interest`, supporting balances that have compounded past its 16-digit limit.

    A month's interest on 120 million is a whole number of cents at any nine-decimal rate, so whole
    blocks of that size need no rounding and only the remainder does.
    """
    block_size = 120_000_000
    remainder = balance % block_size
    block_count = ((balance - remainder) / block_size).cast("decimal(24,0)")
    block_interest = block_count * (annual_rate * (block_size // 12)).cast(
        "decimal(9,2)"
    )
    return F.when(balance < 10**16, monthly_interest(balance, annual_rate)).otherwise(
        block_interest + monthly_interest(remainder, annual_rate)
    )


def realized_loan_yield(book: Book) -> DataFrame:
    """Compute each valid closed loan's yield factor (1 + effective annual yield) from its dated cash flows.

    The factor makes their present value equal the principal. It is null if there is no solution in range.
    """
    closed_loans = filter_valid(book.loans).filter(F.col("loan_status") == "CLOSED")
    years = days_between("payment_date", "origination_date") / DAYS_PER_YEAR
    cash_flow = F.struct(
        years.alias("years"), F.col("cash").cast("double").alias("cash")
    )
    per_loan = (
        repartition_by_key(closed_loans, "loan_id")
        .join(daily_cash_per_loan(book.payments, book.installments), "loan_id", "left")
        .groupBy("loan_id", "principal_amount")
        .agg(
            or_zero(F.sum(F.when(years > 0, F.col("payment_count")))).alias(
                "payment_count"
            ),
            total("cash", where=years > 0).alias("cash_received"),
            # The array holds at most one cash flow per calendar day, regardless of the number of payments.
            F.sort_array(F.collect_list(F.when(years > 0, cash_flow))).alias("flows"),
        )
    )

    def pv_ratio(log_factor: Column) -> Column:
        """Return the ratio of present value to principal, which decreases as the factor increases."""
        pv = F.aggregate(
            "flows",
            F.lit(0.0),
            lambda acc, x: acc + x["cash"] * F.exp(-log_factor * x["years"]),
        )
        return pv / F.col("principal_amount").cast("double")

    log_bound = math.log(MAX_YIELD_FACTOR)
    steps = F.lit(
        [log_bound / 2**iteration for iteration in range(1, _BISECTION_ITERATIONS + 1)]
    )
    root = F.aggregate(
        steps,
        F.lit(0.0),
        lambda estimate, step: estimate + F.signum(pv_ratio(estimate) - 1) * step,
    )
    # The tolerance keeps a factor of exactly 100 or 1/100 in range despite floating-point error.
    in_range = (pv_ratio(F.lit(-log_bound)) >= 1 - 1e-12) & (
        pv_ratio(F.lit(log_bound)) <= 1 + 1e-12
    )
    factor = F.when(in_range, F.exp(root))
    return per_loan.select(
        "loan_id", "payment_count", "cash_received", factor.alias("yield_factor")
    )
