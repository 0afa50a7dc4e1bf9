"""Transaction-level loan ledgers. The number of entries per loan is unbounded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date
from loanbook.functions.money import or_zero
from loanbook.operators.changes import union_all
from loanbook.operators.running import RunningWindow, apply_per_group
from loanbook.reports.cash import applied_payments
from loanbook.schemas import MONEY, MONEY_TOTAL
from loanbook.sources.scratch import materialize


def ledger_entries(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Return all charges with a non-null amount and all applied payments. Amounts are unsigned."""
    columns = ("loan_id", "entry_date", "entry_type", "entry_id", "amount")
    charge_entries = installments.filter(F.col("total_due").isNotNull()).select(
        "loan_id", "due_date", F.lit("charge"), "installment_id", "total_due"
    )
    payment_entries = applied_payments(payments, installments).select(
        "loan_id", "payment_date", F.lit("payment"), "payment_id", "payment_amount"
    )
    return charge_entries.toDF(*columns).unionByName(payment_entries.toDF(*columns))


def _is_charge() -> Column:
    return F.col("entry_type") == "charge"


def _encode_entry_type(entries: DataFrame) -> DataFrame:
    """Replace ``entry_type`` with a boolean ``is_payment``, which sorts the same way and is more compact."""
    return entries.withColumn("is_payment", ~_is_charge()).drop("entry_type")


def loan_statement(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each loan's charges and payments up to ``as_of``, numbered in date order, with a running balance."""
    amount = F.col("amount")
    entries = (
        ledger_entries(installments, payments)
        .filter(F.col("entry_date") <= as_of_date(as_of))
        .withColumn("amount", F.when(_is_charge(), amount).otherwise(-amount))
    )
    return apply_per_group(
        materialize(_encode_entry_type(entries), compact=True),
        ["loan_id"],
        _build_statement_lines,
    )


def _build_statement_lines(entries: DataFrame, running: RunningWindow) -> DataFrame:
    order_by = ["entry_date", "is_payment", "entry_id"]
    lines = running.sums(
        entries,
        ["loan_id"],
        order_by,
        line_number=F.lit(1),
        running_balance=F.col("amount"),
    )
    entry_type = (
        F.when(F.col("is_payment"), "payment").otherwise("charge").alias("entry_type")
    )
    balance = F.col("running_balance").cast(MONEY_TOTAL)
    return lines.select(
        "loan_id",
        "line_number",
        "entry_date",
        entry_type,
        "entry_id",
        "amount",
        balance,
    )


def payment_waterfall(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Reallocate each loan's payments to its oldest charges first. Overpayments have a null ``installment_id``."""
    # Append an unbounded sentinel charge with a null ID to each loan to absorb any overpayment.
    sentinels = installments.select(
        "loan_id", F.lit("charge").alias("entry_type")
    ).distinct()
    entries = _encode_entry_type(
        union_all(
            [
                ledger_entries(installments, payments).filter(F.col("amount") > 0),
                sentinels,
            ]
        )
    )
    return apply_per_group(
        materialize(entries, compact=True), ["loan_id"], _allocate_payments
    )


def _allocate_payments(entries: DataFrame, running: RunningWindow) -> DataFrame:
    """Allocate payments to charges in FIFO order by intersecting their cumulative amount intervals.

    Each overlap begins at the start of a charge or payment interval, and its match is the most
    recently started interval of the other type. A single ordered pass therefore finds each overlap
    exactly once, without joining payments to charges.
    """
    order_by = [
        "is_payment",
        F.asc_nulls_last("entry_date"),
        F.asc_nulls_last("entry_id"),
    ]
    amount = F.col("amount")
    is_charge = ~F.col("is_payment")
    running_totals = running.sums(
        entries,
        ["loan_id"],
        order_by,
        owed=F.when(is_charge, amount),
        paid=F.when(~is_charge, amount),
    )
    interval_end = F.when(is_charge, F.col("owed")).otherwise(F.col("paid"))
    intervals = running_totals.select(
        "loan_id",
        "is_payment",
        "entry_id",
        (interval_end - or_zero(amount)).alias("start"),
        F.when(amount.isNotNull(), interval_end).alias("end"),
    )

    current_entry = F.struct("entry_id", "end")
    with_previous = running.previous(
        intervals,
        ["loan_id"],
        ["start", "is_payment"],
        last_debt=F.when(is_charge, current_entry),
        last_payment=F.when(~is_charge, current_entry),
    )
    charge = F.when(is_charge, current_entry).otherwise(F.col("last_debt"))
    payment = F.when(is_charge, F.col("last_payment")).otherwise(current_entry)
    overlap = F.least(charge["end"], payment["end"]) - F.col("start")
    return with_previous.filter(payment.isNotNull() & (overlap > 0)).select(
        payment["entry_id"].alias("payment_id"),
        charge["entry_id"].alias("installment_id"),
        "loan_id",
        overlap.cast(MONEY).alias("allocated"),
    )
