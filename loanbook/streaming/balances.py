"""Incrementally maintain each loan's paid and outstanding amounts from the payment stream.

Unlike a sum, a last payment date or a balance floored at 0 does not support retractions. Each change is
therefore posted to a ledger keyed by loan, and only the affected loans' postings are re-aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import floor_at_zero, sum_or_null, or_zero, total
from loanbook.operators.changes import union_all
from loanbook.operators.joins import KeySet, lookup
from loanbook.operators.running import apply_per_group
from loanbook.schemas import MONEY_TOTAL, UNSETTLED_STATUSES
from loanbook.sources.derived import keep_in_step
from loanbook.sources.tables import Table
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.payments import effective_payments
from loanbook.streaming.payments import DerivedTableStream

_ACCOUNT_COLUMNS = ("loan_id", "account", "owed")


def _assign_accounts(installments: DataFrame) -> DataFrame:
    """Assign each unsettled installment its own account. A loan's other installments share one with nothing owed."""
    is_unsettled = F.col("installment_status").isin(*UNSETTLED_STATUSES)
    return installments.select(
        "installment_id",
        "loan_id",
        F.when(is_unsettled, F.col("installment_id")).alias("account"),
        F.when(is_unsettled, F.col("total_due")).otherwise(0).alias("owed"),
    )


def _build_postings(changes: DataFrame, installments: DataFrame) -> DataFrame:
    account_payments = lookup(
        effective_payments(changes).drop("loan_id"),
        _assign_accounts(installments),
        "installment_id",
    )
    return _build_ledger_entries(
        account_payments,
        F.col("payment_date"),
        F.col("sign"),
        F.col("sign") * F.col("payment_amount"),
    )


def _build_opening_entries(installments: DataFrame) -> DataFrame:
    return _build_ledger_entries(
        _assign_accounts(installments).select(*_ACCOUNT_COLUMNS).distinct(),
        F.lit(None),
        F.lit(0),
        F.lit(0),
    )


def _build_ledger_entries(
    accounts: DataFrame, payment_date: Column, payment_count: Column, paid: Column
) -> DataFrame:
    entry_cols = {
        "payment_date": payment_date.cast("date"),
        "payment_count": payment_count.cast("long"),
        "paid": paid.cast(MONEY_TOTAL),
    }
    return accounts.select(
        *_ACCOUNT_COLUMNS, *(value.alias(name) for name, value in entry_cols.items())
    )


def _aggregate_daily_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*_ACCOUNT_COLUMNS, "payment_date").agg(
        or_zero(F.sum("payment_count")).alias("payment_count"),
        total("paid").alias("paid"),
    )


def _compute_loan_balances(ledger: DataFrame) -> DataFrame:
    return apply_per_group(
        ledger,
        ["loan_id"],
        lambda df, strategy: _aggregate_ledger(strategy.gather(df, ["loan_id"])),
    )


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum("payment_count").alias("payment_count"),
        total("paid").alias("paid"),
    ]
    active_payment_date = F.when(F.col("payment_count") > 0, F.col("payment_date"))
    account_totals = (
        _aggregate_daily_postings(ledger)
        .groupBy(*_ACCOUNT_COLUMNS)
        .agg(*sum_exprs, F.max(active_payment_date).alias("last_payment_date"))
    )
    return account_totals.groupBy("loan_id").agg(
        *sum_exprs,
        F.max("last_payment_date").alias("last_payment_date"),
        sum_or_null(floor_at_zero(F.col("owed") - F.col("paid"))).alias("outstanding"),
    )


class LoanBalanceStream(DerivedTableStream):
    """Maintains the staged payments, the ledger and one balance row for each loan that has installments."""

    name = "loan_balances"

    def __init__(
        self,
        warehouse: Warehouse,
        raw_installments: DataFrame,
        staged_installments: DataFrame,
    ):
        super().__init__(warehouse, raw_installments, staged_installments)
        self.balances = warehouse.keyed_mart(self.name, "loan_id")

    def open_table(self) -> Table:
        return Table(self.warehouse.spark, self.own_path("ledger"), "loan_id")

    def compute(self, payments: DataFrame, installments: DataFrame) -> DataFrame:
        postings = _build_postings(payments.withColumn("sign", F.lit(1)), installments)
        return union_all([_build_opening_entries(installments), postings])

    def update(self, changes: DataFrame, installments: DataFrame, tag: str) -> None:
        self.table.append(_build_postings(changes, installments), tag)

    def follow_payments(self) -> None:
        super().follow_payments()

        def recompute_affected_loans(tag: str, version: int) -> None:
            affected_keys = KeySet(self.table.written_since(version), "loan_id")
            aggregate = (
                _aggregate_ledger if affected_keys.are_few else _compute_loan_balances
            )
            self.balances.upsert(aggregate(self.table.read_around(affected_keys)), tag)

        keep_in_step(
            self.balances,
            [self.table],
            lambda: _compute_loan_balances(self.table.read()),
            recompute_affected_loans,
        )

    def growing_tables(self) -> list[Table]:
        return [self.payments, self.table, self.balances]

    def result(self) -> DataFrame:
        self.follow_payments()
        return self.balances.read()
