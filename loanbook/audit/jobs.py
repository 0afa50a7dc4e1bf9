"""Audit job entry points. Each reads a folder containing either a warehouse or an opening delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.audit import lineage, linkage, payments
from loanbook.operators.changes import union_all
from loanbook.periods import BOOK_DATE
from loanbook.schemas import ENTITIES, Entity
from loanbook.session import map_concurrently
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.layer import open_raw, open_staged, open_materialized


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the validation failures of each invalid staged customer, loan and installment."""
    return lineage.quarantined_rows(open_raw(spark, folder))


def dropped_rows(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that staging filters out, and count them by id and reason."""
    raw = open_raw(spark, folder)
    warehouse = Warehouse.at(spark, root)

    def quarantine_dropped_rows(entity: Entity) -> DataFrame:
        table = warehouse.quarantine(f"dropped_{entity.name}")
        table.replace(lineage.get_dropped_rows(raw, entity))
        return lineage.count_dropped(table.read(), entity)

    return union_all(map_concurrently(spark, quarantine_dropped_rows, ENTITIES))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the raw tables and the columns with conflicting values."""
    return lineage.duplicate_key_conflicts(open_raw(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and amounts from the raw layer through staging to the report inputs."""
    return lineage.layer_reconciliation(open_raw(spark, folder))


def payment_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily input, insert and update counts for payment loads, with the resulting watermark."""
    raw = open_raw(spark, folder)
    return payments.payment_load_audit(raw.payments, raw.installments)


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 payment history, with a validity period for each version."""
    raw = open_raw(spark, folder)
    return payments.payment_history(raw.payments, raw.installments)


def cash_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly staged payment totals with the collections mart."""
    book = open_staged(spark, folder)
    return payments.reconcile_cash(book.payments, book.installments)


def installment_status_audit(
    spark: SparkSession, folder: str, as_of: date | None = BOOK_DATE
) -> DataFrame:
    """Find installments whose status is inconsistent with the payments received."""
    book = open_staged(spark, folder)
    return payments.installment_status_audit(book.installments, book.payments, as_of)


def suspected_double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeat payments of the same amount on the same installment within three days."""
    return payments.suspected_double_payments(open_materialized(spark, folder).payments)


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of payments, stratified by month, with sampling weights."""
    return payments.audit_sample(open_staged(spark, folder).payments, seed=seed)


def linked_loan_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group loans linked by misapplied payments so they can be reconciled together."""
    return linkage.linked_loan_groups(open_staged(spark, folder))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids that likely refer to the same person."""
    return linkage.duplicate_customer_groups(open_staged(spark, folder).customers)
