"""Payment application shared by all reports: effective payments joined on ``installment_id`` only.

A payment's own ``loan_id`` is ignored; the payment is attributed to its installment's loan.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import as_of_date
from loanbook.operators.joins import lookup
from loanbook.staging.payments import effective_payments


def applied_payments(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Join effective payments to staged installments, adding the installment's loan ID, due date and total due."""
    installment_details = installments.select(
        "installment_id", "loan_id", "due_date", "total_due"
    )
    return lookup(
        effective_payments(payments).drop("loan_id"),
        installment_details,
        "installment_id",
    )


def is_late() -> Column:
    """Return whether an applied payment is dated after its due date, or null if it has no payment date."""
    return F.col("payment_date") > F.col("due_date")


def daily_cash_per_installment(
    payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate ``cash`` by installment and ``payment_date``, up to and including ``as_of``.

    The result has at most one row per installment and calendar day regardless of payment volume,
    so downstream joins and windows by installment are safe from skew.
    """
    payments_to_date = effective_payments(payments).filter(
        F.col("payment_date") <= as_of_date(as_of)
    )
    return payments_to_date.groupBy("installment_id", "payment_date").agg(
        F.sum("payment_amount").alias("cash")
    )


def daily_cash_per_loan(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Aggregate ``cash`` and ``payment_count`` to one row per loan and ``payment_date``."""
    dated_payments = applied_payments(payments, installments).filter(
        F.col("payment_date").isNotNull()
    )
    return dated_payments.groupBy("loan_id", "payment_date").agg(
        F.sum("payment_amount").alias("cash"), F.count("*").alias("payment_count")
    )
