"""Payment audits: load metrics, version history, cash reconciliation and anomaly checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import (
    EPOCH,
    as_of_date,
    days_between,
    month_cohort,
    month_start,
    to_instant,
    utc_date,
)
from loanbook.functions.money import total
from loanbook.operators.changes import drop_null_keys
from loanbook.operators.joins import join_with_parent_flag
from loanbook.operators.ranking import keep_latest, top_k_per_group
from loanbook.operators.running import RunningWindow, apply_per_group
from loanbook.reports.portfolio import installments_with_paid
from loanbook.schemas import PAYMENT_VALUES
from loanbook.staging.payments import (
    effective_payments,
    has_positive_amount,
    is_effective,
    known_installment_ids,
    filter_after_watermark,
    payment_versions,
)

DOUBLE_PAYMENT_DAYS = 3
SAMPLE_PER_MONTH = 100


def payment_load_audit(
    raw_payments: DataFrame, raw_installments: DataFrame
) -> DataFrame:
    """Compute input, insert and update counts for a staging run after each UTC day's loads."""
    incoming_df = join_with_parent_flag(
        filter_after_watermark(raw_payments),
        known_installment_ids(raw_installments),
        "installment_id",
        "is_known",
    )
    accepted_id = F.when(has_positive_amount() & F.col("is_known"), F.col("payment_id"))
    # One row per payment and day; each day's rejected rows are grouped under the null id.
    payment_loads = (
        incoming_df.groupBy(
            accepted_id.alias("accepted_id"), utc_date("loaded_at").alias("load_date")
        )
        .agg(F.count("*").alias("rows"), F.max("loaded_at").alias("latest"))
        .withColumn(
            "is_new",
            F.col("load_date")
            == F.min("load_date").over(Window.partitionBy("accepted_id")),
        )
    )
    is_accepted = F.col("accepted_id").isNotNull()
    daily_metrics = payment_loads.groupBy("load_date").agg(
        F.sum("rows").alias("offered_rows"),
        F.sum(F.when(is_accepted, F.col("rows")).otherwise(0)).alias("accepted_rows"),
        F.count_if(is_accepted & F.col("is_new")).alias("inserted"),
        F.count_if(is_accepted & ~F.col("is_new")).alias("updated"),
        F.max(F.when(is_accepted, F.col("latest"))).alias("latest"),
    )
    cumulative_window = Window.orderBy("load_date")
    return daily_metrics.withColumns(
        {
            "staged_rows": F.sum("inserted").over(cumulative_window),
            "high_water_mark": F.coalesce(
                F.max("latest").over(cumulative_window), to_instant(EPOCH)
            ),
        }
    ).drop("latest")


def payment_history(raw_payments: DataFrame, raw_installments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 payment history, with a validity period for each version.

    A load with the same values as the previous version does not create a new version.
    """
    installment_ids = known_installment_ids(raw_installments)
    return apply_per_group(
        drop_null_keys(raw_payments, "payment_id"),
        ["payment_id"],
        lambda df, window: _build_scd2_versions(
            payment_versions(df, installment_ids), window
        ),
    )


def _build_scd2_versions(versions: DataFrame, window: RunningWindow) -> DataFrame:
    partition_cols = ["payment_id"]
    tracked_values = F.struct(*PAYMENT_VALUES)
    deduplicated_df = keep_latest(
        window.gather(versions, partition_cols),
        ["payment_id", "loaded_at"],
        "loaded_at",
    )
    lagged_df = window.previous(
        deduplicated_df, partition_cols, ["loaded_at"], before=tracked_values
    )
    changes = lagged_df.filter(~tracked_values.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    numbered_df = window.sums(
        changes, partition_cols, ["loaded_at"], version_number=F.lit(1)
    )
    history = window.previous(
        numbered_df, partition_cols, [F.desc("loaded_at")], valid_to=F.col("loaded_at")
    )
    return history.withColumnRenamed("loaded_at", "valid_from").select(
        "payment_id", "version_number", *PAYMENT_VALUES, "valid_from", "valid_to"
    )


def reconcile_cash(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Reconcile monthly staged payment totals with the cash reported in the collections mart.

    The collected amount is the staged amount minus payments that are reversed, pending, missing a
    status, or ``unapplied`` (no matching staged installment).
    """
    flagged_df = join_with_parent_flag(
        payments, installments.select("installment_id"), "installment_id", "is_billed"
    )
    categories = {
        "reversed": F.col("is_reversed"),
        "pending": F.col("is_pending"),
        "without_status": F.col("payment_status").isNull(),
        "unapplied": is_effective() & ~F.col("is_billed"),
        "collected": is_effective() & F.col("is_billed"),
    }
    monthly_totals = flagged_df.groupBy(
        month_start("payment_date").alias("payment_month")
    ).agg(
        F.count("*").alias("payment_count"),
        total("payment_amount").alias("staged_amount"),
        *(
            total("payment_amount", where=condition).alias(name)
            for name, condition in categories.items()
        ),
    )
    return monthly_totals.withColumn("payment_month", month_cohort("payment_month"))


def installment_status_audit(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find installments whose status, which delinquency reports rely on, is inconsistent with their payments."""
    cash_status = (
        F.when(F.col("paid") >= F.col("total_due"), "PAID")
        .when(F.col("paid") > 0, "PARTIAL")
        .when(F.col("due_date") < as_of_date(as_of), "LATE")
        .otherwise("DUE")
    )
    billed_df = installments_with_paid(
        installments.filter(F.col("total_due") > 0), payments
    )
    statuses = billed_df.withColumn("cash_status", cash_status).select(
        "installment_id",
        "loan_id",
        "due_date",
        "installment_status",
        "cash_status",
        "total_due",
        "paid",
    )
    return statuses.filter(
        ~F.col("installment_status").eqNullSafe(F.col("cash_status"))
    )


def suspected_double_payments(
    payments: DataFrame, within_days: int = DOUBLE_PAYMENT_DAYS
) -> DataFrame:
    """Find repeat payments of the same amount on the same installment, at most ``within_days`` days apart."""
    dated_payments = (
        effective_payments(payments)
        .filter(F.col("payment_date").isNotNull())
        .select("payment_id", "installment_id", "payment_date", "payment_amount")
    )
    partition_cols = ["installment_id", "payment_amount"]
    order_cols = ["payment_date", "payment_id"]

    def add_previous_payment(df: DataFrame, window: RunningWindow) -> DataFrame:
        return window.previous(
            df, partition_cols, order_cols, previous=F.struct(*order_cols)
        )

    lagged_df = apply_per_group(dated_payments, partition_cols, add_previous_payment)
    return lagged_df.select(
        "payment_id",
        F.col("previous.payment_id").alias("previous_payment_id"),
        "installment_id",
        "payment_date",
        "payment_amount",
        days_between("payment_date", "previous.payment_date").alias("days_apart"),
    ).filter(F.col("days_apart") <= within_days)


def audit_sample(
    payments: DataFrame, per_month: int = SAMPLE_PER_MONTH, seed: int = 0
) -> DataFrame:
    """Draw a random sample of effective payments, stratified by month, with inverse-probability weights.

    Rows are ranked by a hash of the seed and payment id, so the same input yields the same sample.
    """
    population = (
        effective_payments(payments)
        .withColumns(
            {
                "month": month_start("payment_date"),
                "lot": F.xxhash64(F.lit(seed), "payment_id"),
            }
        )
        .filter(F.col("month").isNotNull())
    )
    sampled_df = top_k_per_group(
        population, ["month"], ["lot", "payment_id"], per_month
    )
    monthly_counts = population.groupBy("month").agg(F.count("*").alias("stratum_size"))
    return sampled_df.join(F.broadcast(monthly_counts), "month").select(
        "payment_id",
        month_cohort("month").alias("payment_month"),
        "payment_amount",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_month))).alias(
            "weight"
        ),
    )
