"""Collections reports: the daily mart and its monthly breakdowns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import (
    as_of_date,
    days_between,
    month_cohort,
    month_start,
    utc_date,
)
from loanbook.functions.money import ratio, safe_pct, total
from loanbook.operators.changes import union_all
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import keep_latest
from loanbook.reports.cash import applied_payments, daily_cash_per_installment, is_late
from loanbook.reports.disbursements import disbursed_loans, loans_with_customer
from loanbook.schemas import MONEY_TOTAL
from loanbook.sources.buckets import get_bucket_count
from loanbook.sources.scratch import materialize
from loanbook.staging.payments import (
    effective_payments,
    flag_payments,
    is_effective,
    known_installment_ids,
    payment_versions,
)

GRACE_DAYS = 30


def collection_entries(
    payments: DataFrame, installments: DataFrame, sign: Column | None = None
) -> DataFrame:
    """Convert payments to additive rows for the collections mart; a ``sign`` of -1 retracts a payment.

    With bucketed tables, payments are pre-aggregated by installment and day. This costs an extra shuffle
    but removes installment skew, so a regular join can use the installments table's bucketing.
    """
    count, amount = F.lit(1), F.col("payment_amount")
    if sign is not None:
        count = sign
        amount = F.when(sign < 0, -amount).otherwise(amount)
    metrics = {"payment_count": count, "total_collected": amount}
    cash = effective_payments(payments).withColumns(metrics)
    due_dates = installments.select("installment_id", "due_date")
    if get_bucket_count(payments.sparkSession):
        per_day = cash.groupBy("installment_id", "payment_date").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        applied = per_day.join(due_dates, "installment_id")
    else:
        applied = lookup(
            cash.select("installment_id", "payment_date", *metrics),
            due_dates,
            "installment_id",
        )
    return applied.select(
        F.col("payment_date").alias("collection_date"),
        F.col("payment_count").cast("long"),
        F.col("total_collected").cast(MONEY_TOTAL),
        F.when(~is_late(), F.col("total_collected")).alias("on_time_collected"),
        F.when(is_late(), F.col("total_collected")).alias("late_collected"),
        F.when(is_late(), F.col("payment_count"))
        .otherwise(0)
        .alias("late_payment_count"),
    )


def collection_totals(
    entries: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Aggregate :func:`collection_entries` output, or existing mart rows, by the given columns."""
    return entries.groupBy(*group_by).agg(
        F.sum("payment_count").alias("payment_count"),
        total("total_collected").alias("total_collected"),
        total("on_time_collected").alias("on_time_collected"),
        total("late_collected").alias("late_collected"),
        safe_pct(total("late_collected"), total("total_collected")).alias("late_pct"),
        F.sum("late_payment_count").alias("late_payment_count"),
    )


def daily_collections(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Aggregate collections by day, split into on-time and late. Undated payments count as neither."""
    return collection_totals(
        collection_entries(payments, installments), ["collection_date"]
    )


def collections_by_channel(payments: DataFrame) -> DataFrame:
    """Aggregate collections, reversals and pending payments by month and channel, with each channel's share."""
    per_channel = materialize(
        payments.groupBy(
            month_start("payment_date").alias("month"), "payment_channel"
        ).agg(
            F.count("*").alias("payment_count"),
            F.count_if("is_reversed").alias("reversed_count"),
            F.count_if("is_pending").alias("pending_count"),
            total("payment_amount", where=is_effective()).alias("collected"),
        )
    )
    # Channels are free text, so rows per month are unbounded. Broadcast the monthly totals instead of using a window.
    per_month = per_channel.groupBy(F.col("month").alias("whole_month")).agg(
        F.sum("collected").alias("whole")
    )
    return per_channel.join(
        F.broadcast(per_month), F.col("month").eqNullSafe(F.col("whole_month"))
    ).select(
        month_cohort("month").alias("payment_month"),
        *per_channel.columns[1:],
        ratio("reversed_count", "payment_count").alias("reversal_rate"),
        ratio("collected", "whole").alias("month_share"),
    )


def collections_by_segment(book: Book) -> DataFrame:
    """Aggregate monthly collections by segment and product, with the amount-weighted delay of late payments."""
    days_late = days_between("payment_date", "due_date")
    per_loan = (
        applied_payments(book.payments, book.installments)
        .groupBy("loan_id", month_start("payment_date").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("payment_amount").alias("cash"),
            total("payment_amount", where=is_late()).alias("late_cash"),
            F.sum(
                F.when(is_late(), F.col("payment_amount").cast("double") * days_late)
            ).alias("cash_days"),
        )
    )
    loans = loans_with_customer(book.loans, book.customers, "left")
    totals = (
        per_loan.join(loans, "loan_id", "left")
        .groupBy(F.col("month").alias("payment_month"), "segment", "product_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("loan_count"),
            total("cash").alias("total_collected"),
            total("late_cash").alias("late_collected"),
            ratio(F.sum("cash_days"), F.sum("late_cash")).alias("avg_days_late"),
        )
    )
    return totals.withColumn("payment_month", month_cohort("payment_month"))


def collection_efficiency(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare the amount due each month with the amounts collected on time, within 30 days and to date.

    Collections are capped at each installment's billed amount.
    """
    due_installments = installments.filter(
        (F.col("total_due") > 0) & (F.col("due_date") <= as_of_date(as_of))
    )
    delay = days_between("payment_date", "due_date")
    horizons = {
        "collected_on_time": delay <= 0,
        "collected_30d": delay <= GRACE_DAYS,
        "collected_to_date": None,
    }
    per_installment = (
        due_installments.join(
            daily_cash_per_installment(payments, as_of), "installment_id", "left"
        )
        .groupBy("installment_id", "due_date", "total_due")
        .agg(
            *(
                F.least(total("cash", where=cond), "total_due").alias(name)
                for name, cond in horizons.items()
            )
        )
    )
    per_month = per_installment.groupBy(month_start("due_date").alias("due_month")).agg(
        F.count("*").alias("installment_count"),
        total("total_due").alias("billed"),
        *(total(name).alias(name) for name in horizons),
    )
    return per_month.withColumns(
        {
            "due_month": month_cohort("due_month"),
            "efficiency": ratio("collected_to_date", "billed"),
        }
    )


def daily_cash_flow(book: Book) -> DataFrame:
    """Return disbursements and collections for every calendar day, with rolling totals and cumulative net flow."""
    outflows = disbursed_loans(book.loans, book.customers).select(
        F.col("origination_date").alias("day"), "principal_amount"
    )
    inflows = collection_entries(book.payments, book.installments).withColumnRenamed(
        "collection_date", "day"
    )
    amounts = {
        "disbursed": "principal_amount",
        "collected": "total_collected",
        "late": "late_collected",
    }
    active_days = (
        union_all([outflows, inflows])
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*(total(source).alias(name) for name, source in amounts.items()))
    )

    # From here on there is one row per day, so an unpartitioned window is safe.
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    gap_filled = (
        active_days.withColumn("until", gap_end_date)
        .withColumn(
            "flow_date", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
        )
        .withColumn("flow_date", F.date_from_unix_date("flow_date"))
        .withColumns(
            {
                name: F.when(F.col("flow_date") == F.col("day"), F.col(name)).otherwise(
                    0
                )
                for name in amounts
            }
        )
    )

    def rolling_sum(amount: Column | str, frame_start: int) -> Column:
        return (
            F.sum(amount)
            .over(Window.orderBy("flow_date").rowsBetween(frame_start, 0))
            .cast(MONEY_TOTAL)
        )

    net_flow = (F.col("collected") - F.col("disbursed")).cast(MONEY_TOTAL)
    return gap_filled.select(
        "flow_date",
        "disbursed",
        "collected",
        net_flow.alias("net_flow"),
        rolling_sum(net_flow, Window.unboundedPreceding).alias("cumulative_net"),
        rolling_sum("collected", -6).alias("collected_7d"),
        rolling_sum("collected", -29).alias("collected_30d"),
        ratio(rolling_sum("late", -29), rolling_sum("collected", -29)).alias(
            "late_share_30d"
        ),
    )


def collections_restatement(
    raw_payments: DataFrame, raw_installments: DataFrame
) -> DataFrame:
    """Compare each month's collections as reported at month-end close with their current values."""
    versions = payment_versions(raw_payments, known_installment_ids(raw_installments))
    with_load_month = versions.withColumn(
        "load_month", month_start(utc_date("loaded_at"))
    )
    # Only a month's latest version is visible at close, so deduplicate to one row per payment and load month.
    month_end_versions = flag_payments(
        keep_latest(with_load_month, ["payment_id", "load_month"], "loaded_at")
    )

    month = F.col("month")
    replaced_in = F.col("replaced_in")
    next_load_month = F.lead("load_month").over(
        Window.partitionBy("payment_id").orderBy("load_month")
    )
    is_current_at_close = (F.col("load_month") <= month) & (
        replaced_in.isNull() | (replaced_in > month)
    )
    reported = F.col("reported")
    current = F.col("current")
    contributions = (
        month_end_versions.withColumns(
            {"replaced_in": next_load_month, "month": month_start("payment_date")}
        )
        .filter(
            is_effective()
            & month.isNotNull()
            & (is_current_at_close | replaced_in.isNull())
        )
        .groupBy("payment_id", "month")
        .agg(
            F.max(F.when(is_current_at_close, F.col("payment_amount"))).alias(
                "reported"
            ),
            F.max(F.when(replaced_in.isNull(), F.col("payment_amount"))).alias(
                "current"
            ),
        )
    )
    per_month = contributions.groupBy(month.alias("payment_month")).agg(
        total(reported).alias("reported_amount"),
        total(current).alias("current_amount"),
        (total(current) - total(reported)).cast(MONEY_TOTAL).alias("restatement"),
        F.count_if(reported.isNull()).alias("added_payments"),
        F.count_if(current.isNull()).alias("removed_payments"),
        F.count_if(reported != current).alias("corrected_payments"),
    )
    return per_month.withColumn("payment_month", month_cohort("payment_month"))
