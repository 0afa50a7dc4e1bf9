"""Arrears reports that derive delinquency from dated payments rather than status columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date, days_between
from loanbook.functions.money import floor_at_zero, or_zero, ratio, total
from loanbook.operators.changes import union_all
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import top_k_per_group
from loanbook.reports.cash import daily_cash_per_installment
from loanbook.schemas import MONEY_TOTAL
from loanbook.sources.scratch import materialize
from loanbook.staging.loans import filter_open_loans
from loanbook.staging.validity import filter_valid

# Maps each arrears band to its inclusive upper bound in days past due.
BANDS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}
LAST_BAND = "over_90"
# A loan counts as defaulted once its days past due exceed this threshold.
BAD_AFTER_DAYS = 30


def arrears_band(days_late: Column) -> Column:
    """Return the name of the arrears band for ``days_late``."""
    return F.coalesce(
        *(F.when(days_late <= max_days, name) for name, max_days in BANDS.items()),
        F.lit(LAST_BAND),
    )


def installment_arrears(
    installments: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the settlement date, unpaid amount and days late of each installment with a positive amount due."""
    window = (
        Window.partitionBy("installment_id")
        .orderBy("payment_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_payments = daily_cash_per_installment(payments, as_of).withColumn(
        "paid", F.sum("cash").over(window)
    )

    settled_date = F.min(
        F.when(F.col("paid") >= F.col("total_due"), F.col("payment_date"))
    )
    unpaid = floor_at_zero(
        F.col("total_due") - or_zero(F.max("paid").cast(MONEY_TOTAL))
    )
    return (
        installments.filter(F.col("total_due") > 0)
        .join(cumulative_payments, "installment_id", "left")
        .groupBy(
            "installment_id", "loan_id", "installment_number", "due_date", "total_due"
        )
        .agg(
            settled_date.alias("settled_date"),
            unpaid.cast(MONEY_TOTAL).alias("unpaid"),
            floor_at_zero(
                days_between(F.coalesce(settled_date, as_of_date(as_of)), "due_date")
            ).alias("days_late"),
        )
    )


def ageing_buckets(book: Book, as_of: date | None = None) -> DataFrame:
    """Sum unpaid amounts on open loans by product and the band of each loan's most overdue unpaid installment."""
    per_loan = (
        installment_arrears(book.installments, book.payments, as_of)
        .filter(F.col("unpaid") > 0)
        .groupBy("loan_id")
        .agg(
            arrears_band(F.max("days_late")).alias("bucket"),
            F.count("*").alias("installments"),
            total("unpaid").alias("unpaid"),
            total("unpaid", where=F.col("days_late") > 0).alias("overdue"),
        )
    )
    buckets = (
        per_loan.join(filter_open_loans(book.loans), "loan_id")
        .groupBy("product_type", "bucket")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("installments").alias("installment_count"),
            total("unpaid").alias("unpaid"),
            total("overdue").alias("overdue"),
        )
    )
    product_total = F.sum("unpaid").over(Window.partitionBy("product_type"))
    return buckets.withColumn("product_share", ratio("unpaid", product_total))


def first_payment_defaults(book: Book, as_of: date | None = None) -> DataFrame:
    """Summarize valid loans whose first installment went over 30 days past due, by cohort and product.

    First payment default is the earliest indicator of weak underwriting or fraud. Only loans whose first
    due date is over 30 days old are included, to avoid understating the default rate of recent cohorts.
    """
    is_seasoned = days_between(as_of_date(as_of), "due_date") > BAD_AFTER_DAYS
    first_installments = book.installments.filter(
        (F.col("installment_number") == 1) & is_seasoned
    )
    per_loan = (
        installment_arrears(first_installments, book.payments, as_of)
        .groupBy("loan_id")
        .agg((F.max("days_late") > BAD_AFTER_DAYS).alias("defaulted"))
    )
    return (
        per_loan.join(filter_valid(book.loans), "loan_id")
        .groupBy(F.col("loan_cohort").alias("cohort"), "product_type")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if("defaulted").alias("defaulted_loans"),
            total("principal_amount", where=F.col("defaulted")).alias(
                "defaulted_principal"
            ),
        )
        .withColumn("default_rate", ratio("defaulted_loans", "loan_count"))
    )


def loans_granted_in_arrears(book: Book, as_of: date | None = None) -> DataFrame:
    """Return valid loans originated while the customer was overdue on another valid loan.

    To avoid a self-join of loans, look up the customer's arrears on each origination date in a
    timeline, then subtract the contribution of the loan's own installments.
    """
    loans = filter_valid(book.loans).select(
        "loan_id", "customer_id", "origination_date", "principal_amount"
    )
    arrears = installment_arrears(book.installments, book.payments, as_of)
    last_overdue_day = F.coalesce(F.date_sub("settled_date", 1), F.lit(date.max))
    ever_overdue = arrears.withColumn("last_day", last_overdue_day).filter(
        F.col("last_day") > F.col("due_date")
    )
    intervals = materialize(
        lookup(ever_overdue, loans, "loan_id").select(
            "customer_id",
            "loan_id",
            "origination_date",
            "due_date",
            "last_day",
            "total_due",
        )
    )

    own_arrears = (
        intervals.filter(
            F.col("origination_date").between(
                F.date_add("due_date", 1), F.col("last_day")
            )
        )
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("own_installments"),
            F.sum("total_due").alias("own_billed"),
        )
    )
    loans_with_arrears = lookup(
        loans.join(own_arrears, "loan_id", "left"),
        _arrears_at_origination(intervals, loans),
        ["customer_id", "origination_date"],
    )
    oldest_is_same_loan = F.col("oldest.loan_id") == F.col("loan_id")
    earliest_due = F.when(oldest_is_same_loan, F.col("runner_up_due")).otherwise(
        F.col("oldest.due_date")
    )
    return loans_with_arrears.select(
        *loans.columns,
        (F.col("installments") - or_zero("own_installments")).alias(
            "overdue_installments"
        ),
        (F.col("billed") - or_zero("own_billed"))
        .cast(MONEY_TOTAL)
        .alias("overdue_billed"),
        days_between("origination_date", earliest_due).alias("max_days_late"),
    ).filter(F.col("overdue_installments") > 0)


def _arrears_at_origination(intervals: DataFrame, loans: DataFrame) -> DataFrame:
    """Summarize each customer's overdue installments on each of their loan origination dates.

    Returns the count, the billed amount, the ``oldest`` installment, and the earliest due date on any
    loan other than the oldest's. The timeline is scanned in descending date order: an overdue interval
    is added on its last day and removed on its due date, so a removed one is never older than an active one.
    There are at most three rows per customer and day, so even a skewed customer fits in one window partition.
    """
    additions = intervals.select(
        "customer_id",
        F.col("last_day").alias("day"),
        F.lit(1).alias("step"),
        "total_due",
    )
    removals = intervals.select(
        "customer_id",
        F.col("due_date").alias("day"),
        F.lit(-1).alias("step"),
        "total_due",
    )
    originations = loans.select(
        "customer_id", F.col("origination_date").alias("day"), F.lit(True).alias("lent")
    )
    daily_deltas = (
        union_all([additions, removals, originations])
        .groupBy("customer_id", "day")
        .agg(
            F.sum("step").alias("installments"),
            total(F.col("step") * F.col("total_due")).alias("billed"),
            F.max("lent").alias("lent"),
        )
    )
    per_loan = intervals.groupBy(
        "customer_id", F.col("last_day").alias("day"), "loan_id"
    ).agg(F.min("due_date").alias("due_date"))
    candidates = top_k_per_group(
        per_loan, ["customer_id", "day"], ["due_date", "loan_id"], 2
    ).select("customer_id", "day", F.struct("due_date", "loan_id").alias("spell"))

    desc_window = Window.partitionBy("customer_id").orderBy(
        F.desc("day"), F.asc_nulls_last("spell")
    )
    running_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    current = F.col("spell")
    prev_min = F.min("spell").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Where an interval and the oldest preceding one belong to different loans, take the later due date.
    # The running minimum of those dates is the earliest due date outside the oldest interval's loan.
    later_due = F.when(
        current["loan_id"] != prev_min["loan_id"],
        F.greatest(current["due_date"], prev_min["due_date"]),
    )
    timeline = (
        union_all([daily_deltas, candidates])
        .withColumn("loser_due", later_due)
        .select(
            "customer_id",
            F.col("day").alias("origination_date"),
            "lent",
            F.sum("installments").over(running_window).alias("installments"),
            F.sum("billed").over(running_window).cast(MONEY_TOTAL).alias("billed"),
            F.min("spell").over(running_window).alias("oldest"),
            F.min("loser_due").over(running_window).alias("runner_up_due"),
        )
    )
    return timeline.filter(F.col("lent") & (F.col("installments") > 0))
