"""Predict which installments will be paid late, three weeks before they are due."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import as_of_date
from loanbook.functions.money import ratio
from loanbook.models.scoring import clamp, evaluate_predictions, fit_predict_probability
from loanbook.operators.joins import lookup
from loanbook.operators.partitioning import repartition_by_key
from loanbook.operators.running import RunningWindow, apply_per_group
from loanbook.reports.arrears import installment_arrears
from loanbook.reports.disbursements import loans_with_customer
from loanbook.sources.scratch import materialize
from loanbook.staging.validity import filter_valid

NOTICE_DAYS = 21

_EVENT_COUNTS = ("falls_due", "misses", "cures")


def late_payment_scores(
    book: Book, score_from: date, as_of: date | None = None
) -> DataFrame:
    """Predict the late-payment probability for installments of valid loans due on or after ``score_from``.

    To avoid leakage, features use only payments dated at least three weeks before the due date, and
    training uses only installments whose outcome was known on the first prediction date.
    """
    installments = materialize(_build_installment_outcomes(book, as_of), compact=True)
    examples = materialize(
        apply_per_group(installments, ["customer_id"], _with_payment_history)
    )

    due_date = F.col("due_date")
    is_prepaid = F.coalesce(F.col("settled_date") <= F.col("notice_day"), F.lit(False))
    is_label_known = F.col("was_late").isNotNull() & (
        due_date <= score_from - timedelta(days=NOTICE_DAYS)
    )
    train_df = examples.filter(is_label_known & ~is_prepaid)
    scoring_df = examples.filter(due_date >= score_from)
    scored = fit_predict_probability(
        train_df,
        scoring_df,
        "was_late",
        _feature_columns(),
        ["product_type", "segment"],
    )
    probability = F.when(is_prepaid, 0.0).otherwise(F.col("probability"))
    return scored.select(
        "installment_id",
        "loan_id",
        "due_date",
        "was_late",
        probability.alias("late_probability"),
    )


def _build_installment_outcomes(book: Book, as_of: date | None) -> DataFrame:
    """Return installments of valid loans with their loan terms, prediction date (``notice_day``) and label."""
    loans = loans_with_customer(filter_valid(book.loans), book.customers, "left")
    was_late = F.when(F.col("due_date") < as_of_date(as_of), F.col("days_late") > 0)
    outcomes = installment_arrears(book.installments, book.payments, as_of).withColumn(
        "was_late", was_late
    )
    return lookup(outcomes, loans, "loan_id").select(
        "installment_id",
        "loan_id",
        "customer_id",
        "product_type",
        "segment",
        "origination_date",
        "term_months",
        "due_date",
        "settled_date",
        F.date_sub("due_date", NOTICE_DAYS).alias("notice_day"),
        "was_late",
        F.col("annual_rate").cast("double"),
        ratio("total_due", "monthly_income").alias("burden"),
    )


def _feature_columns() -> dict[str, Column]:
    missed = F.col("missed")
    days_inactive = F.datediff(
        "notice_day", F.coalesce("last_settled", "origination_date")
    )
    return {
        "rate_points": clamp(F.col("annual_rate"), 0, 0.5) * 20,
        "log_term": F.log2(clamp(F.col("term_months"), 1, 120)),
        "log_burden": clamp(F.log2("burden"), -7, 1) + 3,
        "lifetime_odds": F.log((missed + 0.5) / (F.col("fallen_due") - missed + 2)),
        "experience": F.log1p(clamp(F.col("fallen_due"), 0, 100)),
        "in_arrears": F.col("still_open") > 0,
        "open_installments": clamp(F.col("still_open"), 0, 4),
        # Distinguishes a borrower who has stopped paying from one with a single missing payment record.
        "skipped_months": clamp(days_inactive / 30 - 1, 0, 6),
    }


def _with_payment_history(installments: DataFrame, running: RunningWindow) -> DataFrame:
    """Add point-in-time payment history to each installment, as of the end of its ``notice_day``.

    Adds the customer's running installment counts and the loan's latest settlement date, ``last_settled``.
    Each notice event carries its installment's columns in a struct, which avoids a join back to the input.
    """

    def build_event(
        date_col: str,
        is_notice: bool = False,
        is_settlement: bool = False,
        **counts: Column
    ) -> Column:
        count_cols = (counts.get(name, F.lit(0)).alias(name) for name in _EVENT_COUNTS)
        type_flags = F.lit(is_notice).alias("is_notice"), F.lit(is_settlement).alias(
            "settles"
        )
        return F.struct(F.col(date_col).alias("day"), *type_flags, *count_cols)

    late_flag = F.col("was_late").eqNullSafe(True).cast("int")
    events = F.array(
        build_event("notice_day", is_notice=True),
        build_event(
            "due_date",
            falls_due=F.col("was_late").isNotNull().cast("int"),
            misses=late_flag,
        ),
        build_event("settled_date", is_settlement=True, cures=late_flag),
    )
    loan_keys = ["customer_id", "loan_id"]
    order_by = ["day", "is_notice", "lot"]
    payload = F.when(
        F.col("is_notice"), F.struct(*installments.drop(*loan_keys).columns)
    ).alias("installment")
    timeline = (
        (
            installments
            if running.sliced
            else repartition_by_key(installments, "customer_id")
        )
        .select("*", F.inline(events))
        .filter(F.col("day").isNotNull())
        # Salt the sort key so range partitioning can split a hot customer's busiest day.
        .withColumn("lot", F.hash("installment_id"))
        .select(*loan_keys, *order_by, "settles", *_EVENT_COUNTS, payload)
    )
    misses, cures = F.col("misses"), F.col("cures")
    running_totals = running.sums(
        timeline,
        ["customer_id"],
        order_by,
        fallen_due=F.col("falls_due"),
        missed=misses,
        still_open=misses - cures,
    )
    notices_and_settlements = running_totals.filter("is_notice OR settles").drop(
        *_EVENT_COUNTS
    )
    history = running.previous(
        notices_and_settlements,
        loan_keys,
        order_by,
        last_settled=F.when(F.col("settles"), F.col("day")),
    )
    history_cols = ("fallen_due", "missed", "still_open", "last_settled")
    return history.filter("is_notice").select(
        *loan_keys, "installment.*", *history_cols
    )


def evaluate_late_payments(scores: DataFrame) -> DataFrame:
    """Compute evaluation metrics for the scored installments with a known outcome."""
    return evaluate_predictions(scores, "late_probability", "was_late")
