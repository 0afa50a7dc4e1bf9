"""Rank payments for internal audit by the severity and rarity of their fraud signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import days_between, utc_date
from loanbook.functions.text import concat_flag_names
from loanbook.operators.changes import drop_null_keys, union_all
from loanbook.operators.joins import join_with_parent_flag
from loanbook.operators.sieves import is_large, may_repeat, sieve
from loanbook.reports.disbursements import loans_with_customer
from loanbook.schemas import PAYMENT_STATUSES
from loanbook.sources.scratch import materialize
from loanbook.staging.payments import effective_payments, is_effective

BACKDATED_DAYS = 30
INCOME_MULTIPLE = 3

# Signal weights, from 1 (could be a data quality issue) to 3 (implies deliberate manipulation).
SEVERITY = {
    "exceeds_bill": 2,
    "exceeds_income": 1,
    "same_day_twin": 2,
    "undated": 1,
    "before_origination": 3,
    "dated_after_load": 3,
    "backdated": 2,
    "wrong_loan": 2,
    "unknown_loan": 1,
    "unbilled_installment": 1,
    "unknown_status": 1,
    "reversed": 1,
    "reinstated": 3,
    "amount_edited": 2,
    "date_edited": 2,
    "reassigned": 2,
}


def flag_fraud_signals(book: Book, raw_payments: DataFrame) -> DataFrame:
    """Return all staged payments with a boolean column for each signal in :data:`SEVERITY`."""
    amount = F.col("payment_amount")
    payment_date = F.col("payment_date")
    bills = book.installments.select(
        "installment_id", "total_due", F.col("loan_id").alias("billed_loan_id")
    )
    customer_loans = loans_with_customer(book.loans, book.customers, "left")
    loans = customer_loans.select("loan_id", "origination_date", "monthly_income")

    # Compute each signal as early as possible so later shuffles carry the flag instead of its inputs.
    payments = _with_signal_flags(
        _flag_same_day_duplicates(book.payments),
        same_day_twin=F.col("has_twin") & is_effective(),
        # A gateway east of UTC can legitimately be one day ahead.
        dated_after_load=days_between(utc_date("raw_loaded_at"), payment_date) < -1,
        unknown_status=~F.col("payment_status").isin(*PAYMENT_STATUSES),
    )
    payments = _with_signal_flags(
        join_with_parent_flag(payments, bills, "installment_id", "is_billed"),
        exceeds_bill=amount > F.col("total_due") * 1.5,
        wrong_loan=F.col("loan_id") != F.col("billed_loan_id"),
        unbilled_installment=~F.col("is_billed"),
    )
    payments = _with_signal_flags(
        join_with_parent_flag(payments, loans, "loan_id", "has_loan"),
        exceeds_income=(F.col("monthly_income") > 0)
        & (amount > F.col("monthly_income") * INCOME_MULTIPLE),
        before_origination=payment_date < F.col("origination_date"),
        unknown_loan=~F.col("has_loan"),
    )
    payments = _with_signal_flags(
        payments.join(_summarize_payment_changes(raw_payments), "payment_id", "left"),
        undated=payment_date.isNull(),
        backdated=days_between("first_loaded_on", payment_date) > BACKDATED_DAYS,
        reversed=F.col("is_reversed"),
        reinstated=F.col("was_reversed") & is_effective(),
        **{
            name: F.col(name) for name in ("amount_edited", "date_edited", "reassigned")
        },
    )
    return payments.select(
        "payment_id", "loan_id", "installment_id", payment_date, amount, *SEVERITY
    )


def _with_signal_flags(payments: DataFrame, **signals: Column) -> DataFrame:
    return payments.withColumns(
        {name: signal.eqNullSafe(True) for name, signal in signals.items()}
    )


def _flag_same_day_duplicates(payments: DataFrame) -> DataFrame:
    """Add ``has_twin``, true if multiple effective payments share the row's installment, date and amount."""
    keys = ["installment_id", "payment_date", "payment_amount"]
    duplicate_keys = (
        effective_payments(payments)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    if not is_large(payments):
        return join_with_parent_flag(payments, duplicate_keys, keys, "has_twin")
    duplicate_keys = materialize(duplicate_keys)
    is_candidate = sieve(duplicate_keys, *keys)
    flagged = join_with_parent_flag(
        payments.filter(is_candidate), duplicate_keys, keys, "has_twin"
    )
    return flagged.unionByName(
        payments.filter(~is_candidate).withColumn("has_twin", F.lit(False))
    )


def _summarize_payment_changes(raw_payments: DataFrame) -> DataFrame:
    """Summarize each payment's change history across all loaded versions."""

    def has_changed(column: Column | str) -> Column:
        return F.min(column) != F.max(column)

    def aggregate_versions(versions: DataFrame) -> DataFrame:
        return versions.groupBy("payment_id").agg(
            F.min("first_loaded_on").alias("first_loaded_on"),
            F.bool_or("was_reversed").alias("was_reversed"),
            has_changed("payment_amount").alias("amount_edited"),
            has_changed("payment_date").alias("date_edited"),
            has_changed(F.xxhash64("installment_id")).alias("reassigned"),
        )

    derived_cols = {
        "first_loaded_on": utc_date("loaded_at"),
        "was_reversed": F.col("payment_status") == "REVERSED",
    }
    versions = drop_null_keys(raw_payments, "payment_id").withColumns(derived_cols)
    if not is_large(versions):
        return aggregate_versions(versions)
    is_candidate = may_repeat(versions, "payment_id")
    return union_all(
        [
            aggregate_versions(versions.filter(is_candidate)),
            versions.filter(~is_candidate).select("payment_id", *derived_cols),
        ]
    )


def payment_fraud_scores(book: Book, raw_payments: DataFrame) -> DataFrame:
    """Return all staged payments with ``fraud_score``, ``fraud_rank`` and ``reasons`` columns.

    Scoring is unsupervised because there are no fraud labels. Each signal adds its severity times its
    surprisal (negative log frequency), so signals that are common in a book contribute little.
    Equal scores share a rank.
    """
    payments = materialize(flag_fraud_signals(book, raw_payments))
    # One row per observed signal combination: at most 2^16, regardless of the number of payments.
    pattern_counts = payments.groupBy(*SEVERITY).count()

    global_window = Window.partitionBy()
    count = F.col("count")

    def surprisal(signal: str) -> Column:
        signal_count = F.sum(F.when(F.col(signal), count)).over(global_window)
        return F.when(
            F.col(signal), F.log(F.sum(count).over(global_window) / signal_count)
        ).otherwise(0.0)

    score = sum(severity * surprisal(signal) for signal, severity in SEVERITY.items())
    rank_window = Window.orderBy(F.desc("fraud_score"))
    num_ranked_higher = F.sum(count).over(rank_window) - F.sum(count).over(
        rank_window.rangeBetween(0, 0)
    )
    ranked = pattern_counts.withColumn("fraud_score", F.round(score, 6)).withColumns(
        {
            "fraud_rank": num_ranked_higher + 1,
            "reasons": concat_flag_names(
                {signal: F.col(signal) for signal in SEVERITY}
            ),
        }
    )
    return payments.join(F.broadcast(ranked), list(SEVERITY)).drop("count", *SEVERITY)
