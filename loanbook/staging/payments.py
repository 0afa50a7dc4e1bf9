"""Staging rules for payments, which are loaded incrementally using a high watermark."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import EPOCH, load_timestamp, to_instant
from loanbook.operators.changes import drop_null_keys
from loanbook.operators.joins import filter_with_parent
from loanbook.operators.ranking import keep_latest
from loanbook.operators.sieves import is_large, may_lack_parent, may_repeat


def compute_watermark(df: DataFrame, timestamp_col: str = "raw_loaded_at") -> datetime:
    """Return the latest load timestamp among staged payments, or the Unix epoch if there are none."""
    max_micros = df.agg(F.unix_micros(F.max(timestamp_col))).first()[0]
    return EPOCH + timedelta(microseconds=max_micros or 0)


def is_loaded_after(mark: datetime) -> Column:
    """Check whether a raw payment was loaded strictly after the watermark."""
    return F.col("loaded_at") > to_instant(mark)


def filter_after_watermark(raw_df: DataFrame, mark: datetime = EPOCH) -> DataFrame:
    """Return the raw payments loaded after the watermark, regardless of payment date.

    A payment that arrived before its installment stays excluded once the watermark has passed it;
    :func:`loanbook.plans.payment_loads.recover_skipped` backfills such payments.
    """
    return raw_df.filter(is_loaded_after(mark))


def has_positive_amount() -> Column:
    """Check whether a payment's amount is positive. A null amount evaluates to null."""
    return F.col("payment_amount") > 0


def known_installment_ids(raw_installments_df: DataFrame) -> DataFrame:
    """Return the distinct ids of all delivered installments, whether or not they get staged."""
    return raw_installments_df.select("installment_id").distinct()


def loadable_payments(
    raw_df: DataFrame, installment_ids_df: DataFrame, mark: datetime = EPOCH
) -> DataFrame:
    """Return positive raw payments after the watermark that match :func:`known_installment_ids`, even with a null id."""
    positive_df = filter_after_watermark(raw_df, mark).filter(has_positive_amount())
    return filter_with_parent(positive_df, installment_ids_df, "installment_id")


def payment_versions(
    raw_df: DataFrame, installment_ids_df: DataFrame, mark: datetime = EPOCH
) -> DataFrame:
    """Return the loadable rows with a non-null payment id: all candidate versions before deduplication."""
    return loadable_payments(
        drop_null_keys(raw_df, "payment_id"), installment_ids_df, mark
    )


def split_versions_for_dedup(
    raw_df: DataFrame,
    installment_ids_df: DataFrame,
    maybe_duplicate: Column,
    mark: datetime = EPOCH,
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`payment_versions` into rows known to be unique and rows that still need deduplication.

    ``maybe_duplicate`` must be true for every duplicated payment id. Only possible orphans are joined to installments.
    """
    positive_df = filter_after_watermark(
        drop_null_keys(raw_df, "payment_id"), mark
    ).filter(has_positive_amount())
    maybe_orphan = may_lack_parent(positive_df, installment_ids_df, "installment_id")
    verified_df = payment_versions(
        raw_df.filter(maybe_orphan),
        known_installment_ids(installment_ids_df.filter(maybe_orphan)),
        mark,
    )
    matched_df = positive_df.filter(~maybe_orphan)
    return matched_df.filter(~maybe_duplicate), matched_df.filter(
        maybe_duplicate
    ).unionByName(verified_df)


def keep_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each payment."""
    return keep_latest(versions_df, ["payment_id"], "loaded_at")


def flag_payments(versions_df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Convert raw payments to the staged schema. Statuses must match exactly; a null status gives null status flags."""
    return versions_df.withColumnRenamed("loaded_at", "raw_loaded_at").withColumns(
        {
            "has_null_channel": F.col("payment_channel").isNull(),
            "is_reversed": F.col("payment_status") == "REVERSED",
            "is_pending": F.col("payment_status") == "PENDING",
            "loaded_at": load_timestamp(run_ts),
        }
    )


def stage_payments(
    raw_df: DataFrame,
    raw_installments_df: DataFrame,
    run_ts: datetime | None = None,
    mark: datetime = EPOCH,
) -> DataFrame:
    """Return the latest version of each payment loaded after the watermark, with its flags.

    Rows are filtered before deduplication, so a later zero-amount version doesn't cancel a payment.
    """
    if not is_large(raw_df):
        return flag_payments(
            keep_latest_versions(
                payment_versions(
                    raw_df, known_installment_ids(raw_installments_df), mark
                )
            ),
            run_ts,
        )
    unique_df, candidates_df = split_versions_for_dedup(
        raw_df,
        raw_installments_df,
        may_repeat(filter_after_watermark(raw_df, mark), "payment_id"),
        mark,
    )
    return flag_payments(
        unique_df.unionByName(keep_latest_versions(candidates_df)), run_ts
    )


def is_effective() -> Column:
    """Check whether a staged payment counts as cash received. An unrecognized status counts; a null one doesn't."""
    return ~F.col("is_reversed") & ~F.col("is_pending")


def effective_payments(payments_df: DataFrame) -> DataFrame:
    """Return the staged payments that are neither reversed nor pending."""
    return payments_df.filter(is_effective())
