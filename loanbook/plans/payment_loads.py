"""Incremental loads, strict backfills and recovery loads from raw payments into the staged table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import EPOCH
from loanbook.functions.money import or_zero
from loanbook.operators.changes import classify_changes, get_change_candidates
from loanbook.operators.joins import KeySet, filter_by_keys
from loanbook.operators.ranking import keep_latest
from loanbook.operators.sieves import is_large, sieve
from loanbook.reports.published import republish
from loanbook.schemas import MONEY_TOTAL, PAYMENT_VALUES, PAYMENTS
from loanbook.session import run_concurrently
from loanbook.sources.scratch import materialize
from loanbook.sources.warehouse import Warehouse, load_quarter, run_tag
from loanbook.staging.payments import (
    flag_payments,
    compute_watermark,
    known_installment_ids,
    keep_latest_versions,
    loadable_payments,
    filter_after_watermark,
    stage_payments,
)

log = logging.getLogger(__name__)

KEYLESS_PAYMENTS = "keyless_payments"


class KeylessPayments(ValueError):
    """Raised when a strict load contains a payment with a null id."""


def get_stored_watermark(warehouse: Warehouse, version: int) -> datetime:
    """Return the high watermark of the staged payments at the given table version.

    Computed watermarks are checkpointed, so only rows written since the last checkpoint need to be scanned.
    """
    target = warehouse.staged(PAYMENTS)
    run_metadata = warehouse.runs
    saved_versions = (
        int(name.removesuffix(".mark")) for name in run_metadata.find("*.mark")
    )
    checkpoint_version = max(
        (saved_version for saved_version in saved_versions if saved_version <= version),
        default=0,
    )
    watermark = (
        datetime.fromisoformat(run_metadata.read_text(f"{checkpoint_version}.mark"))
        if checkpoint_version
        else EPOCH
    )
    if checkpoint_version < version:
        can_read_incrementally = (
            version == target.version()
            and target.knows_changes_since(checkpoint_version)
        )
        # A payment is only replaced by a version loaded later, so the watermark never decreases.
        watermark = max(
            watermark,
            compute_watermark(
                target.written_since(checkpoint_version)
                if can_read_incrementally
                else target.read_unmerged(version)
            ),
        )
        run_metadata.write_text(f"{version}.mark", watermark.isoformat())
    return watermark


def get_starting_watermark(warehouse: Warehouse, run_ts: datetime) -> datetime:
    """Return the watermark that a run starts from. A restarted run gets the same value."""
    target = warehouse.staged(PAYMENTS)
    run_version = target.version_of(run_tag(run_ts))
    return get_stored_watermark(
        warehouse, run_version - 1 if run_version else target.version()
    )


def require_payment_ids(
    warehouse: Warehouse, source_book: Book, run_ts: datetime
) -> None:
    """Reject a delivery before it is landed if any loadable payment has a null id."""
    installments_df = warehouse.raw_book().union(source_book).installments
    null_key_df = source_book.payments.filter(_is_keyless())
    loadable_df = loadable_payments(
        null_key_df,
        _get_referenced_installments(null_key_df, installments_df),
        get_starting_watermark(warehouse, run_ts),
    )
    validation = _validate_loads(loadable_df, by=[]).first()
    if not validation.committed:
        raise KeylessPayments(
            f"the load holds {validation.keyless_rows} payments without an id"
        )


def quarantine_keyless_payments(
    warehouse: Warehouse, raw_payments_df: DataFrame, tag: str
) -> None:
    """Quarantine payments with a null id, which can never be staged, and log their count."""
    table = warehouse.quarantine(KEYLESS_PAYMENTS)
    table.append(raw_payments_df.filter(_is_keyless()), tag)
    if count := table.read_tagged(tag).count():
        log.warning(
            "%d payment rows without an id were set aside in %s", count, table.path
        )


def load_payments(
    warehouse: Warehouse, run_ts: datetime, raw_book: Book | None = None
) -> None:
    """Upsert payments newer than :func:`get_starting_watermark`, from ``raw_book`` or by default the raw layer.

    Rows with a null id are quarantined.
    """
    target = warehouse.staged(PAYMENTS)
    watermark = get_starting_watermark(warehouse, run_ts)
    tag = run_tag(run_ts)
    payments_df = filter_after_watermark(
        raw_book.payments if raw_book else warehouse.raw_payments_since(watermark),
        watermark,
    )

    def upsert_payments() -> None:
        if target.awaits(tag):
            installments_df = (raw_book or warehouse.raw_book()).installments
            # The initial load references nearly all installments, so only pre-filter them for incremental loads.
            lookup_df = (
                installments_df
                if watermark == EPOCH
                else _get_referenced_installments(payments_df, installments_df)
            )
            target.upsert(
                stage_payments(payments_df, lookup_df, run_ts, watermark), tag
            )
        get_stored_watermark(warehouse, target.version())

    run_concurrently(
        warehouse.spark,
        upsert_payments,
        lambda: quarantine_keyless_payments(warehouse, payments_df, tag),
    )


def backfill_strictly(
    warehouse: Warehouse,
    raw_payments_df: DataFrame,
    raw_installments_df: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Backfill an empty staged table from quarterly batches, rejecting any batch with a null payment id.

    Returns one row per batch, with the table's row count and total amount after that batch. Later batches
    take precedence, so all accepted batches are written in a single upsert to avoid one table scan per batch.
    """
    target = warehouse.staged(PAYMENTS)
    tag = run_tag(run_ts)
    if any(commit.tag != tag for commit in target.commits()):
        raise ValueError(
            f"a backfill needs an empty table, but {target.path} has been loaded"
        )

    loadable_df = loadable_payments(
        raw_payments_df, known_installment_ids(raw_installments_df)
    )
    loadable_df = loadable_df.withColumn("load_quarter", load_quarter("loaded_at"))
    batches_df = materialize(_validate_loads(loadable_df, by=["load_quarter"]))
    accepted_df = loadable_df.join(
        F.broadcast(batches_df.filter("committed")), "load_quarter", "left_semi"
    )
    latest_per_batch_df = materialize(
        keep_latest(accepted_df, [PAYMENTS.key, "load_quarter"], "loaded_at")
    )
    target.upsert(
        flag_payments(
            keep_latest_versions(latest_per_batch_df.drop("load_quarter")), run_ts
        ),
        tag,
    )
    republish(warehouse)

    previous_amount = F.lag("payment_amount").over(
        Window.partitionBy(PAYMENTS.key).orderBy("load_quarter")
    )
    net_change_df = (
        latest_per_batch_df.withColumn("replaced", previous_amount)
        .groupBy("load_quarter")
        .agg(
            F.count_if(F.col("replaced").isNull()).alias("rows"),
            F.sum(F.col("payment_amount") - or_zero("replaced")).alias("amount"),
        )
    )
    cumulative_window = Window.orderBy("load_quarter")
    return batches_df.join(net_change_df, "load_quarter", "left").select(
        *batches_df.columns,
        or_zero(F.sum("rows").over(cumulative_window)).alias("staged_rows"),
        or_zero(F.sum("amount").over(cumulative_window))
        .cast(MONEY_TOTAL)
        .alias("staged_amount"),
    )


def recover_skipped(
    warehouse: Warehouse,
    raw_payments_df: DataFrame,
    raw_installments_df: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Upsert and return the payments that a full reload would add to or change in the staged table.

    These payments arrived before their installment and are now behind the watermark.
    """
    target = warehouse.staged(PAYMENTS)
    staged_df = target.read()
    reloaded_df = stage_payments(raw_payments_df, raw_installments_df, run_ts)
    value_columns = [*PAYMENT_VALUES, "raw_loaded_at"]
    if is_large(raw_payments_df):
        reloaded_df = materialize(
            get_change_candidates(
                staged_df, reloaded_df, [PAYMENTS.key, *value_columns]
            ),
            compact=True,
        )
        staged_df = staged_df.filter(sieve(reloaded_df, PAYMENTS.key))
    changes_df = classify_changes(staged_df, reloaded_df, [PAYMENTS.key], value_columns)
    skipped_df = materialize(changes_df.filter(F.col("action") != "unchanged"))
    target.upsert(skipped_df.select(*PAYMENTS.staged.names))
    republish(warehouse)
    action = F.when(F.col("action") == "inserted", "insert").otherwise("replace")
    return skipped_df.select(PAYMENTS.key, *value_columns, action.alias("action"))


def _is_keyless() -> Column:
    return F.col(PAYMENTS.key).isNull()


def _get_referenced_installments(
    payments_df: DataFrame, raw_installments_df: DataFrame
) -> DataFrame:
    return known_installment_ids(
        filter_by_keys(raw_installments_df, KeySet(payments_df, "installment_id"))
    )


def _validate_loads(loadable_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows and null ids in each batch, marking it ``committed`` only if it has no null ids."""
    null_key_count = F.count_if(_is_keyless())
    return loadable_df.groupBy(*by).agg(
        F.count("*").alias("offered_rows"),
        null_key_count.alias("keyless_rows"),
        (null_key_count == 0).alias("committed"),
    )
