"""Incrementally maintain the staged payments and the collections mart from the payment stream."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.changes import union_all
from loanbook.operators.joins import KeySet
from loanbook.operators.sieves import may_repeat
from loanbook.plans.payment_loads import quarantine_keyless_payments
from loanbook.reports.collections import (
    collection_entries,
    collection_totals,
    daily_collections,
)
from loanbook.schemas import PAYMENTS
from loanbook.session import run_concurrently
from loanbook.sources.derived import keep_in_step
from loanbook.sources.scratch import cached
from loanbook.sources.tables import Table
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.payments import (
    flag_payments,
    known_installment_ids,
    keep_latest_versions,
    payment_versions,
    split_versions_for_dedup,
)
from loanbook.streaming.feed import PaymentStream
from loanbook.streaming.lookups import MaterializedLookup


class StagedPaymentStream(PaymentStream):
    """Maintains the staged payments table.

    A version is upserted only if it supersedes the stored one. Unlike a high-water mark, this doesn't drop
    rows that arrive late or share a load time with an earlier batch, and replays are idempotent.
    """

    name = "staged_payments"

    def __init__(self, warehouse: Warehouse, raw_installments: DataFrame):
        super().__init__(warehouse)
        self.payments = warehouse.staged(PAYMENTS).create(PAYMENTS.staged)
        self._installment_ids = MaterializedLookup(
            known_installment_ids(raw_installments), "installment_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: quarantine_keyless_payments(
                self.warehouse, batch_df, self.batch_tag(batch_id)
            ),
            lambda: self._store_winners(batch_df),
        )

    def result(self) -> DataFrame:
        return self.payments.read().drop("loaded_at")

    def growing_tables(self) -> list[Table]:
        return [self.payments]

    def _store_winners(self, batch_df: DataFrame) -> None:
        installment_ids, keys = run_concurrently(
            self.warehouse.spark,
            lambda: self._installment_ids.needed_by(batch_df),
            lambda: KeySet(batch_df, PAYMENTS.key),
        )
        # Deduplication discards superseded versions anyway, so the stored rows can be read unmerged.
        if keys.are_few:
            upserts_df = _get_rows_to_upsert(
                payment_versions(batch_df, installment_ids),
                self.payments.read_unmerged(only=keys),
            )
        else:
            stored = self.payments.read_unmerged().filter(self.payments.around(keys))
            maybe_duplicate = may_repeat(
                batch_df.select(PAYMENTS.key).union(stored.select(PAYMENTS.key)),
                PAYMENTS.key,
            )
            unique_df, candidates_df = split_versions_for_dedup(
                batch_df, installment_ids, maybe_duplicate
            )
            upserts_df = unique_df.unionByName(
                _get_rows_to_upsert(candidates_df, stored.filter(maybe_duplicate))
            )
        self.payments.upsert(flag_payments(upserts_df), bulk=not keys.are_few)


def _get_rows_to_upsert(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each payment's latest incoming version, if it also supersedes the stored rows."""
    incoming_df = versions.withColumn("is_new", F.lit(True))
    existing_df = stored.withColumns(
        {"loaded_at": F.col("raw_loaded_at"), "is_new": F.lit(False)}
    )
    # As the last column, ``is_new`` is the final tiebreaker: on a tie, the stored row is kept.
    return (
        keep_latest_versions(
            incoming_df.unionByName(existing_df.select(*incoming_df.columns))
        )
        .filter("is_new")
        .drop("is_new")
    )


class DerivedTableStream(StagedPaymentStream):
    """Maintains the staged payments and a ``table`` derived from them and the installments.

    Restarting the stream with different installments triggers a full refresh of the table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_installments: DataFrame,
        staged_installments: DataFrame,
    ):
        super().__init__(warehouse, raw_installments)
        self.table = self.open_table()
        required_cols = (
            "installment_id",
            "loan_id",
            "due_date",
            "installment_status",
            "total_due",
        )
        self._installments = MaterializedLookup(
            staged_installments.select(*required_cols), "installment_id"
        )
        checksum = self._installments.rows.agg(
            F.hex(F.bit_xor(F.xxhash64(*required_cols)))
        ).first()[0]
        self._recipe = f"installments_{checksum}"

    @abstractmethod
    def open_table(self) -> Table:
        """Return the table that stores the derived rows."""

    @abstractmethod
    def compute(self, payments: DataFrame, installments: DataFrame) -> DataFrame:
        """Compute the derived table in full."""

    @abstractmethod
    def update(self, changes: DataFrame, installments: DataFrame, tag: str) -> None:
        """Apply changes to the derived table. ``sign`` is 1 for new staged payments and -1 for superseded ones."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self.follow_payments()

    def follow_payments(self) -> None:
        """Sync the derived table with the current staged payments."""

        def compute_full() -> DataFrame:
            return self.compute(self.payments.read(), self._installments.rows)

        def apply_changes(tag: str, version: int) -> None:
            added = self.payments.written_since(version).withColumn("sign", F.lit(1))
            removed = self.payments.replaced_since(version).withColumn(
                "sign", F.lit(-1)
            )
            required_cols = (
                "sign",
                "installment_id",
                "payment_date",
                "payment_amount",
                "is_reversed",
                "is_pending",
            )
            with cached(added.unionByName(removed).select(*required_cols)) as changes:
                self.update(changes, self._installments.needed_by(changes), tag)

        keep_in_step(
            self.table, [self.payments], compute_full, apply_changes, self._recipe
        )


class CollectionsStream(DerivedTableStream):
    """Maintains the daily collections mart. A new payment version retracts the previous version's contribution."""

    name = "daily_collections"

    def open_table(self) -> Table:
        return self.warehouse.mart(self.name)

    def compute(self, payments: DataFrame, installments: DataFrame) -> DataFrame:
        return daily_collections(payments, installments)

    def update(self, changes: DataFrame, installments: DataFrame, tag: str) -> None:
        entries = union_all(
            [
                self.table.read(),
                collection_entries(changes, installments, F.col("sign")),
            ]
        )
        self.table.replace(
            collection_totals(entries, ["collection_date"]).filter(
                F.col("payment_count") > 0
            ),
            tag,
        )

    def result(self) -> DataFrame:
        self.follow_payments()
        return self.table.read()
