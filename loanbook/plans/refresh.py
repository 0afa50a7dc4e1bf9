"""The recurring pipeline that loads a delivery through the raw and staging layers into the marts and views."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.money import total
from loanbook.operators.changes import classify_changes, union_all
from loanbook.plans.landing import land_delivery, read_delivery
from loanbook.plans.marts import DATED_MARTS, rebuild_mart, refresh_mart
from loanbook.plans.payment_loads import load_payments, require_payment_ids
from loanbook.quality.gate import require_quality
from loanbook.reports.published import publish, republish
from loanbook.schemas import ENTITIES, MASTER_DATA, PAYMENTS, Entity
from loanbook.session import map_concurrently
from loanbook.sources.deliveries import Delivery
from loanbook.sources.tables import COMPACT_AFTER
from loanbook.sources.warehouse import Warehouse, run_tag
from loanbook.staging.layer import stage_book

# The column summed for each published object's control total.
CONTROL_TOTALS = {
    **{f"stage_{entity.name}": entity.staged_amount for entity in ENTITIES},
    "daily_disbursements": "total_disbursed",
    "daily_collections": "total_collected",
    "cohort_status": "total_outstanding",
    "top_delinquent_loans": "outstanding",
}


@dataclass(frozen=True)
class RunOptions:
    """Options for loading a delivery.

    :param restage: stage customers, loans and installments from the full raw history instead of
        this delivery alone, deduplicating across old and new rows
    :param incremental: recompute only the mart dates affected by the delivery
    :param strict: reject the entire delivery, writing none of it, if a payment has a null id
    :param gate: validate the staged tables and stop before updating the marts on any blocking failure
    :param tolerance: the fraction of rows that may fail a quality check without blocking the run
    """

    restage: bool = False
    incremental: bool = False
    strict: bool = False
    gate: bool = False
    tolerance: Decimal = Decimal(0)


DEFAULT_OPTIONS = RunOptions()


def refresh(
    warehouse: Warehouse,
    delivery: Delivery,
    run_ts: datetime,
    as_of: date | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load a delivery into all layers and return the control totals of the published objects.

    ``run_ts`` identifies the run, so rerunning with the same timestamp resumes any unfinished work.
    """
    load_delivery(warehouse, delivery, run_ts, options)
    return control_totals(publish(warehouse, as_of))


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    run_ts: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Run the write steps of :func:`refresh`: raw, then staging, then the marts."""
    warehouse.ensure_tables()
    if options.strict:
        require_payment_ids(
            warehouse, read_delivery(warehouse.spark, delivery, run_ts), run_ts
        )
    source_book = land_delivery(warehouse, delivery, run_ts)
    update_staging(
        warehouse, warehouse.raw_book() if options.restage else source_book, run_ts
    )

    def compact_staged_table(entity: Entity) -> None:
        # Restaging rewrites every row, so without compaction readers would merge full copies of the table.
        warehouse.staged(entity).compact(
            beyond=1 if options.restage and entity in MASTER_DATA else COMPACT_AFTER
        )

    map_concurrently(warehouse.spark, compact_staged_table, ENTITIES)
    if options.gate:
        require_quality(warehouse.spark, warehouse.staged_book(), options.tolerance)
    update_mart = refresh_mart if options.incremental else rebuild_mart
    map_concurrently(
        warehouse.spark, lambda mart: update_mart(warehouse, mart), DATED_MARTS
    )
    republish(warehouse)


def update_staging(
    warehouse: Warehouse,
    source_book: Book,
    run_ts: datetime,
    entities: Sequence[Entity] = ENTITIES,
    so_far: Book | None = None,
) -> None:
    """Upsert customers, loans and installments from ``source_book``, and all raw payments after the watermark.

    ``so_far`` is the full raw history up to and including this run, and defaults to the raw layer.
    The staged tables are independent, so they are written concurrently.
    """
    staged_book = stage_book(
        source_book, run_ts, parents=so_far or warehouse.raw_book()
    )

    def upsert_entity(entity: Entity) -> None:
        if entity is PAYMENTS:
            load_payments(warehouse, run_ts, so_far)
        elif warehouse.staged(entity).awaits(run_tag(run_ts)):
            warehouse.staged(entity).upsert(staged_book[entity], run_tag(run_ts))

    map_concurrently(warehouse.spark, upsert_entity, entities)
    republish(warehouse)


def control_totals(published_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and total amount of each published object."""
    return union_all(
        df.agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            total(CONTROL_TOTALS[name]).alias("total_amount"),
        )
        for name, df in published_dfs.items()
    )


def classify_staged_changes(
    entity: Entity, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return staged rows with their ``action`` and ``changed_columns``, ignoring changes to ``loaded_at``."""
    value_columns = [name for name in entity.staged.names[1:] if name != "loaded_at"]
    changes_df = classify_changes(before_df, after_df, [entity.key], value_columns)
    return changes_df.withColumns(
        {"entity": F.lit(entity.name), "row_id": F.col(entity.key)}
    )
