"""Loading runs as jobs on a folder that holds an opening delivery and the one that follows it.

Each job works on the warehouse at ``root``, by default an empty one in the scratch space. A job
for the second delivery first makes sure that the warehouse holds an opening one. A run is known by
its time ``run_ts``: repeating it changes nothing, and another delivery needs a later time of its own,
or else is refused with a :class:`~loanbook.sources.warehouse.RunConflict`.
"""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.money import or_zero, total
from loanbook.operators.changes import classify_changes, union_all
from loanbook.periods import BOOK_DATE, FIRST_RUN, NEXT_BOOK_DATE, NEXT_RUN
from loanbook.plans.landing import (
    REJECTED_LINES,
    accept_delivery,
    land_delivery,
    land_accepted,
    raw_control_totals,
)
from loanbook.plans.marts import COLLECTIONS, DISBURSEMENTS, DatedMart, refresh_mart
from loanbook.plans.payment_loads import backfill_strictly, recover_skipped
from loanbook.plans.refresh import (
    RunOptions,
    control_totals,
    load_delivery,
    refresh,
    classify_staged_changes,
    update_staging,
)
from loanbook.quality import gate
from loanbook.reports import portfolio
from loanbook.reports.published import (
    MARTS,
    REPORT_SORT_ORDER,
    VIEWS,
    combine_report_lines,
    publish,
    get_published_views,
    republish,
)
from loanbook.schemas import (
    CUSTOMERS,
    ENTITIES,
    INSTALLMENTS,
    LOANS,
    MASTER_DATA,
    MONEY_DUE,
    MONEY_TOTAL,
    PAYMENT_INBOX,
    PAYMENTS,
    Entity,
)
from loanbook.session import map_concurrently, run_concurrently
from loanbook.sources.deliveries import Delivery
from loanbook.sources.scratch import materialize
from loanbook.sources.warehouse import RunConflict, Warehouse, run_tag
from loanbook.staging.inbox import accepted_lines, normalize_send_times
from loanbook.staging.layer import stage_book

# The date and the code that sum up a staged row.
_SUMMARY_COLUMNS = {
    CUSTOMERS: ("created_at", "segment"),
    LOANS: ("origination_date", "loan_status"),
    INSTALLMENTS: ("due_date", "installment_status"),
}
# The raw table that an entity's rows are checked against when they are staged.
_PARENTS = {INSTALLMENTS: LOANS, PAYMENTS: INSTALLMENTS}
# The share of faulty rows that a review grants a run which the gate has stopped.
GRANTED_TOLERANCE = Decimal("0.05")


def _include_parent_entities(entities: Sequence[Entity]) -> list[Entity]:
    return [
        entity
        for entity in ENTITIES
        if entity in entities or entity in map(_PARENTS.get, entities)
    ]


def _stage_from_files(
    spark: SparkSession, folder: str, root: str | None, run_ts: datetime, entity: Entity
) -> DataFrame:
    """Stage an opening delivery's rows straight from its files, without landing them."""
    warehouse = Warehouse.at(spark, root)
    opening = accept_delivery(
        warehouse, Delivery.opening(folder), run_ts, _include_parent_entities([entity])
    )
    update_staging(warehouse, opening, run_ts, [entity], so_far=opening)
    return warehouse.staged(entity).read()


def _ensure_initial_load(
    spark: SparkSession, folder: str, root: str | None, *entities: Entity
) -> Warehouse:
    """The warehouse, once it holds these entities of the folder's opening delivery or of another one."""
    warehouse = Warehouse.at(spark, root)
    delivery = Delivery.opening(folder)
    needed = _include_parent_entities(entities)
    is_filled = all(warehouse.staged(entity).version() for entity in entities)
    if not is_filled or warehouse.source_of(FIRST_RUN) == str(delivery):
        opening = accept_delivery(warehouse, delivery, FIRST_RUN, needed)
        run_concurrently(
            spark,
            lambda: land_accepted(warehouse, delivery, opening, FIRST_RUN, needed),
            lambda: update_staging(
                warehouse, opening, FIRST_RUN, entities, so_far=opening
            ),
        )
    elif not all(
        warehouse.raw(parent).version()
        for entity, parent in _PARENTS.items()
        if entity in entities
    ):
        raise RunConflict(
            f"{warehouse.root} was staged from another delivery, which hasn't been landed"
        )
    return warehouse


def _merge_into(
    warehouse: Warehouse, folder: str, run_ts: datetime, *entities: Entity
) -> Warehouse:
    delivered = land_delivery(
        warehouse,
        Delivery.follow_up(folder),
        run_ts,
        _include_parent_entities(entities),
    )
    update_staging(warehouse, delivered, run_ts, entities)
    return warehouse


def _merged(
    spark: SparkSession,
    folder: str,
    root: str | None,
    run_ts: datetime,
    *entities: Entity,
) -> Warehouse:
    return _merge_into(
        _ensure_initial_load(spark, folder, root, *entities), folder, run_ts, *entities
    )


def _refresh_incrementally(
    spark: SparkSession,
    folder: str,
    root: str | None,
    run_ts: datetime,
    mart: DatedMart,
) -> DataFrame:
    warehouse = _ensure_initial_load(spark, folder, root, *mart.sources)
    if not any(
        warehouse.staged(entity).version_of(run_tag(run_ts)) for entity in mart.sources
    ):
        refresh_mart(warehouse, mart)
    refresh_mart(_merge_into(warehouse, folder, run_ts, *mart.sources), mart)
    republish(warehouse)
    table = warehouse.mart(mart.name)
    grain = REPORT_SORT_ORDER[mart.name]
    before = table.read(table.version() - 1)
    after = table.read()
    figures = [name for name in after.columns if name not in grain]
    compared = classify_changes(before, after, grain, figures, null_keys=True)
    return compared.select(
        *after.columns, (F.col("action") != "unchanged").alias("changed")
    )


def _read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAYMENT_INBOX).parquet(Delivery.follow_up(folder).inbox)


def load_raw_layer(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Land the typed files of both deliveries in the raw layer and return its control totals."""
    warehouse = Warehouse.at(spark, root)
    land_delivery(warehouse, Delivery.opening(folder), FIRST_RUN)
    land_delivery(warehouse, Delivery.follow_up(folder), NEXT_RUN, MASTER_DATA)
    return raw_control_totals(warehouse.raw_book())


def ingest_payments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append the inbox's readable lines to the raw payments and return them; quarantine the rest."""
    land_delivery(
        Warehouse.at(spark, root), Delivery.follow_up(folder), NEXT_RUN, [PAYMENTS]
    )
    return accepted_lines(_read_inbox(spark, folder), NEXT_RUN)


def rejected_payment_lines(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the inbox and return the quarantined lines, with reasons, for the gateways to resend."""
    warehouse = Warehouse.at(spark, root)
    land_delivery(warehouse, Delivery.follow_up(folder), NEXT_RUN, [PAYMENTS])
    return warehouse.quarantine(REJECTED_LINES).read()


def normalize_load_times(spark: SparkSession, folder: str) -> DataFrame:
    """The inbox's local send times in UTC, flagged where a clock change makes them doubtful."""
    return normalize_send_times(_read_inbox(spark, folder))


def stage_customers(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
) -> DataFrame:
    """Store one cleaned, flagged row per customer of the opening delivery."""
    return _stage_from_files(spark, folder, root, run_ts, CUSTOMERS)


def stage_loans(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
) -> DataFrame:
    """Store one cleaned, flagged row per loan of the opening delivery."""
    return _stage_from_files(spark, folder, root, run_ts, LOANS)


def stage_installments(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
) -> DataFrame:
    """Store one flagged row per installment of the opening delivery that fits its loan."""
    return _stage_from_files(spark, folder, root, run_ts, INSTALLMENTS)


def stage_payments(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
) -> DataFrame:
    """Store the latest version of each loadable payment of the opening delivery."""
    return _stage_from_files(spark, folder, root, run_ts, PAYMENTS)


def merge_customers(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Upsert the next delivery's customers and return the whole staged table."""
    return _merged(spark, folder, root, run_ts, CUSTOMERS).staged(CUSTOMERS).read()


def merge_loans(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Upsert the next delivery's loans and return the whole staged table."""
    return _merged(spark, folder, root, run_ts, LOANS).staged(LOANS).read()


def merge_installments(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Upsert the next delivery's installments and return the whole staged table."""
    return (
        _merged(spark, folder, root, run_ts, INSTALLMENTS).staged(INSTALLMENTS).read()
    )


def merge_payments(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Land the next payments, upsert those above the mark and return the whole staged table."""
    return _merged(spark, folder, root, run_ts, PAYMENTS).staged(PAYMENTS).read()


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the next delivery changes in staged customers, loans and installments. Stores nothing."""
    opening = Delivery.opening(folder).book(spark)
    follow_up = Delivery.follow_up(folder).book(spark)
    before = stage_book(opening)
    after = stage_book(follow_up, parents=opening.union(follow_up))
    return union_all(
        classify_staged_changes(entity, before[entity], after[entity]).select(
            "entity", "row_id", "action", "changed_columns"
        )
        for entity in MASTER_DATA
    )


def restage_full_raw(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Land the next delivery, stage the whole raw tables again and show what that did to each row."""
    warehouse = Warehouse.at(spark, root)
    for delivery, run_ts in (
        (Delivery.opening(folder), FIRST_RUN),
        (Delivery.follow_up(folder), NEXT_RUN),
    ):
        land_delivery(warehouse, delivery, run_ts, MASTER_DATA)
        update_staging(warehouse, warehouse.raw_book(), run_ts, MASTER_DATA)

    def outcome(entity: Entity) -> DataFrame:
        before, after = (
            warehouse.staged(entity).read_tagged(run_tag(run))
            for run in (FIRST_RUN, NEXT_RUN)
        )
        day, code = _SUMMARY_COLUMNS[entity]
        return classify_staged_changes(entity, before, after).select(
            "entity",
            "row_id",
            F.col(day).alias("row_date"),
            F.col(entity.staged_amount).cast(MONEY_DUE).alias("amount"),
            F.col(code).alias("code"),
            "is_valid",
            "loaded_at",
            "action",
        )

    return union_all(map(outcome, MASTER_DATA))


def refresh_portfolio(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build all layers from the opening delivery and return their control totals."""
    return refresh(
        Warehouse.at(spark, root), Delivery.opening(folder), FIRST_RUN, BOOK_DATE
    )


def gated_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
    as_of: date = BOOK_DATE,
    tolerances: Sequence[Decimal] = (Decimal(0), GRANTED_TOLERANCE),
) -> DataFrame:
    """Attempt the opening run behind the quality gate at each tolerance, and show what each attempt published."""
    warehouse = Warehouse.at(spark, root)
    names = [*MARTS, *VIEWS]

    def attempt(number: int, tolerance: Decimal) -> DataFrame:
        try:
            refresh(
                warehouse,
                Delivery.opening(folder),
                run_ts,
                as_of,
                RunOptions(gate=True, tolerance=tolerance),
            )
            blocking = 0
        except gate.QualityGateFailed as stop:
            blocking = len(stop.blocking)
        raw_rows = sum(warehouse.raw(entity).read().count() for entity in ENTITIES)
        figures = {
            "exit_status": min(blocking, 1),
            "blocking_checks": blocking,
            "raw_rows": raw_rows,
        }
        published = get_published_views(warehouse)

        def measured(name: str) -> DataFrame:
            if name in published:
                return control_totals({name: spark.table(name)})
            unknown = {
                "row_count": F.lit(None).cast("long"),
                "total_amount": F.lit(None).cast(MONEY_TOTAL),
            }
            return (
                spark.range(1)
                .select(F.lit(name).alias("object_name"))
                .withColumns(unknown)
            )

        return union_all(map(measured, names)).select(
            F.lit(number).cast("long").alias("attempt"),
            "object_name",
            *(F.lit(value).cast("long").alias(name) for name, value in figures.items()),
            F.col("row_count").isNotNull().alias("published"),
            "row_count",
            "total_amount",
        )

    return union_all(
        [
            materialize(attempt(number, tolerance))
            for number, tolerance in enumerate(tolerances, 1)
        ]
    )


def ordered_reports(
    spark: SparkSession, folder: str, root: str | None = None, as_of: date = BOOK_DATE
) -> DataFrame:
    """Publish the opening delivery and hand out both marts and the cohort view with numbered lines."""
    warehouse = Warehouse.at(spark, root)
    load_delivery(warehouse, Delivery.opening(folder), FIRST_RUN)
    return combine_report_lines(publish(warehouse, as_of))


def live_portfolio_views(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """What a reader finds in the two views, by name, after the opening run, each merge and the recovery."""
    root = Warehouse.at(spark, root).root
    merges = (merge_customers, merge_loans, merge_installments, merge_payments)
    summed = {
        "cohort_status": (F.col("loan_count"), "total_principal", "total_outstanding"),
        "top_delinquent_loans": (F.lit(1), "principal_amount", "outstanding"),
    }

    def reading(step: str, view: str) -> DataFrame:
        loans, principal, outstanding = summed[view]
        return spark.table(view).agg(
            F.lit(step).alias("after_step"),
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            or_zero(F.sum(loans)).alias("loan_count"),
            total(principal).alias("total_principal"),
            total(outstanding).alias("total_outstanding"),
        )

    readings = []
    for step in (refresh_portfolio, *merges, recover_skipped_payments):
        step(spark, folder, root)
        readings.append(
            materialize(union_all(reading(step.__name__, view) for view in VIEWS))
        )
    return union_all(readings)


def refresh_next_delivery(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Take the next delivery through all layers and return their control totals."""
    warehouse = Warehouse.at(spark, root)
    load_delivery(warehouse, Delivery.opening(folder), FIRST_RUN)
    return refresh(warehouse, Delivery.follow_up(folder), NEXT_RUN, NEXT_BOOK_DATE)


def incremental_collections_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Bring the collections mart up to the next delivery by recomputing only the touched days."""
    return _refresh_incrementally(spark, folder, root, run_ts, COLLECTIONS)


def incremental_disbursements_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Bring the disbursements mart up to the next delivery by recomputing only the touched days."""
    return _refresh_incrementally(spark, folder, root, run_ts, DISBURSEMENTS)


def payment_key_guard(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = FIRST_RUN,
) -> DataFrame:
    """Load payments quarter by quarter, refusing every load that holds one without an id."""
    warehouse = Warehouse.at(spark, root)
    opening = accept_delivery(
        warehouse,
        Delivery.opening(folder),
        run_ts,
        _include_parent_entities([PAYMENTS]),
    )
    return backfill_strictly(warehouse, opening.payments, opening.installments, run_ts)


def recover_skipped_payments(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """After the next delivery, backfill the payments that came before their installment."""
    warehouse = _merged(spark, folder, root, run_ts, PAYMENTS)
    raw = warehouse.raw_book()
    return recover_skipped(warehouse, raw.payments, raw.installments, run_ts)


def quality_changes(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """Which quality checks the next delivery made worse or better."""
    books = _merged(spark, folder, root, run_ts, *ENTITIES).staged_books_around(run_ts)
    return gate.quality_changes(
        *map_concurrently(spark, lambda book: gate.quality_report(spark, book), books)
    )


def delinquency_movements(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_ts: datetime = NEXT_RUN,
) -> DataFrame:
    """The loans that the next delivery puts on the collectors' list or takes off it."""
    before, after = _merged(spark, folder, root, run_ts, *ENTITIES).staged_books_around(
        run_ts
    )
    return portfolio.delinquency_movements(before, BOOK_DATE, after, NEXT_BOOK_DATE)
