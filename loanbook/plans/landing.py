"""Ingestion of deliveries into the append-only raw layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.money import total
from loanbook.operators.changes import union_all
from loanbook.schemas import ENTITIES, PAYMENT_INBOX, PAYMENTS, Entity
from loanbook.session import map_concurrently
from loanbook.sources.deliveries import Delivery, read_with_schema_check
from loanbook.sources.files import Folder
from loanbook.sources.warehouse import Warehouse, run_tag
from loanbook.staging.inbox import accepted_lines, rejected_lines

REJECTED_LINES = "rejected_payment_lines"


def read_delivery(spark: SparkSession, delivery: Delivery, run_ts: datetime) -> Book:
    """Read a delivery as schema-validated raw tables, parsing and timestamping its inbox lines."""

    def read_entity(entity: Entity) -> DataFrame:
        if entity is PAYMENTS and delivery.inbox:
            return accepted_lines(
                read_with_schema_check(spark, delivery.inbox, PAYMENT_INBOX), run_ts
            ).drop("line_id")
        return read_with_schema_check(spark, delivery.paths[entity], entity.raw)

    return Book(read_entity)


def accept_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    run_ts: datetime,
    entities: Sequence[Entity] = ENTITIES,
) -> Book:
    """Start or resume a delivery's load, failing on a schema mismatch or a conflicting run timestamp."""
    source_book = read_delivery(warehouse.spark, delivery, run_ts)
    map_concurrently(warehouse.spark, lambda entity: source_book[entity], entities)
    sizes = {
        entity: Folder(warehouse.spark, delivery.path_of(entity)).size()
        for entity in entities
    }
    warehouse.begin_run(run_ts, str(delivery), sizes)
    return source_book


def land_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    run_ts: datetime,
    entities: Sequence[Entity] = ENTITIES,
) -> Book:
    """Append a delivery to the raw tables, once per run timestamp, and return its rows as stored.

    If any file fails schema validation, nothing is appended.
    """
    return land_accepted(
        warehouse,
        delivery,
        accept_delivery(warehouse, delivery, run_ts, entities),
        run_ts,
        entities,
    )


def land_accepted(
    warehouse: Warehouse,
    delivery: Delivery,
    source_book: Book,
    run_ts: datetime,
    entities: Sequence[Entity],
) -> Book:
    """Run the append step of :func:`land_delivery` on the rows returned by :func:`accept_delivery`."""
    spark, tag = warehouse.spark, run_tag(run_ts)

    def append_entity(entity: Entity) -> None:
        if entity is PAYMENTS and delivery.inbox:
            inbox_df = spark.read.schema(PAYMENT_INBOX).parquet(delivery.inbox)
            warehouse.quarantine(REJECTED_LINES).append(rejected_lines(inbox_df), tag)
        warehouse.append_raw(entity, source_book[entity], tag)

    map_concurrently(spark, append_entity, entities)
    return Book(
        lambda entity: warehouse.raw(entity).read_tagged(tag).select(*entity.raw.names)
    )


def raw_control_totals(raw_book: Book) -> DataFrame:
    """Return the row count, null and distinct id counts, and total amount of each raw table."""

    def compute_totals(entity: Entity) -> DataFrame:
        return raw_book[entity].agg(
            F.lit(entity.name).alias("entity"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(entity.key).isNull()).alias("null_ids"),
            F.count_distinct(entity.key).alias("distinct_ids"),
            total(entity.amount).alias("total_amount"),
        )

    return union_all(map(compute_totals, ENTITIES))
