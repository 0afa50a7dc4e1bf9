"""One backfill job per stream, each replaying the raw payments from a folder's initial delivery.

Tables and checkpoints are written to the warehouse at ``root``, by default an empty one in the scratch space.
To consume live data without copying it, call ``catch_up`` with a :class:`~loanbook.streaming.feed.Feed`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanbook.book import Book
from loanbook.schemas import PAYMENTS
from loanbook.session import run_concurrently
from loanbook.sources.deliveries import Delivery
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.layer import stage_book
from loanbook.streaming.alerts import PendingTimeoutStream, ReversalAlertStream
from loanbook.streaming.balances import LoanBalanceStream
from loanbook.streaming.feed import PaymentStream, create_replay_source
from loanbook.streaming.load_quality import LoadQualityStream
from loanbook.streaming.payments import CollectionsStream, StagedPaymentStream

# Stream factories by name. Each takes the target warehouse and the raw and staged books used for lookups.
STREAMS: dict[str, Callable[[Warehouse, Book, Book], PaymentStream]] = {
    StagedPaymentStream.name: lambda warehouse, raw, staged: StagedPaymentStream(
        warehouse, raw.installments
    ),
    CollectionsStream.name: lambda warehouse, raw, staged: CollectionsStream(
        warehouse, raw.installments, staged.installments
    ),
    LoanBalanceStream.name: lambda warehouse, raw, staged: LoanBalanceStream(
        warehouse, raw.installments, staged.installments
    ),
    LoadQualityStream.name: lambda warehouse, raw, staged: LoadQualityStream(
        warehouse, raw.installments, staged.loans
    ),
    ReversalAlertStream.name: lambda warehouse, raw, staged: ReversalAlertStream(
        warehouse
    ),
    PendingTimeoutStream.name: lambda warehouse, raw, staged: PendingTimeoutStream(
        warehouse
    ),
}


def _run_backfill(
    spark: SparkSession, folder: str, root: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse.at(spark, root)
    delivery = Delivery.opening(folder)
    raw = delivery.book(spark)
    stream, source = run_concurrently(
        spark,
        lambda: STREAMS[name](warehouse, raw, stage_book(raw)),
        lambda: create_replay_source(warehouse, delivery.paths[PAYMENTS]),
    )
    return stream.catch_up(source)


def incremental_payments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the staged payments from a stream of loads."""
    return _run_backfill(spark, folder, root, StagedPaymentStream.name)


def stream_daily_collections(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the daily collections mart, applying reversals and corrections."""
    return _run_backfill(spark, folder, root, CollectionsStream.name)


def stream_loan_balances(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Incrementally update each loan's paid and outstanding amounts."""
    return _run_backfill(spark, folder, root, LoanBalanceStream.name)


def stream_load_quality(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count data quality and referential integrity violations per load date as rows arrive."""
    return _run_backfill(spark, folder, root, LoadQualityStream.name)


def stream_reversal_alerts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Alert on confirmed payments that a later load reverses."""
    return _run_backfill(spark, folder, root, ReversalAlertStream.name)


def stream_pending_timeouts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Alert on payments left pending for more than 72 hours."""
    return _run_backfill(spark, folder, root, PendingTimeoutStream.name)
