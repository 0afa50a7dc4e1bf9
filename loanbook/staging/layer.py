"""Entry points for staging all entities and for opening a folder as a Book."""

from datetime import datetime

from pyspark.sql import SparkSession

from loanbook.book import Book
from loanbook.schemas import CUSTOMERS, INSTALLMENTS, LOANS, PAYMENTS
from loanbook.sources.deliveries import Delivery
from loanbook.sources.scratch import materialize
from loanbook.sources.warehouse import Warehouse
from loanbook.staging.customers import stage_customers
from loanbook.staging.installments import stage_installments
from loanbook.staging.loans import stage_loans
from loanbook.staging.payments import stage_payments


def stage_book(
    raw_book: Book, run_ts: datetime | None = None, parents: Book | None = None
) -> Book:
    """Stage raw tables lazily, without writing them. A large table's Bloom filters are built on first access.

    Installments and payments are checked against the raw loans and installments of ``parents``,
    which for an incremental delivery is everything delivered so far.
    """
    parents = parents or raw_book
    transforms = {
        CUSTOMERS: lambda: stage_customers(raw_book.customers, run_ts),
        LOANS: lambda: stage_loans(raw_book.loans, run_ts),
        INSTALLMENTS: lambda: stage_installments(
            raw_book.installments, parents.loans, run_ts
        ),
        PAYMENTS: lambda: stage_payments(
            raw_book.payments, parents.installments, run_ts
        ),
    }
    return Book(lambda entity: transforms[entity]())


def open_raw(spark: SparkSession, folder: str) -> Book:
    """Read the raw tables from a folder that contains either a warehouse or an initial delivery."""
    warehouse = Warehouse(spark, folder)
    return (
        warehouse.raw_book()
        if warehouse.exists()
        else Delivery.opening(folder).book(spark)
    )


def open_staged(spark: SparkSession, folder: str) -> Book:
    """Read the staged tables from a warehouse folder, or stage a delivery folder on the fly."""
    warehouse = Warehouse(spark, folder)
    return (
        warehouse.staged_book()
        if warehouse.exists()
        else stage_book(open_raw(spark, folder))
    )


def open_materialized(spark: SparkSession, folder: str) -> Book:
    """Like :func:`open_staged`, but materialize a staged delivery in scratch space so readers can reuse it."""
    book = open_staged(spark, folder)
    return (
        book
        if Warehouse(spark, folder).exists()
        else Book(lambda entity: materialize(book[entity]))
    )
