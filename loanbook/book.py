"""Container for the four entity tables of a single layer."""

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame

from loanbook.schemas import CUSTOMERS, ENTITIES, INSTALLMENTS, LOANS, PAYMENTS, Entity


class Book:
    """Customers, loans, installments and payments, either all raw or all staged.

    Each table is loaded lazily and only once, so a loan report works even if the payments table is missing.
    """

    def __init__(self, open_table: Callable[[Entity], DataFrame]):
        self._open_table = cache(open_table)
        self._opening = {entity: Lock() for entity in ENTITIES}

    def __getitem__(self, entity: Entity) -> DataFrame:
        with self._opening[entity]:
            return self._open_table(entity)

    def union(self, other: "Book") -> "Book":
        """Return a book that unions the corresponding tables of both books."""
        return Book(lambda entity: self[entity].unionByName(other[entity]))

    def with_table(self, target_entity: Entity, df: DataFrame) -> "Book":
        """Return a copy of this book with the table for ``target_entity`` replaced by ``df``."""
        return Book(lambda entity: df if entity is target_entity else self[entity])

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def loans(self) -> DataFrame:
        return self[LOANS]

    @property
    def installments(self) -> DataFrame:
        return self[INSTALLMENTS]

    @property
    def payments(self) -> DataFrame:
        return self[PAYMENTS]
