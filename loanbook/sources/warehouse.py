"""The warehouse: raw, staging, analytics and quarantine tables under one root folder."""

from collections.abc import Mapping
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import in_utc, to_instant, utc_date
from loanbook.schemas import (
    DAY,
    ENTITIES,
    PAYMENTS,
    Entity,
    column_types,
    columns,
    validate_schema,
)
from loanbook.sources.files import Folder
from loanbook.sources.scratch import create_scratch_folder
from loanbook.sources.tables import KeyedTable, Table, find_tables

_LOAD_QUARTER = "load_quarter"


class RunConflict(ValueError):
    """Raised when a run's timestamp conflicts with a previously recorded run."""


def run_tag(run_ts: datetime) -> str:
    """Return a run's commit tag. Restarting with the same timestamp skips writes that already committed."""
    return in_utc(run_ts).strftime("%Y%m%dT%H%M%S_%f").removesuffix("_000000")


def load_quarter(loaded_at: Column | str) -> Column:
    """Truncate a load timestamp to the first day of its UTC quarter."""
    return F.trunc(utc_date(loaded_at), "quarter")


class Warehouse:
    """The tables under a root folder, on any file system that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Open the warehouse at ``root``, or an empty one in scratch space if no root is given."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"))

    def exists(self) -> bool:
        """Return whether the root folder contains a warehouse."""
        return Folder(self.spark, self.root).has("staging")

    def ensure_tables(self) -> None:
        """Create the raw and staging tables with their schemas if they don't exist."""
        for entity in ENTITIES:
            self._ensure_raw(entity)
            self.staged(entity).create(entity.staged)

    def source_of(self, run_ts: datetime) -> str | None:
        """Return the source recorded for the run at ``run_ts``, or None if no such run has started."""
        filename = f"{run_tag(run_ts)}.txt"
        return self.runs.read_text(filename) if self.runs.has(filename) else None

    def begin_run(
        self, run_ts: datetime, source: str, file_sizes: Mapping[Entity, int]
    ) -> None:
        """Record a new run's ``source``, or verify that a restarted run still has the same one.

        A reused timestamp would make a run skip its writes; an earlier one would put its payments below the watermark.
        The per-entity ``file_sizes`` distinguish a restart from a new delivery at the same path.
        """
        runs = self.runs
        tag = run_tag(run_ts)
        recorded_source = self.source_of(run_ts)
        if recorded_source not in (None, source):
            raise RunConflict(
                f"the run of {run_ts} has already begun to load {recorded_source}"
            )
        metadata = {"txt": source} | {
            f"{entity.name}.size": str(size) for entity, size in file_sizes.items()
        }
        missing_suffixes = [
            suffix for suffix in metadata if not runs.has(f"{tag}.{suffix}")
        ]
        if any(
            filename > f"{tag}.{suffix}"
            for suffix in missing_suffixes
            for filename in runs.find(f"*.{suffix}")
        ):
            raise RunConflict(f"the warehouse has had a later run than {run_ts}")
        if any(
            runs.read_text(f"{tag}.{suffix}") != metadata[suffix]
            for suffix in metadata
            if suffix not in missing_suffixes
        ):
            raise RunConflict(
                f"the delivered files have changed since the run of {run_ts} began"
            )
        for suffix in missing_suffixes:
            runs.write_text(f"{tag}.{suffix}", metadata[suffix])

    @property
    def runs(self) -> Folder:
        """The folder of run metadata, read by restarts and later runs."""
        return Folder(self.spark, f"{self.root}/runs")

    def raw(self, entity: Entity) -> Table:
        """Return the raw table, which stores all delivered rows unchanged. Payments are partitioned by load quarter."""
        partition_cols = [_LOAD_QUARTER] if entity is PAYMENTS else []
        return Table(
            self.spark, f"{self.root}/raw/{entity.name}", partition_by=partition_cols
        )

    def staged(self, entity: Entity) -> KeyedTable:
        """Return the staging table, which has one cleaned and flagged row per id."""
        return KeyedTable(
            self.spark,
            f"{self.root}/staging/{entity.name}",
            entity.key,
            dated_by=entity.dated_by,
        )

    def mart(self, name: str) -> Table:
        """Return the mart table that stores a report."""
        return Table(self.spark, f"{self.root}/analytics/{name}")

    def keyed_mart(self, name: str, key: str) -> KeyedTable:
        """Return a mart table that supports upserts, for reports too large to rewrite on every change."""
        return KeyedTable(self.spark, f"{self.root}/analytics/{name}", key)

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected rows, retained for correction at the source."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def stream_path(self, stream: str, name: str) -> str:
        """Return the path of a stream's checkpoint or internal state."""
        return f"{self.root}/streams/{stream}/{name}"

    def superseded(self) -> list[str]:
        """List the obsolete commit folders of all tables; see :meth:`Table.superseded`."""
        tables = find_tables(self.spark, self.root, "*/*") + find_tables(
            self.spark, self.root, "streams/*/*"
        )
        return [folder for table in tables for folder in table.superseded()]

    def append_raw(self, entity: Entity, df: DataFrame, tag: str = "") -> None:
        """Append delivered rows, unchanged, to an entity's raw table."""
        validate_schema(df.schema, entity.raw, f"delivery of {entity.name}")
        if entity is PAYMENTS:
            df = df.withColumn(_LOAD_QUARTER, load_quarter("loaded_at"))
        self._ensure_raw(entity).append(df, tag)

    def raw_payments_since(self, watermark: datetime) -> DataFrame:
        """Read the raw payment partitions that may contain rows loaded after ``watermark``."""
        partition_filter = F.col(_LOAD_QUARTER) >= load_quarter(to_instant(watermark))
        return self.raw(PAYMENTS).read().filter(partition_filter).drop(_LOAD_QUARTER)

    def raw_book(self) -> Book:
        """Return the current raw tables as a Book."""
        return Book(lambda entity: self.raw(entity).read().drop(_LOAD_QUARTER))

    def staged_book(self) -> Book:
        """Return the current staged tables as a Book."""
        return Book(lambda entity: self.staged(entity).read())

    def staged_books_around(self, run_ts: datetime) -> tuple[Book, Book]:
        """Return snapshots of the staged tables from immediately before and after a past run."""

        def read_snapshot(entity: Entity, version_offset: int) -> DataFrame:
            table = self.staged(entity)
            version = table.version_of(run_tag(run_ts))
            if version is None or not table.knows_changes_since(
                version + version_offset
            ):
                raise LookupError(f"{table.path} holds no run of {run_ts}")
            return table.read(version + version_offset)

        return Book(lambda entity: read_snapshot(entity, -1)), Book(
            lambda entity: read_snapshot(entity, 0)
        )

    def _ensure_raw(self, entity: Entity) -> Table:
        partition_types = {_LOAD_QUARTER: DAY} if entity is PAYMENTS else {}
        return self.raw(entity).create(
            columns(**column_types(entity.raw), **partition_types)
        )
