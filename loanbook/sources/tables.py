"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and a table can't be overwritten while it is being read. So every write
goes to a new versioned subfolder, which becomes visible to readers only once it has a commit marker::

    staging/loans/commit=00000001.changes.20251001T000000.3fa9c1d2/
    staging/loans/commit=00000002.changes.20251101T000000.77b0e5aa/

A commit may carry a tag, such as its run timestamp. A restarted job finds the tag and skips the write.
Each table supports one writer at a time. Files are never deleted; see :meth:`Table.superseded`.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.functions.dates import month_number
from loanbook.operators.changes import upsert
from loanbook.operators.joins import KeySet, filter_by_keys
from loanbook.operators.ranking import keep_first
from loanbook.operators.sieves import is_large, get_large_table_bytes, may_repeat, sieve
from loanbook.schemas import COUNT, TEXT, column_types, columns, validate_schema
from loanbook.session import small_tasks, get_task_input_bytes
from loanbook.sources.buckets import BucketedFiles, get_bucket_count
from loanbook.sources.files import Folder

log = logging.getLogger(__name__)

COMPACT_AFTER = 16
COMPRESSION = "zstd"

_DEFINITION_FILE = "_table.json"
_MARKER_FILE = "_COMMITTED"
_COMMIT = "commit"
_MONTH = "month"
_FULL = "full"
_CHANGES = "changes"
_COMPACTED = "compacted"
# Files are sorted by key, so small pages let Parquet's page statistics skip most rows in a point lookup.
_POINT_LOOKUP_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# A Bloom filter is only worth building if the table is this many times the size of the key set.
_BLOOM_FILTER_RATIO = 4


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table during a write, which is left uncommitted."""


@dataclass(frozen=True)
class Commit:
    """A single write, containing either incremental changes or a full snapshot of the table."""

    version: int
    kind: str
    tag: str
    name: str

    @classmethod
    def at(cls, relative_path: str) -> Self:
        """Parse the commit from a path relative to the table root."""
        name = relative_path.split("/")[0].removeprefix(f"{_COMMIT}=")
        version, kind, tag, _ = name.split(".")
        return cls(int(version), kind, tag, name)


class Table:
    """A table with a fixed schema that supports appends and full overwrites.

    :param key: the lookup and sort column, also used for bucketing if the session enables it
    :param dated_by: a date column used to partition a new table by month
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.key = key
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._partition_by = list(partition_by)
        self._dated_by = dated_by

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.has(_DEFINITION_FILE)

    def create(self, schema: StructType) -> Self:
        """Create the table if it doesn't exist. An existing table must match ``schema``."""
        if not self.exists():
            num_buckets = get_bucket_count(self.spark) if self.key else 0
            schema_json = columns(**column_types(schema)).jsonValue()
            definition = {
                "schema": schema_json,
                "buckets": num_buckets,
                "dated_by": self._dated_by,
            }
            self._folder.write_text(_DEFINITION_FILE, json.dumps(definition))
        validate_schema(schema, self.schema, f"rows for {self.path}")
        return self

    @property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        return StructType.fromJson(self._definition["schema"])

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        return [
            Commit.at(marker)
            for marker in self._folder.find(f"{_COMMIT}=*/{_MARKER_FILE}")
        ]

    def folder_of(self, commit: Commit) -> str:
        """Return the path of a commit's data folder."""
        return f"{self.path}/{_COMMIT}={commit.name}"

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=0)

    def version_of(self, tag: str) -> int | None:
        """Return the version committed with this tag, if any. An empty tag never matches."""
        return (
            next(
                (commit.version for commit in self.commits() if commit.tag == tag), None
            )
            if tag
            else None
        )

    def last_tag(self) -> str:
        """Return the latest commit's tag, or an empty string if there are no commits."""
        commits = self.commits()
        return commits[-1].tag if commits else ""

    def superseded(self) -> list[str]:
        """List the folders of superseded commits and aborted writes, for a retention job to delete.

        Deleting a folder also deletes its tag, so retain it for as long as its run might be restarted.
        """
        live_commits = self._live_commits()
        current_version = self.version()
        all_commits = map(Commit.at, self._folder.find(f"{_COMMIT}=*"))
        return [
            self.folder_of(commit)
            for commit in all_commits
            if commit.version <= current_version and commit not in live_commits
        ]

    def read(self, version: int | None = None, only: KeySet | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version, optionally filtered to the keys in ``only``.

        Later writes don't affect the result.
        """
        return self._scan(self._live_commits(version), only).select(*self.schema.names)

    def read_around(self, keys: KeySet) -> DataFrame:
        """Read the current rows for ``keys``, or a superset if exact filtering would require a shuffle."""
        return (
            self.read(only=keys)
            if keys.are_few or self._bucketed
            else self.read().filter(self.around(keys))
        )

    def around(self, keys: KeySet) -> Column:
        """Return a predicate that matches at least ``keys``, or all rows if the keys aren't selective enough."""
        is_selective = (
            keys.estimate * _BLOOM_FILTER_RATIO
            < self._scan(self._live_commits()).count()
        )
        return keys.may_hold if is_selective else F.lit(True)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows committed with a tag, excluding compactions."""
        tagged_commits = [
            commit
            for commit in self.commits()
            if commit.tag == tag and commit.kind != _COMPACTED
        ]
        return self._scan(tagged_commits).select(*self.schema.names)

    def written_since(self, version: int) -> DataFrame:
        """Read the rows appended after ``version``; see :meth:`knows_changes_since`."""
        return self._scan(self._changes_since(version)).select(*self.schema.names)

    def knows_changes_since(self, version: int) -> bool:
        """Return whether ``version`` and all later commits are retained, with no full overwrite since."""
        base_commits = self._live_commits(version)
        later_commits = [
            commit for commit in self.commits() if commit.version > version
        ]
        start_version = (
            base_commits[0].version
            if base_commits and base_commits[0].kind != _CHANGES
            else 1
        )
        is_contiguous = [
            commit.version for commit in base_commits + later_commits
        ] == list(range(start_version, self.version() + 1))
        return is_contiguous and all(commit.kind != _FULL for commit in later_commits)

    def awaits(self, tag: str) -> bool:
        """Return whether this tag has yet to be committed. If not, callers can skip computing its rows."""
        if committed_version := self.version_of(tag):
            log.info("skipped %s, which already holds the rows of %s", self.path, tag)
        return not committed_version

    def append(self, df: DataFrame, tag: str = "", bulk: bool = False) -> None:
        """Append rows unchanged, creating the table if needed. Idempotent per tag.

        Large inputs and writes marked ``bulk`` are written without a shuffle.
        """
        if self.create(df.schema).awaits(tag):
            self._write(df, _CHANGES, tag, bulk)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table, unless the latest commit has this tag. ``df`` may be derived from the table."""
        self.create(df.schema)
        if not tag or tag != self.last_tag():
            self._write(df, _FULL, tag)

    def compact(self, beyond: int = 1) -> None:
        """Compact into one snapshot, reusing the latest tag, if there are more than ``beyond`` live commits."""
        if len(self._live_commits()) > beyond:
            self._write(self.read(), _COMPACTED, self.last_tag())

    @cached_property
    def _definition(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return json.loads(self._folder.read_text(_DEFINITION_FILE))

    @property
    def _month_columns(self) -> list[str]:
        return [_MONTH] if self._definition.get("dated_by") else []

    @property
    def _stored_schema(self) -> StructType:
        return columns(
            **column_types(self.schema),
            **{_COMMIT: TEXT},
            **dict.fromkeys(self._month_columns, COUNT),
        )

    @cached_property
    def _bucketed(self) -> BucketedFiles | None:
        if not (num_buckets := self._definition["buckets"]):
            return None
        partition_cols = [_COMMIT, *self._partition_by, *self._month_columns]
        return BucketedFiles(
            self.spark,
            self._folder.full_path(),
            self._stored_schema,
            partition_cols,
            self.key,
            num_buckets,
        )

    def _live_commits(self, version: int | None = None) -> list[Commit]:
        commits = [
            commit
            for commit in self.commits()
            if version is None or commit.version <= version
        ]
        snapshot_version = max(
            (commit.version for commit in commits if commit.kind != _CHANGES), default=0
        )
        return [commit for commit in commits if commit.version >= snapshot_version]

    def _changes_since(self, version: int) -> list[Commit]:
        return [
            commit
            for commit in self.commits()
            if commit.version > version and commit.kind == _CHANGES
        ]

    def _scan(self, commits: Sequence[Commit], only: KeySet | None = None) -> DataFrame:
        if not commits:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) {field.name}"
                for field in self._stored_schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        if self._bucketed:
            df = self._bucketed.read().filter(
                F.col(_COMMIT).isin([commit.name for commit in commits])
            )
        else:
            reader = self.spark.read.schema(self._stored_schema).option(
                "basePath", self.path
            )
            df = reader.parquet(*map(self.folder_of, commits))
        return (
            df
            if only is None
            else filter_by_keys(df, only, keep_layout=self._bucketed is not None)
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        return df

    def _check_written(self, commit: Commit) -> None:
        """Hook to validate written but uncommitted files against the same constraints as :meth:`_checked`."""

    def _write(self, df: DataFrame, kind: str, tag: str, bulk: bool = False) -> None:
        if not re.fullmatch(r"[\w-]*", tag, re.ASCII):
            raise ValueError(f"a tag holds only letters, digits, _ and -, not {tag!r}")
        version = self.version() + 1
        commit = Commit(
            version, kind, tag, f"{version:08d}.{kind}.{tag}.{uuid4().hex[:8]}"
        )
        bulk = bool(self.key) and not self._bucketed and (bulk or is_large(df))
        if kind != _COMPACTED and not bulk:
            df = self._checked(df)
        needs_sort = self.key or self._partition_by or self._month_columns
        with small_tasks(df.sparkSession) if needs_sort else nullcontext():
            self._write_files(df, commit, bulk)
        if kind != _COMPACTED and bulk:
            self._check_written(commit)
        if self.version() >= version:
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        self._folder.touch(f"{_COMMIT}={commit.name}/{_MARKER_FILE}")

    def _write_files(self, df: DataFrame, commit: Commit, bulk: bool) -> None:
        partition_cols = [*self._partition_by, *self._month_columns]
        # A row group is read by a single task, so cap its size to keep downstream tasks small.
        row_group_options = {"parquet.block.size": get_task_input_bytes(self.spark)}
        if self._month_columns:
            df = df.withColumn(_MONTH, month_number(self._definition["dated_by"]))
        if self._bucketed:
            self._bucketed.append(df.withColumn(_COMMIT, F.lit(commit.name)))
        elif self.key:
            # Without rebalancing, every task of a small write would create a tiny file in every month partition.
            output_df = (
                df.hint("rebalance", _MONTH) if self._month_columns and not bulk else df
            )
            writer = output_df.sortWithinPartitions(
                *partition_cols, self.key
            ).write.options(**_POINT_LOOKUP_OPTIONS, **row_group_options)
            writer.partitionBy(*partition_cols).parquet(
                self.folder_of(commit), compression=COMPRESSION
            )
        else:
            writer = df.write.options(**row_group_options)
            writer.partitionBy(*partition_cols).parquet(
                self.folder_of(commit), compression=COMPRESSION
            )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. A null or duplicate key fails the write without committing.

    An upsert writes only its input rows, so its cost scales with the delivery rather than the
    table. Readers merge those changes into the latest full snapshot until :meth:`compact` writes a new one.
    """

    def read(self, version: int | None = None, only: KeySet | None = None) -> DataFrame:
        return self._merged(self._live_commits(version), only).select(
            *self.schema.names
        )

    def read_months(self, months: Collection[int | None]) -> DataFrame:
        """Read the current rows for at least the given month numbers. None selects rows with a null date."""
        df = self._merged(self._live_commits())
        if self._month_columns:
            in_months = F.col(_MONTH).isin(
                [month for month in months if month is not None]
            )
            df = df.filter(
                in_months | F.col(_MONTH).isNull() if None in months else in_months
            )
        return df.select(*self.schema.names)

    def read_unmerged(
        self, version: int | None = None, only: KeySet | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but skip the merge, so the result may include superseded rows."""
        return super().read(version, only)

    def written_since(self, version: int) -> DataFrame:
        """Read the current rows that were inserted or updated after ``version``."""
        return self._newest(self._changes_since(version)).select(*self.schema.names)

    def replaced_since(self, version: int) -> DataFrame:
        """Read the rows as of ``version`` that have since been updated."""
        changes_df = self.written_since(version)
        base_commits = self._live_commits(version)
        change_commits = self._changes_since(version)
        if self._is_sieved(base_commits + change_commits) and self._are_many(
            change_commits, base_commits
        ):
            changes_df = changes_df.filter(
                self._sieve(may_repeat, base_commits + change_commits)
            )
        return self.read(version, only=KeySet(changes_df, self.key))

    def upsert(self, df: DataFrame, tag: str = "", bulk: bool = False) -> None:
        """Replace matched rows in full and insert the rest, creating the table if needed. Idempotent per tag."""
        self.append(df, tag, bulk)

    def _checked(self, df: DataFrame) -> DataFrame:
        # Freshly deduplicated rows are already partitioned and sorted by key, so this adds no shuffle.
        counts_df = df.withColumn(
            "_copies", F.count(self.key).over(Window.partitionBy(self.key))
        )
        return self._each_once(counts_df).drop("_copies")

    def _check_written(self, commit: Commit) -> None:
        keys_df = self._scan([commit]).select(self.key)
        candidates_df = keys_df.filter(
            may_repeat(keys_df, self.key) | F.col(self.key).isNull()
        )
        self._each_once(
            candidates_df.groupBy(self.key).agg(F.count(self.key).alias("_copies"))
        ).count()

    def _each_once(self, counts_df: DataFrame) -> DataFrame:
        uniqueness_check = F.assert_true(
            F.col("_copies") == 1, f"null or repeated {self.key} offered to {self.path}"
        )
        return counts_df.filter(uniqueness_check.isNull())

    def _merged(
        self, commits: Sequence[Commit], only: KeySet | None = None
    ) -> DataFrame:
        if only is not None or len(commits) <= 1:
            return self._newest(commits, only)
        base_commits = commits[:1]
        change_commits = commits[1:]
        if not self._is_sieved(commits):
            return upsert(
                self._scan(base_commits), self._newest(change_commits), self.key
            )
        if self._are_many(change_commits, base_commits):
            return self._newest(commits)
        base_df = self._scan(base_commits)
        maybe_changed = self._sieve(sieve, change_commits)
        return base_df.filter(~maybe_changed).unionByName(
            upsert(
                base_df.filter(maybe_changed), self._newest(change_commits), self.key
            )
        )

    def _newest(
        self, commits: Sequence[Commit], only: KeySet | None = None
    ) -> DataFrame:
        df = self._scan(commits, only)
        newest_first = [F.desc(_COMMIT)]
        if len(commits) <= 1:
            return df
        if only is not None or not self._is_sieved(commits):
            return keep_first(df, [self.key], newest_first)
        maybe_duplicate = self._sieve(may_repeat, commits)
        return df.filter(~maybe_duplicate).unionByName(
            keep_first(df.filter(maybe_duplicate), [self.key], newest_first)
        )

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(
            Folder(self.spark, self.folder_of(commit)).size() for commit in commits
        )

    def _is_sieved(self, commits: Sequence[Commit]) -> bool:
        return not self._bucketed and self._size(commits) >= get_large_table_bytes(
            self.spark
        )

    def _are_many(
        self, change_commits: Sequence[Commit], base_commits: Sequence[Commit]
    ) -> bool:
        return self._size(change_commits) * _BLOOM_FILTER_RATIO > self._size(
            base_commits
        )

    def _sieve(
        self, build: Callable[[DataFrame, str], Column], commits: Sequence[Commit]
    ) -> Column:
        return _get_commit_bloom_filter(
            self.spark, self.path, self.key, build, tuple(commits)
        )


@lru_cache(maxsize=6)
def _get_commit_bloom_filter(
    spark: SparkSession,
    path: str,
    key: str,
    build: Callable[[DataFrame, str], Column],
    commits: tuple[Commit, ...],
) -> Column:
    """Build and cache a Bloom filter predicate. Commits are immutable, so all their readers can share it."""
    return build(Table(spark, path, key)._scan(commits), key)


def find_tables(spark: SparkSession, root: str, pattern: str) -> list[Table]:
    """Find the tables under ``root`` whose folders match a glob pattern."""
    definition_paths = Folder(spark, root).find(f"{pattern}/{_DEFINITION_FILE}")
    return [
        Table(spark, f"{root}/{path.removesuffix(_DEFINITION_FILE)}")
        for path in definition_paths
    ]
