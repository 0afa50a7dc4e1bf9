"""Helpers for materializing and caching intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPES: WeakKeyDictionary[SparkSession, list[ExitStack]] = WeakKeyDictionary()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, from ``spark.checkpoint.dir`` or the SparkContext.

    Only a local session may leave it unset, in which case the system temp directory is used.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when its :func:`scratch_scope` or the application exits."""
    path, cleanup = Folder(spark, scratch_root(spark)).new_temporary_folder(
        f"loanbook-{purpose}"
    )
    if scopes := _SCOPES.get(spark):
        scopes[-1].callback(cleanup)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders the session created in the block, so long sessions don't accumulate them.

    Results must be written or collected inside the block.
    """
    scopes = _SCOPES.setdefault(spark, [])
    with ExitStack() as scope:
        scopes.append(scope)
        scope.callback(scopes.remove, scope)
        yield


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    ``compact`` uses stronger (zstd) compression, which is worthwhile for large tables of IDs and amounts.
    """
    return _write_and_read_back(
        rows,
        create_scratch_folder(rows.sparkSession, "rows"),
        "zstd" if compact else None,
    )


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """:func:`materialize` a DataFrame in buckets, so it can be grouped by ``key`` without a shuffle.

    Each task writes one file per bucket it has rows for, so this is best suited to a small number of large rows.
    """
    spark = rows.sparkSession
    table_name = f"loanbook_{uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=create_scratch_folder(spark, "rows")
    )
    bucketed_df = spark.table(table_name)
    # Spark only reads bucket metadata from the catalog. Dropping the external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``step`` and delete any intermediate scratch folders it created."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_back(step(), folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a block, giving plans in it accurate size statistics.

    Lineage is preserved, so lost partitions are recomputed. The data is unpersisted on exit, which suits streaming.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
