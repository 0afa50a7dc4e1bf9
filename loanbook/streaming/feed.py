"""The payment file source and the base class for streams that consume it."""

import math
import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanbook.reports.published import republish
from loanbook.schemas import PAYMENTS
from loanbook.sources.files import Folder, escape_glob
from loanbook.sources.tables import COMPACT_AFTER, COMPRESSION, Table
from loanbook.sources.warehouse import Warehouse

BATCH_BYTES = 8 << 30
CHUNK_ROWS = 5_000_000

# Even a small replay is split into at least this many files, and a micro-batch reads at most this fraction of it.
_CHUNKS = 12
_BATCH_SHARE = 0.4
# By default, Spark ignores a new file whose timestamp is a week older than the newest file's.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing directory of raw payment Parquet files.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """

    path: str
    batch_bytes: int = BATCH_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame with the raw payments schema."""
        reader = spark.readStream.schema(PAYMENTS.raw)
        return reader.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge=_MAX_FILE_AGE
        ).parquet(self.path)


def create_replay_source(
    warehouse: Warehouse, path: str, batch_bytes: int = BATCH_BYTES
) -> Feed:
    """Create a backfill source that replays a file or directory of raw payments in bounded micro-batches.

    A micro-batch can't split a file, so each file that is new to the warehouse is first split into chunks,
    exactly once and with its rows unchanged. The source always points to the same chunk directory.
    """
    spark = warehouse.spark
    chunks_path = warehouse.stream_path("replay", "pieces")
    row_count = spark.read.schema(PAYMENTS.raw).parquet(path).count()
    # A streaming source doesn't accept a single file path, but it does accept a glob that matches one file.
    parent, name = posixpath.split(escape_glob(path))
    chunk_writer = (
        Feed(f"{parent}/{{{name}}}", batch_bytes)
        .read(spark)
        .writeStream.trigger(availableNow=True)
    )
    chunk_writer.start(
        chunks_path,
        format="parquet",
        compression=COMPRESSION,
        checkpointLocation=warehouse.stream_path("replay", "progress"),
        maxRecordsPerFile=min(CHUNK_ROWS, math.ceil(row_count / _CHUNKS)),
    ).awaitTermination()
    return Feed(
        chunks_path,
        min(batch_bytes, math.ceil(Folder(spark, chunks_path).size() * _BATCH_SHARE)),
    )


class PaymentStream(ABC):
    """Base class for streams that apply each micro-batch of raw payments to warehouse tables."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def summarize(self, payments: DataFrame) -> DataFrame:
        """Return the stream that :meth:`apply` consumes: the payments, or an update-mode aggregation of them."""
        return payments

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, so it can be retried after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's output table."""

    def growing_tables(self) -> list[Table]:
        """Return the tables that accumulate a write per micro-batch and so need periodic compaction."""
        return []

    def catch_up(self, source: Feed) -> DataFrame:
        """Resume from the checkpoint, process all new files and return the stream's result.

        Any compaction that is due runs afterwards, never during a micro-batch.
        """

        def apply_and_publish(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            republish(self.warehouse)

        writer = self.summarize(
            source.read(self.warehouse.spark)
        ).writeStream.foreachBatch(apply_and_publish)
        writer = writer.outputMode("update").trigger(availableNow=True)
        writer.start(checkpointLocation=self.own_path("progress")).awaitTermination()
        for table in self.growing_tables():
            table.compact(beyond=COMPACT_AFTER)
        return self.result()

    def own_path(self, name: str) -> str:
        """Return the path of the stream's checkpoint or one of its internal tables."""
        return self.warehouse.stream_path(self.name, name)

    def batch_tag(self, batch_id: int) -> str:
        """Return the commit tag for a micro-batch, which is used to detect replays."""
        return f"{self.name}-{batch_id}"
