"""Session configuration and helpers for running independent Spark jobs concurrently.

The library doesn't modify a caller's session, except for a temporary override in :func:`small_tasks`. These settings
only affect performance: results are the same without them, regardless of the session time zone.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# These can only be set when the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A run has many short stages, so keep codegen and planning overhead low.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These apply unless the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # Split a skewed partition once it exceeds both this size and twice the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # IDs compress so well that even a 1 MB partition is too much work for a single core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parquet data is several times larger in memory; account for that when deciding whether to broadcast it.
    "spark.sql.sources.fileCompressionFactor": "4",
    # The default encoding has no statistics, which prevents row group skipping when filtering on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The alert state has an entry for every payment, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a table's monthly partitions sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Tables have few partitions, so a task can write to all of them without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

TASK_INPUT_SETTING = "spark.loanbook.taskInputBytes"
TASK_INPUT_BYTES = 16 << 20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_LOCK = Lock()
# Per session, the number of active small_tasks blocks and the split size to restore when the last one exits.
_ACTIVE_SPLIT_OVERRIDES: Counter[SparkSession] = Counter()
_ORIGINAL_SPLIT_SIZES: dict[SparkSession, str | None] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("loanbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_task_input_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size, in bytes, used by :func:`small_tasks`."""
    return _parse_byte_size(spark.conf.get(TASK_INPUT_SETTING, str(TASK_INPUT_BYTES)))


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, for jobs whose tasks sort or hash all of their input.

    Rows take ten to twenty times their on-disk size in memory, so Spark's default 128 MiB splits would spill.
    Blocks may overlap across threads. The original setting is restored when the last one exits.
    """
    max_split_bytes = get_task_input_bytes(spark)
    with _SPLIT_LOCK:
        if _parse_byte_size(spark.conf.get(_SPLIT_SETTING)) > max_split_bytes:
            _ORIGINAL_SPLIT_SIZES.setdefault(
                spark, spark.conf.get(_SPLIT_SETTING, None)
            )
            spark.conf.set(_SPLIT_SETTING, str(max_split_bytes))
        _ACTIVE_SPLIT_OVERRIDES[spark] += 1
    try:
        yield
    finally:
        with _SPLIT_LOCK:
            _ACTIVE_SPLIT_OVERRIDES[spark] -= 1
            if not _ACTIVE_SPLIT_OVERRIDES[spark]:
                del _ACTIVE_SPLIT_OVERRIDES[spark]
                _restore_split_size(spark)


def _restore_split_size(spark: SparkSession) -> None:
    if spark not in _ORIGINAL_SPLIT_SIZES:
        return
    if original_size := _ORIGINAL_SPLIT_SIZES.pop(spark):
        spark.conf.set(_SPLIT_SETTING, original_size)
    else:
        spark.conf.unset(_SPLIT_SETTING)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small jobs can use cores that large jobs leave idle.

    Waits for all calls to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
