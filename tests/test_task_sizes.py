"""Tasks that buffer their entire input get small partitions, regardless of file size. The IDs are synthetic."""

from collections.abc import Callable
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook import session
from loanbook.operators.sieves import LARGE_TABLE_SETTING, may_lack_parent
from loanbook.sources.tables import KeyedTable, Table
from tests.support.costs import logged_events

NUM_ROWS = 40_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def rows(spark, tmp_path, configure) -> DataFrame:
    """Return a DataFrame backed by a Parquet file with many row groups, which Spark would read in one task by default."""
    path = str(tmp_path / "input")
    ids_df = spark.range(NUM_ROWS, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id")
    )
    ids_df.withColumn("part", F.ascii("id") % 2).write.option(
        "parquet.block.size", 64 << 10
    ).parquet(path)
    configure(
        {
            LARGE_TABLE_SETTING: 0,
            "spark.loanbook.taskInputBytes": "256k",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    return spark.read.parquet(path)


def get_max_rows_per_task(
    spark, action: Callable[[], object], metric_group: str, metric_name: str
) -> int:
    with logged_events(spark) as events:
        action()
    return max(
        event["Task Metrics"][metric_group][metric_name]
        for event in events
        if event.get("Task Metrics")
    )


@pytest.mark.parametrize(
    "kind, layout", [(KeyedTable, {"key": "id"}), (Table, {"partition_by": ["part"]})]
)
def test_large_write_splits_sort_across_tasks(spark, tmp_path, rows, kind, layout):
    table = kind(spark, tmp_path / "table", **layout)
    assert (
        get_max_rows_per_task(
            spark, lambda: table.append(rows), "Output Metrics", "Records Written"
        )
        < NUM_ROWS / 3
    )
    assert sorted(table.read().collect()) == sorted(rows.collect())


def test_rows_ingested_by_one_task_are_staged_by_multiple_tasks(spark, tmp_path, rows):
    landing_table = Table(spark, tmp_path / "landed")
    staging_table = KeyedTable(spark, tmp_path / "staged", "id")
    landing_table.append(rows.coalesce(1))
    assert (
        get_max_rows_per_task(
            spark,
            lambda: staging_table.upsert(landing_table.read()),
            "Output Metrics",
            "Records Written",
        )
        < NUM_ROWS / 3
    )
    assert staging_table.read().count() == NUM_ROWS


def test_orphan_detection_splits_key_hashing_across_tasks(spark, rows):
    assert (
        get_max_rows_per_task(
            spark,
            lambda: may_lack_parent(rows, rows, "id"),
            "Input Metrics",
            "Records Read",
        )
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize(
    "given, inside", [(None, "16777216"), ("1GB", "16777216"), ("2m", "2m")]
)
def test_session_config_is_restored_after_last_context_exits_even_on_error(
    spark, configure, given, inside
):
    configure({MAX_PARTITION_BYTES_KEY: given} if given else {})
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session.small_tasks(spark))
        with pytest.raises(OSError), session.small_tasks(spark):
            outer_stack.close()
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == inside
            raise OSError
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == given
