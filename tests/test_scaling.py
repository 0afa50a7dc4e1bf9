"""Test that query plans scale on a cluster and that skew handling does not change results."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.catalog import JOBS
from loanbook.operators.joins import (
    BROADCAST_SETTING,
    KeySet,
    lookup,
    filter_with_parent,
)
from loanbook.operators.running import HOT_GROUP_SETTING
from loanbook.periods import FIRST_RUN
from loanbook.plans.refresh import update_staging
from loanbook.schemas import PAYMENTS
from loanbook.sources.buckets import BUCKETS_SETTING
from loanbook.sources.tables import KeyedTable
from loanbook.staging.layer import open_raw, open_staged
from loanbook.staging.payments import filter_after_watermark
from tests.support.rows import utc
from tests.support.sql import assert_same_rows, run_reference_query


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    """Disable automatic broadcast joins to simulate query planning for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def skewed(spark, configure) -> tuple[DataFrame, DataFrame]:
    """Return a child DataFrame with a third of its rows on one key, and a parent aggregated by the join key."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    join_key = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("key")
    )
    children = spark.range(30_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("value")
    )
    return children, spark.range(20_000).groupBy(join_key).count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, how):
    aggregated = lookup(*skewed, "key", how).groupBy("key").max()
    aggregated.collect()
    assert "skew=true" in get_query_plan(aggregated)


def test_chained_lookups_each_use_skew_join(skewed):
    children, parents = skewed
    joined = lookup(
        filter_with_parent(children, parents, "key"),
        filter_with_parent(parents, parents, "key"),
        "key",
    )
    joined.collect()
    assert get_query_plan(joined).count("skew=true") == 2


def test_payments_are_partially_deduplicated_before_shuffle(spark, folders):
    plan = get_query_plan(open_staged(spark, folders["sample"]).payments)
    assert re.search(
        r"Exchange hashpartitioning\(payment_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_top_delinquent_loans_applies_limit_before_ranking(spark, folders):
    plan = get_query_plan(JOBS["top_delinquent_loans"](spark, folders["sample"]))
    assert "TakeOrderedAndProject" in plan and "Exchange SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    ["cohort_status", "disbursement_cube", "loans_granted_in_arrears", "roll_rates"],
)
def test_reports_avoid_broadcasts_cross_joins_python_udfs_and_single_partitions(
    spark, folders, job
):
    plan = get_query_plan(JOBS[job](spark, folders["sample"]))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_watermark_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, warehouse, folders
):
    warehouse.append_raw(PAYMENTS, open_raw(spark, folders["sample"]).payments)
    watermark = utc("2025-08-15")
    plan = get_query_plan(
        filter_after_watermark(
            warehouse.raw_payments_since(watermark), watermark
        ).select("payment_id")
    )
    assert re.search(r"PartitionFilters: \[.*load_quarter#\d+ >= 2025-07-01", plan)
    assert (
        "GreaterThan(loaded_at" in plan
        and "struct<payment_id:string,loaded_at:timestamp>" in plan
    )


def test_bucketed_table_is_not_shuffled_on_merge_or_lookup(spark, tmp_path, configure):
    configure({BUCKETS_SETTING: 5, BROADCAST_SETTING: 0})
    table = KeyedTable(spark, tmp_path, "id")
    df = spark.range(2000).select(F.col("id").cast("string"))
    for _ in range(3):
        table.upsert(df)
    assert "Exchange" not in get_query_plan(table.read())
    lookup_plan = get_query_plan(table.read(only=KeySet(df, "id")))
    assert (
        "Bucketed: true" in lookup_plan
        and "Exchange" not in lookup_plan.partition("FileScan")[0]
    )


def test_forecast_pushes_down_payment_date_filter(spark, warehouse, folders):
    raw = open_raw(spark, folders["awkward"])
    update_staging(warehouse, raw, FIRST_RUN, so_far=raw)
    plan = get_query_plan(JOBS["collections_forecast"](spark, warehouse.root))
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(payment_date", plan)


def test_cohort_totals_plan_scans_raw_installments_once(spark, folders):
    assert (
        get_query_plan(JOBS["cohort_totals"](spark, folders["sample"])).count(
            "raw_installments.parquet"
        )
        == 1
    )


def test_layer_reconciliation_plan_scans_raw_payments_once(spark, folders):
    assert (
        get_query_plan(JOBS["layer_reconciliation"](spark, folders["sample"])).count(
            "raw_payments.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "loan_statement",
        "payment_waterfall",
        "payment_history",
        "suspected_double_payments",
        "customer_exposure",
    ],
)
def test_splitting_skewed_groups_does_not_change_results(
    spark, folders, configure, job
):
    configure({HOT_GROUP_SETTING: 20})
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_same_rows(
        JOBS[job](spark, folders["awkward"]).toArrow(),
        run_reference_query(folders["awkward"], job),
    )
