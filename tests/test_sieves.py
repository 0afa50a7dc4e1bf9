"""Bloom filters have no false negatives, and large-table code paths return the same rows as the default ones."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import sieves
from loanbook.operators.joins import BROADCAST_SETTING, KeySet
from loanbook.operators.sieves import (
    LARGE_TABLE_SETTING,
    is_large,
    may_lack_parent,
    may_repeat,
    sieve,
)
from loanbook.sources.tables import KeyedTable
from tests.support.costs import costs
from tests.support.rows import create_df


@pytest.fixture(autouse=True)
def everything_is_large(configure):
    configure(
        {
            LARGE_TABLE_SETTING: 0,
            BROADCAST_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def create_range_df(spark, num_rows: int, value: int = 0):
    return spark.range(num_rows).select(
        F.col("id").cast("string"), F.lit(value).alias("value")
    )


@pytest.mark.parametrize(
    "words, most_caught", [(1 << 21, 1_500), (2, 20_000)], ids=["roomy", "crowded"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_caught):
    monkeypatch.setattr(sieves, "_MAX_WORDS", words)
    matched_ids = {
        int(row.id)
        for row in create_range_df(spark, 20_000)
        .filter(sieve(create_range_df(spark, 1_000), "id"))
        .collect()
    }
    assert matched_ids >= set(range(1_000)) and len(matched_ids) <= most_caught


def test_prefilters_match_duplicate_null_and_orphan_keys(spark):
    child_df, parent_df = (
        create_df(spark, "id string", [(key,) for key in keys])
        for keys in ([*"aab", None], ["a", None])
    )
    assert {
        row.id for row in child_df.filter(may_repeat(child_df, "id")).collect()
    } == {"a"}
    assert {
        row.id
        for row in child_df.filter(may_lack_parent(child_df, parent_df, "id")).collect()
    } == {"b", None}


def test_large_table_merge_and_lookup_do_not_shuffle_unchanged_rows(
    spark, tmp_path, configure
):
    table = KeyedTable(spark, tmp_path / "100% a table", "id")
    table.upsert(create_range_df(spark, 30_000))
    table.upsert(create_range_df(spark, 300, value=1))
    with costs(spark) as metrics:
        assert table.read().agg(F.count("*"), F.sum("value")).first() == (30_000, 300)
        assert table.read(only=KeySet(create_range_df(spark, 400), "id")).count() == 400
        assert table.replaced_since(1).agg(F.count("*"), F.sum("value")).first() == (
            300,
            0,
        )
    assert metrics["rows_shuffled"] < 10_000
    configure({LARGE_TABLE_SETTING: 1_000})
    assert is_large(table.read()) and not is_large(create_range_df(spark, 30_000))


@pytest.mark.parametrize(
    "offered", [[("b", 1), ("b", 1)], [(None, 1)]], ids=["repeated", "null"]
)
def test_bulk_write_with_invalid_key_leaves_table_unchanged(spark, tmp_path, offered):
    table = KeyedTable(spark, tmp_path, "id")
    table.upsert(create_range_df(spark, 1))
    with pytest.raises(Exception, match="null or repeated id"):
        table.upsert(create_df(spark, "id string, value int", offered))
    assert table.read().collect() == [("0", 0)]


def create_long_keys_df(spark, num_rows: int):
    return (
        create_range_df(spark, num_rows).withColumn("id", F.sha2("id", 256)).coalesce(2)
    )


def test_duplicate_detection_shuffles_few_bytes_per_key(spark):
    df = create_long_keys_df(spark, 100_000).union(create_long_keys_df(spark, 500))
    with costs(spark) as metrics:
        maybe_duplicate = may_repeat(df, "id")
    assert (
        create_long_keys_df(spark, 500).filter(maybe_duplicate).count() == 500
        and df.filter(maybe_duplicate).count() < 2_000
    )
    assert metrics["bytes_shuffled"] < 6 * 100_000


def test_hot_key_is_detected_without_shuffling_its_duplicates(spark):
    df = create_range_df(spark, 500_000).withColumn("id", F.lit("hot")).coalesce(1)
    with costs(spark) as metrics:
        maybe_duplicate = may_repeat(df, "id")
    assert df.filter(~maybe_duplicate).isEmpty() and metrics["bytes_shuffled"] < 1_000


def test_bulk_write_is_validated_without_shuffling_keys(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id")
    with costs(spark) as metrics:
        table.upsert(create_long_keys_df(spark, 100_000))
    assert table.read().count() == 100_000 and metrics["bytes_shuffled"] < 6 * 100_000
