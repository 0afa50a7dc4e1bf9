"""Tests for bucketed and unbucketed table storage and the scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanbook.operators.joins import KeySet
from loanbook.schemas import SchemaMismatch
from loanbook.sources.buckets import BUCKETS_SETTING
from loanbook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_step,
    scratch_root,
    scratch_scope,
)
from loanbook.sources.tables import ConcurrentWriteError, KeyedTable, Table
from tests.support.rows import collect_by_key, create_df
from tests.support.stops import stop_at


@pytest.fixture
def rows(spark):
    return lambda *pairs, **values_by_id: create_df(
        spark, "id string, value int", [*pairs, *values_by_id.items()]
    )


@pytest.fixture(params=[0, 3], ids=["plain", "bucketed"])
def keyed(request, spark, tmp_path, configure) -> KeyedTable:
    configure({BUCKETS_SETTING: request.param})
    return KeyedTable(spark, tmp_path / "it's a table", "id")


def content(table: Table, **read_options) -> dict:
    return collect_by_key(table.read(**read_options), "value")


def test_appends_are_idempotent_only_when_tagged(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    for tag in ("", "", "monday", "monday"):
        table.append(rows(a=1), tag)
        table.compact(beyond=2)
    assert table.read().count() == 3
    assert table.read_tagged("monday").count() == 1


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    table.replace(rows(a=1))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert content(table) == {"a": 2}
    assert collect_by_key(original_df, "value") == content(table, version=1) == {"a": 1}


def test_append_rejects_schema_mismatch(spark, tmp_path, rows):
    table = Table(spark, tmp_path).create(rows().schema)
    with pytest.raises(
        SchemaMismatch,
        match="id is missing; key is not declared; value is bigint, not int",
    ):
        table.append(create_df(spark, "key string, value long", []))
    assert content(table) == {}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_write_is_not_committed_after_concurrent_write(spark, tmp_path, rows):
    class TableWithConcurrentWriter(Table):
        def folder_of(self, commit):
            Table(spark, tmp_path).replace(rows(a=2))
            return super().folder_of(commit)

    with pytest.raises(ConcurrentWriteError):
        TableWithConcurrentWriter(spark, tmp_path).replace(rows(a=1))
    assert content(Table(spark, tmp_path)) == {"a": 2}


def test_upserts_update_and_insert_across_compaction(keyed, rows):
    keyed.upsert(rows(a=1, b=1, c=1), "first")
    keyed.upsert(rows(b=None, d=2), "second")
    keyed.upsert(rows(d=3), "third")
    keyed.compact(beyond=3)
    assert content(keyed) == {"a": 1, "b": None, "c": 1, "d": 3}
    assert content(
        keyed, only=KeySet(rows(("d", 0), ("d", 0), ("e", 0), (None, 0)), "id")
    ) == {"d": 3}
    assert keyed.superseded() == []

    keyed.upsert(rows(a=4), "fourth")
    keyed.compact(beyond=3)
    keyed.upsert(rows(a=1), "first")
    assert content(keyed) == {"a": 4, "b": None, "c": 1, "d": 3}
    assert content(keyed, version=2) == {"a": 1, "b": None, "c": 1, "d": 2}
    assert collect_by_key(keyed.written_since(2), "value") == {"a": 4, "d": 3}
    assert collect_by_key(keyed.read_tagged(keyed.last_tag()), "value") == {"a": 4}
    assert len(keyed.superseded()) == 4


def test_expiring_superseded_directories_drops_history_but_keeps_rows(keyed, rows):
    keyed.upsert(rows(a=1))
    keyed.upsert(rows(b=2))
    keyed.compact()
    assert keyed.knows_changes_since(0) and keyed.knows_changes_since(1)
    for directory in keyed.superseded():
        shutil.rmtree(directory)
    assert content(keyed) == {"a": 1, "b": 2}
    assert [keyed.knows_changes_since(version) for version in range(4)] == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "offered", [[("b", 1), ("b", 1)], [(None, 1)]], ids=["repeated", "null"]
)
def test_upsert_with_invalid_key_leaves_table_unchanged(keyed, rows, offered):
    keyed.upsert(rows(a=1))
    with pytest.raises(Exception, match="null or repeated id"):
        keyed.upsert(rows(("a", 2), *offered))
    assert content(keyed) == {"a": 1}


def test_interrupted_write_is_not_visible_and_can_be_retried(keyed, rows):
    keyed.upsert(rows(a=1))
    with stop_at("nightly"):
        keyed.upsert(rows(a=2, b=2), "nightly")
    assert content(keyed) == {"a": 1}
    keyed.upsert(rows(a=2, b=2), "nightly")
    assert content(keyed) == {"a": 2, "b": 2}
    assert len(keyed.superseded()) == 1


def test_materialize_writes_to_scratch_directory(spark, rows):
    files = materialize(rows(a=1)).inputFiles()
    assert files and all(
        scratch_root(spark).removeprefix("file:").lstrip("/") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark, rows):
    outer_df = materialize(rows(a=1))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert (
        files
        and not any(file.parent.exists() for file in files)
        and outer_df.count() == 1
    )


def test_materialize_step_keeps_result_and_removes_intermediate_files(spark, rows):
    intermediate_files = []

    def run_step():
        intermediate_df = materialize(rows(a=1, b=2))
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("value = 2")

    assert collect_by_key(materialize_step(spark, run_step), "value") == {"b": 2}
    assert intermediate_files and not any(
        file.parent.exists() for file in intermediate_files
    )


def test_cluster_requires_shared_scratch_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch_root(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "/shared"}, sparkContext=cluster_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
