"""Test the generic DataFrame operators against hand-calculated and brute-force results."""

from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from loanbook.operators.changes import classify_changes, upsert
from loanbook.operators.components import connected_components
from loanbook.operators.joins import (
    join_with_parent_flag,
    find_orphans,
    filter_with_parent,
)
from loanbook.operators.near_matches import link_within_one_edit
from loanbook.operators.ranking import (
    keep_earliest,
    keep_latest,
    top_k,
    top_k_per_group,
)
from loanbook.operators.running import HOT_GROUP_SETTING, RunningWindow, apply_per_group
from tests.support.graphs import find_connected_components, is_within_one_edit
from tests.support.rows import collect_by_key, create_df

VERSIONS = [
    ("a", 1, "old"),
    ("a", 2, None),
    ("a", 2, "z"),
    ("a", 2, "y"),
    ("a", None, "undated"),
    ("b", None, None),
]


@pytest.mark.parametrize("step, partitions", [(1, 1), (-1, 1), (1, 5)])
def test_keep_latest_is_independent_of_row_order(spark, step, partitions):
    df = create_df(
        spark, "id string, time int, value string", VERSIONS[::step] * 2
    ).repartition(partitions)
    assert collect_by_key(keep_latest(df, ["id"], "time"), "value") == {
        "a": "y",
        "b": None,
    }


def test_keep_earliest_sorts_null_timestamps_first(spark):
    df = create_df(spark, "id string, time int, value string", VERSIONS)
    assert collect_by_key(keep_earliest(df, ["id"], "time"), "value") == {
        "a": "undated",
        "b": None,
    }


def test_top_k_assigns_consecutive_ranks(spark):
    df = create_df(
        spark, "size int, city string", [(1, "x"), (5, "x"), (3, "x"), (4, None)]
    )
    assert collect_by_key(top_k(df, [F.desc("size")], 2), "ranking") == {5: 1, 4: 2}
    assert collect_by_key(
        top_k_per_group(df, ["city"], [F.desc("size")], 2), "ranking"
    ) == {5: 1, 3: 2, 4: 1}


def test_null_join_key_does_not_match_null_parent_key(spark):
    children = create_df(
        spark, "n int, key string", [(1, "a"), (2, "A"), (3, None), (4, "")]
    )
    parents = create_df(spark, "key string", [("a",), (None,), ("",)])
    assert collect_by_key(
        filter_with_parent(children, parents.union(parents), "key"), "key"
    ) == {1: "a", 4: ""}
    assert collect_by_key(find_orphans(children, parents, "key"), "key") == {
        2: "A",
        3: None,
    }
    assert collect_by_key(
        join_with_parent_flag(children, parents, "key", "found"), "found"
    ) == {1: True, 2: False, 3: False, 4: True}


def test_upsert_replaces_entire_rows_and_keeps_unmatched_rows(spark):
    target = create_df(spark, "id string, value int", [("kept", 1), ("replaced", 2)])
    source = create_df(spark, "id string, value int", [("replaced", None), ("new", 3)])
    assert collect_by_key(upsert(target, source, "id"), "value") == {
        "kept": 1,
        "replaced": None,
        "new": 3,
    }


def test_classify_changes_is_null_safe(spark):
    schema = "id string, x int, y int"
    before = create_df(
        spark,
        schema,
        [("same", None, None), ("both", 1, None), (None, 1, 1), ("gone", 1, 1)],
    )
    after = create_df(
        spark,
        schema,
        [("same", None, None), ("both", 2, 2), (None, 1, None), ("new", None, None)],
    )
    changes = classify_changes(before, after, ["id"], ["x", "y"], null_keys=True)
    assert collect_by_key(changes, "action", "changed_columns") == {
        "same": ("unchanged", ""),
        "both": ("changed", "x,y"),
        None: ("changed", "y"),
        "new": ("inserted", ""),
    }


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "hot_rows, ways", [(1, {False, True}), (50, {False, True}), (10_000, {False})]
)
def test_running_window_results_match_with_and_without_skew_handling(
    spark, configure, hot_rows, ways
):
    configure({HOT_GROUP_SETTING: hot_rows})
    rng = Random(0)
    groups = ["hot"] * 200 + [None] * 70 + [f"g{i // 4}" for i in range(60)]
    # The long run of nulls forces the last non-null value to be forward-filled across entire partitions.
    records = [
        (n, group, None if 40 < n < 120 else rng.choice([None, 1, -7]))
        for n, group in enumerate(groups)
    ]
    modes_used = set()

    def add_window_columns(df, window):
        modes_used.add(window.sliced)
        summed_df = window.sums(df, ["team"], ["n"], so_far=F.col("value"))
        return window.previous(summed_df, ["team"], ["n"], before=F.col("value"))

    expected = {}
    for _, group_records in groupby(records, key=lambda record: record[1]):
        row_ids, _, values = zip(*group_records)
        running_totals = accumulate(value or 0 for value in values)
        previous_values = accumulate(
            values, lambda last, value: value or last, initial=0
        )
        expected |= {
            n: (total, prev or None)
            for n, total, prev in zip(row_ids, running_totals, previous_values)
        }

    df = create_df(
        spark, "n int, team string, value int", rng.sample(records, len(records))
    )
    assert (
        collect_by_key(
            apply_per_group(df, ["team"], add_window_columns), "so_far", "before"
        )
        == expected
    )
    assert modes_used == ways


@pytest.mark.usefixtures("many_slices")
def test_sliced_window_assigns_global_row_numbers(spark):
    numbered_df = RunningWindow(sliced=True).sums(
        spark.range(100), [], [F.desc("id")], position=F.lit(1)
    )
    assert collect_by_key(numbered_df, "position") == {i: 100 - i for i in range(100)}


@pytest.mark.parametrize("links_in_memory", [8, 10_000])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, configure, links_in_memory
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 8})
    rng = Random(0)
    chain = list(pairwise(f"c{i}" for i in rng.sample(range(150), 150)))
    star = [("hub", f"s{i}") for i in range(60)]
    edges = [*chain, *star, ("x", "y"), ("y", "x"), ("\U0001f600", "\uff5e")]
    ignored_edges = [("alone", "alone"), ("half", None), (None, None)]
    edges_df = create_df(
        spark,
        "left string, right string",
        rng.sample(edges, len(edges)) + ignored_edges,
    )
    assert collect_by_key(
        connected_components(edges_df, links_in_memory), "group_id", "group_size"
    ) == find_connected_components(edges)


def test_one_edit_links_are_valid_and_match_brute_force_components(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices("ab\U0001f600", k=rng.randint(0, 9))) for _ in range(250)
    ]
    long_text = "".join(rng.choices("ab", k=900))
    for offset in (0, 60, 61, 62, 450, 899):
        base_text = f"{long_text[:offset]}{offset:03}{offset:03}{long_text[offset:]}"
        texts += [
            base_text,
            base_text[:offset] + base_text[offset + 1 :],
            f"{base_text}x",
            f"yy{base_text}",
        ]
    records = [
        (f"{n:03}", "east" if len(text) > 9 or n % 2 else "west", text)
        for n, text in enumerate(texts)
    ]
    matches = {
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and is_within_one_edit(a[2], b[2])
    }

    links = link_within_one_edit(
        create_df(spark, "id string, block string, text string", records)
    ).collect()
    assert {tuple(sorted(link)) for link in links} <= matches
    assert find_connected_components(links) == find_connected_components(matches)
