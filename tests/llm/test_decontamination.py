"""Tests for benchmark decontamination against a brute-force reference implementation."""

import re
from math import ceil
from random import Random

import pytest

from loanbook.llm.decontamination import drop_contaminated, find_contamination
from loanbook.operators.joins import BROADCAST_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
    run_on_edge_cases,
)
from tests.support.rows import create_df, collect_records


def create_items_df(spark, *items: tuple):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", items))


def find_contamination_brute_force(
    text: str, items: list[str], containment: float
) -> tuple[list[int], list[int]]:
    words = text.split()
    hit_positions = set()
    leaked_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, 1))):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                match_count = sum(
                    window[i : i + ngram_size]
                    == words[start + i : start + i + ngram_size]
                    for i in offsets
                )
                if match_count >= ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    leaked_item_ids.add(item_id)
    return sorted(hit_positions), sorted(leaked_item_ids)


@pytest.mark.parametrize("containment, broadcast_bytes", [(1.0, 1 << 20), (0.6, 0)])
def test_contamination_matches_brute_force_on_small_vocabulary(
    spark, configure, containment, broadcast_bytes
):
    configure(
        {BROADCAST_SETTING: broadcast_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rng = Random(2)
    items = [" ".join(rng.choices("ab", k=size)) for size in (7, 9, 10, 11, 16, 30)] + [
        "c",
        "c a",
        "b c b",
    ]
    texts = [
        " ".join(rng.choices("abc", [20, 20, 1], k=rng.randint(0, 40)))
        for _ in range(150)
    ]
    result_df = find_contamination(
        corpus(spark, texts),
        create_items_df(spark, *enumerate(items)),
        containment=containment,
    )
    for record in collect_records(result_df):
        assert (
            record["hit_words"],
            record["leaked_items"],
        ) == find_contamination_brute_force(record["text"], items, containment)


def test_finds_passage_at_any_offset_in_long_text(spark):
    passage = generate_text(Random(3), 10)
    offsets = [*range(1010, 1030), 200_000]
    texts = ["x " * offset + passage for offset in offsets]
    hit_positions = column(
        find_contamination(corpus(spark, texts), create_items_df(spark, (1, passage))),
        "hit_words",
    )
    assert hit_positions == [list(range(offset, offset + 10)) for offset in offsets]


def test_only_ascii_case_and_punctuation_are_ignored(spark):
    documents_df = add_conflicting_columns(
        corpus(spark, ["SO: é-B_2!", "so É b 2", "so é b", None])
    )
    clean_df = drop_contaminated(documents_df, create_items_df(spark, (1, "so é b 2")))
    assert (
        column(clean_df, "doc_id") == [1, 2, 3]
        and clean_df.columns == documents_df.columns
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert column(
        find_contamination(corpus(spark, ["a b"]), create_items_df(spark)), "hit_words"
    ) == [[]]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    items_df = create_items_df(
        spark, (1, "a b"), (1, "a b"), (None, "d"), (2, None), (3, ""), (4, "?")
    )
    leaked_items = run_on_edge_cases(
        spark, lambda df: find_contamination(df, items_df), "leaked_items", "a b c d"
    )
    assert leaked_items == dict.fromkeys(EDGE_CASE_TEXTS, []) | {"a b c d": [1]}


def test_tokenizes_on_every_separator_without_regex(spark, tmp_path, capsys):
    texts = [
        f"{char}A{char}{char}b{char}"
        for char in map(chr, [*range(130), 0xA0, 0x2003, 0x1F600])
    ]
    corpus(spark, texts).write.parquet(path := str(tmp_path / "texts"))
    result_df = find_contamination(
        spark.read.parquet(path), create_items_df(spark, (1, "a b"))
    )
    tokens_by_text = {
        text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        for text in texts
    }
    expected = {
        text: (len(tokens), [0, 1] if tokens == ["a", "b"] else [])
        for text, tokens in tokens_by_text.items()
    }
    assert {
        row["text"]: (row["n_words"], row["hit_words"])
        for row in collect_records(result_df)
    } == expected
    result_df.explain()
    assert "regexp_" not in capsys.readouterr().out
