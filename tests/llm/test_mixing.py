"""Tests for source mixing: target word counts, schedule balance and block contents."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from loanbook.llm.mixing import plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    corpus,
    generate_text,
)
from tests.support.rows import collect_records

BLOCK_SIZE = 20
SOURCE_SIZES = {"B": 3, "a": 40, "b": 150, "～": 14, "\U0001f600": 40, None: 30}


@pytest.fixture(scope="module")
def documents(spark):
    rng = Random(8)
    sources = list(Counter(SOURCE_SIZES).elements())
    return corpus(
        spark,
        [generate_text(rng, rng.randint(0, 60)) for _ in sources],
        sources=sources,
    )


@pytest.fixture(scope="module")
def mix(documents):
    return plan_mix(documents, [5, 2, 1], block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def pieces(mix, documents) -> list[dict]:
    return collect_sorted_pieces(mix.texts(documents))


def collect_sorted_pieces(pieces_df) -> list[dict]:
    return sorted(
        collect_records(pieces_df), key=lambda piece: (piece["slot"], piece["position"])
    )


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_targets_are_capped_redistributed_and_met_within_rounding(mix):
    usage = collect_records(mix.usage())
    sizes = Counter()
    sampled_words = Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes, dict(zip(SOURCE_SIZES, cycle([5, 2, 1]))))
    assert sum(targets[source] == 3 * sizes[source] for source in SOURCE_SIZES) == 2
    assert len(usage) == sum(SOURCE_SIZES.values())
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5
        epochs = row["target"] // row["source_size"]
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]


def test_blocks_have_equal_size_and_every_prefix_matches_target_proportions(pieces):
    block_sizes = Counter()
    for piece in pieces:
        assert piece["position"] == block_sizes[piece["slot"], piece["source"]]
        block_sizes[piece["slot"], piece["source"]] += piece["n_words"]
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert sum(size != BLOCK_SIZE for size in block_sizes.values()) <= len(SOURCE_SIZES)
    total_counts = Counter(source for _, source in block_sizes)
    running_counts = Counter()
    for prefix_length, (_, source) in enumerate(block_sizes, 1):
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[name]
                - prefix_length * total_counts[name] / len(block_sizes)
            )
            < 4
            for name in total_counts
        )


def test_concatenated_pieces_reconstruct_documents(pieces, documents):
    words_by_id = {
        row["doc_id"]: row["text"].split() for row in collect_records(documents)
    }
    reconstructed = defaultdict(list)
    for piece in pieces:
        assert len(piece["text"].split()) == piece["n_words"]
        reconstructed[piece["doc_id"], piece["epoch"]] += piece["text"].split()
    assert all(
        words == words_by_id[doc_id][: len(words)]
        for (doc_id, _), words in reconstructed.items()
    )
    assert sum(
        words != words_by_id[doc_id] for (doc_id, _), words in reconstructed.items()
    ) <= len(SOURCE_SIZES)


def test_mix_is_independent_of_partitioning(pieces, documents, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    repartitioned_df = documents.repartition(5)
    assert (
        collect_sorted_pieces(
            plan_mix(repartitioned_df, [5, 2, 1], block_words=BLOCK_SIZE).texts(
                repartitioned_df
            )
        )
        == pieces
    )


def test_named_weights_exclude_unlisted_sources_and_long_texts_span_blocks(spark):
    documents_df = corpus(
        spark,
        ["ka " * 300_000, "lo " * 50_000, "mi " * 50_000],
        sources=["a", None, "c"],
    )
    usage = collect_records(
        plan_mix(documents_df, {"a": 3, None: 1}, share=0.5).usage()
    )
    assert {row["source"]: row["taken"] for row in usage} == {
        "a": 150_000,
        None: 50_000,
        "c": 0,
    }


def test_handles_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        corpus(
            spark,
            [*EDGE_CASE_TEXTS, "a\x0bb\xa0c", "a\x0bb\xa0c"],
            ids=[1, 1, 1, None, None, 2, 3, 3],
        )
    )
    mix = plan_mix(documents_df, [1])
    assert sorted((row.size, row.taken) for row in mix.usage().collect()) == [
        (n, n) for n in (0, 0, 0, 1, 1, 2, 2, 5)
    ]
    assert sorted(row.text for row in mix.texts(documents_df).collect()) == sorted(
        [*EDGE_CASE_TEXTS[3:], *["a\x0bb\xa0c"] * 2]
    )
    empty_mix = plan_mix(documents_df.limit(0), [1])
    assert (
        empty_mix.usage().isEmpty() and empty_mix.texts(documents_df.limit(0)).isEmpty()
    )
