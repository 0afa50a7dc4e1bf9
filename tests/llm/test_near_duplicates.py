"""Tests for weighted MinHash deduplication against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm.near_duplicates import (
    RARE_SHARE,
    drop_duplicates,
    find_duplicate_clusters,
)
from loanbook.llm.weighted_sampling import weighted_samples
from loanbook.operators.joins import BROADCAST_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
)
from tests.support.rows import collect_records


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def cluster_brute_force(texts: list[str], rare_share: float) -> list[int]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = {text: count_shingles(text.lower().split()) for text in texts}
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    doc_freq_floor = rare_share * len(shingle_counts)
    idf = {
        shingle: 1 + log((1 + len(shingle_counts)) / (1 + max(n, doc_freq_floor)))
        for shingle, n in doc_freqs.items()
    }
    weights = [
        Counter(
            {shingle: n * idf[shingle] for shingle, n in shingle_counts[text].items()}
        )
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (left, a), (right, b) in combinations(enumerate(weights), 2):
        if not a.keys().isdisjoint(b) and (a & b).total() >= 0.8 * (a | b).total():
            merged_ids = {cluster_ids[left], cluster_ids[right]}
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    keys = np.array([1, 2, 3, 1, 2, 4, 3, 2, 1], np.uint64)
    weights = np.array([5, 0.3, 2, 3, 0.9, 1, 2, 0.3, 5], np.float32)
    first, second, reordered = weighted_samples(
        keys, weights, np.array([3, 3, 3]), 4000
    )
    assert (first == second).mean() == pytest.approx(3.3 / 8.9, abs=0.025) and (
        first == reordered
    ).all()


@pytest.mark.parametrize(
    "tile_shingles, broadcast_bytes, rare_share",
    [(200_000, 1 << 20, 0), (1500, 0, 0), (1500, 1 << 20, RARE_SHARE)],
)
def test_clusters_match_brute_force(
    spark, configure, tile_shingles, broadcast_bytes, rare_share
):
    configure(
        {BROADCAST_SETTING: broadcast_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rng = Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    variants = [generate_text(rng, 120)]
    for _ in range(70):
        variants.append(
            apply_random_edits(rng.choice(variants[-4:]), rng, rng.randint(1, 3))
        )
    texts = variants + [
        apply_random_edits(base_text, rng, rng.randint(0, 3)) for _ in range(100)
    ]
    texts += [f"{passage} {generate_text(rng, 50)}" for _ in range(40)] + [
        "ka " * n for n in (40, 44, 90)
    ]
    rng.shuffle(texts)
    expected = cluster_brute_force(texts, rare_share)
    clusters_df = find_duplicate_clusters(
        corpus(spark, texts), tile_shingles=tile_shingles, rare_share=rare_share
    )
    actual = sorted(clusters_df.drop("digest").collect())
    assert actual == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_clusters_frequent_near_duplicates_but_not_texts_sharing_only_a_footer(spark):
    rng = Random(3)
    words = generate_text(rng, 84).split()
    footer = generate_text(rng, 100)
    # Texts that differ by one word share 75 of 85 shingles; texts with the same footer share 96 of 116.
    near_duplicates = [
        " ".join([*words[:40], f"edit{i}", *words[41:]]) for i in range(150)
    ]
    unrelated = [f"{generate_text(rng, 10)} {footer}" for _ in range(850)] + [
        generate_text(rng, 10) for _ in range(2000)
    ]
    cluster_ids = column(
        find_duplicate_clusters(corpus(spark, near_duplicates + unrelated)), "class_id"
    )
    assert cluster_ids == [0] * 150 + list(range(150, 3000))


def test_long_texts_are_compared_in_full_and_threshold_is_inclusive(spark):
    rng = Random(2)
    prefix = generate_text(rng, 60_000)
    long_text, other_text = (f"{prefix} {generate_text(rng, 60_000)}" for _ in range(2))
    texts = [
        long_text,
        other_text,
        apply_random_edits(long_text, rng, 300).upper(),
        "zo " * 8,
        "zo " * 9,
        "zo " * 11,
    ]
    assert column(find_duplicate_clusters(corpus(spark, texts)), "class_id") == [
        0,
        1,
        0,
        3,
        3,
        5,
    ]


def test_deduplicates_edge_cases_to_one_row_per_cluster(spark):
    texts = [*EDGE_CASE_TEXTS, "Ka lo!", "ka lo", "ka lo", "ka lo", "mi", "mi"]
    documents_df = add_conflicting_columns(
        corpus(spark, texts, ids=[2, 1, 1, None, None, 3, None, 4, 4, 5, None, None])
    )
    documents_df = documents_df.withColumn(
        "lang", F.create_map(F.lit("any"), F.lit("type"))
    )
    clusters_df = find_duplicate_clusters(documents_df)
    assert clusters_df.count() == len(texts) and clusters_df.filter("keep").count() == 7
    deduplicated_df = drop_duplicates(documents_df, clusters_df)
    expected = [
        *zip([1, 1, None, None, 3], EDGE_CASE_TEXTS[1:]),
        (4, "ka lo"),
        (None, "mi"),
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(deduplicated_df)
    ) == Counter(expected)
    assert deduplicated_df.dtypes == documents_df.dtypes


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus(spark, [])
    assert drop_duplicates(empty_df, find_duplicate_clusters(empty_df)).isEmpty()
