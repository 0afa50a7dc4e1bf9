"""Tests for SimHash fingerprints and neighbour search within a Hamming radius."""

from collections import Counter
from math import log
from random import Random

import pytest
import xxhash

from loanbook.llm.simhash import find_near_fingerprints, with_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
    run_on_edge_cases,
)
from tests.support.rows import collect_by_key, create_df


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint_by_hand(text: str) -> int:
    bit_sums = [0] * 64
    for word, count in Counter(text.lower().split()).items():
        word_hash, weight = xxhash.xxh64_intdigest(word.encode(), 42), int(
            (1 + log(count)) * 16
        ) * min(len(word), 12)
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_implementation(spark):
    rng = Random(4)
    texts = [generate_text(rng, size).title() for size in (1, 5, 300, 200_000)]
    texts += ["ab cd", "ab " * 1000 + "unmistakableness"]
    assert column(with_fingerprints(corpus(spark, texts)), "fingerprint") == list(
        map(fingerprint_by_hand, texts)
    )


def test_small_edit_produces_small_hamming_distance(spark):
    text = generate_text(Random(5), 400)
    other_text = generate_text(Random(6), 400)
    original, edited, unrelated = column(
        with_fingerprints(corpus(spark, [text, f"{text} more", other_text])),
        "fingerprint",
    )
    assert (
        hamming_distance(original, edited) <= 3
        and hamming_distance(original, unrelated) > 16
    )


@pytest.mark.parametrize(
    "radius, key_blocks, bucket_size",
    [(3, None, 256), (3, 2, 256), (3, 3, 100), (2, 1, 60), (0, 1, 1)],
)
def test_neighbour_search_matches_brute_force(spark, radius, key_blocks, bucket_size):
    rng = Random(7)
    centres = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(900)
    )
    counts = Counter(
        to_signed_int64(rng.choices(centres, [9, 1, 1, 1])[0] ^ mask)
        for mask in flip_masks
    )
    fingerprints_df = add_conflicting_columns(
        create_df(spark, "fingerprint long", [(None,), *zip(counts.elements())])
    )
    actual = collect_by_key(
        find_near_fingerprints(fingerprints_df, radius, key_blocks, bucket_size),
        "copies",
        "neighbours",
    )

    def find_neighbours(fingerprint: int) -> list[dict]:
        neighbours = (
            other
            for other in sorted(counts)
            if 0 < hamming_distance(fingerprint, other) <= radius
        )
        return [{"fingerprint": other, "copies": counts[other]} for other in neighbours]

    assert actual == {
        fingerprint: (count, find_neighbours(fingerprint))
        for fingerprint, count in counts.items()
    }


def test_handles_edge_case_rows(spark):
    fingerprints = run_on_edge_cases(spark, with_fingerprints, "fingerprint", "ka lo")
    assert [fingerprints[text] for text in EDGE_CASE_TEXTS[:-1]] == [
        0
    ] * 5 and fingerprints["ka lo"] == fingerprint_by_hand("ka lo")
    assert find_near_fingerprints(create_df(spark, "fingerprint long", [])).isEmpty()
