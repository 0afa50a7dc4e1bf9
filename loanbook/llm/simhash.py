"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

Each term's hash adds or subtracts the term's weight at each of 64 bit positions, and the signs of the
sums form the fingerprint (Charikar, STOC 2002). Permuted block tables then find all fingerprints
within a Hamming radius (Manku, Jain and Das Sarma, WWW 2007).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import (
    WORD,
    join_with_defaults,
    text_digest,
    extract_matches,
    coerce_text,
)
from loanbook.operators.joins import broadcast_if_small
from loanbook.sources.scratch import materialize

BITS = 64
RADIUS = 3
BUCKET_SIZE = 256

# Word length is a proxy for rarity, capped here because longer words are no rarer.
_INFORMATIVE_LETTERS = 12
# Weights are fixed-point integers with this scale, so sums don't depend on aggregation order.
_WEIGHT_STEPS = 16


def with_fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's 64-bit ``fingerprint``.

    Terms are lower-cased words, weighted by ``1 + ln(count)`` times their length. Length is a proxy for
    IDF, so a fingerprint depends only on its own text and is comparable across corpora.

    A zero sum gives a 0 bit, so null, empty and other texts without words have fingerprint 0. Identical
    texts get identical fingerprints, other columns are unconstrained, and empty input gives empty output.
    """
    fingerprints = compute_fingerprints(
        documents, [text_digest(text).alias("digest")], text
    )
    return join_with_defaults(
        documents, text_digest(text), fingerprints, fingerprint=_long_literal(0)
    )


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[Column | str], text: str = "text"
) -> DataFrame:
    """Like :func:`with_fingerprints`, but in one pass with one row per key. ``keys`` must uniquely identify a text."""
    signs = [
        F.shiftrightunsigned("hash", bit).bitwiseAND(1) * 2 - 1 for bit in range(BITS)
    ]
    bit_sums = [F.sum(sign * F.col("weight")) for sign in signs]
    bits = [
        F.when(bit_sum > 0, _long_literal(1 << bit)).otherwise(0)
        for bit, bit_sum in enumerate(bit_sums)
    ]
    fingerprint = F.aggregate(
        F.array(*bits), _long_literal(0), lambda acc, bit: acc.bitwiseOR(bit)
    )
    keyed_texts = documents.select(*keys, coerce_text(text))
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    fingerprints = (
        _compute_term_weights(keyed_texts.toDF(*key_aliases, "text"))
        .groupBy(*key_aliases)
        .agg(fingerprint)
    )
    return fingerprints.toDF(*keyed_texts.columns[:-1], "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int | None = None,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its count (``copies``) and all ``neighbours`` within ``radius`` bits.

    Each neighbour is another fingerprint with its own count; join on ``fingerprint`` to get the
    documents. The bits are split into ``radius + key_blocks`` blocks, so two neighbours match on at least
    ``key_blocks`` of them, and one table is built per combination. A bucket with more than
    ``bucket_size`` fingerprints is recursively split into tables over its remaining bits. These two
    parameters affect only performance, not the result. By default, keys are just long enough that
    unrelated fingerprints rarely collide.

    Null fingerprints are dropped, other columns are ignored, and empty input gives empty output.
    """
    if not (
        0 <= radius
        and 1 <= (key_blocks or 1) <= BITS - radius
        and bucket_size >= 2**radius
    ):
        raise ValueError(
            "the blocks must fit in 64 bits, and a bucket must hold at least 2 ** radius fingerprints"
        )
    non_null = fingerprints.select("fingerprint").dropna()
    fingerprint_counts = materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    if not key_blocks:
        key_bits = fingerprint_counts.count().bit_length()
        key_blocks = max(1, ceil(radius * key_bits / (BITS - key_bits)))

    def is_neighbour(candidate: Column) -> Column:
        return hamming_distance(candidate.fingerprint, F.col("fingerprint")).between(
            1, radius
        )

    neighbours = (
        _assign_bounded_buckets(fingerprint_counts, radius, key_blocks, bucket_size)
        .groupBy("mask", "key")
        .agg(F.collect_set(F.struct("fingerprint", "copies")).alias("members"))
        .select("members", F.explode("members.fingerprint").alias("fingerprint"))
        .select("fingerprint", F.filter("members", is_neighbour).alias("near"))
        .filter(F.size("near") > 0)
        .groupBy("fingerprint")
        .agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    )
    distinct_neighbours = F.filter(
        "near", lambda neighbour, index: ~neighbour.eqNullSafe(F.get("near", index - 1))
    )
    with_neighbours = fingerprint_counts.join(neighbours, "fingerprint", "left")
    return with_neighbours.select(
        "fingerprint",
        "copies",
        F.coalesce(distinct_neighbours, F.array()).alias("neighbours"),
    )


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Compute a ``hash`` and ``weight`` for each text's distinct words. Counting by in-row sort avoids a shuffle."""

    def is_run_end(position: Column) -> Column:
        return ~F.get("words", position).eqNullSafe(F.get("words", position + 1))

    def to_term_count(end: Column, index: Column) -> Column:
        count = end - F.coalesce(F.get("run_ends", index - 1), F.lit(-1))
        return F.struct(F.get("words", end).alias("word"), count.alias("count"))

    words = F.sort_array(extract_matches(F.lower("text"), WORD))
    sublinear_tf = ((1 + F.ln("count")) * _WEIGHT_STEPS).cast("long")
    weight = sublinear_tf * F.least(F.length("word"), F.lit(_INFORMATIVE_LETTERS))
    return (
        texts.withColumn("words", words)
        .withColumn(
            "run_ends", F.filter(F.sequence(F.lit(0), F.size("words")), is_run_end)
        )
        .select("*", F.inline_outer(F.transform("run_ends", to_term_count)))
        .withColumns({"hash": F.xxhash64("word"), "weight": weight})
    )


def _assign_bounded_buckets(
    fingerprint_counts: DataFrame, radius: int, key_blocks: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-bounded (``mask``, ``key``) buckets so that any two neighbours share a bucket."""
    pending, masks, finalized = (
        fingerprint_counts.withColumn("mask", _long_literal(0)),
        [0],
        [],
    )
    while masks:
        refined_masks = {
            mask: _refine_mask(mask, radius, 1 if mask else key_blocks)
            for mask in masks
        }
        mask_map = F.create_map(
            *(
                item
                for mask in masks
                for item in (
                    _long_literal(mask),
                    F.array(*map(_long_literal, refined_masks[mask])),
                )
            )
        )
        entries = pending.select(
            "fingerprint", "copies", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        if finalized:
            entries = entries.distinct()
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        shared_buckets = materialize(
            entries.groupBy("mask", "key").count().filter(F.col("count") > 1)
        )
        members = materialize(
            entries.join(broadcast_if_small(shared_buckets), ["mask", "key"])
        )
        finalized.append(members.filter(F.col("count") <= bucket_size))
        pending = members.filter(F.col("count") > bucket_size)
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.unionByName, finalized)


def _refine_mask(mask: int, radius: int, key_blocks: int) -> list[int]:
    """Return wider masks such that any two neighbours matching under ``mask`` also match under at least one."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    blocks = [
        sum(free_bits[offset :: radius + key_blocks])
        for offset in range(radius + key_blocks)
    ]
    return [
        mask | sum(selected_blocks)
        for selected_blocks in combinations(blocks, key_blocks)
    ]


def _to_signed(bits: int) -> int:
    return (bits + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)


def _long_literal(bits: int) -> Column:
    return F.lit(_to_signed(bits)).cast("long")
