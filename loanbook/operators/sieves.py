"""Bloom filter pre-filtering, to shuffle only the rows of a large table that need it.

Most ids are unique and most child rows have a parent, so only the keys are shuffled to find duplicates and
orphans. Those keys go into a size-bounded Bloom filter. Matching rows get the exact check, and the rest skip
the shuffle. A saturated filter yields more false positives, which costs time but does not affect results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import small_tasks
from loanbook.sources.files import has_min_input_bytes

LARGE_TABLE_SETTING = "spark.loanbook.largeTableBytes"
LARGE_TABLE_BYTES = 8 << 20

# Maximum Bloom filter size in 64-bit words (16 MiB), regardless of the number of keys.
_MAX_WORDS = 1 << 21
# Each key sets three bits of one word. Their positions are read from the hash at these offsets.
_HASH_BIT_OFFSETS = (21, 27, 33)
# The filter therefore uses only this many low bits of a hash. The "mark" column holds this truncated hash.
_HASH_BITS = 39
# Hashes are compared in ranges spanning this many bits, and a task encodes this many Arrow batches at a time.
_RANGE_BITS = 30
_PACKED_BATCHES = 200


def get_large_table_bytes(spark: SparkSession) -> int:
    """Return the input size in bytes at which Bloom filtering is worth its extra passes."""
    return int(spark.conf.get(LARGE_TABLE_SETTING, str(LARGE_TABLE_BYTES)))


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total at least :func:`get_large_table_bytes`."""
    return has_min_input_bytes(rows, get_large_table_bytes(rows.sparkSession))


def sieve(rows: DataFrame, *keys: str) -> Column:
    """Build a Bloom filter predicate that matches every key in ``rows``, with few false positives.

    The predicate applies to columns with the same names and types and never evaluates to null.
    Null keys are treated as regular values. ``rows`` is read eagerly.
    """
    return _bloom_filter_from_hashes(rows.select(_hash_keys(keys).alias("mark")), keys)


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).bitwiseAND((1 << _HASH_BITS) - 1)


def _bloom_filter_from_hashes(marks: DataFrame, keys: Sequence[str]) -> Column:
    def build_bit_mask(key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in _HASH_BIT_OFFSETS
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), bits)

    def get_word_index(key_hash: Column, n_words: int) -> Column:
        return key_hash.bitwiseAND(n_words - 1).cast("int")

    build_hash = F.col("mark")
    probe_hash = F.xxhash64(*keys)
    sparse_words = (
        marks.groupBy(get_word_index(build_hash, _MAX_WORDS).alias("word"))
        .agg(F.bit_or(build_bit_mask(build_hash)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (len(sparse_words) // 3).bit_length(), np.int64)
    np.bitwise_or.at(
        words,
        sparse_words["word"].to_numpy() % len(words),
        sparse_words["bits"].to_numpy(),
    )
    bitset_df = marks.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    )
    return (
        build_bit_mask(probe_hash)
        .bitwiseAND(
            F.bitwise_not(
                F.get(bitset_df.scalar(), get_word_index(probe_hash, len(words)))
            )
        )
        .eqNullSafe(0)
    )


def may_repeat(rows: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate (see :func:`sieve`) for duplicate keys.

    Equal keys have equal hashes, so only hashes are compared. They are sorted and delta-encoded for the shuffle,
    taking three to four bytes each regardless of key length, and no task holds a hash table of all its keys.
    """

    def delta_encode_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = (batch["mark"].to_numpy() for batch in batches)
        while chunk := list(islice(arrays, _PACKED_BATCHES)):
            hashes = np.sort(np.concatenate(chunk))
            # Two copies are enough to detect a duplicate. Drop the rest so a hot key doesn't skew its range.
            hashes = np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
            ranges, offsets = np.unique(
                hashes >> _RANGE_BITS << _RANGE_BITS, return_index=True
            )
            deltas = (
                np.diff(part, prepend=range_start)
                for range_start, part in zip(ranges, np.split(hashes, offsets[1:]))
            )
            # Group bytes by position (byte stream split) so the zero high bytes compress well.
            byte_planes = [
                part.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                for part in deltas
            ]
            yield pa.record_batch(
                [pa.array(ranges), pa.array(byte_planes, pa.binary())],
                ["range", "gaps"],
            )

    def find_duplicate_hashes(encoded: pa.Table) -> pa.Table:
        byte_planes = (
            np.frombuffer(part, np.uint8).reshape(4, -1)
            for part in encoded["gaps"].to_pylist()
        )
        decoded_parts = [
            np.frombuffer(part.T.tobytes(), "<u4").cumsum(dtype=np.int64)
            for part in byte_planes
        ]
        hashes = np.sort(np.concatenate(decoded_parts)) + encoded["range"][0].as_py()
        return pa.table({"mark": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])})

    encoded_df = rows.select(_hash_keys([key]).alias("mark")).mapInArrow(
        delta_encode_hashes, "range long, gaps binary"
    )
    return _bloom_filter_from_hashes(
        encoded_df.groupBy("range").applyInArrow(find_duplicate_hashes, "mark long"),
        [key],
    )


def may_lack_parent(children: DataFrame, parents: DataFrame, *keys: str) -> Column:
    """Build a Bloom filter predicate (see :func:`sieve`) for child keys that contain a null or have no parent."""
    all_keys_non_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    all_keys_df = children.select(*keys, F.lit(False).alias("is_parent")).union(
        parents.select(*keys, all_keys_non_null)
    )
    unmatched_df = (
        all_keys_df.groupBy(*keys)
        .agg(F.max("is_parent").alias("is_known"))
        .filter(~F.col("is_known"))
    )
    with small_tasks(children.sparkSession):
        return sieve(unmatched_df, *keys)
