"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, CogSci 2000) and per-text pooling.

Every token has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours throughout the corpus. Tokens are identified by their 64-bit hashes, and the
sums are stored in a Spark table partitioned by hash range. Vectors for the most frequent words are
also broadcast, and each shard of texts fetches the sums for its remaining words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import (
    CHUNK_BYTES,
    bounded_slices,
    change_mask,
    deflated,
    deflated_steps,
    inflated,
    inflated_steps,
    counts_to_offsets,
    release_memory,
    mix_hashes,
    unpack_binary,
)
from loanbook.llm.frames import coerce_text
from loanbook.llm.tokens import Tokens
from loanbook.operators.partitioning import get_shuffle_partitions, repartition_by_key
from loanbook.sources.scratch import materialize_bucketed

DIMENSIONS = 32
WINDOW = 2
RANGE_BYTES = 8 << 20
BROADCAST_WORDS = 1 << 18

# An index vector is built by adding each of these signs at a random position.
_INDEX_SIGNS = (1, -1, 1, -1)
_POOL_BATCH_SIZE = 1 << 11
_SUM_BATCH_SIZE = 1 << 16
# A task starts a new shard once it has buffered this many tokens, or this many words (each needs a vector).
_SHARD_TOKENS = 1 << 22
_SHARD_WORDS = 1 << 20
_FETCH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class WordVectors:
    """Context sums for all words (``contexts``, a row for each of ``n_ranges``) and their ``common`` direction.

    ``widespread`` is a broadcast of the sorted hashes and final vectors of the words found in the most shards.
    """

    contexts: DataFrame
    n_ranges: int
    common: np.ndarray
    widespread: Broadcast

    @property
    def n_features(self) -> int:
        """Number of features that :func:`pool_text_vectors` computes per text."""
        return 2 * len(self.common) + 1 + WINDOW


class _Shard(NamedTuple):
    """A batch of texts: their ``keys``, token ``counts`` and concatenated ``tokens`` as indices into ``words``."""

    keys: pa.Array
    counts: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


def fit_word_vectors(
    documents: DataFrame,
    text_col: str = "text",
    dimensions: int = DIMENSIONS,
    window: int = WINDOW,
    range_bytes: int = RANGE_BYTES,
    widespread_words: int = BROADCAST_WORDS,
) -> WordVectors:
    """Fit a unit vector for every distinct token from its ``window`` neighbours on either side across the corpus.

    Sums use integer arithmetic, so the result is independent of partitioning and of ``range_bytes``, the bytes of
    text per hash range. The component common to all contexts is removed, and each token's index vector is added so
    that unseen tokens also differ. Up to ``widespread_words`` vectors are broadcast, without affecting their values.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            if ranges := _split_by_range(shard.words, n_ranges):
                sums = _compute_context_sums(shard, dimensions, window)
                rows = [
                    (
                        range_id,
                        deflated_steps(shard.words[word_slice]),
                        deflated(sums[word_slice]),
                    )
                    for range_id, word_slice in ranges
                ]
                del sums
                yield pa.record_batch(
                    list(map(list, zip(*rows))), names=["range", "words", "sums"]
                )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        shard_words = [
            inflated_steps(packed_words).view(np.uint64)
            for packed_words in rows["words"]
        ]
        sizes = np.array(list(map(len, shard_words)))
        words, word_ids, shard_counts = np.unique(
            np.concatenate(shard_words), return_inverse=True, return_counts=True
        )
        sums = np.zeros((len(words), dimensions), np.int64)
        for shard_word_ids, partial_sums in zip(
            np.split(word_ids, counts_to_offsets(sizes)[1:-1]), rows["sums"]
        ):
            sums[shard_word_ids] += inflated(partial_sums).reshape(-1, dimensions)
        columns = {
            "words": [words.tobytes()],
            "sums": [deflated(sums)],
            "total": [sums.sum(axis=0)],
        }
        frequent_ids = np.sort(
            np.lexsort((-np.abs(sums).sum(axis=1), -shard_counts))[
                : widespread_words // n_ranges
            ]
        )
        return pa.table(
            {"range": rows["range"][:1]}
            | columns
            | {"widespread": [deflated_steps(frequent_ids)]}
        )

    texts = documents.select(F.lit(0).alias("key"), coerce_text(text_col).alias("text"))
    n_ranges = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // range_bytes + 1
    schema = "range long, words binary, sums binary"
    partials = repartition_by_key(
        texts.mapInArrow(compute_partial_sums, schema), "range"
    )
    merged = partials.groupBy("range").applyInArrow(
        merge_partial_sums, f"{schema}, total array<long>, widespread binary"
    )
    contexts = materialize_bucketed(
        merged, "range", get_shuffle_partitions(documents.sparkSession)
    )
    total = contexts.agg(
        *(F.sum(F.col("total")[dimension]) for dimension in range(dimensions))
    ).first()
    common_direction = _l2_normalize(np.array([value or 0 for value in total], float))
    return WordVectors(
        contexts.drop("total", "widespread"),
        n_ranges,
        common_direction,
        _broadcast_frequent_words(contexts, common_direction),
    )


def _broadcast_frequent_words(
    contexts: DataFrame, common_direction: np.ndarray
) -> Broadcast:
    """Broadcast the hashes and vectors of the most frequent words selected from each hash range."""

    def finalize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id, packed_words, sums, packed_ids in zip(*batch.columns):
                frequent_ids = inflated_steps(packed_ids)
                words = np.frombuffer(packed_words.as_py(), np.uint64)[frequent_ids]
                vectors = _compute_word_vectors(
                    words,
                    inflated(sums).reshape(-1, len(common_direction))[frequent_ids],
                    common_direction,
                ).astype(np.float32)
                columns = {
                    "range": [range_id.as_py()],
                    "words": [words.tobytes()],
                    "vectors": [vectors.tobytes()],
                }
                yield pa.record_batch(columns)

    vectors_df = contexts.drop("total").mapInArrow(
        finalize_vectors, "range long, words binary, vectors binary"
    )
    ranges = vectors_df.toArrow().sort_by("range")
    vectors = unpack_binary(ranges["vectors"], np.float32)[0].reshape(
        -1, len(common_direction)
    )
    return contexts.sparkSession.sparkContext.broadcast(
        (unpack_binary(ranges["words"], np.uint64)[0], vectors)
    )


def pool_text_vectors(
    texts: DataFrame,
    vectors: WordVectors,
    result_fn: Callable[[np.ndarray], pa.Array],
    schema: str,
) -> DataFrame:
    """Pool each ``text`` and return its ``key`` with the output of ``result_fn`` as a ``value`` of type ``schema``.

    ``result_fn`` receives one feature row per text, all zeros if the text has no tokens. The features are the mean
    and standard deviation of the token vectors, plus repetition measures that don't depend on which words repeat:
    the norm of that mean, and the mean cosine similarity to each of the preceding few tokens.
    """
    key_type = dict(texts.dtypes)["key"]
    common_direction = vectors.common
    broadcast_vectors = vectors.widespread

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_index = pd.Index(broadcast_vectors.value[0])
        for keys, counts, tokens, words in _iter_shards(batches):
            # Encode words by frequency rank so that the tokens compress well.
            ranks = np.argsort(np.argsort(-np.bincount(tokens))).astype(np.int32)
            broadcast_ids = broadcast_index.get_indexer(words)
            is_rare = broadcast_ids < 0
            int_columns = {
                "counts": counts,
                "tokens": ranks[tokens],
                "ranks": ranks[is_rare],
            }
            int_columns |= {
                "widespread_steps": np.diff(broadcast_ids[~is_rare], prepend=0),
                "widespread_ranks": ranks[~is_rare],
            }
            raw_columns = {
                "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                "words": [words[is_rare].tobytes()],
            }
            yield pa.record_batch(
                raw_columns
                | {name: [deflated(values)] for name, values in int_columns.items()}
            )

    def pool_shard(shard: pa.Table, fetched_sums: pa.Table) -> pa.Table:
        words = unpack_binary(shard["words"], np.uint64)[0]
        ranks = inflated(shard["ranks"][0])
        broadcast_ids = inflated_steps(shard["widespread_steps"][0])
        embeddings = np.zeros(
            (len(words) + len(broadcast_ids), len(common_direction)), np.float32
        )
        word_slice = slice(0, 0)
        embeddings[inflated(shard["widespread_ranks"][0])] = broadcast_vectors.value[1][
            broadcast_ids
        ]
        for sums in fetched_sums.sort_by("range")["sums"]:
            contexts = inflated(sums).reshape(-1, len(common_direction))
            word_slice = slice(word_slice.stop, word_slice.stop + len(contexts))
            embeddings[ranks[word_slice]] = _compute_word_vectors(
                words[word_slice], contexts, common_direction
            )
        values = map(
            result_fn,
            _iter_pooled_features(
                embeddings, inflated(shard["tokens"][0]), inflated(shard["counts"][0])
            ),
        )
        return pa.table(
            {"key": shard["keys"][0].values, "value": pa.concat_arrays(list(values))}
        )

    shard_schema = (
        f"keys array<{key_type}>, words binary, counts binary, tokens binary, ranks binary, "
        "widespread_steps binary, widespread_ranks binary"
    )
    encoded = texts.select("key", coerce_text("text").alias("text")).mapInArrow(
        encode_shards, shard_schema
    )
    n_buckets = get_shuffle_partitions(texts.sparkSession)
    shards = materialize_bucketed(
        encoded.withColumn("shard", F.monotonically_increasing_id()), "shard", n_buckets
    )
    cogrouped = shards.groupBy("shard").cogroup(
        _fetch_context_sums(shards, vectors).groupBy("shard")
    )
    return cogrouped.applyInArrow(pool_shard, f"key {key_type}, value {schema}")


def _fetch_context_sums(shards: DataFrame, vectors: WordVectors) -> DataFrame:
    """Look up the context ``sums`` of non-broadcast words for each ``shard`` and ``range``. Unseen words get zeros."""
    n_ranges = vectors.n_ranges
    dimensions = len(vectors.common)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, packed_words in zip(
                batch["shard"].to_pylist(), batch["words"]
            ):
                words = np.frombuffer(packed_words.as_py(), np.uint64)
                if rows := [
                    (shard_id, range_id, words[word_slice].tobytes())
                    for range_id, word_slice in _split_by_range(words, n_ranges)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), names=["shard", "range", "words"]
                    )

    def lookup_sums(requests: pa.Table, contexts: pa.Table) -> pa.Table:
        word_index = pd.Index(unpack_binary(contexts["words"], np.uint64)[0])
        # Out-of-vocabulary words get index -1, which selects the trailing row of zeros.
        sums = np.concatenate(
            [*map(inflated, contexts["sums"]), np.zeros(dimensions, np.int64)]
        ).reshape(-1, dimensions)
        results = [
            deflated(
                sums[
                    word_index.get_indexer(
                        np.frombuffer(packed_words.as_py(), np.uint64)
                    )
                ]
            )
            for packed_words in requests["words"]
        ]
        return requests.select(["shard", "range"]).append_column(
            "sums", pa.array(results, pa.binary())
        )

    # When pooling far more text than the vectors were fitted on, salt and replicate each range to spread the load.
    n_words = (shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // 8
    n_replicas = n_words // (n_ranges * _FETCH_BATCH_SIZE) + 1
    requests = shards.select("shard", "words").mapInArrow(
        build_requests, "shard long, range long, words binary"
    )
    contexts, group_keys = vectors.contexts, ["range"]
    if n_replicas > 1:
        requests = requests.withColumn(
            "copy", F.pmod(F.hash("shard"), F.lit(n_replicas))
        )
        contexts, group_keys = contexts.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ), ["range", "copy"]
    cogrouped = requests.groupBy(*group_keys).cogroup(contexts.groupBy(*group_keys))
    return cogrouped.applyInArrow(lookup_sums, "shard long, range long, sums binary")


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    """Tokenize a task's ``key`` and ``text`` rows and yield them as shards, each with sorted word hashes."""

    def flush_buffer() -> _Shard:
        keys, counts, tokens, words = zip(*buffer)
        buffer.clear()
        vocabulary, word_ids = np.unique(np.concatenate(words), return_inverse=True)
        word_ids, offsets = word_ids.astype(np.int32), counts_to_offsets(
            np.array(list(map(len, words)))
        )
        remapped_tokens = np.concatenate(
            [word_ids[offset + local_ids] for offset, local_ids in zip(offsets, tokens)]
        )
        return _Shard(
            pa.concat_arrays(keys), np.concatenate(counts), remapped_tokens, vocabulary
        )

    buffer = []
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy() + 1, CHUNK_BYTES
        ):
            tokens = Tokens(batch["text"][row_slice].to_pylist(), symbols=True)
            word_ids, words = pd.factorize(tokens.hashes())
            buffer.append(
                _Shard(
                    pa.concat_arrays([batch["key"][row_slice]]),
                    tokens.counts,
                    word_ids.astype(np.int32),
                    words,
                )
            )
            n_tokens = sum(len(chunk.tokens) + len(chunk.counts) for chunk in buffer)
            if (
                n_tokens >= _SHARD_TOKENS
                or sum(len(chunk.words) for chunk in buffer) >= _SHARD_WORDS
            ):
                yield flush_buffer()
                release_memory()
    if buffer:
        yield flush_buffer()
    release_memory()


def _split_by_range(words: np.ndarray, n_ranges: int) -> list[tuple[int, slice]]:
    """Split sorted word hashes by hash range, returning ``(range_id, slice)`` for each non-empty range."""
    range_ids, starts = np.unique(
        (words >> np.uint64(33)).astype(np.int64) * n_ranges >> 31, return_index=True
    )
    return list(zip(range_ids.tolist(), map(slice, starts, [*starts[1:], len(words)])))


def _compute_context_sums(shard: _Shard, dimensions: int, window: int) -> np.ndarray:
    sums = np.zeros(len(shard.words) * dimensions, np.int64)
    index_positions = _index_vector_positions(shard.words, dimensions)
    text_ids = np.repeat(np.arange(len(shard.counts), dtype=np.int32), shard.counts)
    for start in range(0, len(shard.tokens), _SUM_BATCH_SIZE):
        for distance in range(1, window + 1):
            batch_slice = slice(start, start + _SUM_BATCH_SIZE + distance)
            word_ids = shard.tokens[batch_slice].astype(np.int64)
            batch_text_ids = text_ids[batch_slice]
            same_text = batch_text_ids[distance:] == batch_text_ids[:-distance]
            left = word_ids[:-distance][same_text]
            right = word_ids[distance:][same_text]
            for sign, positions in zip(_INDEX_SIGNS, index_positions):
                np.add.at(sums, left * dimensions + positions[right], np.int64(sign))
                np.add.at(sums, right * dimensions + positions[left], np.int64(sign))
    return sums.reshape(-1, dimensions)


def _compute_word_vectors(
    words: np.ndarray, contexts: np.ndarray, common_direction: np.ndarray
) -> np.ndarray:
    index_vectors = np.zeros(contexts.shape)
    for sign, positions in zip(
        _INDEX_SIGNS, _index_vector_positions(words, len(common_direction))
    ):
        index_vectors[np.arange(len(words)), positions] += sign
    return _l2_normalize(
        _l2_normalize(
            contexts
            - np.outer((contexts * common_direction).sum(axis=1), common_direction)
        )
        + _l2_normalize(index_vectors)
    )


def _iter_pooled_features(
    vectors: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    offsets = counts_to_offsets(counts)
    for text_slice in bounded_slices(counts + 1, _SUM_BATCH_SIZE):
        yield _pool_vectors(
            vectors,
            tokens[offsets[text_slice.start] : offsets[text_slice.stop]],
            counts[text_slice],
        )


def _pool_vectors(
    vectors: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    text_ids = np.repeat(np.arange(len(counts)), counts)
    lags = np.arange(1, WINDOW + 1)
    text_starts = counts_to_offsets(counts)[text_ids]
    sums = [
        np.zeros((len(counts), width))
        for width in (vectors.shape[1], vectors.shape[1], WINDOW)
    ]
    for start in range(0, len(tokens), _POOL_BATCH_SIZE):
        positions = np.arange(start, min(start + _POOL_BATCH_SIZE, len(tokens)))
        token_vectors = vectors[tokens[positions]]
        lag_positions = positions[:, None] - lags
        cosines = np.einsum(
            "nd,nld->nl", token_vectors, vectors[tokens[lag_positions.clip(0)]]
        ) * (lag_positions >= text_starts[positions, None])
        segment_starts = np.flatnonzero(change_mask(text_ids[positions]))
        for total, values in zip(
            sums, (token_vectors, np.square(token_vectors, dtype=np.float64), cosines)
        ):
            total[text_ids[positions[segment_starts]]] += np.add.reduceat(
                values.astype(np.float64), segment_starts
            )
    mean, mean_square, mean_cosines = (
        total / np.maximum(counts, 1)[:, None] for total in sums
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0).round(12))
    return np.column_stack([mean, std, np.linalg.norm(mean, axis=1), mean_cosines])


def _index_vector_positions(words: np.ndarray, dimensions: int) -> np.ndarray:
    hashes = mix_hashes(words + np.arange(len(_INDEX_SIGNS), dtype=np.uint64)[:, None])
    return (hashes % np.uint64(dimensions)).astype(np.int16)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
