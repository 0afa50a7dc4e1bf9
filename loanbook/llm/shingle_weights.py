"""TF-IDF weights for word shingles, using exact corpus-wide document frequencies.

One row per shingle would shuffle ten times the corpus size. Instead, texts are partitioned into blocks and
shingle hashes into ranges, both of bounded size. Each block sends each range one packed row of local
counts and receives one row of global counts. A shingle that occurs in every text adds only one entry
per block to its range.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays
from loanbook.llm.tokens import Tokens
from loanbook.operators.partitioning import get_shuffle_partitions

BLOCK_CHARS = 6_000_000

# A hash's high bits are implied by its range, so only these low-order bytes are shuffled.
_WORD_HASH_DTYPE = np.dtype((np.uint8, 6))
_DEDUP_CACHE_SIZE = 100_000


def compute_tfidf_vectors(
    texts: DataFrame,
    n_texts: int,
    n_chars: int,
    shingle_words: int,
    min_shared: float,
    doc_freq_floor: float,
) -> DataFrame:
    """Compute sparse TF-IDF vectors for a DataFrame of ``digest`` and ``text``.

    ``n_texts`` is the number of distinct texts and ``n_chars`` is their total length.

    A shingle's weight is its term frequency times ``1 + ln((1 + n_texts) / (1 + doc_freq))``, where ``doc_freq``
    is the number of texts containing it, floored at ``doc_freq_floor * n_texts``. A text shorter than
    ``shingle_words`` is treated as one shingle. Shingles unique to a text can never match, so they are merged
    into one entry without affecting any similarity. A text is dropped if shared shingles make up less than the
    fraction ``min_shared`` of its weight, since that fraction bounds its similarity to any other text.

    Returns one row per ``digest`` with the packed ``keys`` and ``weights``, their ``size``, and the ``total`` and
    ``private`` (unshared) weight.
    """
    n_blocks = max(
        get_shuffle_partitions(texts.sparkSession), ceil(n_chars / BLOCK_CHARS)
    )

    def count_local_frequencies(block: pa.Table) -> pa.Table:
        shingles = _ShingleIndex(block, shingle_words)
        range_ids = (shingles.keys >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(
            32
        )
        ranges, counts = np.unique(range_ids.astype(np.int64), return_counts=True)
        truncated_keys = shingles.keys.view(np.uint8).reshape(-1, 8)[
            :, : _WORD_HASH_DTYPE.itemsize
        ]
        packed_columns = {
            "keys": arrays.pack_binary(truncated_keys, counts),
            "holders": arrays.pack_binary(shingles.holders, counts),
        }
        return pa.table(
            {
                "range": ranges,
                "block": np.full(len(ranges), block["block"][0].as_py()),
                **packed_columns,
            }
        )

    def vectorize_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        doc_freqs, _ = arrays.unpack_binary(
            frequencies.sort_by("range")["holders"], np.float32
        )
        idf = 1 + np.log(
            (1 + n_texts) / (1 + np.maximum(doc_freqs, doc_freq_floor * n_texts))
        )
        vectors = _build_sparse_vectors(
            block["digest"],
            _ShingleIndex(block, shingle_words),
            doc_freqs,
            idf,
            min_shared,
        )
        arrays.release_memory()
        return vectors

    hashed_texts = (
        texts.mapInArrow(_hash_words, "digest string, words binary")
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
        .repartition(get_shuffle_partitions(texts.sparkSession), "block")
        .dropDuplicates(["block", "digest"])
    )
    local_freqs = hashed_texts.groupBy("block").applyInArrow(
        count_local_frequencies, "range long, block long, keys binary, holders binary"
    )
    global_freqs = local_freqs.groupBy("range").applyInArrow(
        _sum_document_frequencies, "range long, block long, holders binary"
    )
    schema = "digest string, keys binary, weights binary, size long, total double, private double"
    return (
        hashed_texts.groupBy("block")
        .cogroup(global_freqs.groupBy("block"))
        .applyInArrow(vectorize_block, schema)
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert texts to packed word hashes. Each task skips recently seen digests so duplicates don't skew a block."""
    seen_digests = set()
    for batch in batches:
        if len(seen_digests) > _DEDUP_CACHE_SIZE:
            seen_digests.clear()
        unseen_rows = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen_digests
        }
        seen_digests.update(unseen_rows)
        row_indices = np.fromiter(unseen_rows.values(), np.int64)
        for chunk_slice in arrays.bounded_slices(
            pc.binary_length(batch["text"]).to_numpy()[row_indices] + 1,
            arrays.CHUNK_BYTES,
        ):
            chunk = batch.take(row_indices[chunk_slice])
            tokens = Tokens(chunk["text"].to_pylist())
            word_hashes = arrays.pack_binary(
                tokens.hashes().astype(np.uint32), tokens.counts
            )
            yield pa.record_batch({"digest": chunk["digest"], "words": word_hashes})
        arrays.release_memory()


class _ShingleIndex:
    """An inverted index for one block: sorted distinct ``keys``, their document frequencies (``holders``) and postings.

    Each posting has a text index (``owner``), an index into ``keys`` (``key``) and a term frequency (``times``).
    """

    def __init__(self, block: pa.Table, shingle_words: int):
        word_hashes, counts = arrays.unpack_binary(block["words"], np.uint32)
        offsets = arrays.counts_to_offsets(np.maximum(counts, shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], counts)] = arrays.mix_hashes(
            word_hashes.astype(np.uint64)
        )
        n_shingles = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
        window_hashes = arrays.combine_hashes(
            *np.lib.stride_tricks.sliding_window_view(padded, shingle_words).T
        )
        keys = arrays.mix_hashes(
            window_hashes[arrays.concat_ranges(offsets[:-1], n_shingles)]
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        text_ids = arrays.counts_to_group_ids(n_shingles).astype(np.int32)[order]
        postings = np.flatnonzero(arrays.change_mask(keys, text_ids))
        is_new_key = arrays.change_mask(keys[postings])
        self.keys = keys[postings[is_new_key]]
        self.key = np.cumsum(is_new_key, dtype=np.int32) - 1
        self.owner = text_ids[postings]
        self.times = np.diff(postings, append=len(keys)).astype(np.float32)
        self.holders = np.bincount(self.key).astype(np.float32)


def _sum_document_frequencies(questions: pa.Table) -> pa.Table:
    truncated_keys, counts = arrays.unpack_binary(questions["keys"], _WORD_HASH_DTYPE)
    keys = (
        np.pad(truncated_keys, ((0, 0), (0, 8 - _WORD_HASH_DTYPE.itemsize)))
        .view(np.uint64)
        .ravel()
    )
    _, key_ids = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(
        key_ids, arrays.unpack_binary(questions["holders"], np.float32)[0]
    ).astype(np.float32)
    return questions.select(["range", "block"]).append_column(
        "holders", arrays.pack_binary(doc_freqs[key_ids], counts)
    )


def _build_sparse_vectors(
    digests: pa.ChunkedArray,
    shingles: _ShingleIndex,
    doc_freqs: np.ndarray,
    idf: np.ndarray,
    min_shared: float,
) -> pa.Table:
    weights = shingles.times * idf[shingles.key]
    is_shared = (doc_freqs > 1)[shingles.key]
    total_weight = np.bincount(shingles.owner, weights, len(digests)).astype(np.float64)
    private_weight = np.bincount(
        shingles.owner, weights * ~is_shared, len(digests)
    ).astype(np.float64)
    is_candidate = (total_weight > 0) & (
        total_weight - private_weight >= min_shared * total_weight
    )
    posting_mask = is_shared & is_candidate[shingles.owner]
    private_text_ids = np.flatnonzero(is_candidate & (private_weight > 0))

    private_keys = np.array(
        [int(digest[:16], 16) for digest in digests.take(private_text_ids).to_pylist()],
        np.uint64,
    )
    text_ids = np.concatenate([shingles.owner[posting_mask], private_text_ids])
    order = np.argsort(text_ids, kind="stable")
    sizes = np.bincount(text_ids, minlength=len(digests))[is_candidate]
    return pa.table(
        {
            "digest": digests.filter(is_candidate),
            "keys": arrays.pack_binary(
                np.concatenate(
                    [shingles.keys[shingles.key[posting_mask]], private_keys]
                )[order],
                sizes,
            ),
            "weights": arrays.pack_binary(
                np.concatenate(
                    [weights[posting_mask], private_weight[private_text_ids]],
                    dtype="f4",
                )[order],
                sizes,
            ),
            "size": sizes,
            "total": total_weight[is_candidate],
            "private": private_weight[is_candidate],
        }
    )
