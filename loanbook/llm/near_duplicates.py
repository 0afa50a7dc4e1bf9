"""Near-duplicate clustering with weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Texts with a matching signature band share an LSH bucket. Buckets are never capped or expanded into
pairs. Each text is first compared with the centres of its buckets, which resolves a group of duplicates
of any size in linear time. Each text left outside a centre's cluster is then compared with all other
members of that bucket. The resulting clusters are the same as if every candidate pair were verified.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import arrays
from loanbook.llm.frames import text_digest, unique_column_name, coerce_text
from loanbook.llm.shingle_weights import compute_tfidf_vectors
from loanbook.llm.weighted_sampling import band_hashes, weighted_samples
from loanbook.operators.components import connected_components
from loanbook.operators.joins import broadcast_if_small, lookup
from loanbook.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 20
BAND_SAMPLES = 5
# Document frequency floor: shingles in less than this fraction of the texts all get the same IDF.
RARE_SHARE = 0.05
# Comparisons are partitioned into tiles with about this many shingles on each side.
TILE_SHINGLES = 200_000

# Weights are single-precision, so a similarity of exactly the threshold may come out this much lower.
_FLOAT_TOLERANCE = 1e-6


def find_duplicate_clusters(
    documents: DataFrame,
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    band_samples: int = BAND_SAMPLES,
    tile_shingles: int = TILE_SHINGLES,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Return each document's ``doc_id``, text ``digest``, cluster ``class_id``, ``class_size`` and ``keep`` flag.

    Two texts share an edge if the weighted Jaccard similarity of their lower-cased word shingles is at
    least ``threshold``, and clusters are the connected components. With the default bands, the false negative
    rate is 1 in 2,800 at similarity 0.8 and 1 in 57 million at 0.9. The row with the smallest id is kept, and
    its id becomes the cluster id.

    Only shingles in more than a ``rare_share`` fraction of the distinct texts are down-weighted by frequency.
    At 0, edits would gain weight as the corpus grows, and a text's own words would lose weight with each
    near duplicate, making the largest clusters the hardest to find.

    A text shorter than a shingle counts as one shingle. Null and empty texts are duplicates of each other;
    other texts without words only match exactly. Null ids sort last, and ties on id are broken so that exactly
    one row is kept. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_samples) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles and bands can't be empty"
        )
    if not 0 <= rare_share <= 1:
        raise ValueError(
            "the share of texts up to which a shingle is rare must be from 0 to 1"
        )
    min_similarity = threshold - _FLOAT_TOLERANCE
    texts = documents.select(
        "doc_id",
        text_digest(text_col).alias("digest"),
        coerce_text(text_col).alias("text"),
    )
    with_row_ids = texts.withColumns(
        {"n_chars": F.length("text"), "row": F.monotonically_increasing_id()}
    )
    rows = materialize(with_row_ids.drop("text"))
    n_texts, n_chars = (
        rows.select("digest", "n_chars")
        .distinct()
        .agg(F.count("*"), F.sum("n_chars"))
        .first()
    )
    vectors = materialize(
        compute_tfidf_vectors(
            texts.drop("doc_id"),
            n_texts,
            n_chars or 0,
            shingle_words,
            min_similarity,
            rare_share,
        )
    )
    labels = _compute_cluster_labels(
        vectors, _buckets(vectors, bands, band_samples), min_similarity, tile_shingles
    )

    members = _with_cluster_labels(rows, labels)
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "row")
    clusters = members.groupBy("label").agg(
        F.min(sort_key).alias("head"), F.count("*").alias("class_size")
    )
    keep = F.col("row") == F.col("head.row")
    return lookup(members, clusters, "label").select(
        "doc_id",
        "digest",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        keep.alias("keep"),
    )


def drop_duplicates(
    documents: DataFrame, clusters: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return the one row per cluster that :func:`find_duplicate_clusters` marked to keep, unchanged.

    Only rows with duplicates are looked up. Ties on both id and text are broken by a hash of the full row.
    """
    key_col = unique_column_name(documents, "_identity")
    struct_col = unique_column_name(documents, "_verdict")
    key_stats = F.struct(F.max("keep").alias("keep"), F.count("*").alias("rows")).alias(
        struct_col
    )
    duplicate_keys = (
        clusters.where("class_size > 1")
        .groupBy(F.struct("doc_id", "digest").alias(key_col))
        .agg(key_stats)
    )
    excluded_keys = materialize(
        duplicate_keys.where(~F.col(struct_col).keep | (F.col(struct_col).rows > 1))
    )
    keyed = documents.withColumn(
        key_col, F.struct("doc_id", text_digest(text_col).alias("digest"))
    )
    deduplicated = keyed.join(
        broadcast_if_small(excluded_keys.select(key_col)), key_col, "left_anti"
    ).drop(key_col)
    tied_keys = excluded_keys.where(F.col(struct_col).keep).select(key_col)
    if tied_keys.isEmpty():
        return deduplicated
    tied_rows = keyed.join(broadcast_if_small(tied_keys), key_col, "left_semi").select(
        key_col, F.struct("*").alias(struct_col)
    )
    resolved_ties = tied_rows.groupBy(key_col).agg(
        F.min_by(struct_col, F.xxhash64(F.col(struct_col).cast("string"))).alias(
            struct_col
        )
    )
    return deduplicated.union(resolved_ties.select(f"{struct_col}.*").drop(key_col))


def _buckets(vectors: DataFrame, bands: int, band_samples: int) -> DataFrame:
    """Return the members of each LSH bucket except its ``centre``, the one with the lowest private weight fraction."""

    @F.arrow_udf("array<long>")
    def compute_band_hashes(
        packed_keys: pa.Array, packed_weights: pa.Array
    ) -> pa.Array:
        keys, sizes = arrays.unpack_binary(packed_keys, np.uint64)
        weights, _ = arrays.unpack_binary(packed_weights, np.float32)
        hashes = band_hashes(
            weighted_samples(keys, weights, sizes, bands * band_samples), bands
        )
        return pa.array(list(hashes), pa.list_(pa.int64()))

    bucketed = vectors.withColumn(
        "bucket", F.explode_outer(compute_band_hashes("keys", "weights"))
    )
    entries = materialize(
        bucketed.select(
            "digest", "size", "total", "private", F.hex("bucket").alias("bucket")
        )
    )
    sort_key = F.struct(F.col("private") / F.col("total"), "digest", "size")
    centres = entries.groupBy("bucket").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("members")
    )
    shared_buckets = centres.where("members > 1").selectExpr(
        "bucket", "best.digest AS centre", "best.size AS centre_size"
    )
    return materialize(
        lookup(entries, shared_buckets, "bucket").where("digest != centre")
    )


def _compute_cluster_labels(
    vectors: DataFrame, buckets: DataFrame, min_similarity: float, tile_shingles: int
) -> DataFrame:
    """Return the cluster ``label`` of each ``digest`` that has at least one near duplicate."""

    def make_member(digest_col: str, size_col: str, is_probe: bool) -> Column:
        return F.struct(
            F.col(digest_col).alias("digest"),
            F.col(size_col).alias("size"),
            F.lit(is_probe).alias("probes"),
        )

    pair = F.array(
        make_member("centre", "centre_size", True), make_member("digest", "size", False)
    )
    centre_groups = buckets.select(
        F.col("centre").alias("group"), F.inline(pair)
    ).distinct()
    edges = _verify_candidates(
        materialize(centre_groups.withColumn("label", F.col("digest"))),
        vectors,
        min_similarity,
        tile_shingles,
    )
    labels = _label_components(edges)

    centre_labels = labels.toDF("centre", "centre_label")
    labelled = lookup(
        _with_cluster_labels(buckets, labels), centre_labels, "centre", "left"
    )
    members = materialize(
        labelled.withColumn(
            "strays", F.col("label") != F.coalesce("centre_label", "centre")
        )
    )
    # Both texts' private weights lower their similarity, which bounds the private weight a match can have.
    max_private_weight = (F.col("total") - F.col("private")) / min_similarity - F.col(
        "total"
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min("label") != F.max("label")).alias("is_divided"),
            F.max(F.when(F.col("strays"), max_private_weight)).alias("most_room"),
            F.min("private").alias("least_private"),
        )
        .where("is_divided AND most_room >= least_private")
    )
    is_probe = (F.col("strays") & (max_private_weight >= F.col("least_private"))).alias(
        "probes"
    )
    unresolved_members = lookup(members, unresolved_buckets, "bucket")
    candidates = materialize(
        unresolved_members.select(
            F.col("bucket").alias("group"), "digest", "size", is_probe, "label"
        )
    )
    if candidates.isEmpty():
        return labels
    extra_edges = _verify_candidates(candidates, vectors, min_similarity, tile_shingles)
    return (
        labels
        if extra_edges.isEmpty()
        else _label_components(edges.unionByName(extra_edges))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialize(
            connected_components(edges).selectExpr("node digest", "group_id label")
        )
    )


def _with_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(df, labels, "digest", "left").withColumn(
        "label", F.coalesce("label", "digest")
    )


def _verify_candidates(
    members: DataFrame, vectors: DataFrame, min_similarity: float, tile_shingles: int
) -> DataFrame:
    """Return enough edges to connect each probe to all similar members of its ``group`` with a different label.

    Each group is partitioned into a grid, with the members flagged ``probes`` hashed to rows and all members
    hashed to columns, so tiles stay small regardless of group size.
    """

    def count_tiles(size: Column) -> Column:
        return F.greatest(F.ceil(F.sum(size) / tile_shingles), F.lit(1))

    grids = members.groupBy("group").agg(
        count_tiles(F.when(F.col("probes"), F.col("size"))).alias("lines"),
        count_tiles(F.col("size")).alias("columns"),
    )
    n_rows, n_cols = F.col("lines"), F.col("columns")
    grid_row = F.pmod(F.hash("digest"), n_rows)
    grid_col = F.pmod(F.xxhash64("digest"), n_cols)
    row_tiles = F.sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1)
    col_tiles = F.sequence(grid_col, n_rows * n_cols - 1, n_cols)
    tile_ids = F.when(F.col("probes"), F.array_union(row_tiles, col_tiles)).otherwise(
        col_tiles
    )
    in_grid_row = F.col("tile").between(grid_row * n_cols, (grid_row + 1) * n_cols - 1)
    tiled = (
        lookup(members, grids, "group")
        .withColumn("tile", F.explode(tile_ids))
        .select(
            "group",
            "tile",
            "digest",
            "label",
            (F.col("probes") & in_grid_row).alias("probes"),
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_similarity)

    with_vectors = lookup(tiled, vectors.drop("size"), "digest")
    return materialize(
        with_vectors.groupBy("group", "tile").applyInArrow(
            verify_tile, "left string, right string"
        )
    )


def _find_tile_edges(tile: pa.Table, min_similarity: float) -> pa.Table:
    keys, sizes = arrays.unpack_binary(tile["keys"], np.uint64)
    weights = arrays.unpack_binary(tile["weights"], np.float32)[0]
    offsets = arrays.counts_to_offsets(sizes)
    shingle_ids, unique_keys = pd.factorize(keys)
    total_weights = tile["total"].to_numpy()
    labels = pd.factorize(tile["label"].to_numpy())[0]
    shared_weights = total_weights - tile["private"].to_numpy()
    probe_weights = np.zeros(len(unique_keys), np.float32)
    left = []
    right = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        # Weighted intersection (sum of element-wise minima) required to reach the similarity threshold.
        min_overlap = (total_weights + total_weights[probe]) * (
            min_similarity / (1 + min_similarity)
        )
        candidates = np.flatnonzero(
            (labels != labels[probe])
            & (np.minimum(shared_weights, shared_weights[probe]) >= min_overlap)
        )
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_positions = arrays.concat_ranges(
            offsets[candidates], sizes[candidates]
        )
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[shingle_ids[candidate_positions]],
            weights[candidate_positions],
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights,
            arrays.counts_to_offsets(sizes[candidates])[:-1],
            dtype=np.float64,
        )
        matches = candidates[overlap >= min_overlap[candidates]]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[probe]
        left += [probe] * len(first_indices)
        right += matches[first_indices].tolist()
    endpoints = {"left": left, "right": right}
    return pa.table(
        {
            name: tile["digest"].take(np.array(indices, np.int64))
            for name, indices in endpoints.items()
        }
    )
