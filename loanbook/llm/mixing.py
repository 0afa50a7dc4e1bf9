"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are reshuffled every epoch and packed into blocks with a fixed word count.
Slot ``i`` of the mix is assigned to the source whose cumulative weight interval contains the ``i``-th
van der Corput point, and a source's ``k``-th slot gets its ``k``-th block. As a result, both the whole mix
and every contiguous range of it match the target proportions to within a few blocks.

Planning uses only document sizes. Text is joined in last, and only on request.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import (
    text_digest,
    extract_matches,
    integer_divide,
    coerce_text,
)
from loanbook.operators.joins import broadcast_if_small, lookup
from loanbook.operators.partitioning import get_shuffle_partitions
from loanbook.operators.running import HOT_GROUP_ROWS, RunningWindow
from loanbook.sources.scratch import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 2048

_SPACE = r"\x20\x09-\x0D"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    :param sizes: each input ``row``, with its ``doc_id``, ``source``, text ``digest`` and ``size``
    :param sources: each ``source``, with its ``source_size``, ``weight`` and ``target``
    :param pieces: document chunks by ``slot`` and ``position``, each ``n_words`` of a ``row`` from ``first_word``
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and the words ``taken`` from it over all epochs."""
        taken_df = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        usage_df = (
            _join_sources(self.sizes, self.sources)
            .join(taken_df, "row", "left")
            .fillna({"taken": 0})
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, documents_df: DataFrame) -> DataFrame:
        """Return the text chunks of the planned ``documents_df``. Sort by ``slot`` and ``position`` for mix order."""
        chunk_struct = F.struct(
            "slot", "position", "source", "epoch", "first_word", "n_words", "size"
        )
        chunks_df = self.pieces.groupBy("row", "doc_id", "digest").agg(
            F.collect_list(chunk_struct).alias("cuts")
        )
        join_key = F.concat_ws(":", "digest", "doc_id").alias("identity")
        planned_df = chunks_df.select(join_key, "doc_id", "cuts")
        texts_df = documents_df.select(
            "doc_id",
            text_digest("text").alias("digest"),
            coerce_text("text").alias("text"),
        )
        distinct_df = texts_df.groupBy(join_key).agg(
            F.first("text").alias("text"), (F.count("*") > 1).alias("repeats")
        )
        # The join reuses the aggregation's partitioning. Only duplicate rows' texts are reshuffled, to split hot keys.
        unique_df = distinct_df.filter("NOT repeats")
        duplicated_df = distinct_df.filter("repeats")
        joined_df = planned_df.join(unique_df, "identity").unionByName(
            lookup(planned_df, duplicated_df, "identity")
        )

        def with_text(chunk: Column) -> Column:
            sliced_text = F.array_join(
                F.slice(
                    "words", chunk.first_word.cast("int") + 1, chunk.n_words.cast("int")
                ),
                "",
            )
            return chunk.withField(
                "text",
                F.when(chunk.n_words == chunk.size, F.col("text")).otherwise(
                    sliced_text
                ),
            )

        has_partial_chunk = F.exists("cuts", lambda chunk: chunk.n_words < chunk.size)
        return (
            joined_df.withColumn(
                "words",
                F.when(
                    has_partial_chunk,
                    extract_matches(F.col("text"), f"[^{_SPACE}]+[{_SPACE}]*"),
                ),
            )
            .select("doc_id", F.inline(F.transform("cuts", with_text)))
            .select(
                "doc_id",
                "text",
                "source",
                "slot",
                "position",
                "epoch",
                "first_word",
                "n_words",
            )
        )


def plan_mix(
    documents_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of a table with ``doc_id``, ``source`` and ``text``.

    Words are split on ASCII whitespace. ``weights`` is either a mapping from source name to weight (0 for
    missing sources) or a list assigned round-robin to the sources in code point order. Each target is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed by weight. Targets are rounded
    to the nearest word, so a source's last block may be partial. Slots are ordered but not contiguous.

    The result is deterministic for the same rows and ``seed``, regardless of partitioning. Null is treated as
    a separate source and sorts last. Null and empty texts are never sampled, and long texts span many blocks.
    Duplicate rows and rows with null or duplicate ids are treated as ordinary documents. Other columns are
    ignored, and empty input yields an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_epochs < 1
        or block_words < 1
    ):
        raise ValueError(
            "weights and the share can't be negative, and epochs and blocks start at 1"
        )
    sizes_df = materialize(
        documents_df.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            text_digest("text").alias("digest"),
            F.regexp_count(coerce_text("text"), F.lit(f"[^{_SPACE}]+"))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sources_df = materialize(
        _compute_source_targets(sizes_df, weights, share, max_epochs, block_words)
    )
    slots_df = _build_schedule(sources_df)
    blocks_df = _pack_blocks(sizes_df, sources_df, block_words, seed)
    return MixPlan(
        sizes_df, sources_df, blocks_df.join(slots_df, ["source_number", "block"])
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the ``index``-th van der Corput point scaled by ``2 ** bits``, i.e. the bit-reversed index."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _compute_source_targets(
    sizes_df: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's word ``target``, rounded ``quota``, ``n_blocks`` and cumulative block count."""
    totals_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    window = RunningWindow(sliced=totals_df.count() > HOT_GROUP_ROWS)
    numbered_df = window.sums(
        totals_df, [], [F.asc_nulls_last("source")], source_number=F.lit(1)
    )
    weighted_df = numbered_df.withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_epochs}
    )
    total_words, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources reach their caps in this order. For each source, assume all earlier ones are capped
    # and divide the remaining words by the remaining weight. The true allocation rate is the largest of these ratios.
    weight, cap = F.col("weight"), F.col("cap")
    order_by = [cap / weight, "source_number"]
    cumulative_df = window.sums(
        weighted_df.filter(weight > 0), [], order_by, caps=cap, weights=weight
    )
    remaining_words = (total_words or 0) * float(share) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - weight), weight
    )
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )

    targets_df = (
        weighted_df.withColumn(
            "target", F.least(cap.cast("double"), weight * words_per_weight)
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "n_blocks", integer_divide(F.col("quota") + block_words - 1, block_words)
        )
    )
    return window.sums(
        targets_df.drop("cap"), [], ["source_number"], blocks_end=F.col("n_blocks")
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = (F.col("source_number") - 1) % len(weights)
        return F.get(
            F.lit([float(weight) for weight in weights]), weight_index.cast("int")
        )
    weight_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = F.lit(list(weight_by_name)).cast("array<string>")
    values = F.lit(list(weight_by_name.values())).cast("array<double>")
    fallback_weight = F.when(
        F.col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(names, values), F.col("source")),
        fallback_weight,
    )


def _join_sources(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(sources_df).withColumnRenamed("source", "name")
    return sizes_df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _build_schedule(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block``, its zero-based rank within that source.

    Scaled by ``2 ** bits``, the first ``2 ** bits`` points are a permutation of ``range(2 ** bits)``. With weights
    measured in blocks, each source therefore gets exactly its block count. Points past the last block are skipped.
    """
    spark = sources_df.sparkSession
    n_blocks, n_sources = sources_df.agg(
        F.coalesce(F.sum("n_blocks"), F.lit(0)), F.count("*")
    ).first()
    bits = max(n_blocks - 1, 1).bit_length()
    # Range join points to sources on equal-width bins, so a large source doesn't become a hot key.
    bin_width = max(1, n_blocks // (n_sources + 16 * get_shuffle_partitions(spark)))
    first_block = F.col("blocks_end") - F.col("n_blocks")
    last_block = F.col("blocks_end") - 1
    bins = F.explode(
        F.sequence(
            integer_divide(first_block, bin_width),
            integer_divide(last_block, bin_width),
        )
    )
    intervals_df = sources_df.filter(F.col("n_blocks") > 0).withColumn("cell", bins)
    slots_df = (
        spark.range(1 << bits)
        .select(
            F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
        )
        .withColumn("cell", integer_divide(F.col("point"), bin_width))
        .join(intervals_df, "cell")
        .filter(F.col("point").between(first_block, last_block))
        .select("source_number", "slot")
    )
    ranked_df = RunningWindow(sliced=True).sums(
        slots_df, ["source_number"], ["slot"], rank=F.lit(1)
    )
    return ranked_df.select("source_number", "slot", (F.col("rank") - 1).alias("block"))


def _pack_blocks(
    sizes_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's documents into blocks up to its quota, returning one row per chunk in each ``block``."""
    last_epoch = F.ceil(F.col("quota") / F.col("source_size")) - 1
    doc_epochs_df = (
        _join_sources(
            sizes_df.filter(F.col("size") > 0), sources_df.filter(F.col("quota") > 0)
        )
        .select(
            *sizes_df.columns,
            "source_number",
            "quota",
            F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "digest"))
    )
    offsets_df = RunningWindow(sliced=True).sums(
        doc_epochs_df, ["source_number"], ["epoch", "lot", "row"], end=F.col("size")
    )
    start = F.col("end") - F.col("size")
    end = F.least("end", "quota")
    spanned_blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    chunk_start = F.greatest(start, block_start)
    chunk_end = F.least(end, block_start + block_words)
    chunk_cols = {
        "position": chunk_start - block_start,
        "first_word": chunk_start - start,
        "n_words": chunk_end - chunk_start,
    }
    chunks_df = (
        offsets_df.filter(start < end)
        .withColumn("block", F.explode(spanned_blocks))
        .withColumns(chunk_cols)
    )
    return chunks_df.drop("quota", "lot", "end")
