"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each benchmark item is split into sliding windows, and each window is a set of word shingles with their positions.
A document span that contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them (Chaudhuri, Ganti and Kaushik, ICDE 2006). Only that many are joined, choosing the
rarest in the corpus. Length and positional filters then prune most candidates (Xiao et al., WWW 2008), and
the rest are verified against the actual words.

The corpus is scanned once to count shingles and once to join. Only the words around a candidate are shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.frames import (
    join_with_defaults,
    text_digest,
    unique_column_name,
    coerce_text,
)
from loanbook.operators.joins import broadcast_if_small
from loanbook.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Long texts are scanned in overlapping chunks, which limits each row to roughly this many words.
_CHUNK_WORDS = 1024
# The prefilter bitmap has at most this many 64-bit rows, regardless of benchmark size.
_PREFILTER_ROWS = 1 << 21


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Match documents against a benchmark and add ``n_words``, ``hit_words`` and ``leaked_items`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. A window matches where at least a ``containment`` fraction of its
    shingles appear at the same relative positions; 1 requires an exact match. Matching ignores ASCII case.
    ``hit_words`` holds the sorted, zero-based positions of words in any match, and ``leaked_items`` the sorted ids.

    Null and empty texts have no words in either input. Duplicate items count once, and an item with a null id
    contributes to ``hit_words`` only. Duplicate documents get identical results, ties in shingle frequency don't
    affect the output, and an empty benchmark matches nothing. Other columns of either input may hold anything.
    """
    matches_df = _find_window_matches(
        documents, benchmark, text, window_words, shingle_words, containment
    )
    matched_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    findings_df = matches_df.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("leaked_items"),
    )
    with_counts_df = documents.withColumn(
        "n_words", F.size(_split_words(text)).cast("long")
    )
    return join_with_defaults(
        with_counts_df,
        text_digest(text),
        findings_df,
        hit_words=F.array(),
        leaked_items=F.array(),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    matches_df = _find_window_matches(
        documents, benchmark, text, window_words, shingle_words, containment
    )
    flag_col = unique_column_name(documents, "_leaks")
    findings_df = matches_df.select("digest", F.lit(True).alias(flag_col)).distinct()
    return (
        join_with_defaults(
            documents, text_digest(text), findings_df, **{flag_col: F.lit(False)}
        )
        .filter(~F.col(flag_col))
        .drop(flag_col)
    )


def _find_window_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Return the text ``digest``, ``item_id``, and ``start`` and ``end`` word offsets of each window match."""
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "shingles must fit in a window, and the containment must be above 0 and at most 1"
        )
    window_shingles_df = materialize(
        _build_window_shingles(benchmark, window_words, shingle_words, containment)
    )
    # An item shorter than a shingle forms a single shingle, so the corpus is also shingled at that width.
    widths = (
        window_shingles_df.select(F.least(F.size("window"), F.lit(shingle_words)))
        .distinct()
        .collect()
    )
    corpus_shingles_df = _build_corpus_shingles(
        documents, text, window_words, [width for (width,) in widths] or [shingle_words]
    )
    prefixes_df = materialize(
        _select_prefix_shingles(window_shingles_df, corpus_shingles_df)
    )

    words_before = F.least(F.col("position"), F.lit(window_words - 1))
    context = F.slice(
        "piece", F.col("position") - words_before + 1, words_before + window_words
    )
    probes_df = _prefilter_shingles(corpus_shingles_df, prefixes_df).select(
        "digest",
        "shingle",
        (F.col("piece_start") + F.col("position")).alias("position"),
        words_before.alias("before"),
        context.alias("context"),
    )
    window_length = F.size("window")
    window_offset = F.col("before") - F.col("place")
    length_filter = F.size("context") >= window_length
    position_filter = (window_offset >= 0) & (
        window_offset + window_length <= F.size("context")
    )

    def shingle_matches(offset: Column) -> Column:
        width = F.least(window_length, F.lit(shingle_words))
        return F.slice("window", offset + 1, width) == F.slice(
            "context", window_offset + offset + 1, width
        )

    meets_threshold = F.size(
        F.filter(F.sequence(F.lit(0), F.col("n_shingles") - 1), shingle_matches)
    ) >= F.col("needed")
    start = F.col("position") - F.col("place")
    return (
        probes_df.join(broadcast_if_small(prefixes_df), "shingle")
        .filter(F.when(length_filter & position_filter, meets_threshold))
        .select(
            "digest",
            "item_id",
            start.alias("start"),
            (start + window_length).alias("end"),
        )
    )


def _split_words(text: str) -> Column:
    # Splitting on a literal space avoids a regex, which is several times slower per character.
    normalized = F.translate(
        coerce_text(text),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    return F.xxhash64(
        *(F.get(words_col, F.col(position_col) + offset) for offset in range(width))
    )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one ``shingle`` row per item, distinct ``window`` and offset (``place``) within the window."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        benchmark.select("item_id", _split_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
        .withColumn(
            "n_shingles", F.greatest(F.size("window") - shingle_words + 1, F.lit(1))
        )
        .withColumn("needed", F.ceil(F.round(F.col("n_shingles") * containment, 9)))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .withColumn("shingle", _hash_shingle("window", "place", shingle_words))
    )


def _build_corpus_shingles(
    documents: DataFrame, text: str, window_words: int, widths: list[int]
) -> DataFrame:
    """Return one ``shingle`` row per text chunk (``piece``), ``position`` within the chunk and shingle width."""

    def build_chunk(start: Column) -> Column:
        words = F.slice("words", start + 1, _CHUNK_WORDS + window_words - 1)
        return F.struct(start.alias("piece_start"), words.alias("piece"))

    chunks = F.transform(
        F.sequence(F.lit(0), F.size("words"), F.lit(_CHUNK_WORDS)), build_chunk
    )
    hashes = [_hash_shingle("piece", "position", width) for width in widths]
    return (
        documents.select(
            text_digest(text).alias("digest"), _split_words(text).alias("words")
        )
        .select("digest", F.inline(chunks))
        .select("*", F.posexplode("piece").alias("position", "word"))
        .withColumn(
            "shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
        )
    )


def _prefilter_shingles(shingles_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Keep the shingles in ``targets_df``, plus some false positives, using a broadcast bitmap to avoid a shuffle."""
    row_index = F.shiftrightunsigned("shingle", 6).bitwiseAND(_PREFILTER_ROWS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("shingle").bitwiseAND(63).cast("int")
    )
    bitmap_df = targets_df.groupBy(row_index.alias("sieve_row")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    join_condition = (row_index == F.col("sieve_row")) & (
        F.col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return shingles_df.join(F.broadcast(bitmap_df), join_condition, "left_semi")


def _select_prefix_shingles(
    window_shingles_df: DataFrame, corpus_shingles_df: DataFrame
) -> DataFrame:
    """Select each window's prefix: its rarest shingles in the corpus, just enough to guarantee no false negatives."""
    counts_df = (
        _prefilter_shingles(
            corpus_shingles_df.filter(F.col("position") < _CHUNK_WORDS),
            window_shingles_df,
        )
        .groupBy("shingle")
        .count()
    )
    rarity_window = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("count"), "shingle", "place"
    )
    ranked_df = window_shingles_df.join(counts_df, "shingle", "left").withColumn(
        "rarity", F.row_number().over(rarity_window)
    )
    in_prefix = F.col("rarity") <= F.col("n_shingles") - F.col("needed") + 1
    return ranked_df.filter(in_prefix & F.col("count").isNotNull()).select(
        *window_shingles_df.columns
    )
