"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on texts with labelled spans. When only document-level labels are available,
:func:`spans_from_labels` derives the spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import crf
from loanbook.llm.arrays import bounded_slices, counts_to_offsets, iter_text_chunks
from loanbook.llm.frames import (
    WORD,
    join_with_defaults,
    text_digest,
    extract_matches,
    unique_column_name,
    coerce_text,
    with_struct_fields,
)
from loanbook.llm.tokens import Tokens
from loanbook.llm.training import bounded_sample
from loanbook.operators.joins import broadcast_if_small
from loanbook.sources.scratch import materialize

SAMPLE_CHARS = 6_000_000
THRESHOLD = 0.5

# Prefix lengths used as stems: words with a common prefix pool their evidence.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_CHARS_PER_STEP = 20_000
_STEPS = 600
# Scores are rounded because their trailing digits depend on the other texts in the chunk.
_DIGITS = 10
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("toxic_spans", pa.list_(pa.struct([*_SPAN_TYPE, ("score", pa.float64())]))),
    ]
)


def build_toxic_lexicon(labelled: DataFrame, min_precision: float = 0.8) -> DataFrame:
    """Return one row per ``word`` that is predictive of ``label`` 1, using counts from all labelled texts.

    A word qualifies if at least the fraction ``min_precision`` of its occurrences are in toxic texts, and the word
    or its stem passes a likelihood-ratio test corrected for vocabulary size. Toxic occurrences with the same
    preceding word count once, so rare words in a heavily duplicated toxic text don't qualify.
    """
    is_toxic = F.col("label") == 1
    previous_words = F.slice(F.array_prepend("words", ""), 1, F.size("words"))
    word_counts = materialize(
        labelled.select(
            "label", extract_matches(F.lower(coerce_text("text")), WORD).alias("words")
        )
        .select(
            "label",
            F.inline(
                F.arrays_zip(
                    F.col("words").alias("word"), previous_words.alias("before")
                )
            ),
        )
        .groupBy("word", F.when(is_toxic, F.xxhash64("before")).alias("toxic_context"))
        .agg(F.count_if(~is_toxic).alias("clean"))
        .groupBy("word")
        .agg(F.count("toxic_context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    n_words, total_toxic, total_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return word_counts.select("word").limit(0)

    def log_likelihood_term(count_column: str, class_total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            class_total / (total_toxic + total_clean)
        )
        return F.coalesce(
            F.col(count_column) * F.ln(F.col(count_column) / expected), F.lit(0.0)
        )

    meets_precision = F.col("toxic") >= min_precision * (
        F.col("toxic") + F.col("clean")
    )
    stems = (
        F.concat(F.left("word", F.lit(length)), F.lit(f"-{length}"))
        for length in _STEM_LENGTHS
    )
    with_cues = word_counts.withColumn("cue", F.explode(F.array("word", *stems)))
    significant_cues = (
        with_cues.groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(meets_precision)
        .select(
            "cue",
            (
                log_likelihood_term("toxic", total_toxic)
                + log_likelihood_term("clean", total_clean)
            ).alias("evidence"),
        )
        .filter(F.col("evidence") > float(np.log(n_words)))
    )
    return materialize(
        with_cues.filter(meets_precision)
        .join(significant_cues, "cue", "left_semi")
        .select("word")
        .distinct()
    )


def spans_from_labels(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each ``text`` with its ``spans``: empty for ``label`` 0, and the lexicon matches for ``label`` 1.

    The lexicon is joined to the texts' words, so it can be arbitrarily large.
    """

    @F.arrow_udf("array<long>")
    def hash_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                tokens = Tokens(chunk.to_pylist())
                yield pa.ListArray.from_arrays(
                    counts_to_offsets(tokens.counts), tokens.hashes().view(np.int64)
                )

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def find_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
        spans = []
        hit_hashes = np.unique(hits.flatten().to_numpy()).view(np.uint64)
        for chunk in iter_text_chunks(texts):
            tokens = Tokens(chunk.to_pylist())
            chunk_spans = [[] for _ in range(len(chunk))]
            for text_id, _, start, end in tokens.runs(
                np.isin(tokens.hashes(), hit_hashes)
            ):
                chunk_spans[text_id].append((start, end))
            spans += chunk_spans
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    is_toxic = F.col("label") == 1
    digest = text_digest("text")
    lexicon_tokens = materialize(
        lexicon.select(F.explode(hash_tokens(coerce_text("word"))).alias("token"))
    )
    toxic_texts = labelled.filter(is_toxic).select(
        digest.alias("digest"), hash_tokens(coerce_text("text")).alias("tokens")
    )
    hits = (
        toxic_texts.select(
            "digest", F.explode(F.array_distinct("tokens")).alias("token")
        )
        .join(broadcast_if_small(lexicon_tokens), "token", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("token").alias("hits"))
    )
    with_hits = join_with_defaults(
        labelled.select("text", "label"), digest, hits, hits=F.array()
    )
    return with_hits.select(
        "text",
        find_spans(F.when(is_toxic, coerce_text("text")).otherwise(""), "hits").alias(
            "spans"
        ),
    )


def fit_tagger(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> crf.CRFModel:
    """Fit the CRF on a DataFrame of ``text`` and toxic ``spans``, each with a ``start`` and ``end`` in code points.

    Training samples whole texts up to ``sample_chars`` characters in total, half reserved for texts with spans.
    Rows are deduplicated and null spans are treated as empty. A model trained without spans tags nothing as toxic.
    """
    examples = labelled.select(
        coerce_text("text").alias("text"), F.coalesce("spans", F.array()).alias("spans")
    )
    sampled = bounded_sample(
        examples, F.length("text") + 1, sample_chars // 2, by=F.size("spans") > 0
    )
    rows = sorted(
        sampled.select(F.xxhash64("text", "spans"), "text", "spans").collect()
    )

    def build_batch(batch_slice: slice) -> crf.LabelledBatch:
        tokens = Tokens([row.text for row in rows[batch_slice]])
        tags = tokens.tags_from(
            [
                [(1, span.start, span.end) for span in row.spans]
                for row in rows[batch_slice]
            ]
        )
        return crf.LabelledBatch(_extract_features(tokens), tags, tokens.counts)

    batch_slices = bounded_slices(
        np.array([len(row.text) for row in rows]), _CHARS_PER_STEP
    )
    return crf.fit(map(build_batch, batch_slices), n_tags=2, steps=_STEPS)


def score_toxicity(
    documents: DataFrame, tagger: crf.CRFModel, text: str = "text"
) -> DataFrame:
    """Add each text's ``score`` from 0 to 1, and its ``toxic_spans`` with offsets and per-span scores.

    A span is a run of tokens whose marginal probability of being toxic is at least 0.5. The score is
    one minus the product of ``1 - marginal ** 2`` over all tokens. Squaring stops many small probabilities
    from accumulating in a long, clean text, while a single high-confidence token still gives a high score.

    Null, empty and other texts without words score 0. Only the text is read, so duplicate rows get identical
    results and other columns are unconstrained. Empty input gives empty output.
    """
    return with_struct_fields(
        documents, _apply_tagger(tagger, text), _RESULT_TYPE.names
    )


def drop_toxic(
    documents: DataFrame,
    tagger: crf.CRFModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose :func:`score_toxicity` score is at or above ``threshold``, leaving the rest unchanged."""
    score_column = unique_column_name(documents, "_score")
    scored = documents.withColumn(score_column, _apply_tagger(tagger, text).score)
    return scored.filter(F.col(score_column) < threshold).drop(score_column)


def _apply_tagger(tagger: crf.CRFModel, text: str) -> Column:
    # The model is serialized in the UDF closure. Its size is bounded by the training sample size.
    @F.arrow_udf(
        "score double, toxic_spans array<struct<start: long, end: long, score: double>>"
    )
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield pa.array(_tag_texts(chunk.to_pylist(), tagger), _RESULT_TYPE)

    return tag(coerce_text(text))


def _tag_texts(texts: list[str], tagger: crf.CRFModel) -> list[tuple]:
    tokens = Tokens(texts)
    marginals, _ = crf.forward_backward(
        tagger.emissions(_extract_features(tokens)), tagger.transitions, tokens.counts
    )
    toxic_probs = marginals[:, 1].clip(0, 1 - 1e-12)
    scores = np.abs(
        np.expm1(np.bincount(tokens.owner, np.log1p(-(toxic_probs**2)), len(texts)))
    ).round(_DIGITS)
    spans = [[] for _ in texts]
    for text_id, token_slice, start, end in tokens.runs(toxic_probs >= THRESHOLD):
        spans[text_id].append(
            (start, end, toxic_probs[token_slice].max().round(_DIGITS))
        )
    return list(zip(scores, spans))


def _extract_features(tokens: Tokens) -> np.ndarray:
    words = tokens.hashes()
    stems = map(tokens.prefix_hashes, _STEM_LENGTHS)
    return crf.stack_feature_hashes(
        words, *stems, tokens.shifted(words, -1), tokens.shifted(words, 1)
    )
