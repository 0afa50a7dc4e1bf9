"""Tests for random-indexing vectors, the quality classifier and training data selection."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.llm.quality import fit_quality, score_quality
from loanbook.llm.random_indexing import pool_text_vectors, fit_word_vectors
from loanbook.llm.training import bounded_sample, join_labels
from tests.llm.support import (
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
    run_on_edge_cases,
)
from tests.support.costs import costs
from tests.support.rows import create_df

LABELLED_SCHEMA = "text string, label int"


def examples(seed: int, count: int, wrong: float = 0) -> list[tuple[str, int]]:
    rng = Random(seed)

    def generate_example(kind: int) -> tuple[str, int]:
        text = generate_text(rng, rng.randint(30, 80))
        low_quality_texts = {
            0: text.replace(" ", " | "),
            1: f"{generate_text(rng, 1)} " * 40,
        }
        return low_quality_texts.get(kind, text), int(
            (kind not in low_quality_texts) != (rng.random() < wrong)
        )

    return [generate_example(i % 5) for i in range(count)]


@pytest.fixture(scope="module")
def vectors(spark):
    return fit_word_vectors(
        add_conflicting_columns(
            corpus(spark, [None, *(text for text, _ in examples(1, 300))])
        )
    )


@pytest.fixture(scope="module")
def model(spark, vectors):
    return fit_quality(
        create_df(spark, LABELLED_SCHEMA, [*examples(1, 300), (None, 0), ("ka", None)]),
        vectors,
    )


def collect_scores_and_labels(spark, model, held_out) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = zip(*held_out)
    return np.array(
        column(score_quality(corpus(spark, texts), model), "score")
    ), np.array(labels)


def collect_mean_vectors(spark, texts: list[str], vectors) -> np.ndarray:
    texts_df = corpus(spark, texts).withColumnRenamed("doc_id", "key")
    dimensions = len(vectors.common)
    means_df = pool_text_vectors(
        texts_df,
        vectors,
        lambda features: pa.array(features[:, :dimensions].tolist()),
        "array<double>",
    )
    return np.array(means_df.toArrow().sort_by("key")["value"].to_pylist())


def test_words_in_similar_contexts_have_similar_vectors_regardless_of_partitioning(
    spark,
):
    rng = Random(2)
    texts = [generate_text(rng, 60) for _ in range(50)]
    texts += ["one red cat ran off", "one red dog ran off", "we ate pie at noon"]
    vectors = fit_word_vectors(corpus(spark, texts), dimensions=64)
    cat, dog, pie = collect_mean_vectors(spark, ["cat", "dog", "pie"], vectors)
    assert cat @ dog > abs(cat @ pie) + 0.2
    words = " ".join(texts).split()
    refitted_vectors = fit_word_vectors(
        corpus(spark, texts).repartition(5), dimensions=64
    )
    assert np.array_equal(
        collect_mean_vectors(spark, [*words, "unseen"], vectors),
        collect_mean_vectors(spark, [*words, "unseen"], refitted_vectors),
    )


def test_vectors_are_independent_of_vocabulary_range_size(spark):
    texts = [text for text, _ in examples(8, 40)]
    words = [*sorted(set(" ".join(texts).split())), "unseen"]
    documents_df = corpus(spark, texts)
    single_range, multi_range = (
        fit_word_vectors(documents_df, range_bytes=size) for size in (1 << 20, 20)
    )
    assert np.array_equal(
        collect_mean_vectors(spark, words, single_range),
        collect_mean_vectors(spark, words, multi_range),
    )


def test_word_vectors_are_unique_in_large_vocabulary(spark):
    words = [f"w{i}" for i in range(40_000)]
    vectors = fit_word_vectors(corpus(spark, [" ".join(words)]))
    assert len(np.unique(collect_mean_vectors(spark, words, vectors), axis=0)) == len(
        words
    )


def test_broadcast_and_fetched_vectors_match(spark):
    texts = [text for text, _ in examples(9, 40)]
    without_broadcast, with_broadcast = (
        fit_word_vectors(corpus(spark, texts), widespread_words=count)
        for count in (0, 50)
    )
    assert np.array_equal(
        collect_mean_vectors(spark, [*texts, "unseen"], without_broadcast),
        collect_mean_vectors(spark, [*texts, "unseen"], with_broadcast),
    )


def test_scoring_does_not_shuffle_tokens_and_matches_multi_pass_scores(spark, model):
    rng = Random(10)
    training_words = " ".join(text for text, _ in examples(1, 300)).split()
    documents_df = corpus(
        spark, [" ".join(rng.choices(training_words, k=10_000)) for _ in range(12)]
    ).localCheckpoint()
    with costs(spark) as metrics:
        scores = score_quality(documents_df, model).select("doc_id", "score").collect()
    assert metrics["bytes_shuffled"] < 30_000
    multi_pass_scores = (
        score_quality(documents_df, model, one_pass_bytes=0)
        .select("doc_id", "score")
        .collect()
    )
    assert sorted(multi_pass_scores) == sorted(scores)


def test_classifier_is_accurate_on_held_out_texts(spark, model):
    scores, labels = collect_scores_and_labels(spark, model, examples(3, 200))
    assert ((scores >= 0.5) == labels).mean() >= 0.97


def test_temperature_scaling_calibrates_scores_on_noisy_labels(spark, vectors):
    noisy_model = fit_quality(
        create_df(spark, LABELLED_SCHEMA, examples(4, 600, wrong=0.2)), vectors
    )
    scores, labels = collect_scores_and_labels(
        spark, noisy_model, examples(5, 1000, wrong=0.2)
    )
    margins = np.log(scores / (1 - scores)) * (2 * labels - 1)
    fitted_loss, low_temp_loss, high_temp_loss = (
        np.logaddexp(0, -margins * factor).mean() for factor in (1, 2, 0.5)
    )
    assert fitted_loss < min(low_temp_loss, high_temp_loss)
    assert np.maximum(scores, 1 - scores).mean() == pytest.approx(
        ((scores >= 0.5) == labels).mean(), abs=0.08
    )


def test_scores_long_text_without_truncation(spark, model):
    high_quality_text = generate_text(Random(6), 20_000)
    scores, _ = collect_scores_and_labels(
        spark, model, [(high_quality_text, 1), (high_quality_text + " ka" * 300_000, 0)]
    )
    assert scores[0] > 0.5 > scores[1]


def test_untrained_model_returns_neutral_scores(spark):
    untrained_model = fit_quality(
        create_df(spark, LABELLED_SCHEMA, []), fit_word_vectors(corpus(spark, []))
    )
    assert column(
        score_quality(corpus(spark, ["ka lo", None]), untrained_model), "score"
    ) == [0.5, 0.5]


def test_handles_edge_case_rows(spark, model):
    scores = run_on_edge_cases(
        spark, lambda df: score_quality(df, model), "score", "ka lo"
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_join_labels_handles_null_duplicate_and_conflicting_labels(spark):
    labels_df = create_df(
        spark,
        "doc_id long, good int",
        [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1), (9, 1)],
    )
    labelled_df = join_labels(
        add_conflicting_columns(corpus(spark, ["a", None, "c"])),
        add_conflicting_columns(labels_df),
        "good",
    )
    assert sorted(labelled_df.collect()) == [("", 0), ("a", 1)]


def test_bounded_sample_fills_group_budgets_regardless_of_partitioning(spark):
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, examples(7, 500) + [("ka", 1)] * 100
    )
    samples = [
        sorted(
            bounded_sample(
                labelled_df.repartition(n), F.lit(1), 40, F.col("label")
            ).collect()
        )
        for n in (1, 5)
    ]
    assert (
        samples[0] == samples[1]
        and len(set(samples[0])) == 80
        and sum(row.label for row in samples[0]) == 40
    )
