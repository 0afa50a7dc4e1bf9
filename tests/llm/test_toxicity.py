"""Tests for the toxicity tagger on held-out texts. All insults are synthetic."""

from random import Random

import pytest

from loanbook.llm.toxicity import (
    drop_toxic,
    fit_tagger,
    score_toxicity,
    spans_from_labels,
    build_toxic_lexicon,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
    run_on_edge_cases,
)
from tests.support.rows import create_df, collect_records

INSULTS = ["blorg", "chudwig", "fyxx", "grawlix"]


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)

    def generate_example(label: int) -> tuple[str, int]:
        return (
            " ".join(
                [
                    generate_text(rng, 20),
                    *rng.sample(INSULTS, label),
                    generate_text(rng, 20),
                ]
            ),
            label,
        )

    return [generate_example(int(i % 5 == 0)) for i in range(count)]


@pytest.fixture(scope="module")
def labelled(spark):
    duplicates = [("ka quayside lo fyxx", 1)] * 50
    return create_df(
        spark,
        "text string, label int",
        [*examples(1, 400), *duplicates, (None, 0), ("", 1), ("ka", None)],
    )


@pytest.fixture(scope="module")
def lexicon(labelled):
    return build_toxic_lexicon(labelled)


@pytest.fixture(scope="module")
def tagger(labelled, lexicon):
    return fit_tagger(spans_from_labels(labelled, lexicon))


def test_lexicon_includes_insults_and_excludes_benign_words_from_duplicates(lexicon):
    assert sorted(row.word for row in lexicon.collect()) == INSULTS


def test_every_word_of_a_large_lexicon_is_tagged(spark):
    toxic_texts = [
        " ka ".join(f"blorg{row}x{position}" for position in range(100))
        for row in range(250)
    ]
    labelled_df = create_df(
        spark,
        "text string, label int",
        [*((text, 1) for text in toxic_texts), ("ka " * 100_000, 0)],
    )
    tagged_rows = spans_from_labels(
        labelled_df, build_toxic_lexicon(labelled_df)
    ).collect()
    tagged_words = {
        row.text[span.start : span.end] for row in tagged_rows for span in row.spans
    }
    assert len(tagged_words) == 25_000 and all(
        word.startswith("blorg") for word in tagged_words
    )


def test_predicts_labels_and_toxic_spans_for_held_out_texts(spark, tagger):
    held_out = dict(examples(2, 100))
    for row in collect_records(
        score_toxicity(
            corpus(spark, [f"\U0001f600 {text.upper()}" for text in held_out]), tagger
        )
    ):
        words = row["text"].lower().split()
        assert (row["score"] >= 0.5) == held_out[" ".join(words[1:])]
        tagged_words = [
            row["text"][span["start"] : span["end"]].lower()
            for span in row["toxic_spans"]
        ]
        assert tagged_words == [word for word in words if word in INSULTS]


def test_keeps_clean_long_text_and_drops_one_with_trailing_insult(spark, tagger):
    long_text = generate_text(Random(3), 200_000)
    documents_df = add_conflicting_columns(
        corpus(spark, [long_text, f"{long_text} blorg", None])
    )
    clean_df = drop_toxic(documents_df, tagger)
    assert (
        column(clean_df, "doc_id") == [0, 2]
        and clean_df.columns == documents_df.columns
    )


def test_learns_multi_word_spans_from_labelled_tokens(spark):
    rng = Random(4)
    phrase_examples = [
        (f"ka go far away {generate_text(rng, 9)}", [{"start": 3, "end": 14}])
        for _ in range(30)
    ]
    word_examples = [
        (f"{generate_text(rng, 3)} {word} {generate_text(rng, 9)}", None)
        for word in ["go", "far", "away"] * 30
    ]
    tagger = fit_tagger(
        create_df(
            spark,
            "text string, spans array<struct<start: long, end: long>>",
            phrase_examples + word_examples,
        )
    )
    phrase_spans, word_spans = column(
        score_toxicity(corpus(spark, ["ka go far away lo", "lo far mi"]), tagger),
        "toxic_spans",
    )
    assert [(span["start"], span["end"]) for span in phrase_spans] == [
        (3, 14)
    ] and word_spans == []


def test_untrained_tagger_drops_no_rows(spark, labelled):
    empty_df = labelled.limit(0)
    tagger = fit_tagger(spans_from_labels(empty_df, build_toxic_lexicon(empty_df)))
    assert drop_toxic(corpus(spark, ["blorg " * 1000]), tagger).count() == 1


def test_handles_edge_case_rows(spark, tagger):
    scores = run_on_edge_cases(
        spark, lambda df: score_toxicity(df, tagger), "score", "ka blorg lo"
    )
    assert [scores[text] for text in EDGE_CASE_TEXTS[:-1]] == [0] * 5 and scores[
        EDGE_CASE_TEXTS[-1]
    ] < 0.5 < scores["ka blorg lo"]
