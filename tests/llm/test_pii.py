"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from random import Random

import pytest

from loanbook.llm.pii import find_personal_data, fit_tagger, redact
from loanbook.llm.pii_examples import generate_labelled_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    column,
    corpus,
    generate_text,
    run_on_edge_cases,
)
from tests.support.rows import collect_records


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(add_conflicting_columns(generate_labelled_examples(spark)))


def find_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(int(digit) << i % 2)
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (regex, is_valid) in rules.items()
        for match in re.finditer(regex, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes_on_random_fragments(spark, tagger):
    fragments = [
        "a",
        "x.y",
        "@",
        "@b.c",
        ".",
        "1.",
        "255.",
        "256",
        "0007",
        "-",
        " ",
        "+1",
        "(555)",
        "_",
    ]
    fragments += ["é\U0001f600", "٣", "1.2.3.4", "4111 1111 1111 1111", "555 0100"]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    for row in collect_records(find_personal_data(corpus(spark, texts), tagger)):
        spans = [tuple(span.values()) for span in row["personal_spans"]]
        assert [
            span[:3] for span in spans if span[3] == "pattern"
        ] == find_pattern_spans(row["text"]), row["text"]


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = collect_records(
        find_personal_data(generate_labelled_examples(spark, 600, seed=1), tagger)
    )

    def get_spans(column_name: str) -> set:
        return {
            (row["text"], span["kind"], span["start"], span["end"])
            for row in rows
            for span in row[column_name]
        }

    true_positives = len(get_spans("spans") & get_spans("personal_spans"))
    assert true_positives >= 0.97 * len(
        get_spans("spans")
    ) and true_positives >= 0.95 * len(get_spans("personal_spans"))


def test_redacts_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    clean_text = "In 2019 the New York office sold 1,200,000 copies at 3.50 each, of version 1.2.3 of 2020-01-02."
    cases = {
        "Write to jane [at] example [dot] com or call (415) 555-0132.": "Write to [EMAIL] or call [PHONE].",
        "Dear Maria Lopez,\nyou live at 12 Madeup Street, I hear.": "Dear [NAME],\nyou live at [ADDRESS], I hear.",
        "\U0001f600 ada@example.com paid with 4111111111111112 today": "\U0001f600 [EMAIL] paid with [CARD] today",
        "from 4111111111111111@10.0.0.1 again": "from [EMAIL] again",
        clean_text: clean_text,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    documents_df = add_conflicting_columns(corpus(spark, cases))
    assert column(redact(documents_df, tagger), "text") == list(cases.values())
    assert redact(documents_df, tagger).columns == documents_df.columns


def test_long_texts_are_fully_scanned_in_linear_time(spark, tagger):
    prefixes = [generate_text(Random(2), 100_000), "a" * 1_000_000, "1" * 200_000]
    redacted_df = redact(
        corpus(
            spark, [f"{prefix} or ada@example.com or 10.0.0.1" for prefix in prefixes]
        ),
        tagger,
    )
    assert [text[-19:] for text in column(redacted_df, "text")] == [
        " or [EMAIL] or [IP]"
    ] * 3
    assert column(redacted_df, "text")[0][:-19] == prefixes[0]


def test_untrained_tagger_still_redacts_pattern_matches(spark):
    untrained_tagger = fit_tagger(generate_labelled_examples(spark, 20).limit(0))
    assert column(
        redact(corpus(spark, ["Dear Ada, see 10.0.0.1"]), untrained_tagger), "text"
    ) == ["Dear Ada, see [IP]"]


def test_handles_edge_case_rows(spark, tagger):
    spans = run_on_edge_cases(
        spark, lambda df: find_personal_data(df, tagger), "personal_spans", "a@b.c"
    )
    assert spans == dict.fromkeys(EDGE_CASE_TEXTS, []) | {
        "a@b.c": [dict(kind="email", start=0, end=5, method="pattern")]
    }
