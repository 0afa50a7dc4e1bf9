"""Tests for secret scanning. All credentials here are fake."""

import re
from random import Random

from loanbook.llm.credentials import CREDENTIAL_PATTERNS, SECRET, scan_credentials
from tests.llm.support import EDGE_CASE_TEXTS, column, corpus, run_on_edge_cases

ACCESS_ID = "AKIA" + "MADEUP00" * 2
FAKE_TOKEN = "madeUp0" * 4
HEX = "0a1b2c" * 4
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_high_confidence_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spans_brute_force(text: str, max_distance: int) -> set[tuple]:
    candidates = [
        (rule, *match.span(), text[: match.start()].count("\n\n"))
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.requires, match[0])
    ]
    high_confidence_spans = find_high_confidence_spans(text)
    candidates = [
        span
        for span in candidates
        if not (
            span[0].weak
            and any(
                start <= span[1] and span[2] <= end
                for _, start, end in high_confidence_spans
            )
        )
    ]

    def has_nearby_complement(rule, start, end, scope) -> bool:
        return any(
            (rule.role == SECRET) != (other_rule.role == SECRET)
            and scope == other_scope
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            for other_rule, other_start, other_end, other_scope in candidates
        )

    return {
        (span[0].kind, *span[1:3])
        for span in candidates
        if not span[0].weak or has_nearby_complement(*span)
    }


def collect_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    scanned_df = scan_credentials(corpus(spark, texts), **options)
    return [
        [tuple(span.values()) for span in spans]
        for spans in column(scanned_df, "secret_spans")
    ]


def test_spans_match_brute_force_on_random_fragments(spark):
    fragments = [
        "Token",
        "API_KEY",
        "pwd",
        "user",
        " = ",
        ":",
        '"',
        "abcde",
        "f",
        " ",
        " ",
        " ",
        "é\U0001f600",
    ]
    fragments += [HEX, ACCESS_ID, ACCESS_ID[:-1], FAKE_TOKEN]
    fragments += [
        "\n\n",
        "token=token: abcdefg",
        "login=me ",
        "db://db.example ",
        "ſecret=",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)]
    for text, spans in zip(texts, collect_secret_spans(spark, texts, reach=12)):
        assert [
            span for span in spans if span[0] in HIGH_CONFIDENCE_PATTERNS
        ] == find_high_confidence_spans(text), text
        assert set(spans) == find_spans_brute_force(text, 12), text


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"user=ada {FAKE_TOKEN}": ["account", "opaque"],
        f"user=ada{' ' * 300}{FAKE_TOKEN}": ["account", "opaque"],
        f"user=ada{' ' * 301}{FAKE_TOKEN}": [],
        f"user=ada\n\n{FAKE_TOKEN}": [],
        f"user=ada\n[other]\n{FAKE_TOKEN}": [],
        "user=ada https://db.example": [],
        f"{FAKE_TOKEN} pwd=abcd": [],
        f"{ACCESS_ID}\n{FAKE_TOKEN}\nhost: db.example": ["access", "opaque", "host"],
    }
    assert [
        [span[0] for span in spans] for spans in collect_secret_spans(spark, cases)
    ] == list(cases.values())


def test_credential_uses_nearest_matches_and_prefers_earlier_on_tie(spark):
    text = "user=far user=ada pwd=abcd user=bob db://db.example"
    ((credential,),) = column(scan_credentials(corpus(spark, [text])), "credentials")
    assert [text[span["start"] : span["end"]] for span in credential.values()] == [
        "pwd=abcd",
        "user=ada",
        text[-15:],
    ]


def test_finds_all_secrets_in_very_long_text(spark):
    text = "a" * 1_000_000 + f" user=ada {HEX}" * 5000
    (spans,) = collect_secret_spans(spark, [text])
    assert (
        len(spans) == 10_001
        and spans[0] == ("hex", 0, 1_000_000)
        and spans[-1][2] == len(text)
    )


def test_handles_edge_case_rows(spark):
    spans_by_text = run_on_edge_cases(spark, scan_credentials, "secret_spans", HEX)
    assert spans_by_text == dict.fromkeys(EDGE_CASE_TEXTS, []) | {
        HEX: [{"kind": "hex", "start": 0, "end": 24}]
    }
