"""PII detection and redaction using regex patterns and a conditional random field (CRF) over word shapes.

Validated patterns detect well-formed addresses and numbers. The CRF covers what they miss: national
phone numbers, mistyped card numbers, obfuscated e-mail addresses, ID numbers, street addresses and names
after a cue word. Its features are token shapes and the classes of a few cue words, never the words themselves.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import crf
from loanbook.llm.arrays import (
    bounded_slices,
    combine_hashes,
    counts_to_group_ids,
    mix_hashes,
    iter_text_chunks,
)
from loanbook.llm.frames import coerce_text
from loanbook.llm.tokens import DIGIT, SYMBOL, Tokens
from loanbook.llm.training import bounded_sample

SAMPLE_CHARS = 1_000_000


@dataclass(frozen=True)
class PiiPattern:
    """A kind of PII, its regex, and the validator that a match must pass.

    If the regex begins with a run of characters, ``skip`` matches that run. When the regex fails, the search
    then skips the whole run instead of retrying from each of its characters.
    """

    kind: str
    regex: str
    is_valid: Callable[[str], bool]
    skip: str = ""


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or "0") <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = (
    PiiPattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        skip=r"[A-Za-z0-9._%+-]+",
    ),
    PiiPattern("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip, skip=r"[0-9]+"),
    PiiPattern("card", r"[0-9](?:[ -]?[0-9])+", _is_card),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)
# A kind's tag is its 1-based index in this tuple.
KINDS = (*(pattern.kind for pattern in PATTERNS), "national_id", "address", "name")

# Classes of English cue words that signal either PII or a non-PII number.
_CUE_WORDS = (
    "mr mrs ms miss dr prof",
    "dear hi hello regards sincerely signed attn",
    "name named",
    "is",
    "street avenue road lane boulevard drive ave rd blvd",
    "at",
    "dot",
    "com org net edu gov",
    "phone tel telephone mobile fax call",
    "ssn passport licence",
    "version release section isbn order invoice timestamp",
)
_CUES = pd.Index(Tokens(_CUE_WORDS).hashes())
_CUE_CLASSES = np.append(counts_to_group_ids(Tokens(_CUE_WORDS).counts) + 1, 0)
# Each feature combines the token shapes in one window, given as inclusive offsets from the current token.
_SHAPE_WINDOWS = (
    (0, 0),
    (-1, -1),
    (1, 1),
    (-1, 0),
    (0, 1),
    (-2, 0),
    (-1, 1),
    (0, 2),
    (-4, 0),
    (-2, 2),
    (0, 4),
    (0, 6),
)
_CHARS_PER_STEP = 2_000
_STEPS = 600
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "method": pa.string(),
        }
    )
)

Span = tuple[int, int, int]


def fit_tagger(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> crf.CRFModel:
    """Fit the CRF on a DataFrame of ``text`` and ``spans``, each span having a ``kind``, ``start`` and ``end``.

    Trains on a sample of whole texts totalling at most ``sample_chars`` characters. Duplicate rows count once;
    null spans and unknown kinds are ignored. With no spans to train on, the CRF adds nothing to the patterns.
    """
    valid_spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span.kind.isin(*KINDS)
    )
    rows = labelled.select(
        coerce_text("text").alias("text"), valid_spans.alias("spans")
    )
    sample_df = bounded_sample(
        rows, F.length("text") + 1, sample_chars, by=F.lit("all")
    )
    sample = sorted(
        sample_df.select(F.xxhash64("text", "spans"), "text", "spans").collect()
    )
    batches = []
    for batch_slice in bounded_slices(
        np.array([len(row.text) for row in sample]), _CHARS_PER_STEP
    ):
        tokens = Tokens([row.text for row in sample[batch_slice]], symbols=True)
        spans = [
            [(KINDS.index(span.kind) + 1, span.start, span.end) for span in row.spans]
            for row in sample[batch_slice]
        ]
        batches.append(
            crf.LabelledBatch(
                _extract_features(tokens), tokens.tags_from(spans), tokens.counts
            )
        )
    return crf.fit(batches, n_tags=len(KINDS) + 1, steps=_STEPS)


def find_personal_data(
    documents: DataFrame, tagger: crf.CRFModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``personal_spans`` column with each text's PII spans, sorted in ``KINDS`` order and then by start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` as 0-based code point offsets, and a detection
    ``method``: ``pattern`` (regex) or ``field`` (CRF). Pattern matches are leftmost and non-overlapping within
    a kind, and a match that fails validation isn't retried. Pattern spans are always kept; CRF spans are
    added unless the patterns already cover them.

    Null and empty texts get an empty list. Only the text column is read, so duplicate rows get identical
    results and other columns are unconstrained. Empty input returns no rows.
    """

    def format_spans(
        _: str, pattern_spans: list[Span], crf_spans: list[Span]
    ) -> list[tuple]:
        spans = [(*span, "pattern") for span in pattern_spans] + [
            (*span, "field") for span in crf_spans
        ]
        return [(KINDS[tag - 1], *rest) for tag, *rest in sorted(spans)]

    schema = "array<struct<kind: string, start: long, end: long, method: string>>"
    return documents.withColumn(
        "personal_spans",
        _make_tagger_udf(tagger, format_spans, schema, _SPANS_TYPE)(
            coerce_text(text_col)
        ),
    )


def redact(
    documents: DataFrame, tagger: crf.CRFModel, text_col: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties broken by ``KINDS`` order.
    Everything else is unchanged, and null texts stay null.
    """

    def redact_spans(
        original: str, pattern_spans: list[Span], crf_spans: list[Span]
    ) -> str | None:
        parts, cursor = [], 0
        for start, tag, end in sorted(
            (start, tag, end) for tag, start, end in pattern_spans + crf_spans
        ):
            if start >= cursor:
                parts += [original[cursor:start], f"[{KINDS[tag - 1].upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]]) if parts else None

    redacted = _make_tagger_udf(tagger, redact_spans, "string", pa.string())(
        coerce_text(text_col)
    )
    return documents.withColumn(text_col, F.coalesce(redacted, text_col))


def _make_tagger_udf(
    tagger: crf.CRFModel, result_fn: Callable, schema: str, arrow_type: pa.DataType
) -> Callable[[Column], Column]:
    # The CRF is serialised in the task closure. Its size is bounded by that of the training sample.
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                texts = chunk.to_pylist()
                pattern_spans = _find_pattern_spans(chunk, texts)
                crf_spans = _predict_crf_spans(texts, tagger, pattern_spans)
                yield pa.array(
                    list(map(result_fn, texts, pattern_spans, crf_spans)), arrow_type
                )

    return F.arrow_udf(tag_batches, schema)


def _find_pattern_spans(chunk: pa.Array, texts: list[str]) -> list[list[Span]]:
    spans = [[] for _ in texts]
    for tag, pattern in enumerate(PATTERNS, 1):
        regex = re.compile("|".join(filter(None, [f"({pattern.regex})", pattern.skip])))
        # Prefilter with Arrow, which finds the matching texts in linear time but doesn't return offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(chunk, pattern.regex)
        ).to_pylist():
            matches = regex.finditer(texts[row])
            spans[row] += [
                (tag, *match.span())
                for match in matches
                if match[1] and pattern.is_valid(match[1])
            ]
    return spans


def _predict_crf_spans(
    texts: list[str], tagger: crf.CRFModel, pattern_spans: list[list[Span]]
) -> list[list[Span]]:
    tokens = Tokens(texts, symbols=True)
    tags = crf.viterbi(
        tagger.emissions(_extract_features(tokens)), tagger.transitions, tokens.counts
    )
    is_unmatched = (tokens.tags_from(pattern_spans) == 0) & (
        tokens.classes[tokens.start] != SYMBOL
    )
    spans = [[] for _ in texts]
    for text_id, run, start, end in tokens.runs(tags):
        if is_unmatched[run].any():
            spans[text_id].append((int(tags[run.start]), start, end))
    return spans


def _extract_features(tokens: Tokens) -> np.ndarray:
    shapes = _compute_token_shapes(tokens)
    offsets = range(
        min(first for first, _ in _SHAPE_WINDOWS),
        max(last for _, last in _SHAPE_WINDOWS) + 1,
    )
    shapes_by_offset = {offset: tokens.shifted(shapes, offset) for offset in offsets}
    return crf.stack_feature_hashes(
        *(
            combine_hashes(*map(shapes_by_offset.get, range(first, last + 1)))
            for first, last in _SHAPE_WINDOWS
        )
    )


def _compute_token_shapes(tokens: Tokens) -> np.ndarray:
    """Hash each token's character classes, cue class, adjacency to the previous token and type-specific detail.

    The detail is a number's length, a symbol's code point, or whether a word is a single letter.
    """
    class_mask = np.bitwise_or.reduceat(tokens.classes, tokens.start)
    first_char_class = tokens.classes[tokens.start]
    length = np.minimum(tokens.end - tokens.start, np.where(class_mask == DIGIT, 20, 2))
    detail = np.where(
        class_mask == SYMBOL, tokens.lowered[tokens.start].astype(np.int64), length
    )
    is_adjacent = tokens.start == np.roll(tokens.end, 1)
    shape = _CUE_CLASSES[_CUES.get_indexer(tokens.hashes())]
    for component, n_bits in (
        (detail, 21),
        (class_mask, 4),
        (first_char_class, 4),
        (is_adjacent, 1),
    ):
        shape = shape << n_bits | component
    return mix_hashes(shape.view(np.uint64))
