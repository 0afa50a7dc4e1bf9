"""Vectorized tokenization of a chunk of texts into hashed tokens with offsets."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from loanbook.llm.arrays import (
    change_mask,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    mix_hashes,
)

SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8

_BASE = 0x2545F4914F6CDD1D
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    return DIGIT if category[0] == "N" else SPACE if character.isspace() else SYMBOL


# Lookup tables for the Basic Multilingual Plane. Higher code points (mostly emoji) clip to the last entry, a symbol.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], np.uint8
)
_CASE_BITS = np.array(
    [code ^ ord(chr(code).lower()[0]) for code in range(1 << 16)], np.uint16
)


class Tokens:
    """Tokenized texts. A token is an alphanumeric run or, if ``symbols`` is set, any other visible character.

    ``start`` and ``end`` are code point offsets into the concatenated texts, each terminated by a newline.
    ``origin`` holds each text's start offset, and ``counts`` its number of tokens.
    """

    def __init__(self, texts: Sequence[str], symbols: bool = False):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        self.classes = _CHAR_CLASSES.take(code_points, mode="clip")
        self.lowered = (code_points ^ _CASE_BITS.take(code_points, mode="clip")).view(
            np.uint64
        )
        in_word = self.classes & (LOWER | UPPER | DIGIT) > 0
        is_symbol_token = (self.classes == SYMBOL) & symbols
        self.start = np.flatnonzero(in_word & ~np.roll(in_word, 1) | is_symbol_token)
        self.end = np.flatnonzero(in_word & ~np.roll(in_word, -1) | is_symbol_token) + 1
        self.origin = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.counts = np.diff(np.searchsorted(self.start, self.origin))
        self.owner = counts_to_group_ids(self.counts)
        # Prefix sums and inverse powers give the polynomial hash of any substring in constant time.
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            self.lowered * np.cumprod(np.full(len(code_points), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(np.full(len(code_points), _INVERSE_BASE, np.uint64))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lower-cased token."""
        return self._hash(self.start, self.end)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Like :meth:`hashes`, but hash at most the first ``length`` characters of each token."""
        return self._hash(self.start, np.minimum(self.end, self.start + length))

    def shifted(self, values: np.ndarray, step: int) -> np.ndarray:
        """Return the value ``step`` positions after each token, or 0 if that position is outside its text."""
        shifted = np.roll(values, -step)
        pad_sizes = np.minimum(self.counts, abs(step))
        offsets = counts_to_offsets(self.counts)
        shifted[
            concat_ranges(
                offsets[1:] - pad_sizes if step > 0 else offsets[:-1], pad_sizes
            )
        ] = 0
        return shifted

    def tags_from(self, spans: Sequence[Sequence[tuple[int, int, int]]]) -> np.ndarray:
        """Convert each text's ``(tag, start, end)`` spans to token tags. Tokens that overlap no span get 0."""
        tags = np.zeros(len(self), np.int8)
        for text_offset, text_spans in zip(self.origin, spans):
            for tag, start, end in text_spans:
                tags[
                    self.end.searchsorted(
                        text_offset + start, "right"
                    ) : self.start.searchsorted(text_offset + end)
                ] = tag
        return tags

    def runs(self, tags: np.ndarray) -> list[tuple[int, slice, int, int]]:
        """Return the text index, token slice, and text-relative start and end of each run of equal non-zero tags."""
        run_starts = np.flatnonzero(change_mask(tags, self.owner))
        is_tagged = tags[run_starts] != 0
        run_starts, run_stops = (
            run_starts[is_tagged],
            np.append(run_starts, len(self))[1:][is_tagged],
        )
        text_ids = self.owner[run_starts]
        start = self.start[run_starts] - self.origin[text_ids]
        end = self.end[run_stops - 1] - self.origin[text_ids]
        return list(
            zip(
                text_ids.tolist(),
                map(slice, run_starts, run_stops),
                start.tolist(),
                end.tolist(),
            )
        )

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix_hashes((self._sums[end] - self._sums[start]) * self._inverses[start])
