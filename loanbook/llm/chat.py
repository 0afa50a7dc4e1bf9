"""Format conversations for fine-tuning, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what the model will see.
Binary search then finds the tokens that overlap each trained turn's character span.

A turn is ``<turn>role<says>text</turn>`` followed by a newline. The three markers are special tokens, so no
token crosses a text boundary. Roles and texts are escaped by inserting a backslash after the ``<`` of anything
that looks like a marker or a ``<|special|>`` token, including sequences that are already escaped.
"""

import os
from base64 import b64decode
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from loanbook.llm.arrays import CHUNK_BYTES, bounded_slices, counts_to_offsets
from loanbook.llm.frames import integer_divide, coerce_text
from loanbook.operators.partitioning import repartition_by_key
from loanbook.operators.running import RunningWindow, apply_per_group

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
PART_CHARS = 250_000
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The usual pre-tokenization pattern for byte-level BPE. Whitespace is also split every
# 65,536 characters, because a much longer run would overflow the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""

_AFTER_BRACKET = r"(?=\\*+(?:/?turn>|says>|\|))"
# Special tokens are assigned the ids after the base vocabulary.
_SPECIAL_TOKENS = ("<|endoftext|>", OPEN, SAYS, CLOSE)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def escape(text: Column) -> Column:
    """Escape all markers and special tokens in a text."""
    return F.regexp_replace(text, f"<{_AFTER_BRACKET}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_AFTER_BRACKET}", "<")


def format_conversations(
    turns: DataFrame,
    vocabulary_file: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_close: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize a DataFrame with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_last``, the ``formatted`` text, and per-token ids, start and end offsets
    in code points, and ``loss_mask``. The mask is true for the texts of ``trained_roles``, and for their
    closing marker if ``train_on_close`` is set. ``vocabulary_file`` holds byte-level ranks for ``tiktoken``
    and defaults to the vocabulary in the ``TOKENIZER_DIR`` directory.

    To limit task memory, a long conversation continues in a new ``part`` at the first turn that starts
    at or after each multiple of ``part_chars``. Markers are token boundaries, so concatenating the parts'
    tokens gives the same result as tokenizing the whole conversation.

    Null roles and texts are treated as empty, null turns sort last, and ties are broken by role and text.
    Duplicate rows become repeated turns, and all rows with a null id form one conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    path = Path(
        vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(broadcast_ranks.value, split_pattern)
            for row_slice in bounded_slices(
                pc.binary_length(batch["formatted"]).to_numpy(), CHUNK_BYTES
            ):
                yield encoder.encoded(batch[row_slice])

    part_schema = f"conv_id {dict(turns.dtypes)['conv_id']}, part long, is_last boolean, formatted string"
    token_schema = "token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
    return _render_conversations(
        turns, trained_roles, train_on_close, part_chars
    ).mapInArrow(encode_batches, f"{part_schema}, {token_schema}")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(body: Column) -> Column:
        role, text = (unescape(F.substring_index(body, SAYS, side)) for side in (1, -1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}"), 1), parse_turn
    )


def extract_trained_text() -> Column:
    """Return the unescaped text selected by the loss mask in a :func:`format_conversations` row."""

    def boundary_offsets(offsets_col: str, direction: int) -> Column:
        def is_boundary(_: Column, index: Column) -> Column:
            return F.get("loss_mask", index) & ~F.get(
                "loss_mask", index + direction
            ).eqNullSafe(True)

        return F.filter(offsets_col, is_boundary)

    def extract_span(start: Column, end: Column) -> Column:
        return unescape(F.substring("formatted", start + 1, end - start))

    return F.array_join(
        F.zip_with(
            boundary_offsets("token_starts", -1),
            boundary_offsets("token_ends", 1),
            extract_span,
        ),
        "",
    )


def _render_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str],
    train_on_close: bool,
    part_chars: int,
) -> DataFrame:
    """Return each part's ``formatted`` text and sorted ``trained`` span offsets as ``[start, end, start, ...]``."""

    def split_into_parts(df: DataFrame, window: RunningWindow) -> DataFrame:
        length = F.length("role") + F.length("text") + len(f"{OPEN}{SAYS}{CLOSE}\n")
        # Repartition explicitly: tokenization costs far more than AQE would infer from the input size.
        partitioned_df = df if window.sliced else repartition_by_key(df, "conv_id")
        with_offsets_df = window.sums(
            partitioned_df,
            ["conv_id"],
            [F.asc_nulls_last("turn"), "role", "text"],
            end=length,
        )
        with_turns_left_df = window.sums(
            with_offsets_df, ["conv_id"], [F.desc("end")], turns_left=F.lit(1)
        )
        start = F.col("end") - length
        return with_turns_left_df.groupBy(
            "conv_id", integer_divide(start, part_chars).alias("part")
        ).agg(
            (F.min("turns_left") == 1).alias("is_last"),
            F.sort_array(
                F.collect_list(F.struct(start.alias("start"), "role", "text"))
            ).alias("turns"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(OPEN), turn.role, F.lit(SAYS), turn.text, F.lit(f"{CLOSE}\n")
        )

    def trained_span(turn: Column) -> Column:
        start = (
            turn.start
            - F.col("turns")[0].start
            + F.length(turn.role)
            + len(OPEN + SAYS)
        )
        return F.array(start, start + F.length(turn.text) + len(CLOSE) * train_on_close)

    escaped_df = turns.select(
        "conv_id",
        "turn",
        *(escape(coerce_text(name)).alias(name) for name in ("role", "text")),
    )
    trained_turns = F.filter(
        "turns", lambda turn: unescape(turn.role).isin(*trained_roles)
    )
    return apply_per_group(escaped_df, ["conv_id"], split_into_parts).select(
        "conv_id",
        "part",
        "is_last",
        F.array_join(F.transform("turns", render_turn), "").alias("formatted"),
        F.flatten(F.transform(trained_turns, trained_span)).alias("trained"),
    )


class _Encoder:
    """A byte-level tokenizer that also returns each token's character offsets."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        special_tokens = {
            token: rank
            for rank, token in enumerate(_SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = Encoding(
            "chat",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        # Lookup tables by token id: how many characters start in the token, and whether it starts mid-character.
        self._characters, self._continues = np.zeros(
            (2, self._encoding.n_vocab), np.int32
        )
        for token, rank in [
            *ranks.items(),
            *((token.encode(), rank) for token, rank in special_tokens.items()),
        ]:
            self._characters[rank] = len(token.translate(None, _CONTINUATION_BYTES))
            self._continues[rank] = token[0] in _CONTINUATION_BYTES

    def encoded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize a batch of rendered rows, replacing the ``trained`` spans with token columns."""
        columns = zip(
            *map(
                self._tokens,
                batch["formatted"].to_pylist(),
                batch["trained"].to_pylist(),
            )
        )
        result = batch.drop_columns("trained")
        for name, rows in zip(
            ("token_ids", "token_starts", "token_ends", "loss_mask"), columns
        ):
            offsets = counts_to_offsets(np.array(list(map(len, rows))))
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, np.concatenate(rows))
            )
        return result

    def _tokens(self, text: str, span_offsets: list[int]) -> tuple[np.ndarray, ...]:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = np.cumsum(self._characters[ids], dtype=np.int32)
        starts = ends - self._characters[ids] - self._continues[ids]
        mask = np.zeros(len(ids), bool)
        for start_index, end_index in zip(
            ends.searchsorted(span_offsets[::2], "right"),
            starts.searchsorted(span_offsets[1::2]),
        ):
            mask[start_index:end_index] = True
        return ids, starts, ends, mask
