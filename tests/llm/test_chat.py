"""Round-trip tests for chat formatting. All conversations are synthetic."""

import os
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm.chat import (
    CLOSE,
    OPEN,
    SAYS,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from loanbook.operators.running import HOT_GROUP_SETTING
from tests.llm.support import add_conflicting_columns
from tests.support.rows import create_df, collect_records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    OPEN,
    SAYS,
    CLOSE,
    "<|endoftext|>",
    "<\\",
    "/turn>",
    "hi",
    "$1",
    *"<\\| \né\U0001f600",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary into an independent reference tokenizer."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.post_processor = None
    reference.add_special_tokens([OPEN, SAYS, CLOSE])
    return reference


def collect_formatted_chats(spark, turns: list[tuple], **options) -> list[dict]:
    formatted_df = format_conversations(
        add_conflicting_columns(create_df(spark, TURN_SCHEMA, turns)), **options
    )
    return collect_records(
        formatted_df.withColumns(
            {
                "turns": parse_turns(F.col("formatted")),
                "trained": extract_trained_text(),
            }
        )
    )


def test_text_containing_special_tokens_round_trips(spark, tokenizer):
    rng, conversations = Random(1), defaultdict(list)
    turns = []
    for turn in range(600):
        role = rng.choice(["user", "assistant", "assistant", f"x{SAYS}\n"])
        turns.append(
            (
                rng.randrange(100),
                turn,
                role,
                "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))),
            )
        )
        conversations[turns[-1][0]].append(turns[-1][2:])
    rows = collect_formatted_chats(spark, rng.sample(turns, len(turns)))
    assert len(rows) == len(conversations)
    for row in rows:
        expected_turns = conversations[row["conv_id"]]
        assert [tuple(turn.values()) for turn in row["turns"]] == expected_turns
        assert row["trained"] == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (
            tokenizer.decode(row["token_ids"], skip_special_tokens=False)
            == row["formatted"]
        )
        encoding = tokenizer.encode(row["formatted"])
        assert (
            row["token_ids"],
            list(zip(row["token_starts"], row["token_ends"])),
        ) == (encoding.ids, encoding.offsets)
        special_tokens = tokenizer.get_added_tokens_decoder()
        assert [
            special_tokens[token_id].content
            for token_id in row["token_ids"]
            if token_id in special_tokens
        ] == [OPEN, SAYS, CLOSE] * len(expected_turns)


@pytest.mark.parametrize("train_on_close", [False, True])
def test_loss_mask_covers_only_assistant_tokens(spark, tokenizer, train_on_close):
    (row,) = collect_formatted_chats(
        spark,
        [(1, 0, "user", "Why? "), (1, 1, "assistant", " So 字. ")],
        train_on_close=train_on_close,
    )
    trained_ids = [
        token_id
        for token_id, is_trained in zip(row["token_ids"], row["loss_mask"])
        if is_trained
    ]
    assert (
        tokenizer.decode(trained_ids, skip_special_tokens=False)
        == " So 字. " + CLOSE * train_on_close
    )


def test_split_conversation_matches_unsplit_encoding(spark, configure):
    turns = [
        (1, turn, ["user", "assistant"][turn % 2], f" say {turn} ")
        for turn in range(400)
    ]
    turns.append((1, 200, "assistant", "long " * 30_000))
    (unsplit,) = collect_formatted_chats(spark, turns)
    configure(
        {HOT_GROUP_SETTING: 50, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    parts = sorted(
        collect_formatted_chats(spark, turns, part_chars=1000),
        key=lambda row: row["part"],
    )
    assert len(parts) > 10 and [part for part in parts if part["is_last"]] == parts[-1:]
    for name in ("formatted", "token_ids", "loss_mask", "trained"):
        assert [item for part in parts for item in part[name]] == list(unsplit[name])


def test_encodes_very_long_whitespace_run(spark):
    (row,) = collect_formatted_chats(
        spark, [(1, 0, "assistant", "\n" * 1_100_000 + "end")]
    )
    assert row["trained"] == "\n" * 1_100_000 + "end"


def test_handles_nulls_duplicates_and_empty_input(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        *[(None, 0, "assistant", text) for text in "bab"],
    ]
    (row,) = collect_formatted_chats(spark, turns)
    expected_turns = [
        ("assistant", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert [tuple(turn.values()) for turn in row["turns"]] == expected_turns and row[
        "trained"
    ] == "abb"
    assert collect_formatted_chats(spark, []) == []
