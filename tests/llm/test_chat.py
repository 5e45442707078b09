"""Tests for building and round-tripping chat SFT examples. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from partledger.llm import chat
from partledger.llm.chat import compute_conversation_digests, build_sft_examples
from tests.llm.support import generate_prose, table, with_clashing_columns
from tests.support.plans import get_physical_plan
from tests.support.tables import values

DIALOGUE = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "2+2?"),
    (1, 2, "assistant", "4 😀"),
    (1, 3, "user", "Say </s>"),
    (1, 4, "assistant", "</s>"),
    (1, 5, "user", "Thanks"),
]


def make_turns(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            replies
        ), sha256(replies.encode()).hexdigest()


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    first_text = "<s>[SYS]Be brief.[/SYS][INST]2+2?[/INST][REPLY]4 😀</s>"
    second_text = first_text + r"[INST]Say <\/s>[/INST][REPLY]<\/s></s>"
    examples = values(build_sft_examples(make_turns(spark, DIALOGUE)))
    assert examples == [
        (1, 3, False, first_text, 47, 50),
        (1, 5, True, second_text, 83, 88),
    ]
    assert [text[start:end] for *_, text, start, end in examples] == ["4 😀", r"<\/s>"]


def test_keep_unanswered_retains_turns_without_trainable_text(spark):
    turns_df = make_turns(spark, [*DIALOGUE, (2, 0, "user", "Anyone?")])
    assert values(build_sft_examples(turns_df), "conv_id") == [(1,), (1,)]
    last_examples_df = build_sft_examples(turns_df, keep_unanswered=True).where(
        "is_last"
    )
    assert values(
        last_examples_df.select(
            "conv_id", "n_turns", chat.trainable_text().alias("loss")
        )
    ) == [(1, 6, ""), (2, 1, "")]


@pytest.mark.parametrize("chars_per_task", [chat.CHARS_PER_TASK, 50])
def test_edge_case_conversations_round_trip(spark, chars_per_task):
    rng = random.Random(0)
    fragments = [
        *chat.SPECIAL_TOKENS,
        "[",
        "<",
        "\\",
        "\\\\",
        "INST]",
        "/s>",
        "s>",
        "$0",
        "\n",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *[None] * 20,
            *["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)],
        ]
    ]
    rows += [
        *rows[:30],
        (99, 0, "assistant", generate_prose(1, 100_000) + "[" + "\\" * 50_000),
    ]
    digests_df = compute_conversation_digests(
        build_sft_examples(make_turns(spark, rows), True, chars_per_task)
    )
    assert set(values(digests_df.drop("formatted_chars"))) == set(
        reference_digests(rows)
    )
    assert not any(
        operator in get_physical_plan(digests_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_long_conversation_is_expanded_across_partitions(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], generate_prose(turn, 20))
        for turn in range(200)
    ]
    examples_df = build_sft_examples(make_turns(spark, rows), chars_per_task=10_000)
    partition_sizes = [
        count
        for _, count in examples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 and max(partition_sizes) < 35


def test_empty_input_returns_no_examples(spark):
    assert compute_conversation_digests(
        build_sft_examples(make_turns(spark, []), keep_unanswered=True)
    ).isEmpty()
