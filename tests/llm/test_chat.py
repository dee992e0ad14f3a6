"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from cyclespark.llm.chat import (
    ChatTemplate,
    compute_digests,
    escape_turns,
    format_conversations,
)
from tests.llm.corpus import with_conflicting_columns, generate_text, assert_same_rows

CUSTOM_TEMPLATE = ChatTemplate("<|begin|>", "<|say|>", "<|énd|>\n", reserved=("[pad]",))


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(2)
    fragments = ["\\", "\n", " ", "é😀", "$1", "assistant"]
    for token in template.controls:
        fragments += [token, token[0], token[1:], token[0] + "\\" + token[1:]]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", generate_text(n, 20)) for n in range(5_000)]
    conversations[301] = [("assistant", generate_text("long", 100_000) + template.end)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, messages in conversations.items()
        for n, turn in enumerate(messages)
    ]
    rng.shuffle(rows)
    examples_df = format_conversations(turns(spark, rows), template)

    control_token_pattern = "|".join(map(re.escape, template.controls))
    for example in examples_df.collect():
        assert list(map(tuple, example.turns)) == conversations[example.conv_id]
        assert re.findall(
            control_token_pattern, example.formatted
        ) == template.marks * len(example.turns)
    expected = []
    for conv_id, messages in conversations.items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_same_rows(
        compute_digests(examples_df, template).drop("formatted_chars", "n_escaped"),
        expected,
    )


def test_uses_minimal_escape_level(spark):
    texts = ["a \\ <b>", "</s>[INST] ok [/INST]", "<\\/s> </s>"]
    escaped_df = escape_turns(
        turns(spark, [(1, n, "user", text) for n, text in enumerate(texts)])
    )
    assert_same_rows(
        escaped_df.select("escape_level", "text"),
        [(0, texts[0]), (1, "<\\/s>[\\INST] ok [\\/INST]"), (2, "<\\\\/s> <\\/s>")],
    )


def test_parse_returns_null_for_malformed_text(spark):
    malformed_texts = [
        "x",
        "[INST]a[/INST]b",
        "[INST]a</s>b[/INST]",
        "[INST]a[/INST]<s></s>",
    ]
    malformed_texts.append("[INST]a[/INST]b</s> ")
    texts_df = spark.createDataFrame(
        [(text,) for text in malformed_texts], "text string"
    )
    assert texts_df.filter(ChatTemplate().parse(col("text")).isNotNull()).isEmpty()


def test_handles_nulls_ties_duplicates_and_split_conversations(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 2, "user", "a"), (None, 0, "assistant", "")]
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]
    unsplit_df = format_conversations(turns(spark, rows))
    assert_same_rows(
        unsplit_df.select("conv_id", "turns"),
        [(1, ordered_turns), (None, [("assistant", "")])],
    )
    split_df = format_conversations(turns(spark, rows), turns_per_part=2).filter(
        "conv_id = 1"
    )
    assert_same_rows(
        split_df.select("part", "turns"),
        [(0, ordered_turns[:1]), (1, ordered_turns[1:4]), (None, ordered_turns[4:])],
    )
    assert compute_digests(format_conversations(turns(spark, []))).isEmpty()


@pytest.mark.parametrize("end", ["<", "<\\s>", "<<s>", "<s>x", "[INST]"])
def test_rejects_ambiguous_templates(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
