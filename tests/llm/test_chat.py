"""Tests for expanding conversations into training examples. All turns are synthetic."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from lapsewise.llm.chat import ChatTemplate, PartSize, expand_replies, masked_text
from tests.llm.support import make_corpus_df, add_conflicting_columns
from tests.support import as_dicts

CHAT_ML = ChatTemplate("<|im_start|>", "<|im_end|>", ("<|endoftext|>",))


def parse_examples(examples_df, template=ChatTemplate()) -> list[dict]:
    parsed_columns = {
        "turns": template.read_turns("text"),
        "trained": masked_text(template),
    }
    rows = as_dicts(
        examples_df.withColumns(parsed_columns).orderBy("conv_id", "n_turns")
    )
    return [
        row | {"turns": [tuple(turn.values()) for turn in row["turns"]]} for row in rows
    ]


def test_each_reply_produces_one_example_with_preceding_context(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "𝄞</s>"),
        ("user", "?"),
        ("assistant", "No"),
    ]
    messages += [("user", "Thanks")]
    turns_df = make_corpus_df(
        spark, "conversations", [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    first, second = parse_examples(expand_replies(turns_df))
    assert first["text"] == "<s>user\nHi</s><s>assistant\n𝄞&lt;/s></s>"
    assert first["text"][first["loss_start"] : first["loss_end"]] == "𝄞&lt;/s>"
    assert (first["trained"], second["trained"], second["turns"]) == (
        "𝄞</s>",
        "No",
        messages[:4],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        "&",
        "&lt;",
        "&amp;",
        "&#10;",
        "<",
        "[",
        "/s>",
        "\n",
        "\\",
        "$1",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in enumerate(conversations)
        for i, turn in enumerate(messages)
    ]
    examples = expand_replies(
        make_corpus_df(spark, "conversations", rows), template, keep_unanswered=True
    )
    examples = parse_examples(examples, template)
    expected = [
        (conv_id, i + 1)
        for conv_id, i, role, _ in rows
        if role == "assistant" or i == 3
    ]
    assert [(row["conv_id"], row["n_turns"]) for row in examples] == expected
    for row in examples:
        role, text = row["turns"][-1]
        assert row["turns"] == conversations[row["conv_id"]][: row["n_turns"]]
        assert row["trained"] == (text if role == "assistant" else "")
        assert sum(map(row["text"].count, template.controls)) == 2 * row["n_turns"]


def test_preserves_turns_with_nulls_tied_positions_or_long_text(spark):
    long_text = "word " * 200_000
    rows = [
        (None, "assistant", long_text),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows += [(1, None, "c"), (2, "assistant", None)]
    turns_df = make_corpus_df(spark, "conversations", [(None, *row) for row in rows])
    first, last = parse_examples(
        expand_replies(add_conflicting_columns(turns_df, "n_turns", "turns", "is_last"))
    )
    assert (first["conv_id"], first["n_turns"], first["trained"]) == (None, 5, "")
    assert [text for _, text in last["turns"]] == ["a", "a", "b", "c", "", long_text]
    assert last["turns"][3][0] == "" and last["trained"] == long_text
    assert expand_replies(make_corpus_df(spark, "conversations", [])).count() == 0


@pytest.mark.parametrize(
    ("size", "keep_unanswered"),
    [(PartSize(turns=4), True), (PartSize(7, chars=60), False)],
)
def test_concatenated_parts_match_unsplit_examples(
    spark, like_a_cluster, size, keep_unanswered
):
    rng = random.Random(3)
    roles = ["user", "assistant", None]
    texts = [None, "a", "𝄞</s>", "long " * 30]
    rows = [
        (conv_id, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(20)]
        for _ in range(40 if conv_id is None else conv_id)
    ]
    turns_df = add_conflicting_columns(
        make_corpus_df(spark, "conversations", rows), "part", "long_id", "first"
    )
    expected_examples = parse_examples(
        expand_replies(turns_df, keep_unanswered=keep_unanswered)
    )
    parts_df = expand_replies(turns_df, keep_unanswered=keep_unanswered, part_size=size)
    parts_df = parts_df.withColumn("trained", masked_text()).orderBy(
        "conv_id", "example", "part"
    )
    parts_by_example = groupby(
        as_dicts(parts_df), lambda row: (row["conv_id"], row["example"])
    )

    for expected, parts in zip(
        expected_examples, [list(group) for _, group in parts_by_example], strict=True
    ):
        *context_parts, final_part = parts
        assert "".join(row["text"] for row in parts) == expected["text"]
        assert [row["start"] for row in parts] == [
            0,
            *accumulate(len(r["text"]) for r in context_parts),
        ]
        assert all(row["text"].count("<s>") <= size.turns for row in parts)
        assert not any(row["trained"] or row["is_final"] for row in context_parts)
        for column in (
            "conv_id",
            "example",
            "n_examples",
            "n_turns",
            "trained",
            "is_final",
        ):
            assert final_part[column] == expected[column]


def test_large_conversation_is_distributed_across_partitions(spark, like_a_cluster):
    role = F.when(F.col("id") % 2 == 1, "assistant").otherwise("user")
    turns_df = spark.range(4000).select(F.lit(1), "id", role, F.lit("hi"))
    examples_df = expand_replies(
        turns_df.toDF("conv_id", "turn", "role", "text"), part_size=PartSize(50)
    )
    partition_counts = (
        examples_df.where("is_final").groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 2000
    assert max(row["count"] for row in partition_counts) < 2000 / 3


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="###")
