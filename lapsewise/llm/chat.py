"""Format conversations for fine-tuning, with one example per assistant turn.

A turn is rendered as ``<s>role``, a newline, its text and ``</s>``. Control strings in the role or
text are escaped, which prevents turn injection and lets the formatted text be parsed back
losslessly.

Long conversations are split into parts using prefix sums over their turns. Each part is expanded
independently, so no single task or value holds an entire long conversation, even under heavy skew.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.frames import workspace
from lapsewise.operators.ordering import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from lapsewise.sources.scratch import materialize

ASSISTANT = "assistant"

_BRACKETED = re.compile(r"<[^<>\[\]&\n]+>|\[[^<>\[\]&\n]+\]")
# A control string is escaped by replacing its first character with an HTML character reference.
_REFERENCES = {"\n": "&#10;", "<": "&lt;", "[": "&#91;", "&": "&amp;"}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other special tokens reserved by the model's tokenizer.

    Each must be a single name in angle or square brackets, so that no two can overlap.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if self.turn_start == self.turn_end or not all(
            map(_BRACKETED.fullmatch, self.controls)
        ):
            raise ValueError(
                "Control strings must be distinct names in angle or square brackets"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must not appear unescaped inside a turn."""
        return (self.turn_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control strings in the text."""
        text = _replace(text, "&", _REFERENCES["&"])
        for control in self.controls:
            text = _replace(text, control, _REFERENCES[control[0]] + control[1:])
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for character, reference in _REFERENCES.items():
            text = _replace(text, reference, character)
        return text

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn with its delimiters."""
        role = _replace(self.escape(role), "\n", _REFERENCES["\n"])
        start = F.lit(self.turn_start)
        end = F.lit(self.turn_end)
        return F.concat(start, role, F.lit("\n"), self.escape(text), end)

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted example into an array with one ``(role, text)`` struct per turn."""
        turn_pattern = F.lit(
            rf"(?s){re.escape(self.turn_start)}([^\n]*)\n(.*?){re.escape(self.turn_end)}"
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


@dataclass(frozen=True)
class PartSize:
    """Intervals, in turns and formatted code points, at which a conversation is split into parts."""

    turns: int = 1024
    chars: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.turns, self.chars) < 1:
            raise ValueError(
                "A part needs room for at least one turn and one character"
            )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    part_size: PartSize = PartSize(),
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``example`` (0-based index out of ``n_examples``), ``n_turns`` (turns in
    the example), ``text`` (all earlier turns, then the reply), ``loss_start`` and ``loss_end``.
    The loss mask is a 0-based, half-open range of code points in ``text`` that covers only the
    reply's content. Turns after a conversation's last reply contribute no loss;
    ``keep_unanswered`` keeps them in an extra example with an empty mask.

    Nothing is truncated. A conversation within ``part_size`` has one row per example and a null
    ``part``. Longer ones are split at turn boundaries, and an example has one row per ``part`` it
    spans: ``start`` is the row's code point offset in the example and ``n_turns`` is the cumulative
    turn count at the end of the row. Only the ``is_final`` row can have a non-empty mask.

    Turns are ordered by turn number (nulls last), then role, then text. Ties and duplicates are
    kept. A null role or text is treated as empty, and a null ``conv_id`` is a regular grouping key.
    Other columns are ignored. Empty input produces empty output.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    ordered_window = Window.partitionBy("conv_id", "part").orderBy(
        *_turn_order(), "turns_before"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reply_flag = _is_assistant_turn().cast("long")
    last_turn = F.coalesce("latest_overall", F.max(_last_turn_key()).over(full_window))
    unanswered_flag = ((last_turn["role"] != ASSISTANT) & F.lit(keep_unanswered)).cast(
        "long"
    )
    n_examples = (
        F.coalesce("replies_overall", F.sum(reply_flag).over(full_window))
        + unanswered_flag
    )
    prefixes = _assign_parts(filled, template, part_size).select(
        "conv_id",
        "part",
        n_examples.alias("n_examples"),
        F.zeroifnull(F.min("chars_before").over(full_window)).alias("start"),
        F.coalesce(F.col("turns_before") + 1, F.count("*").over(running_window)).alias(
            "n_turns"
        ),
        F.coalesce(
            "replies_before", F.sum(reply_flag).over(running_window) - reply_flag
        ).alias("first"),
        F.collect_list(template.render(F.col("role"), F.col("text")))
        .over(running_window)
        .alias("turns"),
        F.when(_is_assistant_turn(), F.length(template.escape(F.col("text")))).alias(
            "reply_chars"
        ),
        F.lead("role").over(ordered_window).isNull().alias("ends_part"),
        "turns_overall",
    )

    # A prefix ending in a reply completes one example. A full part is context for all later examples.
    first_example = F.col("first")
    reply_chars = F.col("reply_chars")
    last_example = F.when(F.col("ends_part"), F.col("n_examples") - 1).when(
        reply_chars.isNotNull(), first_example
    )
    ends_conversation = F.col("n_turns") == F.coalesce("turns_overall", "n_turns")
    is_final = (F.col("example") == first_example) & (
        reply_chars.isNotNull() | ends_conversation
    )
    loss_start = F.col("loss_end") - F.zeroifnull(F.when(is_final, reply_chars))
    return (
        prefixes.where(last_example >= first_example)
        .withColumn("text", F.array_join("turns", ""))
        .withColumn("loss_end", F.length("text").cast("long") - len(template.turn_end))
        .withColumn("example", F.explode(F.sequence(first_example, last_example)))
        .select(
            *("conv_id", "example", "n_examples", "n_turns", "text"),
            loss_start.alias("loss_start"),
            *("loss_end", "part", "start"),
            is_final.alias("is_final"),
        )
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return template.unescape(F.substring("text", start + 1, end - start))


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_size: PartSize
) -> DataFrame:
    """Add each turn's ``part`` and running aggregates; these are all null for short conversations."""
    turn_length = F.length(template.render(F.col("role"), F.col("text")))
    is_long = (F.count("*") > part_size.turns) | (F.sum(turn_length) > part_size.chars)
    conversations = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        is_long.alias("is_long")
    )
    long_ids = materialize(
        conversations.where("is_long").select("long_id"), "long-conversations"
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    with workspace(turns.sparkSession, "parts") as save_result:
        long_turns = with_running_aggregates(
            turns.join(long_ids, join_condition, "left_semi"),
            ["conv_id"],
            _turn_order(),
            turns=running_count(),
            chars=running_sum(turn_length),
            replies=running_sum(_is_assistant_turn().cast("long")),
            latest=running_max(_last_turn_key()),
        )
        part = F.expr(
            f"turns_before div {part_size.turns} + chars_before div {part_size.chars}"
        )
        with_parts = save_result(long_turns.withColumn("part", part))
    return turns.join(long_ids, join_condition, "left_anti").unionByName(
        with_parts, allowMissingColumns=True
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _last_turn_key() -> Column:
    """Return a sort key whose maximum identifies a conversation's last turn and its role."""
    return F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role")


def _is_assistant_turn() -> Column:
    return F.col("role") == ASSISTANT


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
