"""Render conversations as training text, with round-trip validation against the source.

The grammar is ``(start role separator text end)*``, where neither role nor text contains a control
string. Each turn is rendered, parsed back and compared with its source. On a mismatch, the round
trip is retried at the next escape level, so content is escaped only as much as necessary. The
assembled conversation is then parsed and validated again as a whole.

Only DataFrame functions are used, and the turns are shuffled once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    forall,
    inline,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cyclespark.llm.expressions import indices, bind_once, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other reserved control strings that must not appear in content.

    A control string is escaped by a backslash after its first character, as in ``<\\/s>``. Content
    that already looks escaped gets an extra backslash, which makes escaping reversible.
    """

    start: str = "[INST]"
    separator: str = "[/INST]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters, and none may be a backslash"
            )
        if any(a[0] in b[1:] for a in controls for b in controls):
            raise ValueError(
                "the first character of a control string may not occur inside one"
            )
        if sum(a.startswith(b) for a in controls for b in controls) > len(controls):
            raise ValueError("no control string may start with another")

    @property
    def marks(self) -> list[str]:
        """The delimiters of one turn, in order."""
        return [self.start, self.separator, self.end]

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        return [*self.marks, *self.reserved]

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. ``role`` and ``text`` must already be escaped as needed."""
        return concat(lit(self.start), role, lit(self.separator), text, lit(self.end))

    def escape(self, content: Column, include_escaped: bool) -> Column:
        """Escape control strings and, with ``include_escaped``, those that already look escaped."""
        return regexp_replace(
            content, self._openers("", r"\\*" if include_escaped else ""), r"$1\\"
        )

    def unescape(self, content: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(content, self._openers(r"\\", r"\\+"), "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of ``(role, text)`` turns, or null if it is malformed."""
        control_pattern = "|".join(map(re.escape, self.controls))
        tokenized = struct(
            regexp_extract_all(formatted, lit(control_pattern), 0).alias("marks"),
            split(formatted, control_pattern).alias("gaps"),
        )

        def parse_turns(tokens: Column) -> Column:
            n_turns = (size(tokens.marks) / 3).cast("int")
            delimiters_in_order = tokens.marks == flatten(
                array_repeat(lit(self.marks), n_turns)
            )
            no_text_outside_turns = forall(
                indices(n_turns + 1), lambda i: tokens.gaps[3 * i] == ""
            )
            turns = transform(
                indices(n_turns),
                lambda i: _turn_struct(
                    self.unescape(tokens.gaps[3 * i + 1]),
                    self.unescape(tokens.gaps[3 * i + 2]),
                ),
            )
            return when(delimiters_in_order & no_text_outside_turns, turns)

        return bind_once(tokenized, parse_turns)

    def _openers(self, suffix: str, backslashes: str) -> str:
        """Build a regex capturing a control string's first character if ``backslashes`` follow it."""
        alternatives = [
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        ]
        return f"({'|'.join(alternatives)}){suffix}"


def escape_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Escape each turn at the lowest level that round-trips, without shuffling or grouping.

    Returns ``conv_id``, ``turn``, the escaped ``role`` and ``text``, the source's ``checksum``
    and the required ``escape_level``: 0 for none, 1 for control strings, and 2 to also escape
    those that already look escaped. A null role or text is treated as empty.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    source = _turn_struct(role, text)
    candidates = [(role, text)] + [
        (template.escape(role, include_escaped), template.escape(text, include_escaped))
        for include_escaped in (False, True)
    ]
    first_valid = coalesce(
        *[
            when(
                template.parse(template.render(*candidate)) == array(source),
                _turn_struct(*candidate).withField("escape_level", lit(level)),
            )
            for level, candidate in enumerate(candidates)
        ],
        raise_error("no escaping lets this turn survive the round trip"),
    )
    return turns.select(
        "conv_id",
        "turn",
        xxhash64(source).alias("checksum"),
        inline(array(first_valid)),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` (``start`` and ``length``
    in UTF-8 bytes of each assistant message), the ``turns`` parsed back from the formatted text,
    and ``n_escaped``, the number of turns that needed escaping.

    Each example is a single row and must fit in memory. Use ``turns_per_part`` to split long
    conversations: turn ``t`` goes to part ``t // turns_per_part``. Without it, ``part`` is 0.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, rows with a null ``conv_id``
    form one conversation, other columns are ignored, and empty input gives empty output.
    """
    role, text = col("role"), col("text")
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), role, text)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered = template.render(role, text)
    text_start = col("end") - len(template.end.encode()) - octet_length(text)
    span = struct(
        text_start.alias("start"), octet_length(text).cast("long").alias("length")
    )
    pieces = col("pieces")
    conversations = (
        escape_turns(turns, template)
        .withColumn("part", part)
        .withColumn("end", F.sum(octet_length(rendered)).over(cumulative_window))
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct("end", "checksum", rendered.alias("rendered")))
            ).alias("pieces"),
            sort_array(collect_list(when(role == "assistant", span))).alias(
                "loss_spans"
            ),
            count_if(col("escape_level") > 0).alias("n_escaped"),
        )
        .withColumn("formatted", array_join(pieces.rendered, ""))
        .withColumn("turns", template.parse(col("formatted")))
    )
    checksums_match = transform("turns", lambda turn: xxhash64(turn)) == pieces.checksum
    validated_text = when(checksums_match, col("formatted")).otherwise(
        raise_error("a formatted conversation does not parse back to its turns")
    )
    return conversations.select(
        "conv_id",
        "part",
        validated_text.alias("formatted"),
        "loss_spans",
        "turns",
        "n_escaped",
    )


def compute_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests from the formatted text of each example, for auditing.

    ``turns_sha256`` covers role, line feed, text and line feed of each parsed turn. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of the loss spans, joined without a separator.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss_texts = bind_once(
        col("formatted").cast("binary"),
        lambda data: transform(
            "loss_spans",
            lambda span: template.unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        ),
    )
    return examples.withColumn("loss_text", array_join(loss_texts, "")).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
