"""Format normalized chat turns as training text with a loss mask, and parse that text back, using only Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.frames import text_or_empty

TURNS_PER_PART = 256

_LAST_SECTION = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close a turn for each role.

    Roles not in ``markers`` use the three strings in ``other``: before the role, before the text, and after the text.
    Text and roles are escaped by doubling backslashes and inserting one after the first character of each control
    string. This prevents text from injecting a turn, and unescaping restores the original.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.markers.values())]
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            may_overlap = first_chars & set(control[1:]) or any(
                c != control and c.startswith(control) for c in self.controls
            )
            if (
                len(control) < 2
                or "\\" in control
                or may_overlap
                or openers.count(control) > 1
            ):
                raise ValueError(
                    f"the control string {control!r} could be mistaken for text or for another one"
                )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        return sorted(
            {
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape ``text`` so that it contains no control strings."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the output of ``normalize_turns`` into ``conv_id``, ``part``, ``formatted`` and ``loss_spans`` columns.

    Spans are zero-based code point offsets covering only the text of ``learned_roles``. A conversation with more than
    ``turns_per_part`` positions or turns is split into multiple rows, built by separate tasks and ordered by ``part``.

    Turns are ordered by position (nulls last), step, role and text, and duplicates are preserved. A null role or text
    is treated as empty. Rows with a null step are dropped, and rows with a null ``conv_id`` form one conversation.
    Empty input gives empty output, and other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")
    section = F.call_function("div", F.col("position"), F.lit(turns_per_part))
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "position", "step", role, text
    )
    numbered_df = (
        turns.filter(F.col("step").isNotNull())
        .select(
            "conv_id",
            "position",
            "step",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .withColumn("section", F.coalesce(section, F.lit(_LAST_SECTION)))
        .withColumn("number", F.row_number().over(turn_window) - 1)
    )

    opener = F.concat(
        F.lit(template.other[0]), template.escape(role), F.lit(template.other[1])
    )
    closer = F.lit(template.other[2])
    for name, (prefix, suffix) in template.markers.items():
        opener = F.when(role == name, prefix).otherwise(opener)
        closer = F.when(role == name, suffix).otherwise(closer)
    rendered_df = numbered_df.withColumns(
        {"text": template.escape(text), "opener": opener, "closer": closer}
    )
    chunk_index = F.floor(F.col("number") / turns_per_part)
    rendered_df = rendered_df.withColumns(
        {"turn": F.concat("opener", text, "closer"), "rest": chunk_index}
    )

    part_keys = ["conv_id", "section", "rest"]
    stop = F.sum(F.length("turn")).over(
        Window.partitionBy(*part_keys).orderBy("number")
    ) - F.length("closer")
    span = F.struct((stop - F.length(text)).alias("start"), stop.alias("stop"))
    parts = (
        rendered_df.withColumn("span", F.when(role.isin(*template.learned_roles), span))
        .groupBy(*part_keys)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("number", "turn")))["turn"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
    return parts.select(
        "conv_id", F.struct("section", "rest").alias("part"), "formatted", "loss_spans"
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array holding the original ``role`` and ``text`` of each turn."""
    role_marker, text_marker, end_marker = map(re.escape, template.other)
    fallback_re = f"(?s){role_marker}(.*?){text_marker}(.*?){end_marker}"
    role_patterns = [
        f"{re.escape(opener)}.*?{re.escape(closer)}"
        for opener, closer in template.markers.values()
    ]

    def parse_turn(turn: Column) -> Column:
        role = template.unescape(F.regexp_extract(turn, fallback_re, 1))
        text = F.regexp_extract(turn, fallback_re, 2)
        for name, (opener, closer) in template.markers.items():
            content = F.substr(
                turn, F.lit(len(opener) + 1), F.length(turn) - len(opener) - len(closer)
            )
            role = F.when(turn.startswith(opener), name).otherwise(role)
            text = F.when(turn.startswith(opener), content).otherwise(text)
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit("|".join([fallback_re, *role_patterns])), 0
        ),
        parse_turn,
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substr(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return F.transform(loss_spans, extract_span)
