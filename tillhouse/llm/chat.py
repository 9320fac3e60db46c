"""Render conversations as training text, with round-trip validation.

Each turn is rendered, parsed and compared with its source, using progressively stricter escaping until the two
match. Text that already round-trips is left unescaped, so code and markup keep their brackets, while a message
containing the template's markers can neither terminate its own turn nor inject another.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    format_string,
    get,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.columns import let, null_to_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import running_totals
from tillhouse.operators.rows import repeat_rows, with_column_no_pushdown
from tillhouse.storage.scratch import materialize

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def _character_reference(character: str) -> str:
    return f"&#{ord(character)};"


@dataclass(frozen=True)
class Template:
    """A chat template: `begin`, followed by each turn's role prefix, content and role suffix.

    For a role not in `frames`, the role name and content are placed between the three `other_roles` delimiters.
    Rendered content never contains any of the `markers`, and every suffix must contain one. The parser decodes
    numeric character references such as `&#91;` for `&` and for the first character of each marker.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    other_roles: tuple[str, str, str]
    markers: tuple[str, ...]

    @property
    def _escapable(self) -> list[str]:
        return ["&", *sorted({marker[0] for marker in self.markers} - {"&"})]

    def _conflicts(self) -> list[str]:
        """Return escape patterns by increasing strictness: markers, markers and character references, any position."""
        marker_pattern = "|".join(map(re.escape, self.markers))
        return [
            marker_pattern,
            "|".join([marker_pattern, *map(_character_reference, self._escapable)]),
            "",
        ]

    def _escape(self, content: Column, pattern: str) -> Column:
        for character in self._escapable:
            content = regexp_replace(
                content,
                f"(?={pattern}){re.escape(character)}",
                _character_reference(character),
            )
        return content

    def unescape(self, content: Column) -> Column:
        for character in reversed(self._escapable):
            content = replace(
                content, lit(_character_reference(character)), lit(character)
            )
        return content

    def _frame(self, role: Column, content: Column) -> Column:
        role_start, role_end, turn_end = map(lit, self.other_roles)
        segments = array(concat(role_start, role, role_end), content, turn_end)
        for name, (prefix, suffix) in self.frames.items():
            segments = when(
                role == name, array(lit(prefix), content, lit(suffix))
            ).otherwise(segments)
        return segments

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as [prefix, content, suffix], using the least escaping that round-trips."""
        source = struct(role.alias("role"), text.alias("text"))
        escaped = [
            (self._escape(role, pattern), self._escape(text, pattern))
            for pattern in self._conflicts()
        ]

        def keep_if_round_trips(segments: Column) -> Column:
            return when(
                let(concat_ws("", segments), self._parse_turn) == source, segments
            )

        candidates = [
            let(self._frame(*variant), keep_if_round_trips)
            for variant in [(role, text), *escaped]
        ]
        return coalesce(
            *candidates, raise_error("the template cannot tell its roles apart")
        )

    def _rule(self, prefix: str, *separators: str) -> str:
        """Build the regex for one turn type. Each field extends to its separator or a marker, without backtracking."""
        marker_pattern = "|".join(map(re.escape, self.markers))
        fields = (
            f"((?>.*?(?={separator}|{marker_pattern}))){separator}"
            for separator in map(re.escape, separators)
        )
        return re.escape(prefix) + "".join(fields)

    def _parse_turn(self, rendered: Column) -> Column:
        def parse_frame(frame: tuple[str, ...], role_name: str | None = None) -> Column:
            pattern = lit(rf"(?s)\A{self._rule(*frame)}\z")
            first, last = (
                get(regexp_extract_all(rendered, pattern, group), 0)
                for group in (1, len(frame) - 1)
            )
            role = (
                self.unescape(first) if role_name is None else lit(role_name)
            ).alias("role")
            return let(
                last,
                lambda text: when(
                    text.isNotNull(), struct(role, self.unescape(text).alias("text"))
                ),
            )

        return coalesce(
            *(parse_frame(frame, name) for name, frame in self.frames.items()),
            parse_frame(self.other_roles),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into (role, text) turns, or return null if any of it is malformed."""
        turn_pattern = "|".join(
            self._rule(*frame) for frame in [*self.frames.values(), self.other_roles]
        )
        body = substr(formatted, lit(len(self.begin) + 1))

        def parse_if_full_match(turns: Column) -> Column:
            is_full_match = concat_ws("", lit(self.begin), turns) == formatted
            return when(
                is_full_match, transform(turns, lambda turn: self._parse_turn(turn))
            )

        return let(
            regexp_extract_all(body, lit(rf"(?s)\G(?:{turn_pattern})"), 0),
            parse_if_full_match,
        )


INSTRUCT = Template(
    begin="<s>",
    frames={
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
    },
    other_roles=("[ROLE] ", " [/ROLE] ", " [/TURN]"),
    markers=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
)


def format_chats(
    turns: DataFrame,
    template: Template = INSTRUCT,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, formatted, loss_spans).

    `loss_spans` holds the zero-based (start, length) of each `trained_role` message, in code points. Conversations
    longer than `turns_per_part` turns are split into parts, which bounds the turns a task collects per group.

    Null roles and texts are treated as empty strings. Turns are ordered by number (nulls last), then by role and
    text. Duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    part_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = col("pieces")
    prefix_len, content_len, suffix_len = (
        length(segments[index]).cast("bigint") for index in range(3)
    )
    span = struct(
        (col("end") - suffix_len - content_len).alias("start"),
        content_len.alias("length"),
    )
    parts = _split_into_parts(normalized, turns_per_part)
    aggregated = (
        with_column_no_pushdown(
            parts, "pieces", template.render(col("role"), col("text"))
        )
        .withColumn(
            "end",
            len(template.begin)
            + F.sum(prefix_len + content_len + suffix_len).over(part_window),
        )
        .groupBy("conv_id", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(end, pieces, struct(role, text) AS source))) AS turns"
            ),
            sort_array(collect_list(when(col("role") == trained_role, span))).alias(
                "loss_spans"
            ),
        )
        .withColumn(
            "formatted", concat_ws("", lit(template.begin), flatten("turns.pieces"))
        )
    )
    round_trips = template.parse(col("formatted")) == col("turns.source")
    validated = when(round_trips, col("formatted")).otherwise(
        raise_error("the template's turns run together")
    )
    return aggregated.select(
        "conv_id", "part", validated.alias("formatted"), "loss_spans"
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and repartition to co-locate each part's turns. Only oversized conversations need row numbering."""
    keyed = turns.withColumn("conversation", struct("conv_id"))
    oversized = materialize(
        keyed.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    if oversized.isEmpty():
        return turns.repartition("conv_id").withColumn("part", lit(0).cast("bigint"))
    turn_counts = (
        lookup_join(keyed, oversized, "conversation", "semi")
        .groupBy(*keyed.columns)
        .count()
    )
    numbered = repeat_rows(
        running_totals(turn_counts, "conversation", _TURN_ORDER, col("count")),
        col("count"),
        "copy",
    )
    single_part = lookup_join(keyed, oversized, "conversation", "anti").selectExpr(
        *turns.columns, "0L AS part"
    )
    multi_part = numbered.selectExpr(
        *turns.columns, f"(preceding + copy) DIV {turns_per_part} AS part"
    )
    return single_part.unionByName(multi_part).repartition("conv_id", "part")


def chat_digests(chats: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each conversation's parsed turns and unescaped loss spans.

    Digests cannot be computed incrementally across parts, so this audit collects each conversation into one row.
    """
    formatted = col("formatted")
    turn_texts = transform(
        template.parse(formatted),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    span_texts = transform(
        "loss_spans",
        lambda span: template.unescape(formatted.substr(span.start + 1, span.length)),
    )
    part = struct("part", turn_texts.alias("said"), span_texts.alias("masked"))
    aggregated = chats.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    turns = flatten("parts.said")
    loss_text = concat_ws("", flatten("parts.masked"))
    return aggregated.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(concat_ws("", turns), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
