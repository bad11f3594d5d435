"""Chat template formatting with round-trip validation, using only built-in DataFrame functions.

    conversation = { start role "\\n" content end "\\n" }

Each turn is rendered, parsed and compared with its source. A mismatch means that the turn conflicts
with the grammar, so the escape level is increased until the round trip succeeds:

0. No escaping.
1. Replace each marker's first character, and newlines in the role, with references like ``&#60;``.
2. Also escape every ampersand and every occurrence of those first characters. This always succeeds.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    elt,
    floor,
    instr,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tractwise.llm.text import column

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the roles whose content counts towards training loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.start, self.end)
        if not all(re.fullmatch(r"[^&#;0-9\n][^\n]*", marker) for marker in markers):
            raise ValueError(
                "a marker is one line that does not begin with a digit or one of &#;"
            )
        if self.start in self.end or self.end in self.start:
            raise ValueError("neither marker may contain the other")

    def render(self, role: Column, content: Column, level: int) -> Column:
        """Render one turn at the given escape level."""
        header = self._escape(role, level)
        if level:
            header = _replace(header, "\n", _to_char_reference("\n"))
        body = self._escape(content, level)
        return concat(lit(self.start), header, lit("\n"), body, lit(self.end + "\n"))

    def parse(self, text: Column) -> Column:
        """Parse formatted text into an array of turns, each with a ``role`` and ``content``.

        As in a tokenizer, every occurrence of a marker is treated as a delimiter. Malformed turns
        are null, and the whole result is null if the text does not begin with the start marker.
        """

        def parse_turn(segment: Column) -> Column:
            body = substring_index(segment, self.end, 1)
            role = substring_index(body, "\n", 1)
            content = substr(body, length(role) + 2)
            is_well_formed = (
                concat(body, lit(self.end + "\n")) == segment
            ) & body.contains("\n")
            return when(
                is_well_formed,
                _turn_struct(self.unescape(role), self.unescape(content)),
            )

        segments = F.filter(
            split(text, re.escape(self.start)), lambda _, index: index > 0
        )
        return when(text.startswith(self.start), transform(segments, parse_turn))

    def unescape(self, text: Column) -> Column:
        """Undo any level of escaping."""
        for character in ("\n", *self._first_characters(), "&"):
            text = _replace(text, _to_char_reference(character), character)
        return text

    def _escape(self, text: Column, level: int) -> Column:
        reserved_tokens = (
            (),
            (self.start, self.end),
            ("&", *self._first_characters()),
        )[level]
        for token in reserved_tokens:
            text = _replace(text, token, _to_char_reference(token[0]) + token[1:])
        return text

    def _first_characters(self) -> list[str]:
        return sorted({self.start[0], self.end[0]})


DEFAULT_CHAT_TEMPLATE = ChatTemplate()


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_CHAT_TEMPLATE,
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Add ``escape_level`` and ``rendered``, using the lowest level at which each turn round-trips.

    Null roles and texts are treated as empty strings.
    """
    source_cols = [coalesce(column(name), lit("")) for name in (role, text)]

    def round_trips(level: int) -> Column:
        return template.parse(template.render(*source_cols, level)) == array(
            _turn_struct(*source_cols)
        )

    level = when(round_trips(0), 0).when(round_trips(1), 1).otherwise(2)
    rendered = elt(
        col("escape_level") + 1, *(template.render(*source_cols, n) for n in range(3))
    )
    return turns_df.withColumn("escape_level", level).withColumn("rendered", rendered)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_CHAT_TEMPLATE,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render conversations for training, returning one row per key, ``part`` and ``piece``.

    Each part covers ``turns_per_part`` turn numbers, so most conversations fit in one part and very
    long ones are distributed across tasks. If turn numbers are duplicated, parts are split into
    pieces so that no row exceeds ``turns_per_part`` turns. Concatenating rows in part and piece
    order gives the full conversation. ``loss_spans`` holds the end-exclusive code point ranges of
    ``formatted`` with the content of the template's loss roles. ``round_trip`` is true if the row
    parses back to its ``n_turns`` source turns. ``n_escaped`` counts turns that needed escaping.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept. Null
    roles and texts are treated as empty strings, and rows with a null key form one conversation.
    """
    df = turns_df.select(
        column(key).alias("key"),
        coalesce(column(turn).cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce(column(role), lit("")).alias("role"),
        coalesce(column(text), lit("")).alias("text"),
    )
    # Repartition before rendering so that each text is shuffled only once.
    df = df.selectExpr("*", f"turn div {turns_per_part:d} AS part").repartition(
        "key", "part"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "part").orderBy("turn", "role", "text")
    )
    df = df.withColumn("piece", floor((row_number - 1) / turns_per_part))
    turn_record = struct("turn", "role", "text", "rendered", "escape_level")
    parts_df = (
        format_turns(df, template)
        .groupBy("key", "part", "piece")
        .agg(sort_array(collect_list(turn_record)).alias("turns"))
        .withColumn("formatted", array_join("turns.rendered", ""))
    )
    source_turns = transform("turns", lambda x: _turn_struct(x.role, x.text))
    return parts_df.select(
        col("key").alias(key),
        "part",
        "piece",
        size("turns").cast("long").alias("n_turns"),
        "formatted",
        _loss_spans(col("turns"), template).alias("loss_spans"),
        size(array_remove("turns.escape_level", 0)).cast("long").alias("n_escaped"),
        template.parse(col("formatted")).eqNullSafe(source_turns).alias("round_trip"),
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_CHAT_TEMPLATE
) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        spans,
        lambda span: template.unescape(
            formatted.substr(span.start + 1, span.end - span.start)
        ),
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_end = acc.position + length(turn.rendered)
        content_start = acc.position + instr(turn.rendered, "\n")
        span = struct(
            content_start.alias("start"),
            (turn_end - len(template.end) - 1).alias("end"),
        )
        is_loss_role = turn.role.isin(*template.loss_roles)
        spans = when(is_loss_role, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(turn_end.alias("position"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("position"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial_state, accumulate_spans).spans


def _turn_struct(role: Column, content: Column) -> Column:
    return struct(role.alias("role"), content.alias("content"))


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
