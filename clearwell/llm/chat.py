"""Chat formatting that proves each text can be read back, in built-in functions only.

A turn is rendered, parsed again with the template's grammar and compared with its source. If they
differ, its content is escaped more strongly and the trip is repeated. Ordinary text therefore stays
as it was written, while text that imitates the template can never open or close a turn.

An escaped character is written as its numeric reference, so ``</s>`` becomes ``&#60;/s>``.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from clearwell.functions.expressions import ColumnOrName, as_column, let

# The strings that open and close a turn of each role.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format.

    A conversation is ``start`` and its turns. A role that ``marks`` does not list is spelt out:
    its name and its text stand between the three strings of ``other``.
    """

    start: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(not text or text[0] in "&#;0123456789" for text in self._controls()):
            raise ValueError(
                "a control string cannot be empty or start like part of an escape"
            )

    def render_turn(self, role: Column, text: Column) -> Column:
        """A turn as ``head``, ``body`` and ``tail``, with the least escaping that reads back."""

        def if_faithful(escape: Callable[[Column], Column]) -> Column:
            head = concat(lit(self.other[0]), escape(role), lit(self.other[1]))
            tail = lit(self.other[2])
            for name, (opening, closing) in self.marks.items():
                head = when(role == name, opening).otherwise(head)
                tail = when(role == name, closing).otherwise(tail)
            parts = struct(
                head.alias("head"), escape(text).alias("body"), tail.alias("tail")
            )
            source = _build_turn(role, text)
            return let(
                parts,
                lambda turn: when(let(_concat_parts(turn), self._read) == source, turn),
            )

        ladder = (as_column, self._escape_controls, self._escape_all)
        return coalesce(*map(if_faithful, ladder))

    def parse(self, formatted: ColumnOrName) -> Column:
        """The ``role`` and ``text`` of each turn; null unless the whole text fits the grammar."""
        formatted = as_column(formatted)
        rest = substr(formatted, lit(len(self.start) + 1))

        def read_all(turns: Column) -> Column:
            is_whole = concat(lit(self.start), array_join(turns, "")) == formatted
            return when(is_whole, transform(turns, self._read))

        return let(
            regexp_extract_all(rest, lit(rf"\G(?:{self._grammar()})"), 0), read_all
        )

    def unescape(self, text: Column) -> Column:
        for char in [*self._leads(), "&"]:
            text = replace(text, lit(_to_char_reference(char)), lit(char))
        return text

    def masked_text(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """All that lies under a loss mask, unescaped and in order."""

        def covered(span: Column) -> Column:
            return self.unescape(substr(formatted, span["start"] + 1, span["length"]))

        return array_join(transform(spans, covered), "")

    def _controls(self) -> list[str]:
        return [
            self.start,
            *self.other,
            *(mark for pair in self.marks.values() for mark in pair),
        ]

    def _leads(self) -> list[str]:
        """The characters with which control strings begin."""
        return sorted({text[0] for text in self._controls()})

    def _any_control(self) -> str:
        return "|".join(map(re.escape, self._controls()))

    def _content(self) -> str:
        """A pattern for all up to the next control string. It never backtracks."""
        leads = re.escape("".join(self._leads()))
        return f"(?:[^{leads}]++|(?!{self._any_control()})[{leads}])*+"

    def _grammar(self) -> str:
        """A pattern for one turn."""
        forms = [*self.marks.values(), self.other]
        return "|".join(self._content().join(map(re.escape, marks)) for marks in forms)

    def _read(self, turn: Column) -> Column:
        """The ``role`` and ``text`` of a string that is exactly one turn, else null."""

        def between(opening: str, closing: str) -> Column:
            return substr(
                turn, lit(len(opening) + 1), length(turn) - len(opening + closing)
            )

        named = split(
            between(self.other[0], self.other[2]), re.escape(self.other[1]), 2
        )
        read = _build_turn(self.unescape(get(named, 0)), self.unescape(get(named, 1)))
        for role, (opening, closing) in self.marks.items():
            text = self.unescape(between(opening, closing))
            read = when(
                turn.startswith(opening), _build_turn(lit(role), text)
            ).otherwise(read)
        return when(turn.rlike(rf"\A(?:{self._grammar()})\z"), read)

    def _escape_controls(self, text: Column) -> Column:
        for char in self._leads():
            leading = f"(?={self._any_control()}){re.escape(char)}"
            text = regexp_replace(text, leading, _to_char_reference(char))
        return text

    def _escape_all(self, text: Column) -> Column:
        for char in ["&", *self._leads()]:
            text = replace(text, lit(char), lit(_to_char_reference(char)))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, its ``loss_spans`` and ``n_escaped`` turns.

    The spans give the ``start`` (from 0) and ``length``, in code points, of each text of
    ``trained_role``. Turns follow ``turn``, null last, and then role and text. A null role or text
    is empty, a repeated row is a turn each time, and rows without ``conv_id`` are one conversation.
    Other columns are ignored. A conversation becomes one string, so it must fit in a task.

    The finished text is parsed once more, and the job fails rather than return one that differs
    from its source, which only an ambiguous template can cause.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    rendered = turns.select("conv_id", "turn", role, text).withColumn(
        "parts", template.render_turn(col("role"), col("text"))
    )
    whole = _concat_parts(col("parts"))
    body = col("parts.body")
    end = F.sum(length(whole)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    start = len(template.start) + end - length("parts.tail") - length(body)
    span = struct(start.cast("int").alias("start"), length(body).alias("length"))
    entry = struct(
        row_number().over(in_order).alias("place"),
        whole.alias("rendered"),
        _build_turn(col("role"), col("text")).alias("source"),
        when(col("role") == trained_role, span).alias("span"),
    )
    chats = (
        rendered.select(
            "conv_id", entry.alias("entry"), (body != col("text")).alias("escaped")
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            count_if("escaped").alias("n_escaped"),
        )
    )

    def checked(formatted: Column) -> Column:
        problem = format_string(
            "conversation %s does not read back as it was", "conv_id"
        )
        is_faithful = template.parse(formatted) == col("turns.source")
        return when(is_faithful, formatted).otherwise(raise_error(problem))

    formatted = let(
        concat(lit(template.start), array_join("turns.rendered", "")), checked
    )
    spans = array_compact("turns.span").alias("loss_spans")
    return chats.select("conv_id", formatted.alias("formatted"), spans, "n_escaped")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _concat_parts(parts: Column) -> Column:
    return concat(parts["head"], parts["body"], parts["tail"])


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"
