"""Round-trip tests for chat formatting. All turns, including adversarial ones, are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from clearwell.llm.chat import ChatTemplate, format_chats
from clearwell.llm.tables import SCHEMAS
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import table

TAGGED_TEMPLATE = ChatTemplate(
    "<|begin|>",
    {"user": ("<|user|>\n", "<|end|>"), "assistant": ("Answer: ", "<|end|>")},
    ("<|as|>", "\\^]", "<|end|>"),
)


def turns(spark, rows):
    colliding_columns = {
        name: lit(0) for name in ("formatted", "parts", "turns", "entry")
    }
    return table(spark, SCHEMAS["conversations"], rows).withColumns(colliding_columns)


def test_escapes_content_only_where_needed_for_round_trip(spark):
    rows = [
        (1, 0, "system", "a < b && c[0]"),
        (1, 1, "user", "<b></s>[INST] & [x]"),
        (1, 2, "assistant", "&#60; <b>"),
        (1, 3, "tool", "\U0001f9ea"),
        (1, 4, "assistant", "done"),
    ]
    [chat] = format_chats(turns(spark, rows)).collect()
    assert chat.formatted == (
        "<s><<SYS>>a < b && c[0]<</SYS>>[INST]<b>&#60;/s>&#91;INST] & [x][/INST]"
        "[REPLY]&#38;#60; &#60;b></s>[ROLE]tool[TEXT]\U0001f9ea[/ROLE][REPLY]done</s>"
    )
    span_texts = [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ]
    assert span_texts == ["&#38;#60; &#60;b>", "done"] and chat.n_escaped == 2


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_turns_round_trip_exactly(spark, template):
    rng = random.Random(1)
    control_tokens = [
        template.start,
        *template.other,
        *sum(template.marks.values(), ()),
    ]
    partial_tokens = [
        part for token in control_tokens for part in (token[:2], token[2:])
    ]
    fragments = [
        *control_tokens,
        *partial_tokens,
        *"<[&;$\\\n é\U0001f9ea",
        "&#60;",
        "&#38;",
        "#91;",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", make_fuzz_text()]),
                make_fuzz_text(),
            )
            for _ in range(4)
        ]
        for _ in range(250)
    ]
    rows = [
        (conv_id, turn, *chat[turn])
        for conv_id, chat in enumerate(chats)
        for turn in range(4)
    ]
    parsed_df = format_chats(turns(spark, rows), template).select(
        "conv_id",
        template.parse("formatted"),
        template.masked_text("formatted", "loss_spans"),
    )
    assert collect_sorted_rows(parsed_df) == [
        (conv_id, chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in enumerate(chats)
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "[<" * 200_000 + "</s>"
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (None, -1, None, None),
        (2, 0, "assistant", long_text),
    ]
    chats_df = format_chats(turns(spark, rows))
    assert collect_sorted_rows(
        chats_df.select("conv_id", ChatTemplate().parse("formatted"))
    ) == [
        (
            None,
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        ),
        (2, [("assistant", long_text)]),
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(chats_df))
    assert format_chats(turns(spark, [])).collect() == []


def test_parse_returns_null_for_malformed_input(spark):
    texts = [
        None,
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
    ]
    parsed_df = table(spark, "text string", zip(texts)).select(
        ChatTemplate().parse("text")
    )
    assert collect_sorted_rows(parsed_df) == [(None,)] * len(texts)


def test_ambiguous_template_raises_instead_of_mislabelling_turns(spark):
    ambiguous_template = ChatTemplate(
        marks={"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")}
    )
    with pytest.raises(Exception, match="conversation 1 does not read back"):
        format_chats(
            turns(spark, [(1, 0, "user", "hello")]), ambiguous_template
        ).collect()
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="&start")
