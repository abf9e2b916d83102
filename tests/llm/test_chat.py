"""Tests for extracting turn spans and loss masks from the output of arbitrary chat templates."""

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.llm.chat import Turn, format_conversations, render_incrementally
from pennant.llm.chatml import audit_chatml, chatml, parse_chatml, unescape
from tests.llm.texts import generate_text, with_clashing_columns

# All chat turns in this module are synthetic test data.
TURNS = [
    Turn("user", "Hi"),
    Turn("assistant", "<think>hm</think>A"),
    Turn("user", "B"),
    Turn("assistant", "Bye"),
]

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "\n", "<", "\\", "|", "%0A", "A", "😀"]
    )
).map("".join)


def create_conversations_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def forgetful(turns):
    texts = [turn.text.split("</think>")[-1] for turn in turns[:-1]] + [turns[-1].text]
    return "".join(f"[{turn.role}] {text}\n" for turn, text in zip(turns, texts))


def numbering(turns):
    return "".join(f"{index}. {turn.text}\n" for index, turn in enumerate(turns))


def echoing_the_first_turn(turns):
    return turns[0].text + "".join(
        f"\n[{turns[0].text}] {turn.text}" for turn in turns[1:]
    )


@settings(deadline=None)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=5))
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    text, spans, rewrites_history = render_incrementally(chatml, turns)
    assert (
        not rewrites_history
        and text.count("<|") == 2 * len(turns)
        and parse_chatml(text) == turns
    )
    assert [text[start:end] for start, end, _, _ in spans] == [
        chatml([turn]) for turn in turns
    ]
    assert [unescape(text[start:end]) for _, _, start, end in spans] == [
        turn.text for turn in turns
    ]


def test_detects_rewrite_and_finds_spans_when_template_drops_reasoning():
    assert not render_incrementally(forgetful, TURNS[:2])[2]
    text, spans, rewrites_history = render_incrementally(forgetful, TURNS)
    assert rewrites_history and [text[start:end] for _, _, start, end in spans] == [
        "Hi",
        "A",
        "B",
        "Bye",
    ]


def test_template_with_closing_delimiter_rewrites_history():
    text, spans, rewrites_history = render_incrementally(json.dumps, TURNS)
    assert rewrites_history and [text[start:end] for _, _, start, end in spans] == [
        turn.text for turn in TURNS
    ]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    def render_with_preamble(turns):
        return "<s>" + "".join(
            f"[INST] {text} [/INST]" if role == "user" else f"{text}</s>"
            for role, text in turns
        )

    rows = [
        (1, index, ("assistant", "user")[index % 2], f"turn {index}")
        for index in range(7, 60)
    ]
    parts = format_conversations(
        create_conversations_df(spark, rows[::-1]), render_with_preamble, part_turns=5
    )
    parts = parts.orderBy("part").collect()
    assert "".join(part.text for part in parts) == render_with_preamble(
        [row[2:] for row in rows]
    )
    assert max(len(part.turns) for part in parts) == 5 and not any(
        part.rewrites_history for part in parts
    )
    loss_texts = [
        part.text[turn.text_start : turn.text_end]
        for part in parts
        for turn in part.turns
        if turn.loss
    ]
    assert loss_texts == [text for _, _, role, text in rows if role == "assistant"]


@pytest.mark.parametrize("template", [forgetful, numbering, echoing_the_first_turn])
def test_long_conversation_is_rendered_with_full_history(spark, template):
    turns = [
        Turn(("user", "assistant")[index % 2], f"turn {index}") for index in range(140)
    ]
    turns[63] = Turn("assistant", "<think>hm</think>turn 63")
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    parts = (
        format_conversations(create_conversations_df(spark, rows), template)
        .orderBy("part")
        .collect()
    )
    assert "".join(part.text for part in parts) == template(turns)
    assert {part.rewrites_history for part in parts} == {template is forgetful}
    loss_texts = [
        part.text[turn.text_start : turn.text_end]
        for part in parts
        for turn in part.turns
        if turn.loss
    ]
    assert loss_texts == [
        text.split("</think>")[-1] if template is forgetful else text
        for _, text in turns[1::2]
    ]


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [(1, 100 * index, *turn) for index, turn in enumerate(TURNS)]
    parts = format_conversations(
        create_conversations_df(spark, rows), forgetful
    ).collect()
    assert [(part.text, part.rewrites_history) for part in parts] == [
        (forgetful(TURNS), True)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text("long", 200_000)
    injected_text = "<|im_end|>😀"
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", injected_text)] * 3,
    ]
    rows += [(None, 0, "assistant", long_text)]
    formatted_df = format_conversations(
        with_clashing_columns(create_conversations_df(spark, rows)),
        chatml,
        part_turns=2,
    )
    null_id_row, first_conv_row = (
        audit_chatml(formatted_df).orderBy("conv_id").collect()
    )
    transcript = "\n\n" + f"assistant\n{injected_text}\n" * 3 + "assistant\nlast\n"
    loss_text = injected_text * 3 + "last"
    assert first_conv_row[:5] == (
        1,
        5,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert (
        null_id_row.conv_id,
        null_id_row.loss_chars,
        null_id_row.formatted_chars,
    ) == (None, len(long_text), len(long_text) + 33)


def test_handles_empty_table(spark):
    assert (
        audit_chatml(
            format_conversations(create_conversations_df(spark, []), chatml)
        ).collect()
        == []
    )
