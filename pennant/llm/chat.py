"""Format conversations with any chat template and locate each turn's span in the output.

A template is an opaque function from a list of turns to a string. It is rendered on successively longer
prefixes of the conversation, and the text appended at each step is that turn's span. If an output does not
start with the previous one, the template rewrites history, e.g. by dropping reasoning from earlier responses.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct

from pennant.llm.arrays import text_or_empty
from pennant.llm.groups import map_groups

FORMATTED_SCHEMA = """
    conv_id long, part long, text string, rewrites_history boolean,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>
"""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 64,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into one row per conversation, or per part of a long one.

    The output `turns` column gives each turn's span in `text`, its content span, and whether the content is
    included in the `loss` mask. If `rewrites_history` is true, the turn span equals the content span.

    Concatenating the parts in `part` order gives the full rendered conversation. Each part has at most
    `part_turns` turns, unless history is rewritten: turns may then appear anywhere, so they stay in one row.
    Templates may read any earlier turn, so a single task holds the whole conversation in memory.

    Null roles and texts become empty strings. Duplicate rows are kept as separate turns. Rows are ordered by
    `turn` (nulls last), with ties broken by role and text. Rows with a null `conv_id` form one conversation.
    """
    normalised_df = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        "turn",
        *(text_or_empty(name).alias(name) for name in Turn._fields),
    )
    format_group = partial(
        _format_conversation, template, frozenset(loss_roles), part_turns
    )
    return map_groups(
        normalised_df,
        ["conversation"],
        [asc_nulls_last("turn"), *Turn._fields],
        format_group,
        FORMATTED_SCHEMA,
    )


def render_incrementally(
    template: Template, turns: Sequence[Turn], history: Sequence[Turn] = ()
) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Render `turns` one at a time after `history`.

    Return the added text, each turn's (start, end, text_start, text_end), and whether history was rewritten.
    """
    conversation, spans, rewrites_history = list(history), [], False
    output = history_text = template(conversation) if history else ""
    for turn in turns:
        conversation.append(turn)
        previous_output, output = output, template(conversation)
        rewrites_history = rewrites_history or not output.startswith(previous_output)
        if not rewrites_history:
            content_span = _find_content_span(
                template,
                conversation,
                len(conversation) - 1,
                output,
                len(previous_output),
            )
            spans.append((len(previous_output), len(output), *content_span))
    if rewrites_history:
        turn_indices = range(len(history), len(conversation))
        spans = [
            2 * _find_content_span(template, conversation, index, output, 0)
            for index in turn_indices
        ]
    prefix_length = len(commonprefix([history_text, output]))
    return (
        output[prefix_length:],
        [tuple(max(0, offset - prefix_length) for offset in span) for span in spans],
        rewrites_history,
    )


def _find_content_span(
    template: Template, turns: list[Turn], index: int, output: str, start: int
) -> tuple[int, int]:
    """Locate a turn's content in `output`, at or after `start`, by comparing renders of two placeholder texts."""
    probes = (
        [*turns[:index], Turn(turns[index].role, text), *turns[index + 1 :]]
        for text in "AB"
    )
    first, second = (template(probe)[start:] for probe in probes)
    if first == second:
        return start, start
    start += len(commonprefix([first, second]))
    return min(start, len(output)), min(
        max(start, len(output) - _common_suffix_length(first, second)), len(output)
    )


def _common_suffix_length(first: str, second: str) -> int:
    return len(commonprefix([first[::-1], second[::-1]]))


def _render_conversation(
    template: Template, turns: list[Turn], chunk_size: int
) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Render a conversation and its spans, in linear time where the template allows.

    Each chunk of `chunk_size` turns is rendered with only the first and most recent turns as context. If the
    chunks do not reproduce the full output, fall back to the quadratic `render_incrementally` on all turns.
    """
    if len(turns) <= chunk_size:
        return render_incrementally(template, turns)
    full_text, spans, rendered_chars = template(turns), [], 0
    for chunk_start in range(0, len(turns), chunk_size):
        # Omit an even number of turns so that roles still alternate.
        history = (
            turns[: min(2, chunk_start)]
            + turns[max(2, chunk_start - 2 - chunk_start % 2) : chunk_start]
        )
        text, chunk_spans, rewrites_history = render_incrementally(
            template, turns[chunk_start : chunk_start + chunk_size], history
        )
        if rewrites_history or not full_text.startswith(text, rendered_chars):
            return render_incrementally(template, turns)
        spans += [
            tuple(rendered_chars + offset for offset in span) for span in chunk_spans
        ]
        rendered_chars += len(text)
    return (
        (full_text, spans, False)
        if rendered_chars == len(full_text)
        else render_incrementally(template, turns)
    )


def _format_conversation(
    template: Template,
    loss_roles: frozenset[str],
    part_turns: int,
    rows: Iterator[dict],
) -> Iterator[dict]:
    first_row = next(rows)
    turns = [Turn(row["role"], row["text"]) for row in chain([first_row], rows)]
    text, spans, rewrites_history = _render_conversation(template, turns, part_turns)
    part_size = len(turns) if rewrites_history else part_turns
    boundaries = [0, *(span[0] for span in spans[part_size::part_size]), len(text)]
    for part, (start, end) in enumerate(pairwise(boundaries)):
        turn_slice = slice(part * part_size, (part + 1) * part_size)
        yield {
            "conv_id": first_row["conversation"]["id"],
            "part": part,
            "text": text[start:end],
            "rewrites_history": rewrites_history,
            "turns": [
                (
                    turn.role,
                    *(offset - start for offset in span),
                    turn.role in loss_roles,
                )
                for turn, span in zip(turns[turn_slice], spans[turn_slice])
            ],
        }
