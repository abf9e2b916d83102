"""ChatML template with reversible escaping, and a round-trip audit of formatted conversations."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from pennant.llm.chat import Turn
from pennant.llm.groups import map_groups

_AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""

_TURN_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_CONTROL_START = re.compile(r"<(?=\\*+\|)")
_ESCAPED_START = re.compile(r"<\\(?=\\*+\|)")


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash after `<`. Already escaped tokens get one more."""
    return _CONTROL_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED_START.sub("<", text)


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and content to prevent special token injection."""
    return "".join(
        f"<|im_start|>{quote(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


def parse_chatml(text: str) -> list[Turn]:
    """Parse the output of `chatml` back into turns."""
    return [
        Turn(unquote(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums of each conversation's turns and loss text for comparison with the source data.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text included in the loss mask. Hashing is sequential, so a
    conversation's parts are streamed in order through a single task.
    """
    return map_groups(
        formatted_df, ["conv_id"], ["part"], _audit_conversation, _AUDIT_SCHEMA
    )


def _audit_conversation(parts: Iterator[dict]) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        text, parsed_turns = part["text"], parse_chatml(part["text"])
        loss_spans = (
            slice(turn["text_start"], turn["text_end"])
            for turn in part["turns"]
            if turn["loss"]
        )
        loss_text = "".join(unescape(text[span]) for span in loss_spans)
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        audit["conv_id"] = part["conv_id"]
        audit["n_turns"] += len(parsed_turns)
        audit["loss_chars"] += len(loss_text)
        audit["formatted_chars"] += len(text)
        audit["rewrites_history"] |= part["rewrites_history"]
    yield audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
