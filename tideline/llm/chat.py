"""Chat formatting that is proved by reading the result back.

A conversation becomes one text:

    <s>[SYS] be brief [/SYS][INST] hello [/INST] hi </s>

Users' turns stand in ``[INST]``, system turns in ``[SYS]``, an assistant's turn
ends in ``</s>``, and any other role is named: ``[ROLE tool] ... [/ROLE]``.
Each rendered turn is parsed again and compared with its source. Where they
differ, the text holds something that reads like a marker; a backslash is then
put into each of these, ``[\\INST]``, and the parser takes one away.

A conversation is written turn by turn, in order, and never held whole, so its
length is not limited by memory. The text of a conversation is its segments
joined in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "<s>"
FRAMES = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": (" ", " </s>")}
MARKER = r"(?=/?(?:s>|INST\]|SYS\]|ROLE[ \]]))"
PLAIN = re.compile(r"([<\[])(\\*)" + MARKER)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + MARKER)
TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[SYS\] (?P<system>.*?) \[/SYS\]"
    r"|\[ROLE (?P<name>[^\] ]*)\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?) </s>",
    re.DOTALL,
)
SEGMENT_SCHEMA = "conv_id long, position long, formatted string, loss_start long, loss_end long"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and start and end of the text as written, for each turn.

    Raises ValueError where the text is not a sequence of whole turns.
    """
    turns, at = [], len(START) if formatted.startswith(START) else 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        group = found.lastgroup
        role = unquote(found["name"]) if group == "other" else group
        turns.append((role, unescape(found[group]), found.start(group), found.end(group)))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn as text that parses to exactly this role and text."""
    opening, closing = FRAMES.get(role) or (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")
    written = text
    while True:
        formatted = opening + written + closing
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        if written != text:
            raise ValueError("an escaped turn does not parse to its source")
        written = escape(text)


def _format_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, position = (), 0
    for frame in frames:
        rows = []
        for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
            key = (None if pd.isna(conv_id) else int(conv_id),)
            position = position + 1 if key == current else 0
            current = key
            turn = render_turn(role or "", text or "")
            ((_, _, start, end),) = parse(turn)
            lead = START if position == 0 else ""
            loss = (start + len(lead), end + len(lead)) if role == "assistant" else (None, None)
            rows.append((*key, position, lead + turn, *loss))
        out = pd.DataFrame(rows, columns=["conv_id", "position", "formatted", "loss_start", "loss_end"])
        yield out.astype({c: "Int64" for c in ("conv_id", "position", "loss_start", "loss_end")})


def format_conversations(turns: DataFrame) -> DataFrame:
    """The rendered segments of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, position (from 0), formatted (one turn's text) and
    loss_start and loss_end, the characters of the segment that a model should
    learn to write: assistants' texts, else null. The segments of a conversation
    follow each other in one partition.

    A null text or role counts as empty. Turns with equal numbers are ordered by
    role and text; repeated rows are repeated turns. Rows without a conv_id form
    one conversation. No rows in, no rows out.
    """
    return (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(_format_turns, SEGMENT_SCHEMA)
    )


def _read_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
    key, open_row = (), None

    def close():
        turns, all_turns, loss, all_loss, chars = open_row
        return (*key, turns, all_turns.hexdigest(), loss, all_loss.hexdigest(), chars)

    for frame in frames:
        done = []
        for conv_id, formatted, start in zip(frame["conv_id"], frame["formatted"], frame["loss_start"]):
            now = (None if pd.isna(conv_id) else int(conv_id),)
            if now != key:
                if open_row:
                    done.append(close())
                key, open_row = now, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, at, _ in parse(formatted):
                open_row[0] += 1
                open_row[1].update(f"{role}\n{text}\n".encode())
                if not pd.isna(start) and at == start:
                    open_row[2] += len(text)
                    open_row[3].update(text.encode())
            open_row[4] += len(formatted)
        yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
    if open_row:
        yield pd.DataFrame([close()], columns=columns).astype({"conv_id": "Int64"})


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Per conversation, what a reader of the formatted text recovers.

    ``segments`` comes straight from ``format_conversations``. Returns n_turns,
    turns_sha256 (each turn's role and text, a newline after both), loss_chars
    and loss_sha256 (the unescaped text to learn) and formatted_chars.
    """
    return segments.mapInPandas(_read_back, DIGEST_SCHEMA)
