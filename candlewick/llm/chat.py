"""Rebuild chats from their event log and format them for training.

A chat service logs events: whole messages, streamed pieces, edits and regenerations.  The
log is partitioned by conversation and sorted, and one pass folds the events into final
messages, holding one message at a time.  Each message becomes a formatted turn:

    <|turn|>role
    text<|end|>

Control strings inside roles and texts are broken up with a backslash, so a text can never
end its turn or open another one, and reading the turn back restores it exactly.  Only the
text of assistant turns lies under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
# Openings of control strings in common chat templates.
CONTROL = re.compile(r"\\|<\||</?s>|<</?SYS>>|\[/?INST\]")
ROWS = 4096


def escape(text: str) -> str:
    """Double every backslash, and put one after the first character of a control string."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends in it."""
    head = f"{OPEN}{escape(role).replace(chr(10), chr(92) + 'n')}\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def read_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn.removeprefix(OPEN).removesuffix(CLOSE).partition("\n")
    return re.sub(r"\\(\\|n?)", lambda m: "\n" if m[1] == "n" else m[1], role), unescape(text)


def formatted_turns(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Fold an event log into formatted turns: ``conv_id, message, formatted, loss_start, loss_end``.

    ``events`` has ``conv_id, message`` (the number of the message in its conversation),
    ``seq`` (order of the events), ``kind, role, text``.  The kinds:

    * ``message``: the whole message; it replaces what was there,
    * ``delta``: a piece that is appended,
    * ``edit``: a new text for the message,
    * ``regenerate``: the text so far is thrown away and will be streamed anew.

    A null role keeps the role that the message has; null texts are empty.  Events that tie
    on ``seq`` apply in the order of kind and text.  Events without a conversation form one
    of their own.  Any other kind raises an error.

    Turns come out sorted within their partition, each conversation in one piece.  The loss
    mask is the stretch of ``formatted`` from ``loss_start`` to ``loss_end``, or null.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts, out = None, "", [], []

        def close() -> None:
            turn, start, end = format_turn(role, "".join(parts))
            masked = role == loss_role
            out.append((*key, turn, start if masked else None, end if masked else None))

        for batch in batches:
            for conv, message, kind, who, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv, message) != key:
                    if key is not None:
                        close()
                    key, role, parts = (conv, message), "", []
                if kind not in ("message", "delta", "edit", "regenerate"):
                    raise ValueError(f"unknown kind of event: {kind}")
                if kind != "delta":
                    parts.clear()
                if kind != "regenerate":
                    parts.append(text or "")
                role = role if who is None else who
            if len(out) >= ROWS:
                yield _batch(out, types)
                out.clear()
        if key is not None:
            close()
        yield _batch(out, types)

    id_type = events.schema["conv_id"].dataType.simpleString()
    types = {"conv_id": None, "message": pa.int64(), "formatted": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()}
    ordered = events.select("conv_id", F.col("message").cast("long").alias("message"), "seq", "kind", "role", "text").repartition(
        "conv_id").sortWithinPartitions("conv_id", "message", "seq", "kind", "text").drop("seq")
    return ordered.mapInArrow(fold, f"conv_id {id_type}, message long, formatted string, loss_start long, loss_end long")


def read_back(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its formatted turns.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    ``turns`` comes from ``formatted_turns``, whose order within partitions is used: the
    digests are fed turn by turn, so a conversation of any length needs little memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, out, state = None, [], None
        for batch in batches:
            for conv, turn, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if state is None or conv != key:
                    if state is not None:
                        out.append(finish(key, state))
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(turn)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescape(turn[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(turn)
            if len(out) >= ROWS:
                yield _batch(out, types)
                out.clear()
        if state is not None:
            out.append(finish(key, state))
        yield _batch(out, types)

    def finish(key, state) -> tuple:
        return key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    types = {"conv_id": None, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    return turns.mapInArrow(run, (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, "
                                  "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def _batch(rows: list[tuple], types: dict[str, pa.DataType | None]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t or (None if rows else pa.int64())) for c, t in zip(columns, types.values())], list(types))
