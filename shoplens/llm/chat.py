"""Write conversations as training text, with the assistant's words marked for the loss.

A turn reads ``<turn ROLE>``, a line break, its text and ``</turn>``. The
characters that build these marks, and the backslash, get a backslash before
them inside roles and texts, so no text can pass for a mark and every turn can
be read back. The bytes of a whole batch are placed in one buffer by numpy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = b"<turn ", b">\n", b"</turn>\n"
_ESCAPED = np.zeros(256, dtype=bool)
_ESCAPED[list(b"\\<>")] = True
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
_KIND = "conv_id long, part int, formatted string, loss array<struct<begin: long, end: long>>"


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _assembled(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all turns in a row, where each turn begins (and the last ends), and where each text begins and ends."""
    sources = [_bytes_of(roles), _bytes_of(texts)]
    marks = [np.concatenate([[0], np.cumsum(_ESCAPED[data])]) for data, _ in sources]
    role_size, text_size = (np.diff(at) + np.diff(mark[at]) for (_, at), mark in zip(sources, marks, strict=True))
    ends = np.cumsum(role_size + text_size + len(OPEN) + len(AFTER_ROLE) + len(CLOSE))
    begins = np.concatenate([[0], ends])
    role_begin = begins[:-1] + len(OPEN)
    text_begin = role_begin + role_size + len(AFTER_ROLE)
    out = np.full(begins[-1], ord("\\"), np.uint8)
    for start, constant in ((begins[:-1], OPEN), (role_begin + role_size, AFTER_ROLE), (text_begin + text_size, CLOSE)):
        out[start[:, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for (data, at), mark, start in zip(sources, marks, (role_begin, text_begin), strict=True):
        shift = np.repeat(start - at[:-1] - mark[at[:-1]], np.diff(at))
        out[np.arange(len(data)) + mark[1:] + shift] = data
    return out, begins, text_begin, text_begin + text_size


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of every conversation: conv_id, part, formatted and loss.

    ``turns`` has conv_id, turn, role and text; its other columns are ignored.
    Turns are ordered by ``turn``, equal ones by role and text; repeated rows
    are repeated turns. Null roles and texts count as empty. ``loss`` lists the
    character ranges of ``formatted`` that hold texts of the role assistant.
    A conversation longer than an Arrow batch comes in parts, to be read one
    after the other, so no task holds more than a batch. The rows stay sorted
    by conversation and part.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out, begins, text_begin, text_end = _assembled(batch.column(1), batch.column(2))
            conv = batch.column(0).to_pylist()
            first = np.array([0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1])])
            part = part + 1 if last == (conv[0],) else 0
            parts = np.zeros(len(first), np.int32)
            parts[0] = part
            last, part = (conv[-1],), int(parts[-1])
            chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
            spoken = np.flatnonzero(np.array([r == "assistant" for r in batch.column(1).to_pylist()]))
            owner = np.searchsorted(first, spoken, side="right") - 1
            zero = chars[begins[first[owner]]]
            spans = pa.StructArray.from_arrays([pa.array(chars[text_begin[spoken]] - zero), pa.array(chars[text_end[spoken]] - zero)], names=["begin", "end"])
            offsets = np.append(begins[first], begins[-1])
            strings = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
            loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first)), pa.array(parts), strings.cast(pa.string()), loss], names=["conv_id", "part", "formatted", "loss"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"), "turn")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return rows.mapInArrow(formatted, _KIND)


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says, read back from it, one row per conversation.

    Returns conv_id, n_turns, the SHA-256 of all turns (role, line break, text,
    line break), the length and SHA-256 of all text under the loss, and the
    formatted length. Takes the output of ``format_conversations`` in its order.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done, state = [], None

        def closed() -> list:
            return [[state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]] if state else []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for conv, part, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not part:
                    done += closed()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescaped(text[span["begin"] : span["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            if done:
                yield table()
                done = []
        done += closed()
        if done:
            yield table()

    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digested, kind)
