"""Formatting conversations for training with any chat template, and finding the loss mask.

A template is a black box: a function from a list of (role, text) turns to one
string. To learn where each turn lies in the output, the turns so far are
rendered with and without the latest one, and the two outputs are compared. What
the longer one adds is the turn's piece. If the shorter output is not the
beginning of the longer one, the template rewrites what it said before; such
turns are flagged, since training on their pieces would not match what the model
sees later. Two more renderings, with one-letter texts in the turn's place, show
how much of the piece stands before and after the text itself: that leaves the
span which the loss covers.

The template is given the whole conversation up to each turn, since it may use or
rewrite any of it; time then grows with the square of a conversation's length. A
template declared to be ``append_only`` gets the latest ``HISTORY`` turns at most,
so that time stays in proportion to the length and no conversation is held whole.
Turns stream through a task in order.

Turns are ordered by turn, then role and text (nulls first), which settles ties;
repeated rows stay separate turns. Null roles and texts are empty. Rows without
a conv_id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

HISTORY = 32
ROWS_OUT = 1024

Turn = tuple[str, str]


@dataclass(frozen=True)
class Template:
    """How conversations are written, and how one turn's piece is read back.

    ``append_only`` declares that each turn's piece is added at the end and is the
    same whatever stands more than ``HISTORY`` turns before it.
    """

    render: Callable[[list[Turn]], str]
    parse: Callable[[str], Turn]
    unescape: Callable[[str], str]
    append_only: bool = False


# Control strings have the form <|name|>. In texts and roles, "<|" gets a
# backslash inside, and so does every "<\|", "<\\|" ... that is there already.
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render_marked(turns: list[Turn]) -> str:
    """Each turn between start and end marks, its role on the first line."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def parse_marked(piece: str) -> Turn:
    role, _, text = piece.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").partition("\n")
    return unescape(role), unescape(text)


MARKED = Template(render_marked, parse_marked, unescape, append_only=True)


@dataclass(frozen=True)
class Located:
    """One turn in the output: its piece, the text's span in it, and how much history it changed."""

    piece: str
    start: int
    end: int
    rewritten: int


def locate(render: Callable[[list[Turn]], str], history: list[Turn], before: str, turn: Turn) -> tuple[Located, str]:
    """Find ``turn`` by comparing outputs; ``before`` is the rendered history. Returns the longer output too."""
    after = render([*history, turn])
    same = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
    probes = [render([*history, (turn[0], letter)])[same:] for letter in "xy"]
    head = len(os.path.commonprefix(probes))
    tail = len(os.path.commonprefix([p[::-1] for p in probes]))
    piece = after[same:]
    return Located(piece, min(head, len(piece)), max(head, len(piece) - tail), len(before) - same), after


SCHEMA = (
    "turn_no bigint, role string, piece string, at bigint, text_start bigint, text_end bigint, in_loss boolean, rewritten bigint"
)


def format_turns(conversations: DataFrame, template: Template = MARKED, learned_role: str = "assistant") -> DataFrame:
    """A row for each turn: its piece of the output, where it lies, and the span the loss covers.

    ``at`` is where the piece begins in the conversation's output; ``text_start``
    and ``text_end`` count from there, all in code points. ``in_loss`` marks the
    turns of ``learned_role``. ``rewritten`` is the number of earlier characters
    that the template changed; 0 for templates that only append. Conversations
    stay together, in order, within a partition.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in SCHEMA.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, at, history, before, rows = object(), 0, 0, [], "", []
        id_column = None
        for batch in batches:
            id_column = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, number, at, history, before = conv, 0, 0, [], template.render([])
                    at = len(before)
                turn = (role or "", text or "")
                found, after = locate(template.render, history, before, turn)
                at -= found.rewritten
                rows.append((conv, number, turn[0], found.piece, at, found.start, found.end, turn[0] == learned_role, found.rewritten))
                number, at, before = number + 1, at + len(found.piece), after
                history.append(turn)
                if template.append_only and len(history) > HISTORY:
                    history = history[1:]
                    before = template.render(history)
                if len(rows) == ROWS_OUT:
                    yield _batch(rows, id_column, names)
                    rows = []
        if rows:
            yield _batch(rows, id_column, names)

    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(run, f"conv_id {id_type}, {SCHEMA}")


def _batch(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


DIGEST = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, rewritten bigint"
)


def conversation_digests(turns: DataFrame, template: Template = MARKED) -> DataFrame:
    """Read formatted turns back: one row per conversation with digests of its turns and of the text under the loss.

    Takes the result of ``format_turns`` as it lies in its partitions.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in DIGEST.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = object()
        state: list = []

        def closed(id_column: pa.DataType) -> pa.RecordBatch:
            n, turn_hash, chars, loss_hash, size, rewritten = state
            row = [current, n, turn_hash.hexdigest(), chars, loss_hash.hexdigest(), size, rewritten]
            types = [id_column, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            done = []
            fields = ("conv_id", "piece", "text_start", "text_end", "in_loss", "rewritten")
            for conv, piece, start, end, in_loss, rewritten in zip(*(batch.column(c).to_pylist() for c in fields)):
                if not state or conv != current:
                    if state:
                        done.append(closed(kind))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, text = template.parse(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    learned = template.unescape(piece[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(piece) - rewritten
                state[5] += rewritten
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield closed(kind)

    return turns.mapInArrow(run, f"conv_id {id_type}, {DIGEST}")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with marked turns and read the output back, one row per conversation."""
    return conversation_digests(format_turns(conversations))
