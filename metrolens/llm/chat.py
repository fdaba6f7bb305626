"""Chat formatting: conversations as training text with a loss mask.

A template declares the markers around a turn, which roles may follow each other and whose
texts are trained on. A finite-state machine reads a conversation's turns in order; its state
is the last role. It emits the text in segments, each with a flag that says whether the loss
counts there. A marker inside a text is escaped, so the formatted text alone can be read back
exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: State before the first turn.
START = "<start>"
#: Turns written at once.
ROWS = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, the role, ``naming``, the text and ``closing``.

    ``follows`` names the roles that may come after each one (after START: first), and
    ``last`` those that may end a conversation. The loss counts in the texts of ``trained``.
    ``naming`` and ``closing`` may not hold ``escape``, nor their first character twice."""

    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>\n"
    escape: str = "\\"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.naming, self.closing):
            if len(self.escape) != 1 or not marker or self.escape in marker or marker[0] in marker[1:]:
                raise ValueError(f"marker can't be told from text: {marker!r}")

    def escaped(self, text: str, marker: str) -> str:
        """``text`` with the escape character before each of its own and before each ``marker``."""
        return text.replace(self.escape, self.escape * 2).replace(marker, self.escape + marker)

    def read(self, formatted: str, marker: str) -> tuple[str, str]:
        """The unescaped text before the first ``marker`` that is not escaped, and what follows it."""
        parts, at = [], 0
        for found in re.finditer(f"{re.escape(self.escape)}(.)|{re.escape(marker)}", formatted, re.DOTALL):
            parts.append(formatted[at : found.start()])
            at = found.end()
            if found[1] is None:
                return "".join(parts), formatted[at:]
            parts.append(found[1])
        raise ValueError(f"no {marker!r} at the end")

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn in a formatted text."""
        while formatted:
            role, formatted = self.read(formatted.removeprefix(self.opening), self.naming)
            text, formatted = self.read(formatted, self.closing)
            yield role, text


DEFAULT = ChatTemplate()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as text to train on.

    Returns a row for each turn: conv_id, ``place`` (from 0), ``in_order`` and ``segments`` (text,
    loss). All segments of a conversation, joined in order of ``place``, are its formatted
    text. ``in_order`` is false where the template doesn't let this role come next, or last;
    such turns are formatted like any other.

    Turns are sorted by turn, then role and text; repeated rows are separate turns. A null
    role or text counts as empty, and rows without a conv_id are one conversation. One task
    reads a conversation as a stream, so a very long one is never held whole."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("in_order", pa.bool_()),
        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, place, out = START, 0, []
        for (conv_id, role, text), following in pairwise(chain(_rows(batches), [None])):
            role, text = role.as_py(), text.as_py()
            ends = following is None or following[0] != conv_id
            fits = role in template.follows.get(state, ()) and (not ends or role in template.last)
            head = template.opening + template.escaped(role, template.naming) + template.naming
            segments = ((head, False), (template.escaped(text, template.closing), role in template.trained), (template.closing, False))
            out.append({"conv_id": conv_id.as_py(), "place": place, "in_order": fits, "segments": [{"text": t, "loss": loss} for t, loss in segments]})
            state, place = (START, 0) if ends else (role, place + 1)
            if len(out) == ROWS or following is None:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []

    rows = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(run, "conv_id long, place long, in_order boolean, segments array<struct<text:string,loss:boolean>>")


def chat_digests(formatted: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """Read conversations back from what ``format_chats`` returns, one row for each.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break of each
    turn), loss_chars and loss_sha256 (of the texts under the loss mask, joined),
    formatted_chars and ``valid``, whether all turns are in order. The rows must lie as
    ``format_chats`` leaves them: a conversation in one partition, by ``place``."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            whole, trained = hashlib.sha256(), hashlib.sha256()
            n = under_loss = chars = 0
            valid = True
            for _, _, in_order, segments in rows:
                segments = segments.as_py()
                text = "".join(s["text"] for s in segments)
                for role, said in template.turns(text):
                    whole.update(f"{role}\n{said}\n".encode())
                    n += 1
                for s in segments:
                    if s["loss"]:
                        learned, _ = template.read(s["text"] + template.closing, template.closing)
                        trained.update(learned.encode())
                        under_loss += len(learned)
                chars += len(text)
                valid &= in_order.as_py()
            done.append((conv_id.as_py(), n, whole.hexdigest(), under_loss, trained.hexdigest(), chars, valid))
            if len(done) == ROWS:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done])

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
