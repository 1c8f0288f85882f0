"""Format conversations for training: text segments with a loss flag each, and back.

A declarative template names the turn marks, the label and loss flag of each
role and which role may follow which. A finite-state machine walks through a
conversation's turns by these rules. Marks that occur inside a text are escaped
with a backslash, so what a user typed can never open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are trained on, and the allowed order (``None``: start or end)."""

    open: str = "### "
    after_role: str = ": "
    close: str = "</turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str | None]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", None}),
        }
    )

    @cached_property
    def marks(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, ("\\", self.open, self.after_role, self.close.strip()))))

    @cached_property
    def escaped(self) -> re.Pattern[str]:
        return re.compile(rf"\\({self.marks.pattern})")

    @cached_property
    def turn(self) -> re.Pattern[str]:
        part = rf"((?:{self.escaped.pattern.replace('(', '(?:', 1)}|(?!{{}}).)*)"
        return re.compile(
            re.escape(self.open) + part.format(re.escape(self.after_role)) + re.escape(self.after_role) + part.format(re.escape(self.close)) + re.escape(self.close), re.S
        )

    def escape(self, text: str) -> str:
        return self.marks.sub(lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def label(self, role: str) -> str:
        """A known role's label; any other role is written after ``=``."""
        return self.labels.get(role) or "=" + self.escape(role)

    def role(self, label: str) -> str:
        if label.startswith("="):
            return self.unescape(label[1:])
        return {v: k for k, v in self.labels.items()}[label]


def segments(turns: list[tuple[str, str]], template: Template) -> tuple[list[tuple[str, bool]], str | None]:
    """((text, loss) segments, what is wrong with the order of roles or None)."""
    out, state, wrong = [], None, None
    for role, text in turns:
        if role not in template.follows.get(state, ()):
            wrong = wrong or f"{role} after {state or 'start'}"
        out += [(template.open + template.label(role) + template.after_role, False), (template.escape(text), role in template.trained), (template.close, False)]
        state = role
    if None not in template.follows.get(state, ()):
        wrong = wrong or f"end after {state or 'start'}"
    return out, wrong


def read_turns(formatted: str, template: Template) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, exactly as they were."""
    return [(template.role(m[1]), template.unescape(m[2])) for m in template.turn.finditer(formatted)]


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row a conversation: ``conv_id``, ``segments`` (text, loss) in order, ``order_problem`` (null if none).

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Conversations with a wrong order of roles are formatted too and say what is
    wrong. Null texts and roles count as empty. Turns with equal numbers, null
    first, go by role and text; repeated rows are repeated turns. Rows with a
    null conv_id form one conversation. One conversation must fit in memory.
    """
    rules = template or Template()
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.select("conv_id", turn.alias("entry")).groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        for batch in batches:
            done = [segments([(t["role"], t["text"]) for t in c], rules) for c in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[{"text": t, "loss": x} for t, x in s] for s, _ in done], parts), pa.array([w for _, w in done], pa.string())],
                names=["conv_id", "segments", "order_problem"],
            )

    return grouped.mapInArrow(write, f"conv_id {kind}, segments array<struct<text: string, loss: boolean>>, order_problem string")


def read_conversations(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """The input of ``format_conversations`` read back: ``formatted`` text, its ``turns``, and ``loss_text``, all that is trained on."""
    rules = template or Template()
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows = batch.column(1).to_pylist()
            texts = ["".join(s["text"] for s in row) for row in rows]
            turns = [[{"role": r, "text": t} for r, t in read_turns(x, rules)] for x in texts]
            loss = ["".join(rules.unescape(s["text"]) for s in row if s["loss"]) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(turns, turn), pa.array(loss, pa.string())], names=["conv_id", "formatted", "turns", "loss_text"])

    return formatted.select("conv_id", "segments").mapInArrow(read, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, loss_text string")
