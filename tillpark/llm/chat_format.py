"""Conversations as training texts: windows of whole turns within a token budget.

A running sum of turn tokens decides where a window ends, so no turn is ever cut. Every window after the first
opens with the conversation's system turn and as many of the latest earlier turns as fit the history budget.
These repeated turns are context only: the loss mask covers each assistant text once in the whole conversation.

In the formatted text a turn reads `<s>role`, a line break, the text, `</s>`. Control strings inside a role or
text get a backslash after their first character (and one more if they already had some), which reading removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tillpark.llm.piece_tokenizer import read_model, tokenizer_of

BUDGET = 2048
HISTORY = 512
SYSTEM, ASSISTANT = "system", "assistant"
#: Control strings of this template and of the common instruction template: <s> </s> [INST] [/INST]
_BARE = re.compile(r"([<\[]\\*)(?=/?(?:s>|INST\]))")
_GUARDED = re.compile(r"([<\[]\\*)\\(?=/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
_ROWS = 256

WINDOW = "conv_id long, window int, text string, n_repeated int, loss array<struct<begin:int,end:int>>"


def guard(text: str) -> str:
    return _BARE.sub(r"\1\\", text)


def unguard(text: str) -> str:
    return _GUARDED.sub(r"\1", text)


def _role_line(role: str) -> str:
    return guard(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(line))


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


@dataclass
class _Conversation:
    """The open window of one conversation, and what later windows may repeat of the earlier ones."""

    conv_id: int | None
    window: int = 0
    system: list[_Turn] = field(default_factory=list)
    history: list[_Turn] = field(default_factory=list)
    fresh: list[_Turn] = field(default_factory=list)
    total: int = 0

    def close(self) -> tuple:
        repeated = self.system * (self.window > 0) + self.history
        parts, loss, at = [], [], 0
        for place, turn in enumerate(repeated + self.fresh):
            head = f"<s>{_role_line(turn.role)}\n"
            if place >= len(repeated) and turn.role == ASSISTANT:
                loss.append({"begin": at + len(head), "end": at + len(head) + len(turn.text)})
            parts.append(f"{head}{turn.text}</s>")
            at += len(parts[-1])
        return self.conv_id, self.window, "".join(parts), len(repeated), loss

    def turn_over(self, history: int) -> None:
        """Start the next window: keep the system turn and the latest turns within the history budget."""
        if self.window == 0 and self.fresh[0].role == SYSTEM:
            self.system = self.fresh[:1]
        earlier = [t for t in self.history + self.fresh if not self.system or t is not self.system[0]]
        kept, total = [], 0
        for turn in reversed(earlier):
            if total + turn.tokens > history:
                break
            kept.insert(0, turn)
            total += turn.tokens
        self.window, self.history, self.fresh = self.window + 1, kept, []
        self.total = total + sum(t.tokens for t in self.system)


def _windows(batches: Iterator[pa.RecordBatch], model: bytes, budget: int, history: int) -> Iterator[tuple]:
    tokenizer, now = tokenizer_of(model), None
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield now.close()
                now = _Conversation(conv_id)
            text = guard(text or "")
            turn = _Turn(role or "", text, len(tokenizer.encode(f"<s>{role}\n{text}</s>")))
            if now.fresh and now.total + turn.tokens > budget:
                yield now.close()
                now.turn_over(history)
            if not now.fresh and now.total + turn.tokens > budget:
                now.history, now.total = [], sum(t.tokens for t in now.system)
            now.fresh.append(turn)
            now.total += turn.tokens
    if now is not None:
        yield now.close()


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_WINDOW_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
    ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
])
_DIGEST_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64()),
])


def format_conversations(turns: DataFrame, model: bytes | None = None, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of formatted turns: conv_id, window, text, n_repeated and loss.

    Reads conv_id, turn, role and text; other columns are ignored. The first n_repeated turns of a window stand
    in earlier windows too; loss lists the code-point spans to learn from. A turn over the budget gets a window
    of its own, after the system turn. Null texts and roles are empty; rows without a conv_id form one
    conversation; rows that share a turn number all stay, ordered by role and text. Workers hold one window at a
    time, so the length of a conversation does not matter.
    """
    model = model or read_model()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda rows: _batched(_windows(rows, model, budget, history), _WINDOW_ARROW), WINDOW)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    now, started = None, False
    turns = loss = None
    counts = [0, 0, 0, 0]

    def result() -> tuple:
        return now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2], counts[3]

    for batch in batches:
        for conv_id, text, repeated, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "n_repeated", "loss"))):
            if not started or conv_id != now:
                if started:
                    yield result()
                now, started, turns, loss, counts = conv_id, True, hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
            for role, said in _TURN.findall(text)[repeated:]:
                turns.update(f"{_role_of(role)}\n{unguard(said)}\n".encode())
                counts[0] += 1
            for span in spans:
                learned = unguard(text[span["begin"] : span["end"]])
                loss.update(learned.encode())
                counts[1] += len(learned)
            counts[2] += len(text)
            counts[3] += 1
    if started:
        yield result()


def read_back(windows: DataFrame) -> DataFrame:
    """What formatted windows say, per conversation: turn count and digest, learned text, formatted length."""
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        lambda rows: _batched(_read(rows), _DIGEST_ARROW),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations with the default budgets and read them back."""
    return read_back(format_conversations(turns))
