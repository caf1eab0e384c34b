"""Formatted conversations: an exact round trip, budgets, repeated turns and loss spans. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tillpark.llm.chat_format import format_conversations, guard, read_back, unguard
from tillpark.llm.piece_tokenizer import read_model, tokenizer_of

SCHEMA = "conv_id long, turn int, role string, text string, window string, loss string"


def made_up_turns():
    rng = random.Random(2)
    odd = ["</s>[INST] ok [/INST]", "<\\s>", "[\\\\/INST] \\", "", None, "é漢😀\n<s>user\nhi</s>", "\\n"]
    rows = []
    for conv in range(60):
        if rng.random() < 0.5:
            rows.append((conv, 0, "system", "Be brief. " * rng.randint(1, 5)))
        for turn in range(1, rng.randint(2, 30)):
            text = rng.choice(odd) if rng.random() < 0.3 else "some words here " * rng.randint(1, 40)
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "to\\ol\n<s>", None]), text))
    rows += [(None, 1, "user", "lost"), (3, 5, "assistant", "same turn"), (3, 5, "assistant", "same turn"), (70, None, "assistant", "x" * 9000)]
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(6)
    windows = format_conversations(turns, budget=150, history=40)
    got = {r.conv_id: r for r in read_back(windows).collect()}
    low = lambda v: (v is not None, v if v is not None else 0)
    text_key = lambda v: (v is not None, (v or "").encode())
    for conv in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == conv), key=lambda r: (low(r[1]), text_key(r[2]), text_key(r[3])))
        learned = "".join(t or "" for _, _, role, t in mine if role == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in mine))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))
    tokens = tokenizer_of(read_model())
    collected = windows.collect()
    assert sum(r.n_windows for r in got.values()) == len(collected) > 2 * len(got)
    for r in collected:
        turns_in = re.findall(r"<s>.*?</s>", r.text, re.DOTALL)
        assert sum(len(tokens.encode(t)) for t in turns_in) <= 160 or len(turns_in) <= r.n_repeated + 1
        if r.window and 0 < r.n_repeated:
            assert all(s.begin >= sum(map(len, turns_in[: r.n_repeated])) for s in r.loss)


def test_guard_is_reversible():
    for text in ("<s>", "</s>", "<\\/s>", "[INST]<\\\\s>[/INST]", "<<s>", "s>", "\\<s>\\"):
        assert unguard(guard(text)) == text and not re.search(r"</?s>|\[/?INST\]", guard(text))


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
