"""Repeated passages: against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

from tillpark.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string, row_key string"


def brute_force(rows, width):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k : k + width]) for _, w in texts for k in range(len(w) - width + 1))
    out = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - width + 1) if seen[tuple(words[k : k + width])] > 1 for j in range(width)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return out


def made_up_rows():
    """Texts made up for the test: shared passages of many lengths, runs, copies and edge cases."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3)))
    passages = [[word() for _ in range(n)] for n in (6, 7, 8, 9, 12, 20, 33, 34, 35, 36, 37, 50, 80, 200) for _ in range(3)]
    passages += [["la"] * 60, ["la"] * 36, ["on", "off"] * 40, ["x"] * 35]
    rows = []
    for i in range(400):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 30))]
            part = rng.choice(passages)
            words += part[rng.randint(0, 3) : len(part) - rng.randint(0, 3)]
        rows.append((i, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    rows += [(1, rows[1][1]), (None, rows[2][1]), (None, None), (900, ""), (901, " \n "), (902, None), (902, "a b"), (903, "word " * 5000)]
    return rows


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    for width in (8, 35):
        got = [tuple(r) for r in remove_repeated_passages(docs.repartition(5), width).collect()]
        assert sorted(got, key=str) == sorted(brute_force(rows, width), key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
