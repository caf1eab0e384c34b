"""Benchmark passages in documents: alignment against a plain one, and planted edits. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tillpark.llm.decontamination import align, benchmark_leaks, remove_leaking
from tillpark.llm.frames import keyed_texts

DOCS = "doc_id long, text string, item_id string, begin string"


def plain_alignment(item, text):
    cost = [0] * (len(text) + 1)
    for a in item:
        last, cost[0] = cost[0], cost[0] + 1
        for j, b in enumerate(text, 1):
            last, cost[j] = cost[j], min(last + (a != b), cost[j] + 1, cost[j - 1] + 1)
    return min(cost)


def test_alignment():
    rng = random.Random(4)
    for _ in range(200):
        item, text = (bytes(rng.choice(b"abc") for _ in range(rng.randint(n, 30))) for n in (1, 0))
        a, b = np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8)
        assert align(a, b, -len(item) - 1, len(item) + len(text) + 3)[0] == plain_alignment(item, text)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], ["#"], [text[at], "+"]])
    return "".join(text)


def test_planted_items(spark):
    rng = random.Random(9)
    words = ["the", "of", "and", "tion", "ing", "er", "re", "over", "Street", "Question", "élan", "7"]
    prose = lambda n: " ".join("".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(n))
    items = [(i, prose(rng.randint(8, 60))) for i in range(40)] + [(40, ""), (41, None), (42, "tiny"), (43, "ninebytes")]
    rows, want = [], set()
    for doc in range(240):
        text = prose(rng.randint(0, 200))
        if doc % 3 == 0:
            item, passage = items[doc % 40]
            size = len(passage.encode())
            edits = rng.choice([0, 1, size * 8 // 100])
            text = f"{text}\n{edited(rng, passage, edits).upper().replace(' ', chr(10))} {prose(rng.randint(0, 50))}".replace("É", "é")
            want.add((doc, item))
        rows.append((doc, text, "x", "y"))
    docs = spark.createDataFrame([*rows, (900, None, "", ""), (901, "", "", ""), (None, items[0][1], "", "")], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 3000):
        got = {(r.doc_id, r.item_id) for r in benchmark_leaks(keyed_texts(docs), benchmark, block_bytes=block).collect()}
        assert got == want | {(None, 0)}
    left = remove_leaking(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(240), 900, 901} - {d for d, _ in want}


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, "some text", "", "")], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert remove_leaking(docs, benchmark).count() == 1
    assert remove_leaking(docs.limit(0), benchmark.union(docs.select("doc_id", "text"))).count() == 0
