"""Near duplicates against a comparison of every pair."""

from __future__ import annotations

import random
import re

import numpy as np

from tillpark.llm import minhash_dedup
from tillpark.llm.minhash_dedup import bin_minima, near_duplicates, parities

SCHEMA = "doc_id long, text string, set_id string"


def plain(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = [i for i, _ in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return sorted((i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = draw.choices(words, k=draw.choice([3, 8, 60, 150]))
        for _ in range(6):
            edited = list(text)
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            rows.append(" ".join(edited))
    # Texts that share half of their words: they meet in buckets and must stay apart.
    shared = " ".join(draw.choices(words, k=100))
    rows += [f"{shared} {' '.join(draw.choices(words, k=40))}" for _ in range(12)]
    rows += [None, "", " \n\t", "ONE two", "one\tTWO", "É a", "é a", "x " * 3000, "x " * 20]
    draw.shuffle(rows)
    rows = list(enumerate(rows, 1))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    got = near_duplicates(table)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 85)


def test_repeated_rows_and_no_rows(spark):
    rows = [(4, "a b c d e f g"), (4, "a b c d e f g"), (2, "A B C D E F G"), (9, None), (9, None)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, near_duplicates(table).collect())) == [(2, 3, 2, True), (4, 3, 2, False), (4, 3, 2, False), (9, 0, 9, True), (9, 0, 9, True)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_equal_bins_estimate_the_similarity():
    draw = np.random.default_rng(2)
    for shared, own in ((5, 1), (90, 10), (3000, 600)):
        alike = []
        for _ in range(60):
            grams = draw.integers(0, 1 << 63, shared + 2 * own, np.uint64)
            a, b = np.sort(grams[: shared + own]), np.sort(np.concatenate([grams[:shared], grams[shared + own :]]))
            row = np.repeat([0, 1], [len(a), len(b)])
            least = bin_minima(row, np.concatenate([a, b]), 2, 125)
            alike.append((least[0] == least[1]).mean())
        assert abs(np.mean(alike) - shared / (shared + 2 * own)) < 0.05


def test_edited_copies_that_are_not_alike_enough_are_not_compared(spark, monkeypatch):
    draw = random.Random(5)
    text = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(text))]
    for i in range(1, 81):
        edited = list(text)
        for at in draw.sample(range(10), 4 if i % 8 else 1):
            edited[15 * at] = f"own{i}-{at}"
        rows.append((i, " ".join(edited)))
    compared, stored = [], minhash_dedup.stored

    def counted(df, label):
        table = stored(df, label)
        if label == "compared-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(minhash_dedup, "stored", counted)
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, near_duplicates(table, percent=90).collect())) == plain(rows, 5, 90)
    assert sum(compared) < 4 * len(rows)


def test_parities_never_exceed_the_difference():
    draw = np.random.default_rng(4)
    for shared, own in ((5, 1), (140, 12), (3000, 900)):
        grams = draw.integers(0, 1 << 63, shared + 2 * own, np.uint64)
        a, b = grams[: shared + own], np.concatenate([grams[:shared], grams[shared + own :]])
        odd = parities(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2)
        assert 0 < np.bitwise_count(odd[0] ^ odd[1]).sum() <= 2 * own
