"""Similar documents: against all pairs compared one by one. All texts are made up."""

from __future__ import annotations

import random
import re

from tillpark.llm.components import connected_components
from tillpark.llm.frames import keyed_texts
from tillpark.llm.ngram_join import keep_one_of_each, ngram_jaccard_join, similar_groups


def ngrams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def brute_force(rows, n, percent):
    sets = [ngrams(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                root[b] = a
    return [(rows[i][0], len(sets[i]), rows[find(i)][0] if sets[i] else rows[i][0]) for i in range(len(rows))]


def made_up_rows():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and"] * 40
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(1, 160))
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.2:
                base = copy
            rows.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(rows)
    return [*enumerate(rows), (9000, None), (9001, " "), (9002, "the"), (9003, "The"), (9004, "the of"), (9005, "x " * 9000)]


def test_equals_brute_force(spark, tmp_folder):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, set_id string")
    docs.repartition(4).write.parquet(f"{tmp_folder}/documents.parquet")
    got = sorted(tuple(r) for r in ngram_jaccard_join(spark, tmp_folder).collect())
    want = brute_force(rows, 3, 90)
    assert got == sorted(want) and 30 < len({c for _, _, c in want}) < len(rows) - 50
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute_force(rows, 5, 80)})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, ""), (2, ""), (3, "a b c")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in keep_one_of_each(docs).collect()) == ["2", "2", "None"]
    assert similar_groups(keyed_texts(docs.limit(0))).collect() == []


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 200)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(500, 500)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: i for link in links for i in link}
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert got == {i: c for i, c in want.items() if i != 500}
