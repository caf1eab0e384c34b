"""The audit against a plain count of every filter order."""

from __future__ import annotations

import re
from itertools import permutations

from tillpark.llm.filter_audit import filter_interactions

WORDS = " ".join(f"w{i}" for i in range(100))
TEXTS = [
    WORDS, WORDS.upper(), f"{WORDS} 5% off", "few words", "a " * 120, "A " * 120, None, "", f"{WORDS}\n\tend", "é" * 9 + "A", "é" * 8 + "A", "one | two",
]


def faults(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


def plain(rows, labels):
    seen = [(i, t or "", part or "") for i, t, part in rows]
    judged = [(part, labels.get(i, (0, 0)), faults(t) | {"E": any(j < i and u == t for j, u, _ in seen)}) for i, t, part in seen]
    out = {}
    for part in {p for p, _, _ in judged}:
        own = [(label, f) for p, label, f in judged if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(label, f) for label, f in left if f[name]]
                left = [(label, f) for label, f in left if not f[name]]
                shapley[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f[name] for _, f in own) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in own), sum(g for (g, _), _ in gone), sum(x for (_, x), _ in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*key, *row) for key, row in out.items()}


def write(spark, folder, batches, labels):
    for number, rows in enumerate(batches):
        table = spark.createDataFrame([(i, t, lang, "x") for i, t, lang in rows], "doc_id long, text string, lang string, mask string")
        table.coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_smaller_ids_arriving_later_take_the_mark_back(spark, tmp_folder):
    ids = range(60, 0, -1)
    rows = [(i, TEXTS[i % len(TEXTS)], ["en", "de", None][i % 3]) for i in ids]
    rows += [(7, TEXTS[7], "de"), (7, TEXTS[7], "de"), (8, TEXTS[7], "fr")]
    labels = {i: (int(i % 4 == 0), int(i % 5 == 0)) for i in range(1, 40)}
    write(spark, tmp_folder, [rows[:20], rows[20:41], rows[41:]], labels)
    got = filter_interactions(spark, tmp_folder, files_per_batch=1)
    assert set(map(tuple, got.collect())) == plain(rows, labels)
    assert got.count() == len({lang for _, _, lang in rows}) * 600


def test_one_batch_and_no_documents(spark, tmp_folder):
    rows = [(i, TEXTS[i % 5], "en") for i in range(20)]
    write(spark, f"{tmp_folder}/a", [rows], {1: (1, 1)})
    assert set(map(tuple, filter_interactions(spark, f"{tmp_folder}/a").collect())) == plain(rows, {1: (1, 1)})
    write(spark, f"{tmp_folder}/b", [[]], {1: (1, 1)})
    assert filter_interactions(spark, f"{tmp_folder}/b").count() == 0
