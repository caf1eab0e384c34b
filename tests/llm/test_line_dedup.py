"""Repeated runs of lines: passages found in any surroundings, and removal against a plain search for pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillpark.llm.frames import keyed_texts
from tillpark.llm.line_dedup import line_chunks, remove_repeated_lines, text_lines


def made_up_texts():
    rng = random.Random(1)
    line = lambda: rng.choice(["", "-", "|", "|-", " a", f"line {rng.randint(0, 99999)}", "é\r", "x" * rng.randint(0, 30)])
    passages = [[line() for _ in range(rng.randint(2, 30))] for _ in range(12)]
    return ["\n".join([line() for _ in range(rng.randint(0, 9))] + rng.choice(passages) + [line() for _ in range(rng.randint(0, 5))]) for _ in range(150)] + ["", "\n", "\n\n\n", None]


def left_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_repeated_lines(docs.repartition(4)).orderBy("doc_id").collect()]


def test_lines_give_the_text_back(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ["\n".join(r[0]) for r in docs.orderBy("doc_id").select(text_lines(F.col("text"))).collect()] == [t or "" for t in texts]


def test_short_passages_go_in_any_surroundings(spark):
    passages = [[f"passage {n} {k} line {i}" for i in range(n)] for n in range(2, 7) for k in range(8)]
    texts, want = [], []
    for copy in range(4):
        for p, passage in enumerate(passages):
            before, after = ([f"{side} {copy} {p} {i}" for i in range((copy + p) % 4)] for side in ("before", "after"))
            texts.append("\n".join(before + passage + after))
            want.append("\n".join(before + (passage if copy == 0 else []) + after))
    assert left_of(spark, texts) == want


def test_a_shifted_copy_goes_whole(spark):
    body = [f"line {i}" for i in range(60)]
    assert left_of(spark, ["\n".join(body), "\n".join(["new"] + body)]) == ["\n".join(body), "new"]


def test_single_lines_and_first_copies_stay(spark):
    texts = ["title\n\none", "title\n\ntwo\n\n\nthree", "a\na\na\na\na", "two\nthree\n\nfour"]
    assert left_of(spark, texts) == ["title\n\none", "title\n\ntwo\n\n\nthree", "a\na", "\nfour"]


def test_every_pair_still_stands_somewhere(spark):
    assert left_of(spark, ["A\nB", "A\nB\nC", "x\nB\nC\ny"]) == ["A\nB", "B\nC", "x\ny"]


def test_chunks_shift_with_their_passage(spark):
    body = [f"line {i}" for i in range(400)]
    docs = spark.createDataFrame([(1, "\n".join(body)), (2, "\n".join(["new", "", *body]))], "doc_id long, text string")
    chunks = line_chunks(keyed_texts(docs)).where("hash is not null")
    both = chunks.groupBy("hash").agg(F.count_distinct("doc_id").alias("docs"))
    assert both.where("docs = 2").count() > 40 and both.where("docs = 1").count() <= 2


def test_only_the_first_copy_stays(spark):
    texts = made_up_texts()
    first, gone, stays = {}, set(), set()
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        said = [i for i, line in enumerate(lines) if line.strip()]
        for begin, end in zip(said, said[1:]):
            places = {(doc, i) for i in range(begin, end + 1)}
            if (lines[begin], lines[end]) in first:
                gone |= places
                stays |= first[lines[begin], lines[end]]
            else:
                first[lines[begin], lines[end]] = places
    want = ["\n".join(line for i, line in enumerate((text or "").split("\n")) if (doc, i) not in gone - stays) for doc, text in enumerate(texts)]
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, hash string, gone string")
    got = remove_repeated_lines(docs.repartition(4)).orderBy("doc_id").collect()
    assert [r.text or "" for r in got] == want
    assert got[-1].text is None and got[0].place == "a" and got[0].gone == "c" and sum(r.n_removed for r in got) > 100


def test_repeated_rows_and_empty_table(spark):
    rows = [(None, "a\nb\nc\nd\ne\nf\ng\nh"), (None, "a\nb\nc\nd\ne\nf\ng\nh"), (4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert remove_repeated_lines(docs).count() == 3
    assert remove_repeated_lines(docs.limit(0)).collect() == []
