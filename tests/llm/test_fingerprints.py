"""Fingerprints: additivity, equality, likeness, and the pairing of documents with the next one."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tillpark.llm.fingerprints import document_fingerprints, fingerprint, likeness, with_next

WIDTHS = [1 << 62, 1 << 62, 1 << 62] + [1 << 31] * 64


def lanes(print_):
    return print_[:3] + [(x >> s) & 0x7FFFFFFF for x in print_[3:] for s in (0, 32)]


def test_paragraphs_add_up(spark):
    paragraphs = ["first paragraph of the text", "", "zweiter Absatz, länger als der erste 漢字", "third " * 40]
    texts = [*paragraphs, "\n".join(paragraphs), "\n".join(reversed(paragraphs)), "\n".join(paragraphs[1:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [lanes(r[0]) for r in docs.orderBy("doc_id").select(fingerprint(F.col("text"))).collect()]
    total = [sum(x) % w for x, w in zip(zip(*got[:4]), WIDTHS)]
    assert got[4] == got[5] == total
    assert got[6] == [(a - b) % w for a, b, w in zip(got[4], got[0], WIDTHS)]


def test_likeness(spark):
    a = " ".join(f"word{i}" for i in range(4000))
    b = " ".join(f"other{i}" for i in range(4000))
    half = a[: len(a) // 2] + b[: len(b) // 2]
    row = spark.createDataFrame([(a, b, half, None, "")], "a string, b string, half string, none string, empty string").select(
        *(likeness(fingerprint(F.col(x)), fingerprint(F.col(y))) for x, y in (("a", "a"), ("a", "b"), ("a", "half"), ("none", "empty"), ("a", "none")))
    ).first()
    assert row[0] == row[3] == 1.0 and row[1] < 0.35 and 0.3 < row[2] < 0.75 and row[4] == 0.0


def test_likeness_of_very_long_texts(spark):
    prose = " ".join(f"word{i * i % 9973} and so on" for i in range(110_000))
    other = " ".join(f"quite{i * 7 % 9941} another" for i in range(110_000))
    half = prose[: len(prose) // 2] + other[: len(prose) // 2]
    log = "the same line again\n" * 100_000
    row = spark.createDataFrame([(prose, half, log, log + "one more line")], "prose string, half string, log string, more string").select(
        *(likeness(fingerprint(F.col(x)), fingerprint(F.col(y))) for x, y in (("prose", "prose"), ("prose", "half"), ("log", "more"), ("prose", "log")))
    ).first()
    assert len(prose) > 2_000_000
    assert row[0] == 1.0 and 0.3 < row[1] < 0.8 and 0.99 < row[2] < 1.0 and row[3] < 0.35


def test_next_document(spark):
    rows = [(i * i % 997, f"text {i}") for i in range(300)] + [(5, "a"), (5, "b"), (None, "none"), (-3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    want = sorted(((i, t, ordered[(k + 1) % len(rows)][1]) for k, (i, t) in enumerate(ordered)), key=str)
    for ranges in (1, 2, 7, 60):
        got = with_next(docs, ["text"], ranges).select("doc_id", "text", "next.text").collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_query_edits_texts(spark, tmp_folder):
    rows = [(3, "abcdefghij", "x"), (9, "12345", "x"), (7, None, "x"), (1, "ü" * 7, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, next string").write.parquet(f"{tmp_folder}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, tmp_folder).collect()}
    edited = {9: "1234", 7: "", 3: "abcdefgüüü", 1: "üüüüü12"}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert got[7].fingerprint == got[7].edited_fingerprint and got[7].near_edited == 1.0 and got[1].n_chars == 7


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_next(docs, ["text"]).collect() == []
