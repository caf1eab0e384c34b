"""Quality scores: a bad passage among good ones, held-out accuracy, and odd rows."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tillpark.llm.quality import FEATURES, encode_passages, quality_classifier, quality_score, train_quality


def test_passages_cover_whole_texts():
    texts = ["", None, "  one  two ", "w " * 33, "x" * 5000, "a b\n" * 1000]
    rows, first = encode_passages(pa.array(texts, pa.string()))
    assert first.tolist() == [0, 1, 2, 3, 5, 6, 69] and rows.shape == (69, FEATURES) and not rows[:2].any()


def test_memory_of_a_long_text_stays_near_its_size():
    text = pa.array([("x" * 199 + " ") * 40000])
    tracemalloc.start()
    encode_passages(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * 200 * 40000


def test_finds_one_bad_passage(spark):
    good = "plain words make up this quiet text and go on for some time without any noise at all. "
    bad = "BUY!! NOW!! $$$ ### WIN!! "
    rows = [(i, good * (3 + i % 9) + (bad * 8 if i % 2 else "") + good * (i % 7), i % 2 ^ 1, "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    labels = docs.where("doc_id < 120").select("doc_id", "label")
    model = train_quality(docs, labels.union(labels.limit(1)).union(spark.createDataFrame([(None, 1), (3, None)], labels.schema)))
    got = docs.where("doc_id >= 120").select("label", quality_score(model)("text").alias("found")).collect()
    assert sum((r.found >= 0.5) == r.label for r in got) >= 78
    odd = spark.createDataFrame([(None,), ("",), ("word " * 100000,)], "text string").select(quality_score(model)("text").alias("s")).collect()
    assert len(odd) == 3 and all(0 <= r.s <= 1 for r in odd) and odd[0].s == odd[1].s
    assert docs.limit(0).select(quality_score(model)("text")).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r[0] for r in docs.select(quality_score(model)("text")).collect()] == [0.5, 0.5]


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality_classifier(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = lambda rows: sum(r.predicted == r.quality for r in rows) / len(rows)
    assert len(got) > 80 and right(got) > 0.95 and right([r for r in got if not r.quality]) > 0.8
