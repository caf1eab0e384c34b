"""The corpus pipeline over a small folder of documents, stage by stage."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline


def plain(text):
    return re.sub(r"\s+", " ", text.lower())


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    items = [plain(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > sizes[0] // 2
    rows = docs.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert not any(item in plain(r.text) for r in rows for item in items)


def test_run(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert result.columns == ["doc_id", "ids", "decoded_text"] and result.where("size(ids) > 0").count() == result.count() > 0


def test_empty_tables(spark, data_dir, tmp_folder):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_folder).collect() == []


def test_clashing_columns_and_null_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(40)
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    docs = docs.withColumns({name: F.lit("own") for name in ("row_key", "row", "gone", "size", "group")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.where("row_key = 'own' and row = 'own' and gone = 'own' and size = 'own' and group = 'own'").count() == docs.count() > 0
