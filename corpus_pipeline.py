"""From crawled documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns a table; `run` writes every one as Parquet under
the shared checkpoint folder and reads it back, so a lost executor costs no more than the stage it worked on.

    run(spark, "s3a://bucket/corpus")      # the folder holds documents, labels and benchmark (.parquet)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.decontamination import remove_leaking
from tillpark.llm.frames import read_table, stored
from tillpark.llm.line_dedup import remove_repeated_lines
from tillpark.llm.ngram_join import keep_one_of_each
from tillpark.llm.piece_tokenizer import encode_documents
from tillpark.llm.quality import quality_model, quality_score


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality classifier accepts; it learns from the labelled documents in `folder`."""
    return docs.where(quality_score(quality_model(spark, folder))("text") >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without runs of lines that stand elsewhere too; a document of which nothing is left goes."""
    shorter = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that is 80 % alike in word 5-grams."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark in `folder`."""
    return remove_leaking(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, and the text they stand for."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
