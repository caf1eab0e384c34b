"""Small DataFrame helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.session import fresh_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, text): row_key tells apart rows that share a doc_id but not a text.

    Rows equal in both are one document repeated; operators give each of them the same result.
    """
    return docs.select(
        F.col("doc_id"), F.xxhash64(F.col("doc_id"), F.col("text")).alias("row_key"), F.col("text")
    )


def join_rows(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Add to each document what was found for it; both sides carry doc_id and row_key, docs keeps its own."""
    found = found.withColumnsRenamed({"doc_id": "_found_id", "row_key": "_found_key"})
    same = (F.col("row_key") == F.col("_found_key")) & F.col("doc_id").eqNullSafe(F.col("_found_id"))
    return docs.join(found, same, how).drop("_found_id", "_found_key")


def whole_rows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, row_key): every row of `docs` as one struct, so that no column of it can clash with the keys."""
    return docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("row_key"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    Later stages then start from files that outlive any executor.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
