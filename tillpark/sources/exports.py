"""ERP exports delivered as Parquet, one file or folder per sheet.

A folder of exports holds ``ticket_rows``, ``line_rows``, ``item_tallies`` and
``expense_rows`` (``<name>.parquet``), one row per sheet row, columns in sheet
order.  Some reports also read ``expense_entries`` (dated payments) and
``supplier_names``.  Readers select columns by name, so the Parquet scan reads
only what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpark.sources.parallel import spread

TICKETS = "ticket_rows"
LINES = "line_rows"
TALLIES = "item_tallies"
EXPENSES = "expense_rows"
PAYMENTS = "expense_entries"
SUPPLIERS = "supplier_names"
EXPORT_TABLES = (TICKETS, LINES, TALLIES, EXPENSES)


def export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """One export table.

    A Parquet row group is read by one task; ``partitions`` deals the rows of an
    export of few row groups to that many tasks.
    """
    return spread(spark.read.parquet(export_path(folder, name)), partitions)


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, TICKETS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, LINES)


def read_tallies(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, TALLIES)


def read_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, EXPENSES)


def with_file_position(df: DataFrame, name: str = "_pos") -> DataFrame:
    """Add each row's position in export order: files by path, then row within file.

    ``df`` must be a Parquet scan (the position comes from the file metadata).
    Per-file row counts (one row per file) give each file's offset; they are
    broadcast, so the rows themselves are not shuffled.
    """
    located = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    offsets = (
        located.groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_file", F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    )
    return (
        located.join(F.broadcast(offsets), "_file")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_row"))
        .drop("_file", "_row", "_off")
    )
