"""Merging a later export into versioned, month-partitioned processed tables.

The transactions, items and daily tables are versioned Parquet tables whose
files are grouped by sale month.  A merge finds the months it touches (the
later export's months, plus the months of rows it replaces, since a corrected
ticket may move), rewrites only those months into a new version and carries
every other month over by reference.  A table is never overwritten while it is
read, an interrupted merge leaves the current version intact, and merging the
same export again yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.operators import enrich, merge, summaries, validate
from tillpark.session import ensure_checkpoint_dir
from tillpark.sources import tables


def sale_month() -> Column:
    """Partition key of the processed tables: the sale month as ``yyyy-MM``."""
    return F.date_format(F.col("fecha"), "yyyy-MM")


def _months(dates: DataFrame) -> set:
    # One row per calendar month present: a handful of values.
    return {r[0] for r in dates.select(sale_month().alias("m")).distinct().collect()}


def processed_tickets(raw_tickets: DataFrame) -> DataFrame:
    return enrich.enrich_transactions(validate.validate_transactions(raw_tickets))


def processed_lines(raw_lines: DataFrame) -> DataFrame:
    return enrich.enrich_items(validate.validate_items(raw_lines))


def start_transactions(spark: SparkSession, root: str, raw_tickets: DataFrame) -> DataFrame:
    """First version of the transactions table: one row per ticket id."""
    tables.write_version(merge.one_row_per_id(processed_tickets(raw_tickets)), root, sale_month())
    return tables.read_current(spark, root)


def start_items(spark: SparkSession, root: str, raw_lines: DataFrame) -> DataFrame:
    tables.write_version(processed_lines(raw_lines), root, sale_month())
    return tables.read_current(spark, root)


def start_daily(spark: SparkSession, root: str, transactions: DataFrame) -> DataFrame:
    tables.write_version(summaries.daily_summary(transactions), root, sale_month())
    return tables.read_current(spark, root)


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _upsert_tickets(spark: SparkSession, root: str, later: DataFrame) -> tuple[set, DataFrame]:
    """Upsert ``later``, one row per id, into the transactions table; return the touched months and dates."""
    current = tables.read_current(spark, root)
    dates = _checkpointed(merge.touched_dates(current, later))
    touched = _months(dates)
    changed = merge.upsert_transactions(tables.read_current(spark, root, touched), later)
    tables.write_version(changed, root, sale_month(), touched)
    return touched, dates


def merge_ticket_export(spark: SparkSession, root: str, later_raw: DataFrame) -> DataFrame:
    """Upsert a later ticket export by id into the transactions table at ``root``."""
    later = _checkpointed(merge.one_row_per_id(processed_tickets(later_raw)))
    _upsert_tickets(spark, root, later)
    return tables.read_current(spark, root)


def merge_item_export(spark: SparkSession, root: str, later_raw: DataFrame) -> DataFrame:
    """Replace, per ticket, the lines of every ticket the later export carries."""
    later = _checkpointed(processed_lines(later_raw))
    current = tables.read_current(spark, root)
    touched = _months(merge.touched_dates(current, later))
    changed = merge.replace_ticket_lines(tables.read_current(spark, root, touched), later)
    tables.write_version(changed, root, sale_month(), touched)
    return tables.read_current(spark, root)


def merge_tickets_and_daily(
    spark: SparkSession, transactions_root: str, daily_root: str, later_raw: DataFrame
) -> DataFrame:
    """Upsert a later ticket export, then rewrite only the daily rows it touched."""
    later = _checkpointed(merge.one_row_per_id(processed_tickets(later_raw)))
    touched, dates = _upsert_tickets(spark, transactions_root, later)
    merged = tables.read_current(spark, transactions_root, touched)
    daily = tables.read_current(spark, daily_root, touched)
    refreshed = merge.refresh_daily(daily, merged, dates)
    tables.write_version(refreshed, daily_root, sale_month(), touched)
    return tables.read_current(spark, daily_root).orderBy("fecha")
