"""Merging a later ERP export into the processed tables.

Exports overlap: a later export may repeat tickets of an earlier one, with the
same or corrected values.  Tickets are upserted by id; item lines have no key of
their own, so a ticket's lines are replaced as a whole.  The daily summary is
refreshed only for the days a merge touched.

Every step is an anti-join plus a union on the ticket id (or the date), with the
later side collapsed to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpark.operators.summaries import daily_summary


def ticket_ids(rows: DataFrame) -> DataFrame:
    """The distinct ticket ids of ``rows``, to be joined by a sort-merge join.

    Stored ids are packed so well that millions of them look small enough to broadcast, which would fill the driver.
    """
    return rows.select("id").distinct().hint("merge")


def one_row_per_id(transactions: DataFrame) -> DataFrame:
    """Keep one row per ticket id, choosing the same row on every run.

    The kept row is the greatest of the id's rows, comparing all columns.  Rows
    are pre-aggregated map-side, so an id repeated many times costs one row per
    task in the shuffle.
    """
    others = [c for c in transactions.columns if c != "id"]
    return (
        transactions.groupBy("id")
        .agg(F.max(F.struct(*others)).alias("_row"))
        .select("id", *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*transactions.columns)
    )


def upsert_transactions(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Insert ids that are new and replace rows whose id ``latest`` carries.

    ``latest`` is the later export after ``one_row_per_id``; it is read twice, so
    store it first.
    """
    kept = target.join(latest.select("id").hint("merge"), "id", "left_anti")
    return kept.unionByName(latest)


def replace_ticket_lines(target: DataFrame, later: DataFrame) -> DataFrame:
    """Replace all lines of every ticket the later export carries; repeats stay."""
    kept = target.join(ticket_ids(later), "id", "left_anti")
    return kept.unionByName(later)


def touched_dates(target: DataFrame, later: DataFrame) -> DataFrame:
    """Dates whose daily figures an upsert of ``later`` into ``target`` can change.

    The later tickets' own dates, plus the dates of target rows they replace (a
    corrected ticket may have moved to another day).
    """
    replaced = target.join(ticket_ids(later), "id", "left_semi").select("fecha")
    return later.select("fecha").unionByName(replaced).distinct()


def refresh_daily(daily: DataFrame, merged: DataFrame, dates: DataFrame) -> DataFrame:
    """Recompute the daily rows of ``dates`` from ``merged``; keep every other day."""
    recomputed = daily_summary(merged.join(dates, "fecha", "left_semi"))
    kept = daily.join(dates, "fecha", "left_anti")
    return kept.unionByName(recomputed).orderBy("fecha")
