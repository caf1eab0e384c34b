"""Processed tables kept current export by export.

A store holds the four processed tables and, beside them, the processed rows of every export it has applied.  A
refresh applies the exports that arrived since the last one; a withdrawal takes a wrong export out again and puts back
what it had replaced.  Both rewrite only the sale months they touch, and an index of ticket numbers by month spares
them from reading the others.

One record names the version of every table and the exports in them.  It is written last, so all tables change
together: a run that stops earlier leaves the store as it was, and the next run starts from the record again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.operators import merge, summaries
from tillpark.plans.merges import processed_lines, processed_tickets, sale_month
from tillpark.session import ensure_checkpoint_dir
from tillpark.sources import tables

TICKETS, LINES, PRODUCTS, DAILY = tables.PROCESSED_TABLES[:4]
EXPORTED = {TICKETS: "exported_tickets", LINES: "exported_lines"}
ID_BLOCK_BITS = 10
_EXPORT = "export"
_RECORD = "kind string, name string, number int"


@dataclass(frozen=True)
class Record:
    """Version of each table, number of each applied export (in order of arrival), and exports withdrawn."""

    versions: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    withdrawn: dict[str, int] = field(default_factory=dict)


def read_record(spark: SparkSession, root: str) -> Record:
    path = f"{root}/record"
    if tables.current_version(spark, path) is None:
        return Record()
    record = Record()
    for kind, name, number in tables.read_current(spark, path).collect():
        getattr(record, kind)[name] = number
    return record


def _commit(spark: SparkSession, root: str, record: Record) -> None:
    rows = [(kind, name, number) for kind, numbers in vars(record).items() for name, number in numbers.items()]
    tables.write_version(spark.createDataFrame(rows, _RECORD).coalesce(1), f"{root}/record", F.lit("all"))


def open_table(spark: SparkSession, root: str, name: str, parts=None, record: Record | None = None) -> DataFrame:
    """One of the store's tables as of its last complete run (or of ``record``)."""
    record = record or read_record(spark, root)
    return tables.read_current(spark, f"{root}/{name}", parts, record.versions[name])


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _last_rows(exported: DataFrame) -> DataFrame:
    """Of each ticket id the rows of the last export that has any; repeats within that export stay."""
    last = exported.groupBy("id").agg(F.max(_EXPORT).alias(_EXPORT))
    return exported.join(last.hint("merge"), ["id", _EXPORT]).select(*[c for c in exported.columns if c != _EXPORT])


def _blocks(df: DataFrame) -> DataFrame:
    """Blocks of neighbouring ticket numbers; numbers grow with the time of sale, so a block lies in few months."""
    return df.select(F.shiftright("id", ID_BLOCK_BITS).alias("block")).distinct()


def _months_holding(spark: SparkSession, root: str, name: str, record: Record, ids: DataFrame) -> set:
    """Sale months of table ``name`` that can hold any of ``ids``, found from the table's index alone."""
    index = open_table(spark, root, f"{name}_index", record=record)
    return {m for (m,) in index.join(_blocks(ids), "block", "left_semi").select("month").distinct().collect()}


def _replace(
    spark: SparkSession, root: str, name: str, record: Record, ids: DataFrame, rows: DataFrame
) -> tuple[dict[str, int], DataFrame]:
    """Put ``rows`` in the place of all rows of ``ids``.

    Returns the new versions of the table and its index, and the dates that changed.  Only months that can hold one
    of the ids are opened, and only those that do, or that get rows, are written.
    """
    path, month, index, months = f"{root}/{name}", sale_month(), f"{name}_index", None
    dates = rows.select("fecha")
    if name in record.versions:
        before = open_table(spark, root, name, _months_holding(spark, root, name, record, ids), record)
        dates = dates.unionByName(before.join(ids, "id", "left_semi").select("fecha"))
    dates = _checkpointed(dates.distinct())
    if name in record.versions:
        months = {m for (m,) in dates.select(month).distinct().collect()}  # one row per calendar month
        rows = open_table(spark, root, name, months, record).join(ids, "id", "left_anti").unionByName(rows)
    version = tables.write_version(rows, path, month, months, record.versions.get(name, 0))
    written = tables.read_current(spark, path, months, version)
    held = written.select(F.shiftright("id", ID_BLOCK_BITS).alias("block"), month.alias("month")).distinct()
    return {name: version, index: tables.write_version(held, f"{root}/{index}", F.col("month"), months, record.versions.get(index, 0))}, dates


def _change(spark: SparkSession, root: str, record: Record, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
    """Apply (ids, rows) to tickets and lines, bring both summaries up to date, and commit ``record`` with them."""
    versions = dict(record.versions)
    written, dates = _replace(spark, root, TICKETS, record, *changes[TICKETS])
    versions |= written | _replace(spark, root, LINES, record, *changes[LINES])[0]
    now = replace(record, versions=versions)

    products = summaries.product_summary(open_table(spark, root, LINES, record=now))
    versions[PRODUCTS] = tables.write_version(products, f"{root}/{PRODUCTS}", F.lit("all"), base=0)
    months = {m for (m,) in dates.select(sale_month()).distinct().collect()}
    tickets = open_table(spark, root, TICKETS, months, now)
    if DAILY in record.versions:
        daily = merge.refresh_daily(open_table(spark, root, DAILY, months, record), tickets, dates)
    else:
        daily = summaries.daily_summary(tickets)
    versions[DAILY] = tables.write_version(daily, f"{root}/{DAILY}", sale_month(), months, record.versions.get(DAILY, 0))
    _commit(spark, root, now)


def refresh(spark: SparkSession, root: str, exports: Iterable[tuple[str, DataFrame, DataFrame]]) -> list[str]:
    """Apply the exports (name, raw tickets, raw lines) that the store at ``root`` does not know yet; return their names.

    Exports count in the order given.  A later export replaces the tickets, and all lines of the tickets, that it
    carries.  An export applied or withdrawn before is skipped by its name, without reading it.  Each new export is
    read once, however many there are.
    """
    record = read_record(spark, root)
    known = record.applied | record.withdrawn
    new = [export for export in exports if export[0] not in known]
    if not new:
        return []
    numbers = {name: number for number, (name, _, _) in enumerate(new, max(known.values(), default=-1) + 1)}
    parts = {str(number) for number in numbers.values()}
    versions, changes = dict(record.versions), {}
    for table, rows_of in (
        (TICKETS, lambda tickets, lines: merge.one_row_per_id(processed_tickets(tickets))),
        (LINES, lambda tickets, lines: processed_lines(lines)),
    ):
        stored = EXPORTED[table]
        rows = None
        for name, tickets, lines in new:
            one = rows_of(tickets, lines).withColumn(_EXPORT, F.lit(numbers[name]))
            rows = one if rows is None else rows.unionByName(one)
        part = F.col(_EXPORT).cast("string")
        versions[stored] = tables.write_version(rows, f"{root}/{stored}", part, parts, record.versions.get(stored, 0))
        latest = _last_rows(tables.read_current(spark, f"{root}/{stored}", parts, versions[stored]))
        changes[table] = merge.ticket_ids(latest), latest
    _change(spark, root, replace(record, versions=versions, applied=record.applied | numbers), changes)
    return list(numbers)


def withdraw(spark: SparkSession, root: str, name: str) -> bool:
    """Take export ``name`` back out of all tables, as if it had never been applied; False if it is not in them.

    Tickets that only this export held go; those it had replaced return as the last remaining export gives them.
    """
    record = read_record(spark, root)
    if name not in record.applied:
        return False
    number = record.applied[name]
    others = {str(n) for n in record.applied.values() if n != number}
    changes = {}
    for table, stored in EXPORTED.items():
        ids = merge.ticket_ids(open_table(spark, root, stored, {str(number)}, record))
        remaining = open_table(spark, root, stored, others, record).join(ids, "id", "left_semi")
        changes[table] = ids, _last_rows(remaining)
    applied = {n: i for n, i in record.applied.items() if n != name}
    _change(spark, root, replace(record, applied=applied, withdrawn=record.withdrawn | {name: number}), changes)
    return True
