"""Staging validation of exported tickets and item lines.

Exports arrive as text.  Staging reads the amount that decides a row's fate as
money, drops the rows that cannot be used and keeps every other column exactly
as exported.  Nothing here shuffles: each function is a projection and a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM, parse_money, payment_class, sale_date
from tillpark.schemas import LINE_COLUMNS, TICKET_COLUMNS

ROUNDING_PRODUCT = "Ley Redondeo"

REASON_UNREADABLE = "total_unreadable"
REASON_NEGATIVE = "total_negative"


class ValidationError(RuntimeError):
    """A staging check failed; nothing should be written."""


def name_by_position(df: DataFrame, names) -> DataFrame:
    """Give the columns their fixed names by position; another width is an error."""
    if len(df.columns) != len(names):
        raise ValidationError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def _as_id(c: Column) -> Column:
    return c.try_cast("bigint")


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Tickets whose total reads as money and is not negative; all 26 columns.

    ``total`` becomes ``decimal(18,2)`` and ``id`` a number; the other columns pass
    through unchanged.  Run :func:`check_staged_tickets` before writing the result.
    """
    df = name_by_position(raw, TICKET_COLUMNS)
    df = df.withColumns({"id": _as_id(F.col("id")), "total": parse_money(F.col("total"))})
    return df.where(F.col("total").isNotNull() & (F.col("total") >= 0))


def check_staged_tickets(staged: DataFrame) -> int:
    """Fail when no ticket is left or any kept total is negative; return the count.

    Both checks are one aggregate, run as an action so the optimizer cannot prune
    them away.  Only the ``total`` column is read.
    """
    row = staged.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~F.coalesce(F.col("total") >= 0, F.lit(False))).alias("negative"),
    ).first()
    if row["kept"] == 0:
        raise ValidationError("no valid ticket in the export")
    if row["negative"]:
        raise ValidationError(f"{row['negative']} staged tickets have a negative total")
    return row["kept"]


def rejected_tickets(raw: DataFrame) -> DataFrame:
    """The exported tickets that staging drops, unchanged, with the reason."""
    df = name_by_position(raw, TICKET_COLUMNS)
    amount = parse_money(F.col("total"))
    reason = F.when(amount.isNull(), F.lit(REASON_UNREADABLE)).when(amount < 0, F.lit(REASON_NEGATIVE))
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("id", _as_id(F.col("id")))
    )


def validate_items(raw: DataFrame, rounding_product: str = ROUNDING_PRODUCT) -> DataFrame:
    """Item lines with a product, a readable price and not the exact rounding line.

    ``precio`` becomes ``decimal(18,2)``; a padded copy of the rounding line is kept
    here (enrichment removes it after stripping).  Negative prices and missing
    sections stay.  There is no emptiness check.
    """
    df = name_by_position(raw, LINE_COLUMNS)
    df = df.withColumns({"id": _as_id(F.col("id")), "precio": parse_money(F.col("precio"))})
    return df.where(
        F.col("producto").isNotNull()
        & F.col("precio").isNotNull()
        & ~F.col("producto").eqNullSafe(F.lit(rounding_product))
    )


def refunds_by_month(raw: DataFrame) -> DataFrame:
    """Refund tickets (readable negative totals) per sale month and payment method.

    Refunds are dropped by staging, so they are counted here from the export.
    A refund without a date has a NULL month.
    """
    df = name_by_position(raw, TICKET_COLUMNS)
    amount = parse_money(F.col("total"))
    refunds = df.select(
        F.month(sale_date(F.col("fecha_ingreso"), required=False)).alias("month"),
        payment_class(F.col("metodo_pago")).alias("metodo_pago_clean"),
        amount.alias("monto"),
    ).where(F.col("monto") < 0)
    return (
        refunds.groupBy("month", "metodo_pago_clean")
        .agg(F.count(F.lit(1)).alias("reembolsos"), F.sum("monto").cast(MONEY_SUM).alias("monto"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("metodo_pago_clean"))
    )


def validation_counts(raw: DataFrame) -> DataFrame:
    """One row: tickets read, tickets that pass staging and the difference."""
    df = name_by_position(raw, TICKET_COLUMNS)
    amount = parse_money(F.col("total"))
    return df.agg(
        F.count(F.lit(1)).alias("tickets_read"),
        F.count_if(F.coalesce(amount >= 0, F.lit(False))).alias("tickets_valid"),
    ).withColumn("tickets_rejected", F.col("tickets_read") - F.col("tickets_valid"))


def distinct_profile(staged_lines: DataFrame) -> DataFrame:
    """Distinct products and sections among staged lines, compared exactly."""
    return staged_lines.agg(
        F.count_distinct("producto").alias("productos"),
        F.count_distinct("seccion").alias("secciones"),
    )


def duplicate_ticket_audit(raw: DataFrame) -> DataFrame:
    """Ticket ids exported on more than one row, with copies and distinct versions.

    Identical rows are collapsed first, so a ticket exported many times reaches the
    per-id step as a handful of versions.  A SHA-256 of all columns stands for the
    row (nulls are left out of its JSON text, empty text is not), so that no whole
    ticket is shuffled.
    """
    df = name_by_position(raw, TICKET_COLUMNS).withColumn("id", _as_id(F.col("id")))
    rows = df.select("id", "fecha_ingreso", F.sha2(F.to_json(F.struct(*TICKET_COLUMNS)), 256).alias("_row"))
    versions = rows.groupBy("id", "fecha_ingreso", "_row").agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("fecha_ingreso").alias("first_seen"),
            F.max("fecha_ingreso").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
    )


def ticket_versions(raw: DataFrame) -> DataFrame:
    """For tickets exported with differing versions, which columns differ.

    Identical copies are collapsed first; then, per ticket id, a column differs
    when its versions hold two different values or a value and a NULL.  Only
    minimum, maximum and NULL counts are aggregated, so no row is duplicated.
    Columns are listed in sheet order, separated by ", ".
    """
    df = name_by_position(raw, TICKET_COLUMNS).withColumn("id", _as_id(F.col("id")))
    versions = df.groupBy(*TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    others = [c for c in TICKET_COLUMNS if c != "id"]
    stats = []
    for c in others:
        stats += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versiones"), *stats).where(F.col("versiones") > 1)
    changed = [
        F.when(
            (F.col(f"{c}__min") != F.col(f"{c}__max"))
            | ((F.col(f"{c}__nulls") > 0) & F.col(f"{c}__max").isNotNull()),
            F.lit(c),
        )
        for c in others
    ]
    return per_id.select("id", "versiones", F.concat_ws(", ", *changed).alias("columnas_distintas"))
