"""Enrichment of staged tickets and lines into the processed tables.

Both functions are narrow transformations (projections and one filter), so they
run inside a single whole-stage-codegen span with no shuffle.  Date and hour
errors are raised by the expressions themselves; a filter makes sure that they are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpark.functions import (
    MONEY,
    daypart,
    is_weekend,
    iso_week,
    money_or_zero,
    month_name,
    payment_class,
    sale_date,
    sale_hour,
    strip_outer_space,
    weekday_name,
)
from tillpark.operators.validate import ROUNDING_PRODUCT
from tillpark.schemas import ITEMS, TRANSACTIONS


def _dates_read() -> Column:
    """True for every row, once its date and hour are computed.

    As a filter it makes an impossible date or hour stop every job, also one whose
    result uses neither column.
    """
    return F.coalesce(F.dayofmonth("fecha"), F.lit(0)) + F.coalesce("hora", F.lit(0)) >= 0


def enrich_transactions(staged: DataFrame) -> DataFrame:
    """Processed tickets: date, hour, calendar fields, daypart, payment class.

    A ticket without a ``dd/MM/yyyy`` date, or with an impossible date or hour,
    stops the job.  Discount, VAT and tip are read as money with 0 for missing.
    One output row per staged ticket, in the 16-column processed layout.
    """
    fecha = F.col("fecha")
    df = staged.withColumns(
        {
            "fecha": sale_date(F.col("fecha_ingreso"), required=True),
            "hora": sale_hour(F.col("fecha_ingreso")),
        }
    ).withColumns(
        {
            "year": F.year(fecha),
            "month": F.month(fecha),
            "month_name": month_name(fecha),
            "day_of_week": weekday_name(fecha),
            "is_weekend": is_weekend(fecha),
            "week": iso_week(fecha),
            "franja_horaria": daypart(F.col("hora")),
            "metodo_pago_clean": payment_class(F.col("metodo_pago")),
            "total": F.coalesce(F.col("total").cast(MONEY), F.lit(0).cast(MONEY)),
            "descuento": money_or_zero(F.col("descuento")),
            "iva": money_or_zero(F.col("iva")),
            "propina": money_or_zero(F.col("propina")),
            "id": F.col("id").cast("bigint"),
        }
    )
    return df.where(_dates_read()).select(*TRANSACTIONS.fieldNames())


def enrich_items(staged: DataFrame, rounding_product: str = ROUNDING_PRODUCT) -> DataFrame:
    """Processed item lines: date, hour, calendar fields, stripped names, net revenue.

    A line with no date keeps NULL calendar fields; an impossible date or hour
    stops the job.  Names lose outer white space, then the rounding line is
    removed.  ``revenue`` is price minus discount and may be negative.
    """
    fecha = F.col("fecha")
    df = staged.withColumns(
        {
            "fecha": sale_date(F.col("fecha_ingreso"), required=False),
            "hora": sale_hour(F.col("fecha_ingreso")),
            "producto": strip_outer_space(F.col("producto")),
            "seccion": strip_outer_space(F.col("seccion")),
        }
    ).withColumns(
        {
            "year": F.year(fecha),
            "month": F.month(fecha),
            "day_of_week": weekday_name(fecha),
            "is_weekend": is_weekend(fecha),
            "precio": F.coalesce(F.col("precio").cast(MONEY), F.lit(0).cast(MONEY)),
            "descuento": money_or_zero(F.col("descuento")),
            "id": F.col("id").cast("bigint"),
        }
    )
    df = df.withColumn("revenue", (F.col("precio") - F.col("descuento")).cast(MONEY))
    df = df.where(_dates_read() & ~F.col("producto").eqNullSafe(F.lit(rounding_product)))
    return df.select(*ITEMS.fieldNames())


def line_counts(staged: DataFrame, rounding_product: str = ROUNDING_PRODUCT) -> DataFrame:
    """One row: staged lines, processed lines and (product, section) pairs, in one pass.

    Uses the same stripping and rounding-line rule as :func:`enrich_items`; a pair
    needs both names present, as in the product summary.
    """
    product = strip_outer_space(F.col("producto"))
    section = strip_outer_space(F.col("seccion"))
    kept = ~product.eqNullSafe(F.lit(rounding_product))
    return staged.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, product), F.when(kept, section)).alias("pairs"),
    )
