"""Reconciliations between independent views of the same sales.

Both sides are aggregated to one row per key before the full outer join, so the
join only moves one row per key and a hot key cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpark.functions import MONEY_SUM

# Weighed quantities are summed as decimals so the total does not depend on
# the order in which partitions are added.
_QUANTITY = T.DecimalType(38, 9)


def reconcile_item_counts(tallies: DataFrame, items: DataFrame) -> DataFrame:
    """ERP per-item tallies against the product summary built from the lines.

    Tallies are summed per exact (section, item) over all exports.  Lines give,
    per (product, section) with both present, the line count, distinct tickets
    and gross price sum.  A tally with no section never matches.
    """
    erp = tallies.groupBy("seccion", "item").agg(
        F.sum(F.col("cantidad").cast(_QUANTITY)).cast("double").alias("erp_cantidad"),
        F.sum("n_transacciones").cast("bigint").alias("erp_n_transacciones"),
        F.sum("total").cast(MONEY_SUM).alias("erp_total"),
    )
    lines = (
        items.where(F.col("producto").isNotNull() & F.col("seccion").isNotNull())
        .groupBy("producto", "seccion")
        .agg(
            F.count(F.lit(1)).alias("cantidad"),
            F.count_distinct("id").alias("n_transacciones"),
            F.sum("precio").cast(MONEY_SUM).alias("bruto"),
        )
    )
    e, s = erp.alias("e"), lines.alias("s")
    joined = e.join(
        s, (F.col("e.item") == F.col("s.producto")) & (F.col("e.seccion") == F.col("s.seccion")), "full_outer"
    )
    return joined.select(
        F.coalesce(F.col("e.seccion"), F.col("s.seccion")).alias("seccion"),
        F.coalesce(F.col("e.item"), F.col("s.producto")).alias("item"),
        "erp_cantidad",
        "erp_n_transacciones",
        "erp_total",
        "cantidad",
        "n_transacciones",
        "bruto",
        (F.col("erp_total") - F.col("bruto")).cast(MONEY_SUM).alias("dif_total"),
    )


def ticket_line_reconciliation(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Per ticket id: charged total against the net revenue of its lines."""
    tickets = transactions.groupBy("id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("total").cast(MONEY_SUM).alias("total_ticket")
    )
    lines = items.groupBy("id").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("revenue").cast(MONEY_SUM).alias("ingresos_lineas")
    )
    joined = tickets.join(lines, "id", "full_outer")
    return joined.select(
        "id",
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"),
        "total_ticket",
        F.coalesce(F.col("lineas"), F.lit(0)).alias("lineas"),
        "ingresos_lineas",
        (F.col("total_ticket") - F.col("ingresos_lineas")).cast(MONEY_SUM).alias("diferencia"),
    )
