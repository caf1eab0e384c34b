"""The revenue reports over the processed tables.

Ticket reports are roll-ups of *ticket cells*: revenue and ticket count per
combination of the report keys.  Item reports are roll-ups of *item cells*:
revenue, lines and price sums per (product, section).  A report accepts either
the processed rows (it builds the cells it needs, one grouped aggregate with
partial aggregation before the shuffle, so a hot key is collapsed map-side) or
cells built once by :func:`ticket_cells` / :func:`item_cells`, which lets a job
answer every report from one pass over the data.  Sums of cells are exact (money
is decimal).  Shares use exact integer rounding, and every sort ends with the
group keys so ties have one answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM, weekend_label, with_rounded_ratio

TOP_PRODUCTS = 10
TOP_SECTIONS = 5
TOP_PER_MONTH = 5

# Keys of the ticket reports; their values come from fixed label sets, so the
# cells over all of them are at most 12 x 7 x 5 x 7 x 2 rows.
TICKET_KEYS = ("month_name", "month", "metodo_pago_clean", "franja_horaria", "day_of_week", "is_weekend")
ITEM_KEYS = ("producto", "seccion")


def ticket_cells(transactions: DataFrame, keys: Sequence[str] = TICKET_KEYS) -> DataFrame:
    """Revenue and ticket count per combination of ``keys``."""
    return transactions.groupBy(*keys).agg(
        F.sum("total").alias("cell_revenue"), F.count(F.lit(1)).alias("cell_tickets")
    )


def item_cells(items: DataFrame) -> DataFrame:
    """Revenue, lines and price sum and count per (product, section); NULL names are groups too."""
    return items.groupBy(*ITEM_KEYS).agg(
        F.sum("revenue").alias("cell_revenue"),
        F.count(F.lit(1)).alias("cell_lines"),
        F.sum("precio").alias("cell_price"),
        F.count("precio").alias("cell_priced"),
    )


def _tickets(df: DataFrame, *keys: str) -> DataFrame:
    return df if "cell_tickets" in df.columns else ticket_cells(df, keys)


def _items(df: DataFrame) -> DataFrame:
    return df if "cell_lines" in df.columns else item_cells(df)


def _ticket_measures(revenue_name: str) -> list[Column]:
    return [
        F.sum("cell_revenue").cast(MONEY_SUM).alias(revenue_name),
        F.sum("cell_tickets").alias("transacciones"),
        (F.sum("cell_revenue").cast("double") / F.sum("cell_tickets")).alias("ticket_promedio"),
    ]


def with_percent(df: DataFrame, name: str, part: Column, whole: Column, *, scale: int = 0) -> DataFrame:
    """Add ``part * 100 / whole`` rounded to 2 places, halves away from zero."""
    return with_rounded_ratio(df, name, part, whole, multiplier=100, places=2, scale=scale)


def with_share_of_labels(df: DataFrame, name: str, value: str, *, scale: int = 0) -> DataFrame:
    """Add a grouped row's share of the column total.

    Only for results grouped on a fixed label set (payment classes, menu
    classes): the total is a window over all grouped rows, which puts those few
    rows in one partition instead of scanning the source a second time.
    """
    whole = F.sum(value).over(Window.partitionBy())
    return with_percent(df.withColumn("_whole", whole), name, F.col(value), F.col("_whole"), scale=scale).drop("_whole")


def revenue_by_month(transactions: DataFrame) -> DataFrame:
    """Revenue, tickets and mean ticket per calendar month (years merged)."""
    return (
        _tickets(transactions, "month_name", "month")
        .groupBy("month_name", "month")
        .agg(*_ticket_measures("ingresos_totales"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("month_name").asc_nulls_last())
    )


def revenue_by_payment(transactions: DataFrame) -> DataFrame:
    """Revenue and share of tickets per simplified payment method."""
    grouped = (
        _tickets(transactions, "metodo_pago_clean")
        .groupBy("metodo_pago_clean")
        .agg(
            F.sum("cell_revenue").cast(MONEY_SUM).alias("ingresos"),
            F.sum("cell_tickets").alias("transacciones"),
        )
    )
    return with_share_of_labels(grouped, "pct_transacciones", "transacciones").orderBy(
        F.col("ingresos").desc(), F.col("metodo_pago_clean").asc_nulls_last()
    )


def revenue_by_daypart(transactions: DataFrame) -> DataFrame:
    return (
        _tickets(transactions, "franja_horaria")
        .groupBy("franja_horaria")
        .agg(*_ticket_measures("ingresos"))
        .orderBy(F.col("ingresos").desc(), F.col("franja_horaria").asc_nulls_last())
    )


def revenue_by_weekday(transactions: DataFrame) -> DataFrame:
    return (
        _tickets(transactions, "day_of_week")
        .groupBy("day_of_week")
        .agg(*_ticket_measures("ingresos"))
        .orderBy(F.col("ingresos").desc(), F.col("day_of_week").asc_nulls_last())
    )


def weekend_vs_weekday(transactions: DataFrame) -> DataFrame:
    """Grouped on the weekend flag, then labelled."""
    return (
        _tickets(transactions, "is_weekend")
        .groupBy("is_weekend")
        .agg(*_ticket_measures("ingresos_totales"))
        .select(weekend_label(F.col("is_weekend")).alias("periodo"), "ingresos_totales", "transacciones", "ticket_promedio")
    )


def daypart_weekday_revenue(transactions: DataFrame) -> DataFrame:
    """Revenue, tickets and mean ticket per (weekday, daypart), for shift planning."""
    return (
        _tickets(transactions, "day_of_week", "franja_horaria")
        .groupBy("day_of_week", "franja_horaria")
        .agg(*_ticket_measures("ingresos"))
    )


def revenue_by_sale_type(transactions: DataFrame) -> DataFrame:
    """Revenue, tickets and mean ticket per sale type (dine-in, take-away, delivery ...)."""
    return (
        _tickets(transactions, "tipo_venta")
        .groupBy("tipo_venta")
        .agg(*_ticket_measures("ingresos"))
        .orderBy(F.col("ingresos").desc(), F.col("tipo_venta").asc_nulls_last())
    )


def revenue_by_hour(transactions: DataFrame) -> DataFrame:
    """Revenue, tickets and mean ticket per hour of the day (no hour is its own row)."""
    return (
        _tickets(transactions, "hora")
        .groupBy("hora")
        .agg(*_ticket_measures("ingresos"))
        .orderBy(F.col("hora").asc_nulls_last())
    )


def basket_size(items: DataFrame) -> DataFrame:
    """Tickets and their line revenue per number of lines on the ticket.

    Lines are counted per ticket first (partial aggregation keeps a large
    ticket to one row per task), then tickets per line count.
    """
    per_ticket = items.groupBy("id").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum("revenue").alias("ingresos")
    )
    return (
        per_ticket.groupBy("lineas")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("ingresos").cast(MONEY_SUM).alias("ingresos"))
        .orderBy("lineas")
    )


def payment_by_month(transactions: DataFrame) -> DataFrame:
    """Revenue and ticket share of each payment method within each month.

    The month totals come from a window over the grouped rows (at most 12 x the
    number of payment classes), partitioned by month.
    """
    grouped = (
        _tickets(transactions, "month", "metodo_pago_clean")
        .groupBy("month", "metodo_pago_clean")
        .agg(
            F.sum("cell_revenue").cast(MONEY_SUM).alias("ingresos"),
            F.sum("cell_tickets").alias("transacciones"),
        )
    )
    with_month = grouped.withColumn("_month_rows", F.sum("transacciones").over(Window.partitionBy("month")))
    return with_percent(with_month, "pct_mes", F.col("transacciones"), F.col("_month_rows")).drop("_month_rows").orderBy(
        F.col("month").asc_nulls_last(), F.col("ingresos").desc(), F.col("metodo_pago_clean").asc_nulls_last()
    )


def top_products(items: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` (product, section) groups with the most item revenue.

    A missing section is a group of its own.  Ties go to the lower names, with
    missing names last.  The limit is a top-k report, planned as a per-partition
    top-k followed by a merge of ``k`` rows per partition.
    """
    return (
        _items(items)
        .groupBy(*ITEM_KEYS)
        .agg(
            F.sum("cell_revenue").cast(MONEY_SUM).alias("ingresos_totales"),
            F.sum("cell_lines").alias("unidades_vendidas"),
            (F.sum("cell_price").cast("double") / F.sum("cell_priced")).alias("precio_promedio"),
        )
        .orderBy(
            F.col("ingresos_totales").desc(),
            F.col("producto").asc_nulls_last(),
            F.col("seccion").asc_nulls_last(),
        )
        .limit(k)
    )


def top_sections(items: DataFrame, k: int = TOP_SECTIONS) -> DataFrame:
    """The ``k`` sections with the most item revenue, with distinct products.

    Item cells are unique per (product, section), so counting the distinct
    products of a section's cells counts its distinct products.
    """
    return (
        _items(items)
        .groupBy("seccion")
        .agg(
            F.sum("cell_revenue").cast(MONEY_SUM).alias("ingresos_totales"),
            F.sum("cell_lines").alias("unidades_vendidas"),
            F.count_distinct("producto").alias("productos_unicos"),
        )
        .orderBy(F.col("ingresos_totales").desc(), F.col("seccion").asc_nulls_last())
        .limit(k)
    )


def top_products_by_month(items: DataFrame, k: int = TOP_PER_MONTH) -> DataFrame:
    """The ``k`` (product, section) pairs with the most item revenue in each month.

    Lines are first rolled up per (month, product, section); the ranking window
    then runs per month over those rows (one per product sold that month), with
    ties going to the lower names, missing names last.  Undated lines form a
    month of their own (NULL).
    """
    per_month = items.groupBy("month", *ITEM_KEYS).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("ingresos"), F.count(F.lit(1)).alias("lineas")
    )
    rank = Window.partitionBy("month").orderBy(
        F.col("ingresos").desc(), F.col("producto").asc_nulls_last(), F.col("seccion").asc_nulls_last()
    )
    return (
        per_month.withColumn("puesto", F.row_number().over(rank))
        .where(F.col("puesto") <= k)
        .select("month", "puesto", "producto", "seccion", "ingresos", "lineas")
        .orderBy(F.col("month").asc_nulls_last(), "puesto")
    )


def discount_summary(items: DataFrame) -> DataFrame:
    """Discounted lines, discount amount, gross amount and discount share per (month, section).

    ``pct_descuento`` is the discount as a share of gross (price) amount, rounded
    to 2 places; NULL when the gross amount is 0.
    """
    grouped = items.groupBy("month", "seccion").agg(
        F.count_if(F.col("descuento") > 0).alias("lineas_con_descuento"),
        F.sum("descuento").cast(MONEY_SUM).alias("descuentos"),
        F.sum("precio").cast(MONEY_SUM).alias("bruto"),
    )
    return with_percent(grouped, "pct_descuento", F.col("descuentos"), F.col("bruto"), scale=2)


def revenue_by_menu_class(products: DataFrame) -> DataFrame:
    """Products, revenue and revenue share per menu class."""
    grouped = products.groupBy("clasificacion_menu").agg(
        F.count(F.lit(1)).alias("productos"),
        F.sum("ingresos_totales").cast(MONEY_SUM).alias("ingresos"),
    )
    return with_share_of_labels(grouped, "pct_ingresos", "ingresos", scale=2).orderBy(
        F.col("ingresos").desc(), F.col("clasificacion_menu").asc_nulls_last()
    )


def section_by_month(items: DataFrame) -> DataFrame:
    """Item revenue, lines and distinct products per (month, section)."""
    return items.groupBy("month", "seccion").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("ingresos"),
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct("producto").alias("productos"),
    )


def _leading_payment(cells: DataFrame) -> DataFrame:
    by_method = cells.groupBy("metodo_pago_clean").agg(
        F.sum("cell_revenue").alias("ingresos"), F.sum("cell_tickets").alias("transacciones")
    )
    return (
        with_share_of_labels(by_method, "pct_transacciones", "transacciones")
        .orderBy(F.col("ingresos").desc(), F.col("metodo_pago_clean").asc_nulls_last())
        .limit(1)
    )


def _leading_daypart(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("franja_horaria")
        .agg(F.sum("cell_revenue").alias("ingresos"))
        .orderBy(F.col("ingresos").desc(), F.col("franja_horaria").asc_nulls_last())
        .limit(1)
    )


def headline_kpis(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """One row: revenue, tickets, mean ticket, leading payment method and daypart, top product.

    Tickets are rolled up once per (payment method, daypart) (or taken from
    ticket cells); the totals and both rankings come from those few rows.  Each
    leader is a one-row scalar subquery, ranked as in its report.
    """
    cells = _tickets(transactions, "metodo_pago_clean", "franja_horaria")
    payment = _leading_payment(cells)
    daypart = _leading_daypart(cells)
    product = top_products(items, 1)
    totals = cells.agg(
        F.sum("cell_revenue").cast(MONEY_SUM).alias("ingresos_totales"),
        F.coalesce(F.sum("cell_tickets"), F.lit(0)).cast("bigint").alias("transacciones"),
    )
    return totals.select(
        "ingresos_totales",
        "transacciones",
        F.try_divide(F.col("ingresos_totales").cast("double"), F.col("transacciones")).alias("ticket_promedio"),
        payment.select("metodo_pago_clean").scalar().alias("metodo_lider"),
        payment.select("pct_transacciones").scalar().alias("pct_metodo_lider"),
        daypart.select("franja_horaria").scalar().alias("franja_lider"),
        product.select("producto").scalar().alias("producto_lider"),
        product.select("seccion").scalar().alias("seccion_lider"),
    )
