"""Price history of each product, read off its sales, and what price changes did to revenue.

A product is an exact (product, section) pair.  Its price on a date is the one most of its lines have that day, the
highest of equally frequent ones; it stays in force until a date with another price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM
from tillpark.session import ensure_checkpoint_dir

_PRODUCT = ["producto", "seccion"]


def _priced(items: DataFrame) -> DataFrame:
    return items.where("fecha is not null and producto is not null and seccion is not null and precio > 0")


def daily_prices(items: DataFrame) -> DataFrame:
    """producto, seccion, fecha, precio (in force that day), unidades and ventas (gross), one row per day with sales."""
    sold = _priced(items).groupBy(*_PRODUCT, "fecha", "precio").agg(F.count(F.lit(1)).alias("n"))
    return sold.groupBy(*_PRODUCT, "fecha").agg(
        F.max(F.struct("n", "precio"))["precio"].alias("precio"),
        F.sum("n").alias("unidades"),
        F.sum(F.col("precio") * F.col("n")).cast(MONEY_SUM).alias("ventas"),
    )


def price_changes(items: DataFrame) -> DataFrame:
    """One row per product and period of one price, with the units sold and the trading dates in it.

    The last period of a product has no end; it counts trading dates up to the last one of any product.
    The daily prices (one row per product and day) are checkpointed, so the lines are read once.
    """
    ensure_checkpoint_dir(items.sparkSession)
    sold = daily_prices(items).checkpoint()
    # One row per trading date of the chain, numbered in order.
    dates = sold.select("fecha").distinct().select("fecha", F.row_number().over(Window.orderBy("fecha")).alias("dia"))
    after_last = dates.agg(F.max("dia") + 1).scalar()
    by_date = Window.partitionBy(*_PRODUCT).orderBy("fecha")
    before = F.lag("precio").over(by_date)
    days = sold.withColumn("nuevo", (~before.eqNullSafe(F.col("precio"))).cast("int"))
    periods = (
        days.withColumn("periodo", F.sum("nuevo").over(by_date))
        .groupBy(*_PRODUCT, "periodo")
        .agg(F.min("fecha").alias("desde"), F.any_value("precio").alias("precio"), F.sum("unidades").alias("unidades"))
        .join(dates.withColumnRenamed("fecha", "desde"), "desde")
    )
    in_order = Window.partitionBy(*_PRODUCT).orderBy("desde")
    return periods.select(
        *_PRODUCT,
        "desde",
        F.date_sub(F.lead("desde").over(in_order), 1).alias("hasta"),
        "precio",
        F.lag("precio").over(in_order).alias("precio_anterior"),
        "unidades",
        (F.coalesce(F.lead("dia").over(in_order), after_last) - F.col("dia")).cast("bigint").alias("dias"),
    )


def price_effect(items: DataFrame) -> DataFrame:
    """Gross sales per month, split into new products, sales at the earlier price, and the effect of price changes.

    A product's earlier price is the one in force when the month began.  It cannot change without a sale, so it is the
    last price of the latest earlier month in which the product was sold.
    """
    months = (
        daily_prices(items)
        .groupBy(*_PRODUCT, F.year("fecha").alias("year"), F.month("fecha").alias("month"))
        .agg(F.max_by("precio", "fecha").alias("ultimo"), F.sum("unidades").alias("unidades"), F.sum("ventas").alias("ventas"))
        .withColumn("anterior", F.lag("ultimo").over(Window.partitionBy(*_PRODUCT).orderBy("year", "month")))
    )
    known, nothing = F.col("anterior").isNotNull(), F.lit(0).cast(MONEY_SUM)
    at_earlier_price = F.when(known, (F.col("anterior") * F.col("unidades")).cast(MONEY_SUM)).otherwise(nothing)
    total = lambda amount, name: F.sum(amount).cast(MONEY_SUM).alias(name)
    return (
        months.groupBy("year", "month")
        .agg(
            total("ventas", "ventas"),
            total(F.when(known, nothing).otherwise(F.col("ventas")), "ventas_nuevas"),
            total(at_earlier_price, "ventas_precio_anterior"),
        )
        .withColumn("efecto_precio", (F.col("ventas") - F.col("ventas_nuevas") - F.col("ventas_precio_anterior")).cast(MONEY_SUM))
        .orderBy("year", "month")
    )
