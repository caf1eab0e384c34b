"""Reports for the management: subtotals on every level, ticket sizes, and days that are out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpark.functions import MONEY, MONEY_SUM

SKETCH_SIZE = 800  # keeps ranks within about 0.4 percentage points
PERCENTILES = (25, 50, 75, 95)
WEEKS = 8


def revenue_subtotals(items: DataFrame) -> DataFrame:
    """Item revenue by month, section and product with a subtotal on each level, from one pass over the lines.

    ``nivel`` names the level; columns below it are null.  Lines without a date or section are groups of their own.
    """
    keys = ["year", "month", "seccion", "producto"]
    levels = {"total": 0, "mes": 2, "seccion": 3, "producto": 4}
    per_ticket = items.groupBy(*keys, "id").agg(F.sum("revenue").alias("ingresos"), F.count(F.lit(1)).alias("lineas"))
    # A ticket's rows in key order: it counts in a subtotal at the first row it has there.
    in_order = Window.partitionBy("id").orderBy(*keys)
    first = {
        f"new_{name}": ~F.lag(F.struct(F.lit(1), *keys[:n])).over(in_order).eqNullSafe(F.struct(F.lit(1), *keys[:n])) for name, n in levels.items()
    }
    products = (
        per_ticket.withColumns(first)
        .groupBy(*keys)
        .agg(
            F.sum("ingresos").alias("ingresos"),
            F.sum("lineas").alias("lineas"),
            *(F.count_if(F.col(name) & F.col("id").isNotNull()).alias(name) for name in first),
        )
    )
    # Each column left out of a level sets its bit, the last column's being the lowest.
    by_bits = lambda value: F.element_at(F.create_map(*(x for name, n in levels.items() for x in (F.lit(2 ** (4 - n) - 1), value(name)))), F.grouping_id().cast("int"))
    return products.groupingSets([keys[:n] for n in levels.values()], *keys).agg(
        by_bits(F.lit).alias("nivel"),
        F.sum("ingresos").cast(MONEY_SUM).alias("ingresos"),
        F.sum("lineas").alias("lineas"),
        by_bits(lambda name: F.sum(f"new_{name}")).alias("tickets"),
    ).select("nivel", *keys, "ingresos", "lineas", "tickets")


def ticket_size_summaries(transactions: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per month and sale type the tickets and a sketch of their totals (in cents); sketches of several months merge."""
    cents = (F.col("total") * 100).cast("bigint")
    return transactions.groupBy("year", "month", "tipo_venta").agg(
        F.count(F.lit(1)).alias("tickets"), F.kll_sketch_agg_bigint(cents, F.lit(size)).alias("totales")
    )


def ticket_size_percentiles(summaries: DataFrame) -> DataFrame:
    """What small, usual and large tickets amount to, per month and sale type and per sale type over all months."""
    overall = summaries.groupBy("tipo_venta").agg(F.sum("tickets").alias("tickets"), F.kll_merge_agg_bigint("totales").alias("totales"))
    none = F.lit(None).cast("int")
    both = summaries.unionByName(overall.withColumns({"year": none, "month": none}))
    value = lambda p: (F.kll_sketch_get_quantile_bigint("totales", F.lit(p / 100)) / F.lit(100).cast("decimal(3,0)")).cast(MONEY)
    return both.select("year", "month", "tipo_venta", "tickets", *(value(p).alias(f"p{p}") for p in PERCENTILES))


def revenue_watch(transactions: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Each day's revenue against the median of the same weekday in the weeks before; days without tickets count as 0.

    There is no expectation until that many weeks have passed.
    """
    sold = transactions.where("fecha is not null").groupBy("fecha").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("total").cast(MONEY_SUM).alias("ingresos")
    )
    calendar = sold.agg(F.sequence(F.min("fecha"), F.max("fecha")).alias("fechas")).select(F.explode("fechas").alias("fecha"))
    days = calendar.join(sold, "fecha", "left").select(
        "fecha",
        F.coalesce("transacciones", F.lit(0)).cast("bigint").alias("transacciones"),
        F.coalesce("ingresos", F.lit(0)).cast(MONEY_SUM).alias("ingresos"),
    )
    same_weekday = Window.partitionBy(F.weekday("fecha")).orderBy("fecha").rowsBetween(-weeks, -1)
    days = days.withColumn("antes", F.sort_array(F.collect_list("ingresos").over(same_weekday)))
    middle = (F.get("antes", F.lit((weeks - 1) // 2)) + F.get("antes", F.lit(weeks // 2))) / F.lit(2).cast("decimal(1,0)")
    expected = F.when(F.size("antes") == weeks, middle).cast("decimal(28,3)")
    return days.select("fecha", "transacciones", "ingresos", expected.alias("esperado"), (F.col("ingresos") - expected).cast("decimal(28,3)").alias("diferencia")).orderBy("fecha")
