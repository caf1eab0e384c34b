"""What customers do over time and together: retention, and products bought on one ticket."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpark.functions import sale_date, strip_outer_space
from tillpark.session import ensure_checkpoint_dir


def customer_retention(staged_tickets: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who bought again so many months later.

    A customer is an e-mail address, whatever its case and outer white space;
    tickets without one do not count.  Each customer is reduced to the set of months
    they bought in, and no address leaves that step.
    """
    dated = staged_tickets.select(
        F.trunc(sale_date(F.col("fecha_ingreso"), required=True), "month").alias("mes"),
        F.lower(strip_outer_space(F.col("correo"))).alias("cliente"),
    ).where("mes is not null and cliente <> ''")
    months = dated.groupBy("cliente").agg(F.collect_set("mes").alias("meses"))
    active = months.select(F.array_min("meses").alias("cohorte"), F.explode("meses").alias("mes"))
    counted = active.groupBy("cohorte", F.months_between("mes", "cohorte").cast("int").alias("meses")).agg(
        F.count(F.lit(1)).alias("activos")
    )
    # One row per pair of months: the cohort's size is its active customers in month 0.
    size = F.max(F.when(F.col("meses") == 0, F.col("activos"))).over(Window.partitionBy("cohorte"))
    return (
        counted.withColumn("clientes", size)
        .select("cohorte", "meses", "clientes", "activos", (F.col("activos") * 100 / F.col("clientes")).alias("pct_activos"))
        .orderBy("cohorte", "meses")
    )


def bought_together(items: DataFrame) -> DataFrame:
    """How often two products share a ticket, against what chance would give (lift).

    Tickets are reduced to their set of products and equal sets are counted, so
    pairs are formed once per distinct basket, however many tickets have it.
    """
    ensure_checkpoint_dir(items.sparkSession)
    baskets = (
        items.where("producto is not null and seccion is not null")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set(F.struct("producto", "seccion"))).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .checkpoint()
    )
    everything = baskets.agg(F.sum("tickets")).first()[0] or 0
    single = baskets.select(F.explode("products").alias("p"), "tickets").groupBy("p").agg(F.sum("tickets").alias("tickets"))
    pairs = (
        baskets.select(F.posexplode("products").alias("at", "a"), "products", "tickets")
        .where(F.col("at") < F.size("products") - 1)
        .select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"), "tickets")
        .groupBy("a", "b")
        .agg(F.sum("tickets").alias("tickets"))
    )
    a, b = (single.select(F.col("p").alias(s), F.col("tickets").alias(f"tickets_{s}")) for s in "ab")
    chance = F.col("tickets_a").cast("double") * F.col("tickets_b")
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select(
            *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("producto", "seccion")),
            "tickets",
            "tickets_a",
            "tickets_b",
            (F.col("tickets").cast("double") * everything / chance).alias("lift"),
        )
    )


def product_combos(items: DataFrame, least: int = 3, one_in: int = 10_000) -> DataFrame:
    """Sets of three or more products that stand together on at least `least` tickets and one in `one_in` of all.

    Frequent-pattern trees find sets of any size: each task grows the sets that end in its own products, so no
    task needs all tickets and no set is formed that is too rare. lift compares the tickets that hold a set with
    the number to be expected if its products were bought independently. No tickets give no sets.
    """
    ensure_checkpoint_dir(items.sparkSession)
    baskets = (
        items.where("producto is not null and seccion is not null")
        .groupBy("id")
        .agg(F.collect_set(F.struct("producto", "seccion")).alias("products"))
        .select("products")
        .checkpoint()
    )
    sizes = baskets.agg(F.count("*").alias("all"), F.count_if(F.size("products") > 2).alias("large")).first()
    fewest = max(least, -(-sizes["all"] // one_in))
    # The support is a share; half a ticket less keeps its rounding from moving the limit.
    trees = FPGrowth(itemsCol="products", minSupport=min(1.0, (fewest - 0.5) / max(1, sizes["large"])))
    sets = trees.fit(baskets.where(F.size("products") > 2)).freqItemsets.where((F.size("items") > 2) & (F.col("freq") >= fewest))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("sold"))
    tickets = F.lit(float(sizes["all"]))
    chance = F.aggregate(F.array_sort(F.collect_list("sold")), tickets, lambda total, sold: total * sold / tickets)
    return (
        sets.select(F.array_sort("items").alias("productos"), F.col("freq").alias("tickets"))
        .select("*", F.explode("productos").alias("product"))
        .join(single, "product")
        .groupBy("productos", "tickets")
        .agg(chance.alias("chance"))
        .select("productos", "tickets", (F.col("tickets") / F.col("chance")).alias("lift"))
    )
