"""Approximate distinct counts for reach reports at scale.

HyperLogLog sketches are merged map-side, so each group ships a small sketch
through the shuffle instead of its distinct ids.  Small groups are counted
exactly; with 2^14 registers larger ones stay within about 2.5 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpark.functions import sale_date, strip_outer_space
from tillpark.operators.validate import ROUNDING_PRODUCT

REGISTERS_LOG2 = 14


def _reach(name: str, registers_log2: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, registers_log2)), F.lit(0).cast("bigint"))


def approx_product_reach(items: DataFrame, registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """Estimated distinct tickets per (product, section), both names present."""
    return (
        items.where(F.col("producto").isNotNull() & F.col("seccion").isNotNull())
        .groupBy("producto", "seccion")
        .agg(_reach("id", registers_log2).alias("tickets_aprox"))
    )


def approx_section_products(items: DataFrame, registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """Estimated distinct products and tickets per section (missing section included)."""
    return items.groupBy("seccion").agg(
        _reach("producto", registers_log2).alias("productos_aprox"),
        _reach("id", registers_log2).alias("tickets_aprox"),
    )


def customer_summaries(staged_lines: DataFrame, registers_log2: int = REGISTERS_LOG2) -> DataFrame:
    """A sketch of each product's customers per day and per calendar month: nivel, periodo, producto, seccion, clientes.

    A customer is an e-mail address, whatever its case and outer white space; lines without one do not count.  The
    sketches hold parts of hashes and no address.  Repeated lines change nothing.
    """
    lines = staged_lines.select(
        sale_date(F.col("fecha_ingreso"), required=False).alias("fecha"),
        *(strip_outer_space(F.col(c)).alias(c) for c in ("producto", "seccion")),
        F.nullif(F.lower(strip_outer_space(F.col("correo"))), F.lit("")).alias("correo"),
    ).where((F.col("producto") != ROUNDING_PRODUCT) & F.col("seccion").isNotNull() & F.col("fecha").isNotNull())
    days = lines.groupBy("fecha", "producto", "seccion").agg(F.hll_sketch_agg(F.sha2("correo", 256), registers_log2).alias("clientes"))
    period = lambda name, start: F.struct(F.lit(name).alias("nivel"), start.alias("periodo"))
    level = F.explode(F.array(period("dia", F.col("fecha")), period("mes", F.trunc("fecha", "month"))))
    return days.select(level.alias("p"), "producto", "seccion", "clientes").groupBy("p.nivel", "p.periodo", "producto", "seccion").agg(
        F.hll_union_agg("clientes").alias("clientes")
    )


def customers_reached(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Different customers of each product in every range of dates (desde, hasta), from ``customer_summaries`` alone.

    A range is put together from the whole months in it and the days left over.
    """
    day, month = F.col("dia"), F.trunc("dia", "month")
    whole = (month >= F.col("desde")) & (F.last_day("dia") <= F.col("hasta"))
    pieces = ranges.select("desde", "hasta", F.explode(F.sequence("desde", "hasta")).alias("dia")).select(
        "desde", "hasta", F.when(whole, "mes").otherwise("dia").alias("nivel"), F.when(whole, month).otherwise(day).alias("periodo")
    )
    found = summaries.join(pieces.distinct(), ["nivel", "periodo"]).groupBy("desde", "hasta", "producto", "seccion")
    return found.agg(F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("clientes_aprox")).where("clientes_aprox > 0")


def month_spans(summaries: DataFrame) -> DataFrame:
    """(desde, hasta): every span of whole calendar months that begins and ends in a month of ``summaries``."""
    months = summaries.where("nivel = 'mes'").agg(F.collect_set("periodo").alias("meses"))
    first = months.select("meses", F.explode("meses").alias("desde"))
    return first.select("desde", F.explode(F.filter("meses", lambda m: m >= F.col("desde"))).alias("fin")).select("desde", F.last_day("fin").alias("hasta"))
