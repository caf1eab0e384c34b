"""Dated expense payments: the monthly result and the totals per supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM

_WORD = r"[\p{L}\p{Nd}]+"


def monthly_result(transactions: DataFrame, expenses: DataFrame) -> DataFrame:
    """Revenue, expenses and what is left of each calendar month.

    Both sides are summed per month before they meet.  Expenses without a date form
    a row with NULL year and month; the margin of a month without revenue is NULL.
    """
    money_in = transactions.groupBy("year", "month").agg(F.sum("total").alias("ingresos"))
    money_out = expenses.groupBy(F.year("fecha").alias("year"), F.month("fecha").alias("month")).agg(
        F.sum("total").alias("egresos")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM).alias(name)
    months = (
        money_in.unionByName(money_out, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(total("ingresos"), total("egresos"))
        .withColumn("resultado", (F.col("ingresos") - F.col("egresos")).cast(MONEY_SUM))
    )
    margin = F.try_divide(F.col("resultado").cast("double") * 100, F.col("ingresos").cast("double"))
    return months.withColumn("margen_pct", margin).orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _longest_word(text: Column) -> Column:
    return F.reduce(_words(text), F.lit(""), lambda best, w: F.when(F.length(w) > F.length(best), w).otherwise(best))


def _holds_whole(text: Column, alias: Column) -> Column:
    """``alias`` stands in ``text`` with neither a letter nor a digit next to it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(alias, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])")))


def expense_by_supplier(expenses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Payments and summed amount per supplier named in the expense label.

    ``suppliers`` gives the spellings (alias) of each supplier (proveedor).  A label
    names a supplier when it contains a spelling as whole words, in any case; the
    longest spelling counts, then the supplier first by name.  Labels that name
    nobody form the row with NULL proveedor.

    Payments are summed per label first.  A spelling can only stand in labels that
    hold its longest word, so labels and spellings are joined on that word.
    """
    labels = expenses.groupBy("item").agg(F.count(F.lit(1)).alias("lineas"), F.sum("total").alias("total"))
    aliases = (
        suppliers.where("alias <> ''")
        .select(F.lower("alias").alias("alias"), "proveedor", F.length("alias").alias("length"))
        .distinct()
        .withColumn("word", _longest_word(F.col("alias")))
    )
    # A spelling without letters and digits has no word; every label meets it under the empty one.
    words = labels.select("item", F.lower("item").alias("text")).withColumn(
        "word", F.explode(F.array_union(_words(F.col("text")), F.array(F.lit(""))))
    )
    named = (
        words.join(aliases, "word")
        .where(_holds_whole(F.col("text"), F.col("alias")))
        .groupBy("item")
        .agg(F.min(F.struct((-F.col("length")).alias("order"), "proveedor")).alias("found"))
        .select("item", "found.proveedor")
    )
    return (
        labels.join(named, "item", "left")
        .groupBy("proveedor")
        .agg(F.sum("lineas").alias("lineas"), F.sum("total").cast(MONEY_SUM).alias("total"))
        .orderBy(F.col("total").desc_nulls_last(), F.col("proveedor").asc_nulls_last())
    )
