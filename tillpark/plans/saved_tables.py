"""Reports from the saved processed tables, without the exports they came from.

A table keeps its name as the name of its folder, so any later session that knows
the root finds ``transactions``, ``items``, ``products`` and ``daily`` again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM
from tillpark.operators import reports
from tillpark.plans.layers import Layers
from tillpark.sources import tables

#: Report, the table that answers it.
SAVED_REPORTS = {
    "revenue_by_month": "transactions",
    "revenue_by_payment": "transactions",
    "top_products": "items",
    "revenue_by_menu_class": "products",
    "revenue_by_daypart": "transactions",
    "revenue_by_weekday": "transactions",
    "weekend_vs_weekday": "transactions",
    "top_sections": "items",
}


def open_tables(spark: SparkSession, root: str) -> None:
    """Make the tables saved under ``root`` queryable by name in this session."""
    for name, path in Layers(root).processed_paths().items():
        tables.register_table(spark, name, path)


def saved_report(spark: SparkSession, name: str) -> DataFrame:
    """One report over the tables opened in this session."""
    return getattr(reports, name)(spark.table(SAVED_REPORTS[name]))


def _ranked(name: str, report: DataFrame) -> DataFrame:
    """The report in the layout all reports share; at most a few dozen rows, so one task ranks them."""
    label = report.columns[0]
    revenue = "ingresos" if "ingresos" in report.columns else "ingresos_totales"
    count = next(c for c, kind in report.dtypes if kind == "bigint")
    section = F.col("seccion") if name == "top_products" else F.lit(None).cast("string")
    fixed = {"revenue_by_month": [F.col("month").asc_nulls_last()], "weekend_vs_weekday": []}
    order = [*fixed.get(name, [F.col(revenue).desc()]), F.col(label).asc_nulls_last(), section.asc_nulls_last()]
    return report.select(
        F.lit(name).alias("informe"),
        F.row_number().over(Window.orderBy(*order)).alias("posicion"),
        F.col(label).alias("etiqueta"),
        section.alias("seccion"),
        F.col(revenue).cast(MONEY_SUM).alias("ingresos"),
        F.col(count).alias("cuenta"),
    )


def all_saved_reports(spark: SparkSession) -> DataFrame:
    """The eight reports over the tables opened in this session, one row per report row."""
    return reduce(DataFrame.unionByName, (_ranked(name, saved_report(spark, name)) for name in SAVED_REPORTS))
