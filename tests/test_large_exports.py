"""How jobs treat exports too large for one task or for the driver, shown on small tables by their plans and files."""

from __future__ import annotations

import glob
from decimal import Decimal

from pyspark.sql import functions as F

from tillpark.operators import management, merge, prices
from tillpark.sources import exports


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def sold(spark, rows):
    return spark.createDataFrame(
        [(*r[:6], Decimal(r[6]), Decimal(r[7])) for r in rows],
        "id long, fecha date, year int, month int, seccion string, producto string, precio decimal(18,2), revenue decimal(18,2)"
    )


def test_ticket_numbers_are_not_broadcast(spark):
    lines = spark.range(20).withColumn("fecha", F.lit("2024-01-01").cast("date"))
    later = spark.range(5, 9).withColumn("fecha", F.lit("2024-01-02").cast("date"))
    for merged in (merge.replace_ticket_lines(lines, later), merge.upsert_transactions(lines, later), merge.touched_dates(lines, later)):
        assert "Broadcast" not in plan(merged)
    assert merge.replace_ticket_lines(lines, later).count() == 20


def test_price_history_reads_the_lines_once(spark, tmp_folder):
    sold(spark, [(1, None, 2024, 1, "s", "p", 5, 5)]).write.parquet(f"{tmp_folder}/lines")
    assert "FileScan" not in plan(prices.price_changes(spark.read.parquet(f"{tmp_folder}/lines")))


def test_rows_are_numbered_without_moving_them(spark, tmp_folder):
    spark.range(100).repartition(3).write.parquet(f"{tmp_folder}/rows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = exports.with_file_position(spark.read.parquet(f"{tmp_folder}/rows"))
        assert "BroadcastHashJoin" in plan(numbered)
        assert sorted(r._pos for r in numbered.collect()) == list(range(100))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_subtotals_multiply_products_not_lines(spark):
    rows = [(1, None, 2024, 1, "s", "p", 5, 5), (1, None, 2024, 1, "s", "q", 5, 5), (1, None, 2024, 2, "s", "p", 5, 5), (None, None, 2024, 1, None, "p", 5, 5)]
    report = management.revenue_subtotals(sold(spark, rows))
    assert "HashAggregate" in plan(report).split("Expand", 1)[1]
    got = {(r.nivel, r.month, r.seccion, r.producto): (r.lineas, r.tickets) for r in report.collect()}
    assert got["total", None, None, None] == (4, 1)
    assert got["mes", 1, None, None] == (3, 1) and got["seccion", 1, "s", None] == (2, 1) and got["seccion", 1, None, None] == (1, 0)
    assert got["producto", 2, "s", "p"] == (1, 1)
