"""Tables stored as folders of part files, odd text values, and two merges at once."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import rows_equal
from tillpark.operators import reach
from tillpark.plans import export_queries as q
from tillpark.sources import tables
from tillpark.streaming import ingest


@pytest.fixture(scope="module")
def parts_folder(spark, data_dir, scratch):
    """The small exports again, each as a folder of several part files."""
    for name in ("ticket_rows", "line_rows"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/parts/{name}.parquet")
    return f"{scratch}/parts"


@pytest.mark.parametrize(
    "stream, batch",
    [
        (ingest.stream_ticket_ingest, q.enrich_transactions),
        (ingest.stream_item_ingest, q.enrich_items),
        (ingest.stream_daily_revenue, q.daily_summary),
        (ingest.stream_product_summary, q.product_summary),
    ],
)
def test_streams_read_folders_of_part_files(spark, parts_folder, tmp_folder, stream, batch):
    before = dict(spark.conf.getAll)
    result = stream(spark, parts_folder, f"{tmp_folder}/out", files_per_batch=2)
    again = stream(spark, parts_folder, f"{tmp_folder}/out", files_per_batch=2)
    want = batch(spark, parts_folder).select(*result.columns).collect()
    assert want
    rows_equal(result.collect(), want)
    rows_equal(again.collect(), want)
    assert dict(spark.conf.getAll) == before


def test_second_commit_of_a_version_fails(spark, tmp_folder, monkeypatch):
    rows = lambda label: spark.createDataFrame([(1, label)], "id bigint, label string")
    tables.write_version(rows("first"), tmp_folder, F.lit("a"))
    entries = tables._entries(spark, tmp_folder)
    tables.write_version(rows("second"), tmp_folder, F.lit("a"))
    # Another merge that began from the first version, too.
    monkeypatch.setattr(tables, "_entries", lambda *_: entries)
    with pytest.raises(PySparkException):
        tables.write_version(rows("late"), tmp_folder, F.lit("a"))
    monkeypatch.undo()
    assert [r.label for r in tables.read_current(spark, tmp_folder).collect()] == ["second"]


def test_reach_of_many_small_products(spark):
    items = spark.range(3000 * 15).select(
        F.concat(F.lit("p"), F.col("id") % 3000).alias("producto"), (F.col("id") % 7).cast("string").alias("seccion"), (F.col("id") * 7919).alias("id")
    )
    items = items.unionByName(items.limit(500)).unionByName(spark.createDataFrame([(None, None, 1)], items.schema))
    exact = {(r.producto, r.seccion): r.n for r in items.groupBy("producto", "seccion").agg(F.count_distinct("id").alias("n")).collect()}
    for r in reach.approx_product_reach(items).collect():
        assert abs(r.tickets_aprox - exact[r.producto, r.seccion]) <= 0.05 * exact[r.producto, r.seccion]
    sections = items.groupBy("seccion").agg(F.count_distinct("producto").alias("p"), F.count_distinct("id").alias("t"))
    want = {r.seccion: (r.p, r.t) for r in sections.collect()}
    for r in reach.approx_section_products(items).collect():
        products, tickets = want[r.seccion]
        assert abs(r.productos_aprox - products) <= 0.05 * products and abs(r.tickets_aprox - tickets) <= 0.05 * tickets


@pytest.mark.parametrize("report", [q.revenue_by_month, q.revenue_by_payment, q.revenue_by_daypart, q.daily_summary, q.top_products, q.product_summary])
def test_an_impossible_hour_stops_every_report(spark, data_dir, tmp_folder, report):
    for name in ("ticket_rows", "line_rows"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        bad = rows.where("fecha_ingreso is not null").limit(20).withColumn("fecha_ingreso", F.lit("05/03/2024 25:10"))
        rows.unionByName(bad).write.parquet(f"{tmp_folder}/{name}.parquet")
    with pytest.raises(PySparkException, match="hour|time"):
        report(spark, tmp_folder).collect()
