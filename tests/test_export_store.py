"""A store kept current export by export: same tables however the exports arrive, stop or leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillpark.operators import merge
from tillpark.plans import export_store
from tillpark.sources import exports, tables


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """Three overlapping exports: tickets by number, every tenth ticket in all of them with another total and price."""
    tickets = exports.read_tickets(spark, sf001).where("id % 40 = 0")
    lines = exports.read_lines(spark, sf001).where("id % 40 = 0")
    part = lambda df, i: df.where((F.col("id") / 40 % 3 == i) | (F.col("id") / 40 % 10 == 0))
    return [
        (f"week {i}", part(tickets, i).withColumn("total", F.concat(F.lit(i + 1), "total")), part(lines, i).withColumn("precio", F.concat(F.lit(i + 1), "precio")))
        for i in range(3)
    ]


def test_months_without_the_tickets_are_not_opened(spark, tmp_folder, arrivals, monkeypatch):
    _, tickets, lines = arrivals[0]
    export_store.refresh(spark, tmp_folder, arrivals[:1])
    last = tickets.agg(F.max("id")).first()[0]
    opened, read = set(), tables.read_current

    def reading(session, path, parts=None, version=None):
        if path.endswith(("/transactions", "/items")) and parts is not None:
            opened.update(parts)
        return read(session, path, parts, version)

    monkeypatch.setattr(tables, "read_current", reading)
    export_store.refresh(spark, tmp_folder, [("late", tickets.where(F.col("id") == last), lines.where(F.col("id") == last))])
    assert 1 <= len(opened) <= 3
