"""Expenses, customers, baskets, forecasts, shared exports and saved tables, against plain Python or DuckDB."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_equal
from tillpark.operators import anonymise, customers, expenses, forecast
from tillpark.plans import export_queries as q
from tillpark.plans import saved_tables
from tillpark.sources import exports


def test_monthly_result_keeps_undated_and_empty_months(spark):
    tickets = spark.createDataFrame(
        [(2024, 1, Decimal(100)), (2024, 1, Decimal(100)), (2025, 1, Decimal(0))], "year int, month int, total decimal(18,2)"
    )
    day = datetime.date
    paid = spark.createDataFrame(
        [("A", day(2024, 1, 5), Decimal(50)), ("A", day(2024, 2, 5), Decimal(-7)), ("B", None, Decimal(9)), ("B", None, None)],
        "item string, fecha date, total decimal(18,2)",
    )
    rows_equal(
        expenses.monthly_result(tickets, paid).collect(),
        [(2024, 1, 200, 50, 150, 75.0), (2024, 2, 0, -7, 7, None), (2025, 1, 0, 0, 0, None), (None, None, 0, 9, -9, None)],
        ordered=True,
    )


def test_suppliers_are_named_by_the_longest_whole_spelling(spark):
    labels = ["PAGO ROJAS", "rojas, pan", "ROJASX", "DIST. ROJAS SUR 4", "Ñrojas", "A+B ltda", r"x \E y", "--", "", "PAGO ROJAS"]
    paid = spark.createDataFrame([(x, Decimal(1)) for x in labels], "item string, total decimal(18,2)")
    names = [("Rojas", "Zeta"), ("Rojas", "Beta"), ("Rojas", "Beta"), ("rojas sur", "Sur"), ("a+b", "AB"), ("\\e", "Slash"), ("--", "Dash"), ("", "Nobody")]
    found = expenses.expense_by_supplier(paid, spark.createDataFrame(names, "alias string, proveedor string"))
    rows_equal(found.collect(), [("Beta", 3, 3), ("Sur", 1, 1), ("AB", 1, 1), ("Slash", 1, 1), ("Dash", 1, 1), (None, 3, 3)])


def test_supplier_totals_cover_every_payment(spark, sf001):
    found = q.expense_by_supplier(spark, sf001).agg(F.sum("lineas"), F.sum("total")).first()
    paid = exports.read_export(spark, sf001, exports.PAYMENTS).agg(F.count("*"), F.sum("total")).first()
    assert tuple(found) == tuple(paid)


def test_retention_against_duckdb(spark, sf001):
    tickets = q.validate.validate_transactions(exports.read_tickets(spark, sf001))
    dated = tickets.select(F.to_date(F.regexp_extract("fecha_ingreso", r"\d{2}/\d{2}/\d{4}", 0), "dd/MM/yyyy").alias("d"), "correo")
    con = duckdb.connect()
    con.register("t", dated.toPandas())
    want = con.sql("""
        WITH m AS (SELECT DISTINCT lower(trim(correo)) c, date_trunc('month', d)::date m FROM t WHERE trim(correo) <> ''),
        f AS (SELECT c, min(m) f FROM m GROUP BY c), n AS (SELECT f, count(*) n FROM f GROUP BY f)
        SELECT f, date_diff('month', f, m), any_value(n), count(*), count(*) * 100.0 / any_value(n)
        FROM m JOIN f USING (c) JOIN n USING (f) GROUP BY f, m""").fetchall()
    rows_equal(q.customer_retention(spark, sf001).collect(), want)


def test_products_bought_together_against_counting_pairs(spark):
    lines = [(1, "b", "s"), (1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (2, "b", "s"), (2, "a", "t"), (3, "b", "s"), (4, None, "s"), (5, "c", None)]
    tickets: dict[int, set] = {}
    for ticket, product, section in lines:
        if product and section:
            tickets.setdefault(ticket, set()).add((product, section))
    single = Counter(p for basket in tickets.values() for p in basket)
    pairs = Counter(pair for basket in tickets.values() for pair in combinations(sorted(basket), 2))
    want = [(*a, *b, n, single[a], single[b], n * len(tickets) / single[a] / single[b]) for (a, b), n in pairs.items()]
    found = customers.bought_together(spark.createDataFrame(lines, "id long, producto string, seccion string"))
    assert found.columns[:4] == ["producto_a", "seccion_a", "producto_b", "seccion_b"]
    rows_equal(found.collect(), want)


def test_combos_against_counting_every_set(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefg", rng.randint(1, 6)) for _ in range(60)]
    lines = [(n, p, "s" if p < "e" else "t") for n, basket in enumerate(baskets) for p in basket * rng.randint(1, 2)]
    lines += [(61, None, "s"), (62, "a", None), (63, "a", "t"), (63, "b", "s"), (63, "c", "s")]
    tickets: dict[int, set] = {}
    for ticket, product, section in lines:
        if product and section:
            tickets.setdefault(ticket, set()).add((product, section))
    single = Counter(p for basket in tickets.values() for p in basket)
    sets = Counter(s for basket in tickets.values() for size in range(3, 8) for s in combinations(sorted(basket), size))
    items = spark.createDataFrame(lines, "id long, producto string, seccion string")
    for one_in, fewest in ((10_000, 3), (10, 7)):
        found = {tuple(tuple(p) for p in r.productos): (r.tickets, r.lift) for r in customers.product_combos(items, one_in=one_in).collect()}
        assert {s: n for s, (n, _) in found.items()} == {s: n for s, n in sets.items() if n >= fewest}
        for s, (n, lift) in found.items():
            assert math.isclose(lift, n / len(tickets) / math.prod(single[p] / len(tickets) for p in s))
    assert customers.product_combos(items.limit(0)).collect() == []


def test_forecast_beats_repeating_the_last_same_weekday(spark, sf001):
    units = forecast.units_per_day(q.items(spark, sf001))
    rows = forecast.backtest(units).collect()
    daily = {(r.producto, r.seccion, r.fecha): r.unidades for r in units.collect()}
    first = min(r.fecha for r in rows)
    past = sorted({d for _, _, d in daily if d < first}, reverse=True)
    latest = {w: next((d for d in past if d.weekday() == w), None) for w in range(7)}
    plain = sum((daily.get((r.producto, r.seccion, latest[r.fecha.weekday()]), 0) - r.unidades) ** 2 for r in rows)
    assert len({r.fecha for r in rows}) == 28 and min(r.pronostico for r in rows) >= 0
    assert sum((r.pronostico - r.unidades) ** 2 for r in rows) <= 0.8 * plain


def test_forecast_needs_days_before_the_window(spark):
    start = datetime.date(2024, 1, 1)
    for days, rows in ((0, 0), (28, 0), (29, 28)):
        sold = [(start + datetime.timedelta(days=n), "pan", "s") for n in range(days)]
        items = spark.createDataFrame(sold, "fecha date, producto string, seccion string")
        daily = forecast.units_per_day(items)
        assert forecast.backtest(daily).count() == rows
        assert forecast.next_days(daily).count() == (28 if days else 0)


def test_codes_are_keyed_and_other_columns_stay(spark, tmp_folder):
    # Made-up people for this test.
    rows = spark.createDataFrame([(1, "Ana Test", None, "hi"), (2, "ana test", "", "x"), (3, "Ana Test", "é", None)], "id long, cliente string, correo string, comentario string")
    got = anonymise.anonymise(rows, "k").orderBy("id").collect()
    key = hmac.new(b"k", b"cliente", hashlib.sha256).digest()
    assert got[0].cliente == got[2].cliente == hmac.new(key, b"Ana Test", hashlib.sha256).hexdigest() != got[1].cliente
    assert [r.comentario for r in got] == [None] * 3 and got[0].correo is None and got[1].correo is not None
    assert anonymise.anonymise(rows, "other").orderBy("id").first().cliente != got[0].cliente


@pytest.fixture(scope="module")
def saved_root(spark, sf001, scratch):
    root = f"{scratch}/saved-layers"
    return root, q.report_saved_tables(spark, sf001, root).collect()


def test_saved_reports_equal_those_of_the_exports(spark, sf001, saved_root):
    _, rows = saved_root
    for name in ("revenue_by_month", "top_products", "revenue_by_menu_class", "top_sections"):
        want = getattr(q, name)(spark, sf001).collect()
        got = sorted((r for r in rows if r.informe == name), key=lambda r: r.posicion)
        assert [r.posicion for r in got] == list(range(1, len(want) + 1))
        assert [r.etiqueta for r in got] == [r[0] for r in want]
        assert [r.ingresos for r in got] == [r["ingresos" if "ingresos" in r else "ingresos_totales"] for r in want]
    assert {r.informe for r in rows} == set(saved_tables.SAVED_REPORTS)
