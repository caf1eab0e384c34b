"""Prices, subtotals, ticket sizes, unusual days, customer reach and live reconciliation against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from tests.conftest import rows_equal
from tillpark.operators import management, prices, reach
from tillpark.plans import export_queries as q
from tillpark.sources import exports
from tillpark.streaming.reconciliation import stream_reconciliation

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def sold():
    """Lines (id, fecha, producto, seccion, precio, revenue) with price ties, gaps, returning prices and missing values."""
    draw, rows = random.Random(4), []
    for _ in range(600):
        fecha = datetime.date(2024, 1, 1) + DAY * draw.choice([*range(20), 33, 34, 70, 71, 130]) if draw.random() < 0.97 else None
        price = Decimal(draw.choice([100, 100, 120, 90, 0]))
        rows.append((draw.randrange(200), fecha, draw.choice(["pan", "té", None]), draw.choice(["a", "b", None]), price, price - draw.randrange(3)))
    return rows


@pytest.fixture(scope="module")
def items(spark, sold):
    schema = "id long, fecha date, year int, month int, producto string, seccion string, precio decimal(18,2), revenue decimal(18,2)"
    parts = lambda d: (d.year, d.month) if d else (None, None)
    return spark.createDataFrame([(i, d, *parts(d), p, s, c, r) for i, d, p, s, c, r in sold], schema).repartition(3).cache()


@pytest.fixture(scope="module")
def in_force(sold):
    """{product: {date: price}} on dates with sales."""
    seen = defaultdict(Counter)
    for _, fecha, producto, seccion, precio, _ in sold:
        if fecha and producto and seccion and precio > 0:
            seen[(producto, seccion), fecha][precio] += 1
    out = defaultdict(dict)
    for (product, fecha), counts in sorted(seen.items()):
        out[product][fecha] = max(counts, key=lambda p: (counts[p], p))
    return out


def test_price_changes(sold, items, in_force):
    priced = [(p, s, d) for _, d, p, s, c, _ in sold if d and p and s and c > 0]
    want = []
    for product, by_date in in_force.items():
        starts = [d for i, d in enumerate(by_date) if i == 0 or by_date[d] != list(by_date.values())[i - 1]]
        for i, start in enumerate(starts):
            end = starts[i + 1] - DAY if i + 1 < len(starts) else None
            inside = lambda d, start=start, end=end: start <= d and (end is None or d <= end)
            units = sum((p, s) == product and inside(d) for p, s, d in priced)
            days = len({d for *_, d in priced if inside(d)})
            want.append((*product, start, end, by_date[start], by_date[starts[i - 1]] if i else None, units, days))
    rows_equal(prices.price_changes(items).collect(), want)


def test_price_effect(sold, items, in_force):
    want = defaultdict(lambda: [Decimal(0)] * 4)
    for _, fecha, producto, seccion, precio, _ in sold:
        if fecha and producto and seccion and precio > 0:
            before = [p for d, p in in_force[producto, seccion].items() if d < fecha.replace(day=1)]
            own = [precio, 0, before[-1], precio - before[-1]] if before else [precio, precio, 0, 0]
            want[fecha.year, fecha.month] = [a + b for a, b in zip(want[fecha.year, fecha.month], own)]
    rows_equal(prices.price_effect(items).collect(), [(*month, *sums) for month, sums in sorted(want.items())], ordered=True)


def test_revenue_subtotals(sold, items):
    groups = defaultdict(list)
    for i, fecha, producto, seccion, _, revenue in sold:
        keys = (fecha and fecha.year, fecha and fecha.month, seccion, producto)
        for name, depth in (("total", 0), ("mes", 2), ("seccion", 3), ("producto", 4)):
            groups[name, *keys[:depth], *[None] * (4 - depth)].append((i, revenue))
    want = [(*key, sum(r for _, r in rows), len(rows), len({i for i, _ in rows})) for key, rows in groups.items()]
    rows_equal(management.revenue_subtotals(items).collect(), want)
    assert management.revenue_subtotals(items.limit(0)).count() == 0


def test_ticket_size_percentiles_stay_within_a_point_of_rank(spark):
    draw, groups = random.Random(8), defaultdict(list)
    for _ in range(20_000):
        month, kind = draw.randrange(1, 4), draw.choice(["Local", "Delivery"])
        total = Decimal(int(draw.lognormvariate(8, 1.5))) + Decimal("0.25")
        groups[2024, month, kind].append(total)
    rows = [(*key, t) for key, totals in groups.items() for t in totals]
    for (_, _, kind), totals in list(groups.items()):
        groups[None, None, kind].extend(totals)
    table = spark.createDataFrame(rows, "year int, month int, tipo_venta string, total decimal(18,2)").repartition(7)
    got = management.ticket_size_percentiles(management.ticket_size_summaries(table)).collect()
    assert {(r.year, r.month, r.tipo_venta): r.tickets for r in got} == {key: len(totals) for key, totals in groups.items()}
    for r in got:
        totals = groups[r.year, r.month, r.tipo_venta]
        for p in management.PERCENTILES:
            below, upto = (100 * sum(test(t) for t in totals) / len(totals) for test in (lambda t: t < r[f"p{p}"], lambda t: t <= r[f"p{p}"]))
            assert below <= p + 1 and upto >= p - 1


def test_revenue_watch(spark):
    draw, first = random.Random(6), datetime.date(2024, 1, 3)
    rows = [(first + DAY * draw.choice([d for d in range(90) if d % 7 != 4]), Decimal(draw.randrange(1, 900))) for _ in range(300)] + [(first, Decimal(5))]
    last = max(d for d, _ in rows)
    takings = {first + DAY * i: [t for d, t in rows if d == first + DAY * i] for i in range((last - first).days + 1)}
    want = []
    for day, totals in takings.items():
        before = [takings.get(day - 7 * DAY * w) for w in range(1, 9)]
        usual = None if None in before else median(sum(t) for t in before)
        want.append((day, len(totals), sum(totals), usual, None if usual is None else sum(totals) - usual))
    table = spark.createDataFrame(rows, "fecha date, total decimal(18,2)")
    rows_equal(management.revenue_watch(table).collect(), want, ordered=True)
    assert management.revenue_watch(table.limit(0)).count() == 0


def test_customers_reached_in_any_range(spark):
    draw = random.Random(9)
    lines, bought = [], []
    for _ in range(6000):
        day, product, who = datetime.date(2024, 1, 10) + DAY * draw.randrange(80), draw.choice(["pan", "té", "Ley Redondeo"]), draw.randrange(900)
        # Invented addresses.
        lines.append((f"{day:%d/%m/%Y} 10:00", f" {product}", "a", draw.choice([f"c{who}@example.com", f" C{who}@Example.com "]) if who else None))
        bought.append((day, product, who))
    table = spark.createDataFrame(lines + lines[:500], "fecha_ingreso string, producto string, seccion string, correo string")
    stored = reach.customer_summaries(table)
    ranges = [(datetime.date(2024, 1, 20), datetime.date(2024, 3, 5)), (datetime.date(2024, 2, 1), datetime.date(2024, 2, 29)), (datetime.date(2024, 2, 3), datetime.date(2024, 2, 3))]
    got = {(r.desde, r.hasta, r.producto): r.clientes_aprox for r in reach.customers_reached(stored, spark.createDataFrame(ranges, "desde date, hasta date")).collect()}
    assert len(got) == 6
    for (start, end, product), found in got.items():
        exact = len({who for day, p, who in bought if p == product and start <= day <= end and who})
        assert abs(found - exact) <= 0.05 * exact
    assert reach.month_spans(stored).count() == 6


def test_live_reconciliation_equals_the_batch_after_a_restart(spark, sf001, tmp_folder):
    for read, name in ((exports.read_tickets, exports.TICKETS), (exports.read_lines, exports.LINES)):
        first, second = (read(spark, sf001).where(f"pmod(hash(id, comentario{'' if name == exports.TICKETS else '_item'}), 20) = {i}") for i in (0, 1))
        first.coalesce(1).write.parquet(f"{tmp_folder}/{name}.parquet")
        second.coalesce(1).write.parquet(f"{tmp_folder}/later/{name}.parquet")
    output = f"{tmp_folder}/live"
    got = stream_reconciliation(spark, tmp_folder, output, f"{tmp_folder}/progress", files_per_batch=1)
    want = q.ticket_line_reconciliation(spark, tmp_folder)
    rows_equal(got.select(*want.columns).collect(), want.collect())
    for name in (exports.LINES, exports.TICKETS):
        spark.read.parquet(f"{tmp_folder}/later/{name}.parquet").coalesce(1).write.mode("append").parquet(f"{tmp_folder}/{name}.parquet")
        got = stream_reconciliation(spark, tmp_folder, output, f"{tmp_folder}/progress")
        want = q.ticket_line_reconciliation(spark, tmp_folder)
        rows_equal(got.select(*want.columns).collect(), want.collect())
