"""Properties: money parsing against a plain Python reading, invariance, totals that agree."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F
from tillpark.functions import parse_money
from tillpark.plans import export_queries as q

_PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_OUTER = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def python_money(text: str | None) -> Decimal | None:
    if text is None:
        return None
    core = text.strip(_OUTER)
    if not _PLAIN.fullmatch(core):
        return None
    try:
        value = Decimal(core).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e16") else None


def test_money_parsing_matches_python_reading(spark):
    rng = random.Random(7)
    alphabet = "0123456789" * 3 + "+-.eE ,$\t\xa0xN"
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    samples += ["9999999999999999.99", "9999999999999999.995", "1e15", "1e16", "-1e-9", "0.005", "-0.005"]
    df = spark.createDataFrame([(s,) for s in samples], "s string").select("s", parse_money(F.col("s")).alias("m"))
    for row in df.collect():
        assert row.m == python_money(row.s), row.s


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = [tuple(r) for r in q.daily_summary(spark, sf001).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = [tuple(r) for r in q.daily_summary(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_daily_revenue_sums_to_ticket_revenue(spark, sf001):
    daily = q.daily_summary(spark, sf001).agg(F.sum("ingresos"), F.sum("transacciones")).first()
    tickets = q.transactions(spark, sf001).agg(F.sum("total"), F.count("id")).first()
    assert daily[0] == tickets[0] and daily[1] == tickets[1]


def test_arrival_lateness_matches_a_running_maximum(spark, sf001):
    import pandas as pd

    from tillpark.operators import arrival
    from tillpark.sources import exports

    table = spark.read.parquet(f"{sf001}/ticket_rows.parquet")
    # Small chunks so the prefix over chunks is exercised as well as the window within one.
    got = {r.dias_atraso: r.tickets for r in arrival.arrival_lateness(exports.with_file_position(table), chunk_rows=500).collect()}
    rows = pd.read_parquet(f"{sf001}/ticket_rows.parquet")
    dates = pd.to_datetime(rows.fecha_ingreso.str.extract(r"([0-9]{2}/[0-9]{2}/[0-9]{4})")[0], format="%d/%m/%Y").dropna()
    late = (dates.cummax().shift(1) - dates).dt.days.fillna(0).clip(lower=0).astype(int)
    assert got == late.value_counts().to_dict()


def test_outer_space_stripping_matches_python_strip(spark):
    from tillpark.functions import strip_outer_space

    rng = random.Random(5)
    # Unicode white space and the information separators, then look-alikes that are not white space.
    spaces = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0",
              "\u1680", "\u2000", "\u2005", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
    not_spaces = ["\u200b", "\ufeff", "\u180e", "x", "\u00e9", "a  b"]
    samples = []
    for _ in range(2000):
        middle = "".join(rng.choice(not_spaces + spaces) for _ in range(rng.randint(0, 4)))
        edge = lambda: "".join(rng.choice(spaces + not_spaces[:2]) for _ in range(rng.randint(0, 3)))
        samples.append(edge() + middle + edge())
    df = spark.createDataFrame([(s,) for s in samples], "s string").select("s", strip_outer_space(F.col("s")).alias("t"))
    for row in df.collect():
        assert row.t == row.s.strip(), repr(row.s)
