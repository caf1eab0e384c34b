"""Column functions: money, dates, hours, labels, stripping and exact rounding."""

from __future__ import annotations

import datetime
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpark.functions import (
    daypart,
    is_weekend,
    iso_week,
    month_name,
    parse_money,
    payment_class,
    sale_date,
    sale_hour,
    strip_outer_space,
    weekday_name,
)
from tillpark.functions import labels


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_money_reads_plain_numbers_only(spark):
    cases = {
        "0": Decimal("0.00"),
        "-0": Decimal("0.00"),
        "1e3": Decimal("1000.00"),
        "1.500": Decimal("1.50"),
        "7.500": Decimal("7.50"),
        "12.5": Decimal("12.50"),
        " 7500 ": Decimal("7500.00"),
        "\xa07500\t": Decimal("7500.00"),
        "+5": Decimal("5.00"),
        "-100": Decimal("-100.00"),
        "1234567890123456.789": Decimal("1234567890123456.79"),
        "sin dato": None,
        "7,500": None,
        "$ 7500": None,
        "NaN": None,
        "inf": None,
        "1d": None,
        "": None,
        "12345678901234567": None,
        None: None,
    }
    df = one_column(spark, list(cases)).select("v", parse_money(F.col("v")).alias("m"))
    got = {r.v: r.m for r in df.collect()}
    assert got == cases


def test_sale_date_is_lenient_about_position(spark):
    df = one_column(spark, ["lun 03/04/2024 09:15", "30/12/2024", "x 29/02/2024 y"])
    d = sale_date(F.col("v"), required=True)
    rows = df.select(d.alias("d"), iso_week(d).alias("w"), F.year(d).alias("y")).collect()
    assert [r.d for r in rows] == [datetime.date(2024, 4, 3), datetime.date(2024, 12, 30), datetime.date(2024, 2, 29)]
    assert rows[1].w == 1 and rows[1].y == 2024


@pytest.mark.parametrize("text", ["31/02/2024 10:00", "29/02/2023 10:00", "00/01/2024 10:00"])
def test_impossible_date_fails(spark, text):
    df = one_column(spark, [text]).select(sale_date(F.col("v"), required=False).alias("d"))
    with pytest.raises(Exception, match="impossible sale date"):
        df.collect()


def test_missing_date_fails_only_when_required(spark):
    df = one_column(spark, ["1/4/2024 10:00"])
    assert df.select(sale_date(F.col("v"), required=False).alias("d")).first().d is None
    with pytest.raises(Exception, match="no dd/MM/yyyy date"):
        df.select(sale_date(F.col("v"), required=True).alias("d")).collect()


def test_hour_takes_first_hh_mm(spark):
    df = one_column(spark, ["02/01/2024 9:05:33", "02/01/2024 23:59", "02/01/2024", "mar 02/01/2024 07:39"])
    assert [r.h for r in df.select(sale_hour(F.col("v")).alias("h")).collect()] == [5, 23, None, 7]


@pytest.mark.parametrize("text", ["01/04/2024 24:00", "01/04/2024 10:60"])
def test_impossible_hour_fails(spark, text):
    with pytest.raises(Exception, match="impossible sale time"):
        one_column(spark, [text]).select(sale_hour(F.col("v"))).collect()


def test_calendar_names_and_weekend(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 1, 6),), (datetime.date(2024, 1, 8),), (None,)], "d date"
    )
    rows = df.select(month_name(F.col("d")).alias("m"), weekday_name(F.col("d")).alias("w"), is_weekend(F.col("d")).alias("e")).collect()
    assert [tuple(r) for r in rows] == [("January", "Saturday", True), ("January", "Monday", False), (None, None, False)]


def test_daypart_cuts(spark):
    hours = [9, 10, 12, 13, 15, 16, 18, 19, None, 0]
    df = one_column(spark, hours, "int").select(daypart(F.col("v")).alias("p"))
    assert [r.p for r in df.collect()] == [
        "apertura", "manana", "manana", "almuerzo", "almuerzo", "tarde", "tarde", "cierre", "cierre", "apertura",
    ]


def test_payment_rules_are_ordered_and_exact(spark):
    decomposed = unicodedata.normalize("NFD", "Débito")
    values = ["Efectivo + Débito", "débito", None, "Tarjeta Débito", "Debito", decomposed, "Tarjeta Crédito",
              "Transferencia", "Edenred", "Sodexo", "Junaeb"]
    df = one_column(spark, values).select(payment_class(F.col("v")).alias("p"))
    assert [r.p for r in df.collect()] == [
        "Debito", "Otro", "Otro", "Debito", "Otro", "Otro", "Credito", "Transferencia", "Edenred", "Sodexo", "Otro",
    ]


def test_payment_labels_are_composed_unicode():
    for needle, _ in labels.PAYMENT_RULES:
        assert unicodedata.is_normalized("NFC", needle)


def test_strip_removes_only_outer_white_space(spark):
    values = ["\tPan  de masa madre\xa0", " Ley Redondeo ", "\x1cx\x1f", "\u3000a b\u2003", "Café latte"]
    df = one_column(spark, values).select(strip_outer_space(F.col("v")).alias("s"))
    assert [r.s for r in df.collect()] == ["Pan  de masa madre", "Ley Redondeo", "x", "a b", "Café latte"]
