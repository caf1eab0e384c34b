"""Validation, enrichment, summaries and reports on small rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpark.operators import enrich, merge, reach, reports, validate
from tillpark.schemas import LINE_COLUMNS, RAW_LINES, RAW_TICKETS, TICKET_COLUMNS


def tickets(spark, rows):
    """Tickets from (id, fecha_ingreso, total, metodo_pago) tuples; other columns empty."""
    full = []
    for id_, opened, total, method in rows:
        values = dict.fromkeys(TICKET_COLUMNS)
        values.update(id=id_, fecha_ingreso=opened, total=total, metodo_pago=method, tipo_venta="Local")
        full.append(tuple(values[c] for c in TICKET_COLUMNS))
    return spark.createDataFrame(full, RAW_TICKETS)


def lines(spark, rows):
    """Lines from (id, fecha_ingreso, producto, seccion, precio, descuento) tuples."""
    full = []
    for id_, opened, product, section, price, discount in rows:
        values = dict.fromkeys(LINE_COLUMNS)
        values.update(id=id_, fecha_ingreso=opened, producto=product, seccion=section, precio=price,
                      descuento=discount, tipo_venta="Local")
        full.append(tuple(values[c] for c in LINE_COLUMNS))
    return spark.createDataFrame(full, RAW_LINES)


DAY = "02/01/2024 10:00"


def test_validate_transactions_keeps_readable_non_negative(spark):
    raw = tickets(spark, [(1, DAY, "0", None), (2, DAY, "1e3", None), (3, DAY, "1.500", None),
                          (4, DAY, "-1", None), (5, DAY, "1,500", None), (6, DAY, "NaN", None),
                          (7, DAY, None, None), (8, DAY, "-0", None), (2, DAY, "1e3", None)])
    staged = validate.validate_transactions(raw)
    got = sorted((r.id, r.total) for r in staged.collect())
    assert got == [(1, Decimal("0.00")), (2, Decimal("1000.00")), (2, Decimal("1000.00")),
                   (3, Decimal("1.50")), (8, Decimal("0.00"))]
    assert validate.check_staged_tickets(staged) == 5
    rejected = {r.id: r.reason for r in validate.rejected_tickets(raw).collect()}
    assert rejected == {4: "total_negative", 5: "total_unreadable", 6: "total_unreadable", 7: "total_unreadable"}
    counts = validate.validation_counts(raw).first()
    assert tuple(counts) == (9, 5, 4)


def test_no_valid_ticket_fails(spark):
    staged = validate.validate_transactions(tickets(spark, [(1, DAY, "sin dato", None)]))
    with pytest.raises(validate.ValidationError):
        validate.check_staged_tickets(staged)


def test_wrong_width_fails(spark):
    with pytest.raises(validate.ValidationError):
        validate.validate_transactions(tickets(spark, [(1, DAY, "1", None)]).drop("medio_venta"))


def test_validate_items_and_enrich_items(spark):
    raw = lines(spark, [
        (1, DAY, "Pan", None, "-50", None),
        (1, DAY, " Ley Redondeo ", None, "2", None),
        (1, DAY, "Ley Redondeo", None, "2", None),
        (1, DAY, None, "S", "10", None),
        (1, DAY, "Pan", "S", "sin dato", None),
        (2, "1/4/2024 10:00", "\tCafé latte\xa0", "Café ", "1200", "2040"),
    ])
    staged = validate.validate_items(raw)
    assert sorted(r.producto for r in staged.collect()) == sorted([" Ley Redondeo ", "Pan", "\tCafé latte\xa0"])
    enriched = {r.producto: r for r in enrich.enrich_items(staged).collect()}
    assert set(enriched) == {"Pan", "Café latte"}
    assert enriched["Pan"].precio == Decimal("-50.00") and enriched["Pan"].seccion is None
    latte = enriched["Café latte"]
    assert latte.seccion == "Café" and latte.fecha is None and latte.day_of_week is None
    assert latte.is_weekend is False and latte.hora == 10 and latte.revenue == Decimal("-840.00")


def test_enrich_transactions_fields(spark):
    raw = tickets(spark, [(1, "lun 30/12/2024 19:05", "100", "Efectivo + Débito"),
                          (2, "06/01/2024 9:05:33", "50", None)])
    rows = {r.id: r for r in enrich.enrich_transactions(validate.validate_transactions(raw)).collect()}
    assert rows[1].week == 1 and rows[1].year == 2024 and rows[1].month_name == "December"
    assert rows[1].franja_horaria == "cierre" and rows[1].metodo_pago_clean == "Debito"
    assert rows[2].hora == 5 and rows[2].is_weekend is True and rows[2].day_of_week == "Saturday"
    assert rows[2].metodo_pago_clean == "Otro" and rows[2].descuento == Decimal("0.00")


def test_valid_ticket_without_date_fails(spark):
    staged = validate.validate_transactions(tickets(spark, [(1, "1/4/2024 10:00", "10", None)]))
    with pytest.raises(Exception, match="no dd/MM/yyyy date"):
        enrich.enrich_transactions(staged).collect()


def test_months_of_different_years_merge(spark):
    raw = tickets(spark, [(1, "10/04/2023 10:00", "5", None), (2, "10/04/2024 10:00", "7", None)])
    rows = reports.revenue_by_month(enrich.enrich_transactions(validate.validate_transactions(raw))).collect()
    assert len(rows) == 1 and rows[0].transacciones == 2 and rows[0].ingresos_totales == Decimal("12.00")


def test_top_k_tie_goes_to_lowest_key(spark):
    raw = lines(spark, [(i, DAY, name, "S", "100", None) for i, name in enumerate(["Z", "B", "A", "C"] * 1)])
    items = enrich.enrich_items(validate.validate_items(raw))
    got = [r.producto for r in reports.top_products(items, 2).collect()]
    assert got == ["A", "B"]


def test_shares_sum_to_about_one_hundred(spark, sf001):
    from tillpark.plans import export_queries as q

    pct = [r.pct_transacciones for r in q.revenue_by_payment(spark, sf001).collect()]
    assert abs(sum(pct) - 100) < 0.05


def test_duplicate_audit(spark):
    raw = tickets(spark, [(1, DAY, "5", None), (1, DAY, "5", None), (1, "03/01/2024 10:00", "6", None), (2, DAY, "1", None)])
    rows = [tuple(r) for r in validate.duplicate_ticket_audit(raw).collect()]
    assert rows == [(1, 3, 2, DAY, "03/01/2024 10:00")]
    # An empty comment and a missing one are two versions.
    raw = tickets(spark, [(4, DAY, "5", ""), (4, DAY, "5", None), (4, DAY, "5", None)])
    assert [tuple(r) for r in validate.duplicate_ticket_audit(raw).collect()] == [(4, 3, 2, DAY, DAY)]


def test_upsert_and_line_replacement(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    later = spark.createDataFrame([(2, "c"), (2, "c"), (3, "d")], "id bigint, v string")
    latest = merge.one_row_per_id(later)
    assert sorted(tuple(r) for r in merge.upsert_transactions(target, latest).collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(tuple(r) for r in merge.replace_ticket_lines(target, later).collect()) == [
        (1, "a"), (2, "c"), (2, "c"), (3, "d"),
    ]


def test_approx_reach_within_five_percent(spark, sf001):
    from tillpark.plans import export_queries as q

    items = q.items(spark, sf001)
    exact = {(r.producto, r.seccion): r.n for r in items.where("producto is not null and seccion is not null")
             .groupBy("producto", "seccion").agg(F.count_distinct("id").alias("n")).collect()}
    approx = {(r.producto, r.seccion): r.tickets_aprox for r in reach.approx_product_reach(items).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_headline_with_no_valid_ticket_is_one_empty_row(spark):
    tx = enrich.enrich_transactions(validate.validate_transactions(tickets(spark, [(1, DAY, "bad", None)])))
    items = enrich.enrich_items(validate.validate_items(lines(spark, [(1, DAY, "A", "S", "5", None)])))
    row = reports.headline_kpis(tx, items).first()
    assert row.transacciones == 0 and row.ticket_promedio is None and row.metodo_lider is None
    assert row.producto_lider == "A"


def test_ticket_versions_lists_changed_columns(spark):
    raw = tickets(spark, [(1, DAY, "5", None), (1, DAY, "5", None), (1, "03/01/2024 10:00", "6", "Efectivo"),
                          (2, DAY, "1", None), (2, DAY, "1", None), (3, DAY, "1", None)])
    rows = [tuple(r) for r in validate.ticket_versions(raw).collect()]
    assert rows == [(1, 2, "fecha_ingreso, total, metodo_pago")]


def test_menu_classes_equal_the_product_summary(spark, sf001):
    from tillpark.plans import export_queries as q

    full = {(r.producto, r.seccion): (r.cantidad, r.menu_mix_pct, r.clasificacion_menu)
            for r in q.products(spark, sf001).collect()}
    light = {(r.producto, r.seccion): (r.cantidad, r.menu_mix_pct, r.clasificacion_menu)
             for r in q.menu_classes(spark, sf001).collect()}
    assert full == light
