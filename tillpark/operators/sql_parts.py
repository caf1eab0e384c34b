"""Building blocks of the DuckDB SQL that tests compare the jobs with.

The SQL restates staging and enrichment independently of the Spark code, over
tables named ``ticket_rows``, ``line_rows``, ``item_tallies`` and
``expense_rows``.  Each query's full statement lives beside its code.
"""

from __future__ import annotations

# Unicode White_Space plus U+001C..U+001F, spelled out for RE2 (whose \s is ASCII).
_SPACE = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ZERO = r"[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def money(expr: str) -> str:
    text = strip(f"CAST({expr} AS VARCHAR)")
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_ZERO}') THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN regexp_full_match({text}, '{_NUMBER}') THEN TRY_CAST({text} AS DECIMAL(18,2)) END)"
    )


def sale_date(expr: str) -> str:
    return f"CAST(strptime(NULLIF(regexp_extract({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'), ''), '%d/%m/%Y') AS DATE)"


def sale_hour(expr: str) -> str:
    return f"CAST(substr(NULLIF(regexp_extract({expr}, '[0-9]{{2}}:[0-9]{{2}}'), ''), 1, 2) AS INTEGER)"


def percent_of(part: str, whole: str) -> str:
    """part * 100 / whole rounded to 2 places, halves away from zero (counts)."""
    return f"(CAST((2 * CAST({part} AS HUGEINT) * 10000 + {whole}) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100)"


def percent_of_money(part: str, whole: str) -> str:
    """Same for amounts with cents, signs allowed."""
    num = f"(CAST(round({part} * 100) AS HUGEINT) * 10000)"
    den = f"CAST(round({whole} * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"CAST((2 * abs({num}) + abs({den})) // (2 * abs({den})) AS DOUBLE) / 100 END)"
    )


STAGED_TICKETS = f"""
staged_tickets AS (
    SELECT * REPLACE (CAST(id AS BIGINT) AS id, {money('total')} AS total)
    FROM ticket_rows
    WHERE {money('total')} >= 0
)"""

STAGED_LINES = f"""
staged_lines AS (
    SELECT * REPLACE (CAST(id AS BIGINT) AS id, {money('precio')} AS precio)
    FROM line_rows
    WHERE producto IS NOT NULL AND {money('precio')} IS NOT NULL AND producto <> 'Ley Redondeo'
)"""

TRANSACTIONS = f"""
dated_tickets AS (
    SELECT *, {sale_date('fecha_ingreso')} AS fecha, {sale_hour('fecha_ingreso')} AS hora
    FROM staged_tickets
),
transactions AS (
    SELECT
        id, fecha,
        CAST(year(fecha) AS INTEGER) AS year,
        CAST(month(fecha) AS INTEGER) AS month,
        monthname(fecha) AS month_name,
        dayname(fecha) AS day_of_week,
        coalesce(isodow(fecha) >= 6, false) AS is_weekend,
        CAST(weekofyear(fecha) AS INTEGER) AS week,
        hora,
        CASE WHEN hora < 10 THEN 'apertura' WHEN hora < 13 THEN 'manana' WHEN hora < 16 THEN 'almuerzo'
             WHEN hora < 19 THEN 'tarde' ELSE 'cierre' END AS franja_horaria,
        tipo_venta,
        CASE WHEN contains(metodo_pago, 'Débito') THEN 'Debito'
             WHEN contains(metodo_pago, 'Efectivo') THEN 'Efectivo'
             WHEN contains(metodo_pago, 'Crédito') THEN 'Credito'
             WHEN contains(metodo_pago, 'Transferencia') THEN 'Transferencia'
             WHEN contains(metodo_pago, 'Edenred') THEN 'Edenred'
             WHEN contains(metodo_pago, 'Sodexo') THEN 'Sodexo'
             ELSE 'Otro' END AS metodo_pago_clean,
        total,
        coalesce({money('descuento')}, 0) AS descuento,
        coalesce({money('iva')}, 0) AS iva,
        coalesce({money('propina')}, 0) AS propina
    FROM dated_tickets
)"""

ITEMS = f"""
dated_lines AS (
    SELECT
        id, {sale_date('fecha_ingreso')} AS fecha, {sale_hour('fecha_ingreso')} AS hora, tipo_venta,
        {strip('producto')} AS producto, {strip('seccion')} AS seccion, precio,
        coalesce({money('descuento')}, 0) AS descuento
    FROM staged_lines
),
items AS (
    SELECT
        id, fecha,
        CAST(year(fecha) AS INTEGER) AS year,
        CAST(month(fecha) AS INTEGER) AS month,
        dayname(fecha) AS day_of_week,
        coalesce(isodow(fecha) >= 6, false) AS is_weekend,
        hora, tipo_venta, producto, seccion, precio, CAST(descuento AS DECIMAL(18,2)) AS descuento,
        CAST(precio - descuento AS DECIMAL(18,2)) AS revenue
    FROM dated_lines
    WHERE producto IS DISTINCT FROM 'Ley Redondeo'
)"""

PRODUCTS = """
pairs AS (
    SELECT
        producto, seccion,
        count(*) AS cantidad,
        CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos_totales,
        CAST(sum(precio) AS DOUBLE) / count(precio) AS precio_promedio,
        count(DISTINCT id) AS n_transacciones
    FROM items
    WHERE producto IS NOT NULL AND seccion IS NOT NULL
    GROUP BY producto, seccion
),
menu AS (
    SELECT CAST(sum(cantidad) AS HUGEINT) AS total, count(*) AS n, avg(precio_promedio) AS cut FROM pairs
),
mixed AS (
    SELECT p.*,
        (SELECT n FROM menu) AS n,
        (SELECT cut FROM menu) AS cut,
        (SELECT total FROM menu) AS total,
        CAST(p.cantidad AS HUGEINT) * 100000 // (SELECT total FROM menu) AS q0,
        CAST(p.cantidad AS HUGEINT) * 100000
            - (CAST(p.cantidad AS HUGEINT) * 100000 // (SELECT total FROM menu)) * (SELECT total FROM menu) AS r
    FROM pairs p
),
products AS (
    SELECT
        producto, seccion, cantidad, ingresos_totales, precio_promedio, n_transacciones,
        CAST(q AS DOUBLE) / 1000 AS menu_mix_pct,
        CASE WHEN popular AND high THEN 'Estrella' WHEN popular THEN 'Caballo de Trabajo'
             WHEN high THEN 'Interrogante' ELSE 'Perro' END AS clasificacion_menu
    FROM (
        SELECT *,
            q * n >= 70000 AS popular,
            precio_promedio >= cut - 1e-9 * abs(cut) AS high
        FROM (
            SELECT *, q0 + CASE WHEN 2 * r > total OR (2 * r = total AND q0 % 2 = 1) THEN 1 ELSE 0 END AS q
            FROM mixed
        )
    )
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
