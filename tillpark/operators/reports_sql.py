"""DuckDB SQL restating the revenue reports and reconciliations, for tests to compare against."""

from tillpark.operators.sql_parts import money, percent_of, percent_of_money, sale_date
from tillpark.operators.summaries_sql import BOTH_SIDES, LINE_SIDE, PRODUCT_SIDE, TICKET_SIDE

_TICKET_MEASURES = """CAST(sum(total) AS DECIMAL(28,2)) AS {revenue},
       count(*) AS transacciones,
       CAST(sum(total) AS DOUBLE) / count(*) AS ticket_promedio"""

REVENUE_BY_MONTH_SQL = TICKET_SIDE + f"""
SELECT month_name, month, {_TICKET_MEASURES.format(revenue='ingresos_totales')}
FROM transactions GROUP BY month_name, month ORDER BY month, month_name
"""

REVENUE_BY_PAYMENT_SQL = TICKET_SIDE + f"""
SELECT metodo_pago_clean, CAST(sum(total) AS DECIMAL(28,2)) AS ingresos, count(*) AS transacciones,
       {percent_of('count(*)', '(SELECT count(*) FROM transactions)')} AS pct_transacciones
FROM transactions GROUP BY metodo_pago_clean ORDER BY ingresos DESC, metodo_pago_clean
"""

REVENUE_BY_DAYPART_SQL = TICKET_SIDE + f"""
SELECT franja_horaria, {_TICKET_MEASURES.format(revenue='ingresos')}
FROM transactions GROUP BY franja_horaria ORDER BY ingresos DESC, franja_horaria
"""

REVENUE_BY_WEEKDAY_SQL = TICKET_SIDE + f"""
SELECT day_of_week, {_TICKET_MEASURES.format(revenue='ingresos')}
FROM transactions GROUP BY day_of_week ORDER BY ingresos DESC, day_of_week
"""

WEEKEND_VS_WEEKDAY_SQL = TICKET_SIDE + f"""
SELECT CASE WHEN is_weekend THEN 'Fin de semana' ELSE 'Semana' END AS periodo,
       {_TICKET_MEASURES.format(revenue='ingresos_totales')}
FROM transactions GROUP BY is_weekend
"""

DAYPART_WEEKDAY_REVENUE_SQL = TICKET_SIDE + f"""
SELECT day_of_week, franja_horaria, {_TICKET_MEASURES.format(revenue='ingresos')}
FROM transactions GROUP BY day_of_week, franja_horaria
"""

PAYMENT_BY_MONTH_SQL = TICKET_SIDE + f"""
SELECT month, metodo_pago_clean, ingresos, transacciones,
       {percent_of('transacciones', 'sum(transacciones) OVER (PARTITION BY month)')} AS pct_mes
FROM (
    SELECT month, metodo_pago_clean, CAST(sum(total) AS DECIMAL(28,2)) AS ingresos, count(*) AS transacciones
    FROM transactions GROUP BY month, metodo_pago_clean
)
ORDER BY month, ingresos DESC, metodo_pago_clean
"""

TOP_PRODUCTS_SQL = LINE_SIDE + """
SELECT producto, seccion, CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos_totales, count(*) AS unidades_vendidas,
       CAST(sum(precio) AS DOUBLE) / count(precio) AS precio_promedio
FROM items GROUP BY producto, seccion
ORDER BY ingresos_totales DESC, producto ASC NULLS LAST, seccion ASC NULLS LAST
LIMIT 10
"""

TOP_SECTIONS_SQL = LINE_SIDE + """
SELECT seccion, CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos_totales, count(*) AS unidades_vendidas,
       count(DISTINCT producto) AS productos_unicos
FROM items GROUP BY seccion
ORDER BY ingresos_totales DESC, seccion ASC NULLS LAST
LIMIT 5
"""

SECTION_BY_MONTH_SQL = LINE_SIDE + """
SELECT month, seccion, CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos, count(*) AS lineas,
       count(DISTINCT producto) AS productos
FROM items GROUP BY month, seccion
"""

REVENUE_BY_MENU_CLASS_SQL = PRODUCT_SIDE + f"""
SELECT clasificacion_menu, productos, ingresos,
       {percent_of_money('ingresos', 'sum(ingresos) OVER ()')} AS pct_ingresos
FROM (
    SELECT clasificacion_menu, count(*) AS productos, CAST(sum(ingresos_totales) AS DECIMAL(28,2)) AS ingresos
    FROM products GROUP BY clasificacion_menu
)
ORDER BY ingresos DESC, clasificacion_menu
"""

HEADLINE_KPIS_SQL = BOTH_SIDES + f"""
, payment AS (
    SELECT metodo_pago_clean, sum(total) AS ingresos,
           {percent_of('count(*)', '(SELECT count(*) FROM transactions)')} AS pct
    FROM transactions GROUP BY metodo_pago_clean ORDER BY ingresos DESC, metodo_pago_clean LIMIT 1
), daypart AS (
    SELECT franja_horaria, sum(total) AS ingresos
    FROM transactions GROUP BY franja_horaria ORDER BY ingresos DESC, franja_horaria LIMIT 1
), product AS (
    SELECT producto, seccion, sum(revenue) AS ingresos
    FROM items GROUP BY producto, seccion
    ORDER BY ingresos DESC, producto ASC NULLS LAST, seccion ASC NULLS LAST LIMIT 1
)
SELECT CAST(sum(total) AS DECIMAL(28,2)) AS ingresos_totales, count(*) AS transacciones,
       CAST(sum(total) AS DOUBLE) / count(*) AS ticket_promedio,
       (SELECT metodo_pago_clean FROM payment) AS metodo_lider,
       (SELECT pct FROM payment) AS pct_metodo_lider,
       (SELECT franja_horaria FROM daypart) AS franja_lider,
       (SELECT producto FROM product) AS producto_lider,
       (SELECT seccion FROM product) AS seccion_lider
FROM transactions
"""

RECONCILE_ITEM_COUNTS_SQL = LINE_SIDE + """
, erp AS (
    SELECT seccion, item, CAST(sum(cantidad) AS DOUBLE) AS erp_cantidad,
           CAST(sum(n_transacciones) AS BIGINT) AS erp_n_transacciones,
           CAST(sum(total) AS DECIMAL(28,2)) AS erp_total
    FROM item_tallies GROUP BY seccion, item
), lines AS (
    SELECT producto, seccion, count(*) AS cantidad, count(DISTINCT id) AS n_transacciones,
           CAST(sum(precio) AS DECIMAL(28,2)) AS bruto
    FROM items WHERE producto IS NOT NULL AND seccion IS NOT NULL GROUP BY producto, seccion
)
SELECT coalesce(e.seccion, l.seccion) AS seccion, coalesce(e.item, l.producto) AS item,
       erp_cantidad, erp_n_transacciones, erp_total, cantidad, n_transacciones, bruto,
       CAST(erp_total - bruto AS DECIMAL(28,2)) AS dif_total
FROM erp e FULL OUTER JOIN lines l ON e.item = l.producto AND e.seccion = l.seccion
"""

TICKET_LINE_RECONCILIATION_SQL = BOTH_SIDES + """
, t AS (SELECT id, count(*) AS tickets, CAST(sum(total) AS DECIMAL(28,2)) AS total_ticket FROM transactions GROUP BY id)
, l AS (SELECT id, count(*) AS lineas, CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos_lineas FROM items GROUP BY id)
SELECT coalesce(t.id, l.id) AS id, coalesce(tickets, 0) AS tickets, total_ticket,
       coalesce(lineas, 0) AS lineas, ingresos_lineas,
       CAST(total_ticket - ingresos_lineas AS DECIMAL(28,2)) AS diferencia
FROM t FULL OUTER JOIN l ON t.id = l.id
"""

REVENUE_BY_HOUR_SQL = TICKET_SIDE + f"""
SELECT hora, {_TICKET_MEASURES.format(revenue='ingresos')}
FROM transactions GROUP BY hora ORDER BY hora NULLS LAST
"""

BASKET_SIZE_SQL = LINE_SIDE + """
SELECT lineas, count(*) AS tickets, CAST(sum(ingresos) AS DECIMAL(28,2)) AS ingresos
FROM (SELECT id, count(*) AS lineas, sum(revenue) AS ingresos FROM items GROUP BY id)
GROUP BY lineas ORDER BY lineas
"""

REFUNDS_BY_MONTH_SQL = f"""
SELECT month, metodo_pago_clean, count(*) AS reembolsos, CAST(sum(monto) AS DECIMAL(28,2)) AS monto
FROM (
    SELECT CAST(month({sale_date('fecha_ingreso')}) AS INTEGER) AS month,
           CASE WHEN contains(metodo_pago, 'Débito') THEN 'Debito'
                WHEN contains(metodo_pago, 'Efectivo') THEN 'Efectivo'
                WHEN contains(metodo_pago, 'Crédito') THEN 'Credito'
                WHEN contains(metodo_pago, 'Transferencia') THEN 'Transferencia'
                WHEN contains(metodo_pago, 'Edenred') THEN 'Edenred'
                WHEN contains(metodo_pago, 'Sodexo') THEN 'Sodexo'
                ELSE 'Otro' END AS metodo_pago_clean,
           {money('total')} AS monto
    FROM ticket_rows
)
WHERE monto < 0
GROUP BY month, metodo_pago_clean
ORDER BY month NULLS LAST, metodo_pago_clean
"""

REVENUE_BY_SALE_TYPE_SQL = TICKET_SIDE + f"""
SELECT tipo_venta, {_TICKET_MEASURES.format(revenue='ingresos')}
FROM transactions GROUP BY tipo_venta ORDER BY ingresos DESC, tipo_venta NULLS LAST
"""

TOP_PRODUCTS_BY_MONTH_SQL = LINE_SIDE + """
SELECT month, puesto, producto, seccion, ingresos, lineas FROM (
    SELECT *, row_number() OVER (PARTITION BY month
                                 ORDER BY ingresos DESC, producto ASC NULLS LAST, seccion ASC NULLS LAST) AS puesto
    FROM (SELECT month, producto, seccion, CAST(sum(revenue) AS DECIMAL(28,2)) AS ingresos, count(*) AS lineas
          FROM items GROUP BY month, producto, seccion)
)
WHERE puesto <= 5
ORDER BY month NULLS LAST, puesto
"""

DISCOUNT_SUMMARY_SQL = LINE_SIDE + f"""
SELECT month, seccion, lineas_con_descuento, descuentos, bruto,
       {percent_of_money('descuentos', 'bruto')} AS pct_descuento
FROM (
    SELECT month, seccion, count(*) FILTER (WHERE descuento > 0) AS lineas_con_descuento,
           CAST(sum(descuento) AS DECIMAL(28,2)) AS descuentos, CAST(sum(precio) AS DECIMAL(28,2)) AS bruto
    FROM items GROUP BY month, seccion
)
"""
