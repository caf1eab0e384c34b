"""DuckDB SQL restating the processed tables and menu-engineering summaries, for tests to compare against."""

from tillpark.operators.sql_parts import ITEMS, PRODUCTS, STAGED_LINES, STAGED_TICKETS, TRANSACTIONS, with_ctes

TICKET_SIDE = with_ctes(STAGED_TICKETS, TRANSACTIONS)
LINE_SIDE = with_ctes(STAGED_LINES, ITEMS)
PRODUCT_SIDE = with_ctes(STAGED_LINES, ITEMS, PRODUCTS)
BOTH_SIDES = with_ctes(STAGED_TICKETS, TRANSACTIONS, STAGED_LINES, ITEMS)

ENRICHED_TRANSACTIONS_SQL = TICKET_SIDE + "SELECT * FROM transactions"

ENRICHED_ITEMS_SQL = LINE_SIDE + "SELECT * FROM items"

PRODUCT_SUMMARY_SQL = (
    PRODUCT_SIDE
    + "SELECT * FROM products ORDER BY ingresos_totales DESC, producto ASC, seccion ASC"
)

DAILY_SUMMARY_SQL = TICKET_SIDE + """
SELECT fecha, year, month, day_of_week, is_weekend,
       CAST(sum(total) AS DECIMAL(28,2)) AS ingresos,
       count(id) AS transacciones,
       CAST(sum(total) AS DOUBLE) / count(*) AS ticket_promedio,
       CAST(sum(descuento) AS DECIMAL(28,2)) AS descuentos,
       CAST(sum(propina) AS DECIMAL(28,2)) AS propinas
FROM transactions
GROUP BY fecha, year, month, day_of_week, is_weekend
ORDER BY fecha
"""

MENU_THRESHOLDS_SQL = PRODUCT_SIDE + """
SELECT CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_lineas,
       count(*) AS productos,
       CASE WHEN count(*) > 0 THEN 70.0 / count(*) END AS corte_popularidad,
       avg(precio_promedio) AS corte_precio
FROM pairs
"""

CLASS_COUNTS_SQL = PRODUCT_SIDE + """
SELECT c.clasificacion_menu, count(p.producto) AS productos
FROM (VALUES ('Estrella'), ('Caballo de Trabajo'), ('Interrogante'), ('Perro')) c(clasificacion_menu)
LEFT JOIN products p USING (clasificacion_menu)
GROUP BY c.clasificacion_menu
"""

MENU_CLASS_BY_SECTION_SQL = PRODUCT_SIDE + """
SELECT seccion, clasificacion_menu, count(*) AS productos, CAST(sum(cantidad) AS BIGINT) AS lineas,
       CAST(sum(ingresos_totales) AS DECIMAL(28,2)) AS ingresos
FROM products
GROUP BY seccion, clasificacion_menu
"""

STAGING_AND_PROCESSED_COUNTS_SQL = with_ctes(STAGED_TICKETS, TRANSACTIONS, STAGED_LINES, ITEMS, PRODUCTS) + """
SELECT 'staging_transactions' AS tabla, (SELECT count(*) FROM staged_tickets) AS filas
UNION ALL SELECT 'staging_items', (SELECT count(*) FROM staged_lines)
UNION ALL SELECT 'staging_items_count', (SELECT count(*) FROM item_tallies)
UNION ALL SELECT 'staging_cashflow', (SELECT count(*) FROM expense_rows)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions)
UNION ALL SELECT 'items', (SELECT count(*) FROM items)
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'daily', (SELECT count(DISTINCT fecha) FROM transactions)
"""

PROCESSED_COUNTS_SQL = with_ctes(STAGED_TICKETS, TRANSACTIONS, STAGED_LINES, ITEMS, PRODUCTS) + """
SELECT 'transactions' AS tabla, (SELECT count(*) FROM transactions) AS filas
UNION ALL SELECT 'items', (SELECT count(*) FROM items)
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'daily', (SELECT count(DISTINCT fecha) FROM transactions)
"""
