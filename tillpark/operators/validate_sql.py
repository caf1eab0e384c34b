"""DuckDB SQL restating staging, profiling and the pass-through tables, for tests to compare against."""

from tillpark.operators.sql_parts import STAGED_LINES, STAGED_TICKETS, money, with_ctes
from tillpark.schemas import TICKET_COLUMNS

STAGED_TICKETS_SQL = with_ctes(STAGED_TICKETS) + "SELECT * FROM staged_tickets"

STAGED_LINES_SQL = with_ctes(STAGED_LINES) + "SELECT * FROM staged_lines"

_TOKENS = "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"


def null_tokens(column: str) -> str:
    return f"CASE WHEN {column} IN ({_TOKENS}) THEN NULL ELSE {column} END AS {column}"


STAGED_TICKETS_TOKENS_NULLED_SQL = (
    with_ctes(STAGED_TICKETS)
    + "SELECT "
    + ", ".join(c if c in ("id", "total") else null_tokens(c) for c in TICKET_COLUMNS)
    + " FROM staged_tickets"
)

REJECTED_TICKETS_SQL = f"""
SELECT * REPLACE (CAST(id AS BIGINT) AS id),
    CASE WHEN {money('total')} IS NULL THEN 'total_unreadable' ELSE 'total_negative' END AS reason
FROM ticket_rows
WHERE {money('total')} IS NULL OR {money('total')} < 0
"""

VALIDATION_COUNTS_SQL = f"""
SELECT count(*) AS tickets_read,
       count(*) FILTER (WHERE {money('total')} >= 0) AS tickets_valid,
       count(*) - count(*) FILTER (WHERE {money('total')} >= 0) AS tickets_rejected
FROM ticket_rows
"""

DISTINCT_PROFILE_SQL = (
    with_ctes(STAGED_LINES)
    + "SELECT count(DISTINCT producto) AS productos, count(DISTINCT seccion) AS secciones FROM staged_lines"
)

DUPLICATE_TICKET_AUDIT_SQL = """
SELECT CAST(id AS BIGINT) AS id, sum(copies) AS copies, count(*) AS versions,
       min(fecha_ingreso) AS first_seen, max(fecha_ingreso) AS last_seen
FROM (SELECT *, count(*) AS copies FROM ticket_rows GROUP BY ALL)
GROUP BY id
HAVING sum(copies) > 1
"""

STAGE_ITEM_COUNTS_SQL = """
SELECT seccion, item, CAST(cantidad AS DOUBLE) AS cantidad, CAST(n_transacciones AS BIGINT) AS n_transacciones,
       CAST(total AS DECIMAL(18,2)) AS total
FROM item_tallies
"""

STAGE_CASHFLOW_SQL = "SELECT item, CAST(total AS DECIMAL(18,2)) AS total FROM expense_rows"

EXPENSE_TOTALS_SQL = """
SELECT item, count(*) AS lineas, CAST(sum(total) AS DECIMAL(28,2)) AS total
FROM expense_rows
GROUP BY item
ORDER BY total DESC NULLS LAST, item ASC NULLS LAST
"""

TICKET_VERSIONS_SQL = (
    "SELECT id, versiones, concat_ws(', ', "
    + ", ".join(
        f"CASE WHEN min_{c} <> max_{c} OR (nulls_{c} > 0 AND max_{c} IS NOT NULL) THEN '{c}' END"
        for c in TICKET_COLUMNS[1:]
    )
    + ") AS columnas_distintas FROM (SELECT CAST(id AS BIGINT) AS id, count(*) AS versiones, "
    + ", ".join(
        f"min({c}) AS min_{c}, max({c}) AS max_{c}, count(*) FILTER (WHERE {c} IS NULL) AS nulls_{c}"
        for c in TICKET_COLUMNS[1:]
    )
    + " FROM (SELECT DISTINCT * FROM ticket_rows) GROUP BY id HAVING count(*) > 1)"
)
