"""Each query over the export tables against the same query written in DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import duck, rows_equal
from tillpark.operators import reports_sql, summaries_sql, validate_sql
from tillpark.plans import export_queries as q

CASES = [
    (q.revenue_by_month, reports_sql.REVENUE_BY_MONTH_SQL, True),
    (q.revenue_by_payment, reports_sql.REVENUE_BY_PAYMENT_SQL, True),
    (q.top_products, reports_sql.TOP_PRODUCTS_SQL, True),
    (q.revenue_by_menu_class, reports_sql.REVENUE_BY_MENU_CLASS_SQL, True),
    (q.revenue_by_daypart, reports_sql.REVENUE_BY_DAYPART_SQL, True),
    (q.revenue_by_weekday, reports_sql.REVENUE_BY_WEEKDAY_SQL, True),
    (q.weekend_vs_weekday, reports_sql.WEEKEND_VS_WEEKDAY_SQL, False),
    (q.top_sections, reports_sql.TOP_SECTIONS_SQL, True),
    (q.headline_kpis, reports_sql.HEADLINE_KPIS_SQL, False),
    (q.daypart_weekday_revenue, reports_sql.DAYPART_WEEKDAY_REVENUE_SQL, False),
    (q.payment_by_month, reports_sql.PAYMENT_BY_MONTH_SQL, True),
    (q.revenue_by_hour, reports_sql.REVENUE_BY_HOUR_SQL, True),
    (q.revenue_by_sale_type, reports_sql.REVENUE_BY_SALE_TYPE_SQL, True),
    (q.basket_size, reports_sql.BASKET_SIZE_SQL, True),
    (q.refunds_by_month, reports_sql.REFUNDS_BY_MONTH_SQL, True),
    (q.section_by_month, reports_sql.SECTION_BY_MONTH_SQL, False),
    (q.top_products_by_month, reports_sql.TOP_PRODUCTS_BY_MONTH_SQL, True),
    (q.discount_summary, reports_sql.DISCOUNT_SUMMARY_SQL, False),
    (q.reconcile_item_counts, reports_sql.RECONCILE_ITEM_COUNTS_SQL, False),
    (q.ticket_line_reconciliation, reports_sql.TICKET_LINE_RECONCILIATION_SQL, False),
    (q.menu_class_by_section, summaries_sql.MENU_CLASS_BY_SECTION_SQL, False),
    (q.product_summary, summaries_sql.PRODUCT_SUMMARY_SQL, True),
    (q.daily_summary, summaries_sql.DAILY_SUMMARY_SQL, True),
    (q.menu_thresholds, summaries_sql.MENU_THRESHOLDS_SQL, False),
    (q.class_counts, summaries_sql.CLASS_COUNTS_SQL, False),
    (q.enrich_transactions, summaries_sql.ENRICHED_TRANSACTIONS_SQL, False),
    (q.enrich_items, summaries_sql.ENRICHED_ITEMS_SQL, False),
    (q.run_totals, summaries_sql.STAGING_AND_PROCESSED_COUNTS_SQL, False),
    (q.transform_job, summaries_sql.PROCESSED_COUNTS_SQL, False),
    (q.validate_transactions, validate_sql.STAGED_TICKETS_SQL, False),
    (q.validate_items, validate_sql.STAGED_LINES_SQL, False),
    (q.scan_staged_csv, validate_sql.STAGED_TICKETS_TOKENS_NULLED_SQL, False),
    (q.rejected_ticket_rows, validate_sql.REJECTED_TICKETS_SQL, False),
    (q.validation_counts, validate_sql.VALIDATION_COUNTS_SQL, False),
    (q.distinct_profile, validate_sql.DISTINCT_PROFILE_SQL, False),
    (q.duplicate_ticket_audit, validate_sql.DUPLICATE_TICKET_AUDIT_SQL, False),
    (q.ticket_versions, validate_sql.TICKET_VERSIONS_SQL, False),
    (q.stage_item_counts, validate_sql.STAGE_ITEM_COUNTS_SQL, False),
    (q.stage_cashflow, validate_sql.STAGE_CASHFLOW_SQL, False),
    (q.expense_totals, validate_sql.EXPENSE_TOTALS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, data_dir, folder, query, sql, ordered):
    sf_dir = f"{data_dir}/{folder}"
    df = query(spark, sf_dir)
    rel = duck(sf_dir).sql(sql)
    assert df.columns == list(rel.columns)
    rows_equal([tuple(r) for r in df.collect()], rel.fetchall(), ordered=ordered)
