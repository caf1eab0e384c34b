"""Every job and report, run over a folder of ERP exports in Parquet.

Each function takes a Spark session and the folder holding ``ticket_rows``,
``line_rows``, ``item_tallies`` and ``expense_rows`` and returns a DataFrame.
Functions whose job writes a table take an output folder; without one they use
a fresh folder under the shared root (``spark.checkpoint.dir``) and return the
table as read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.operators import (
    anonymise,
    arrival,
    cashflow,
    customers,
    enrich,
    expenses,
    forecast,
    management,
    prices,
    reach,
    reconcile,
    reports,
    summaries,
    validate,
)
from tillpark.plans import jobs, saved_tables
from tillpark.plans.layers import Layers
from tillpark.schemas import EXPENSES, STAGED_LINES, STAGED_TICKETS, TALLIES
from tillpark.session import fresh_folder
from tillpark.sources import exports, staging_csv, tables


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output or fresh_folder(spark, label)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_transactions(validate.validate_transactions(exports.read_tickets(spark, folder)))


def items(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_items(validate.validate_items(exports.read_lines(spark, folder)))


def products(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.product_summary(items(spark, folder))


# Staging ------------------------------------------------------------------


def validate_transactions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage tickets: check, write header CSV, return the staged rows."""
    path = _out(spark, output, "staging-transactions")
    staged = validate.validate_transactions(exports.read_tickets(spark, folder))
    validate.check_staged_tickets(staged)
    staging_csv.write_staging_csv(staged, path)
    return staging_csv.read_staging_csv(spark, path, STAGED_TICKETS)


def validate_items(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    path = _out(spark, output, "staging-items")
    staging_csv.write_staging_csv(validate.validate_items(exports.read_lines(spark, folder)), path)
    return staging_csv.read_staging_csv(spark, path, STAGED_LINES)


def write_staging_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write staged lines as header CSV (replacing the folder) and read them back."""
    return validate_items(spark, folder, output)


def scan_staged_csv(spark: SparkSession, folder: str, staging: str | None = None) -> DataFrame:
    """Stage tickets as CSV, then read them back with the staging schema.

    Missing-value tokens in text fields read as NULL, as when a staged file
    produced elsewhere is loaded.
    """
    path = _out(spark, staging, "staging-transactions")
    staged = validate.validate_transactions(exports.read_tickets(spark, folder))
    validate.check_staged_tickets(staged)
    staging_csv.write_staging_csv(staged, path)
    return staging_csv.read_staging_csv(spark, path, STAGED_TICKETS, null_tokens=True)


def stage_item_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    path = _out(spark, output, "staging-items-count")
    staging_csv.write_staging_csv(cashflow.stage_item_counts(exports.read_tallies(spark, folder)), path)
    return staging_csv.read_staging_csv(spark, path, TALLIES)


def stage_cashflow(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    path = _out(spark, output, "staging-cashflow")
    staging_csv.write_staging_csv(cashflow.stage_cashflow(exports.read_expenses(spark, folder)), path)
    return staging_csv.read_staging_csv(spark, path, EXPENSES)


def rejected_ticket_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine table of dropped tickets and return it."""
    path = _out(spark, output, "quarantine")
    tables.write_parquet(validate.rejected_tickets(exports.read_tickets(spark, folder)), path)
    return spark.read.parquet(path)


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validation_counts(exports.read_tickets(spark, folder))


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return validate.distinct_profile(validate.validate_items(exports.read_lines(spark, folder)))


def duplicate_ticket_audit(spark: SparkSession, folder: str) -> DataFrame:
    return validate.duplicate_ticket_audit(exports.read_tickets(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per days they arrived behind later-dated tickets, in export order."""
    path = exports.export_path(folder, exports.TICKETS)
    return arrival.arrival_lateness(exports.with_file_position(spark.read.parquet(path)))


def ticket_versions(spark: SparkSession, folder: str) -> DataFrame:
    return validate.ticket_versions(exports.read_tickets(spark, folder))


def stage_exports(spark: SparkSession, folder: str, root: str) -> None:
    """Stage Parquet exports (instead of workbooks) into the staging layer of ``root``.

    The ticket check runs first; the four staging tables are then written together.
    """
    layers = Layers(root)
    staged = validate.validate_transactions(exports.read_tickets(spark, folder))
    validate.check_staged_tickets(staged)
    outputs = {
        "transactions": staged,
        "items": validate.validate_items(exports.read_lines(spark, folder)),
        "items_count": cashflow.stage_item_counts(exports.read_tallies(spark, folder)),
        "cashflow": cashflow.stage_cashflow(exports.read_expenses(spark, folder)),
    }
    jobs.run_together(
        [
            (lambda name=name, df=df: staging_csv.write_staging_csv(df, layers.staging(name)))
            for name, df in outputs.items()
        ]
    )


# Processed tables ---------------------------------------------------------


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(spark, folder)


def enrich_items(spark: SparkSession, folder: str) -> DataFrame:
    return items(spark, folder)


def product_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the products table and return it in report order."""
    path = _out(spark, output, "products")
    tables.write_parquet(products(spark, folder), path)
    return spark.read.parquet(path).orderBy(F.col("ingresos_totales").desc(), "producto", "seccion")


def daily_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the daily table and return it by date."""
    path = _out(spark, output, "daily")
    tables.write_parquet(summaries.daily_summary(transactions(spark, folder)), path)
    return spark.read.parquet(path).orderBy("fecha")


def menu_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.menu_thresholds(items(spark, folder))


def menu_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their menu class (no distinct-ticket count), for class reports."""
    return summaries.menu_classes(items(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.class_counts(menu_classes(spark, folder))


def menu_class_by_section(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.menu_class_by_section(menu_classes(spark, folder))


def transform_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the exports, then run the transform job; returns table row counts."""
    root = _out(spark, root, "layers")
    stage_exports(spark, folder, root)
    return jobs.transform_job(spark, root)


def register_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the processed tables, register the four names and count through them."""
    return transform_job(spark, folder, root)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every staged and processed table of one run.

    One pass per source: tickets give the staged, processed and daily counts
    (one row per ticket, one daily row per sale date); lines give the staged,
    processed and product counts (one product row per distinct pair of
    stripped names, rounding line excluded).
    """
    tickets = enrich.enrich_transactions(validate.validate_transactions(exports.read_tickets(spark, folder)))
    ticket_counts = tickets.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fecha").alias("days"))
    lines = enrich.line_counts(validate.validate_items(exports.read_lines(spark, folder)))
    tallies = exports.read_tallies(spark, folder).agg(F.count(F.lit(1)).alias("n"))
    expenses = exports.read_expenses(spark, folder).agg(F.count(F.lit(1)).alias("n"))
    return (
        ticket_counts.selectExpr(
            "stack(3, 'staging_transactions', n, 'transactions', n, 'daily', days) as (tabla, filas)"
        )
        .unionByName(
            lines.selectExpr("stack(3, 'staging_items', staged, 'items', kept, 'products', pairs) as (tabla, filas)")
        )
        .unionByName(tallies.selectExpr("'staging_items_count' as tabla", "n as filas"))
        .unionByName(expenses.selectExpr("'staging_cashflow' as tabla", "n as filas"))
    )


# Reports ------------------------------------------------------------------


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_month(transactions(spark, folder))


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_payment(transactions(spark, folder))


def revenue_by_daypart(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_daypart(transactions(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_weekday(transactions(spark, folder))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekend_vs_weekday(transactions(spark, folder))


def daypart_weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daypart_weekday_revenue(transactions(spark, folder))


def revenue_by_sale_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_sale_type(transactions(spark, folder))


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_hour(transactions(spark, folder))


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_size(items(spark, folder))


def refunds_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return validate.refunds_by_month(exports.read_tickets(spark, folder))


def payment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_by_month(transactions(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(items(spark, folder))


def top_sections(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sections(items(spark, folder))


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_month(items(spark, folder))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_summary(items(spark, folder))


def section_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.section_by_month(items(spark, folder))


def revenue_by_menu_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_menu_class(menu_classes(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_kpis(transactions(spark, folder), items(spark, folder))


def expense_totals(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.expense_totals(exports.read_expenses(spark, folder))


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_product_reach(items(spark, folder))


def approx_section_products(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_section_products(items(spark, folder))


def reconcile_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_item_counts(exports.read_tallies(spark, folder), items(spark, folder))


def ticket_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.ticket_line_reconciliation(transactions(spark, folder), items(spark, folder))


def monthly_result(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against dated expenses per month."""
    return expenses.monthly_result(transactions(spark, folder), exports.read_export(spark, folder, exports.PAYMENTS))


def expense_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return expenses.expense_by_supplier(
        exports.read_export(spark, folder, exports.PAYMENTS), exports.read_export(spark, folder, exports.SUPPLIERS)
    )


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(validate.validate_transactions(exports.read_tickets(spark, folder)))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customers.bought_together(items(spark, folder))


def product_combos(spark: SparkSession, folder: str) -> DataFrame:
    return customers.product_combos(items(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the forecast for the coming 28 days; return how one made 28 trading dates ago turned out."""
    daily = forecast.units_per_day(items(spark, folder))
    tables.write_parquet(forecast.next_days(daily), _out(spark, output, "forecast"))
    return forecast.backtest(daily)


def product_customer_reach(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store each product's customer summaries and answer every span of whole months from them."""
    path = _out(spark, output, "customer-summaries")
    tables.write_parquet(reach.customer_summaries(validate.validate_items(exports.read_lines(spark, folder))), path)
    stored = spark.read.parquet(path)
    return reach.customers_reached(stored, reach.month_spans(stored))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_changes(items(spark, folder))


def price_effect(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_effect(items(spark, folder))


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return management.revenue_subtotals(items(spark, folder))


def ticket_size_percentiles(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the monthly summaries of ticket sizes and read the percentiles off them."""
    path = _out(spark, output, "ticket-sizes")
    tables.write_parquet(management.ticket_size_summaries(transactions(spark, folder)), path)
    return management.ticket_size_percentiles(spark.read.parquet(path))


def revenue_watch(spark: SparkSession, folder: str) -> DataFrame:
    return management.revenue_watch(transactions(spark, folder))


def anonymise_exports(
    spark: SparkSession, folder: str, secret: str | None = None, output: str | None = None
) -> DataFrame:
    """Write tickets and lines that can be shared and return the tickets.

    Without a ``secret`` a new random one is used and forgotten, so no later run can match its codes.
    """
    secret = secret or secrets.token_hex(32)
    path = _out(spark, output, "anonymous")
    for name in (exports.TICKETS, exports.LINES):
        export = exports.read_export(spark, folder, name)
        tables.write_parquet(anonymise.anonymise(export, secret), exports.export_path(path, name))
    return exports.read_tickets(spark, path)


def report_saved_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save the processed tables, then answer the eight reports from them in a session that knows only ``root``."""
    root = _out(spark, root, "layers")
    transform_job(spark, folder, root)
    later = spark.newSession()
    saved_tables.open_tables(later, root)
    path = Layers(root).report("saved_tables")
    tables.write_parquet(saved_tables.all_saved_reports(later), path)
    return spark.read.parquet(path)
