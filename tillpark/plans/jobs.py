"""End-to-end jobs: extract (workbooks to staging), transform (staging to
processed), and the full refresh that also answers the reports.

Every output is written in overwrite mode from deterministic inputs, so a job
stopped at any point and started again leaves the same tables.  Checks that
must stop a run (no valid ticket, an impossible ticket date) are run as
actions before the first table is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillpark.operators import cashflow, enrich, reports, summaries, validate
from tillpark.plans.layers import Layers
from tillpark.schemas import (
    EXPENSE_COLUMNS,
    EXPENSE_SHEET,
    LINE_COLUMNS,
    LINE_SHEET,
    STAGED_LINES,
    STAGED_TICKETS,
    TALLY_COLUMNS,
    TALLY_SHEET,
    TICKET_COLUMNS,
    TICKET_SHEET,
)
from tillpark.session import ensure_checkpoint_dir, fresh_folder
from tillpark.sources import staging_csv, tables, workbook


def run_together(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent jobs at the same time; Spark schedules jobs from several threads.

    Every task finishes (or fails) before this returns; the first failure is
    raised, otherwise the tasks' results are returned in order.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]


def _count_rows(observation: Observation) -> int:
    return int(observation.get["n"])


def _write_observed(df: DataFrame, path: str) -> int:
    """Write ``df`` as staging CSV and return how many rows were written."""
    written = Observation()
    staging_csv.write_staging_csv(df.observe(written, F.count(F.lit(1)).alias("n")), path)
    return _count_rows(written)


def extract_job(spark: SparkSession, sales_workbooks: str, cashflow_workbooks: str, root: str) -> DataFrame:
    """Workbooks to the raw layer and four validated staging tables.

    ``sales_workbooks`` hold the ticket, item and item-count sheets;
    ``cashflow_workbooks`` hold the expense sheet.  Returns one row per staging
    table with the sheet's data rows read and the rows staged.
    """
    layers = Layers(root)
    # The ticket sheet is decoded once, into a scratch table, and the staging
    # checks run on that before anything is written.
    decoded = fresh_folder(spark, "decoded-tickets")
    tables.write_parquet(workbook.read_sheet(spark, sales_workbooks, TICKET_SHEET, TICKET_COLUMNS), decoded)
    raw_tickets = spark.read.parquet(decoded)
    staged_tickets = validate.validate_transactions(raw_tickets)
    validate.check_staged_tickets(staged_tickets)
    tickets_read = raw_tickets.count()

    def stage_sheet(name, location, sheet, columns, stage) -> tuple[str, int, int]:
        read = Observation()
        raw = workbook.read_sheet(spark, location, sheet, columns).observe(read, F.count(F.lit(1)).alias("n"))
        written = _write_observed(stage(raw), layers.staging(name))
        return name, _count_rows(read), written

    sheets = (
        ("items", sales_workbooks, LINE_SHEET, LINE_COLUMNS, validate.validate_items),
        ("items_count", sales_workbooks, TALLY_SHEET, TALLY_COLUMNS, cashflow.stage_item_counts),
        ("cashflow", cashflow_workbooks, EXPENSE_SHEET, EXPENSE_COLUMNS, cashflow.stage_cashflow),
    )
    results = run_together(
        [
            lambda: workbook.land_raw_files(spark, sales_workbooks, layers.raw + "/sales"),
            lambda: workbook.land_raw_files(spark, cashflow_workbooks, layers.raw + "/cashflow"),
            lambda: ("transactions", tickets_read, _write_observed(staged_tickets, layers.staging("transactions"))),
            *[(lambda args=args: stage_sheet(*args)) for args in sheets],
        ]
    )
    counts = results[2:]
    return spark.createDataFrame(counts, "tabla string, filas_leidas bigint, filas_escritas bigint")


def read_staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Staged tickets and lines, read back from their staging CSV."""
    layers = Layers(root)
    tickets = staging_csv.read_staging_csv(spark, layers.staging("transactions"), STAGED_TICKETS)
    lines = staging_csv.read_staging_csv(spark, layers.staging("items"), STAGED_LINES)
    return tickets, lines


def transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged tickets and lines to the four processed tables.

    Every date and hour is read once before the first table is replaced, so an
    impossible one leaves the old tables in place.  Each table is then written as
    unpartitioned Parquet in its own folder (the summaries from the tables just
    written), exported as header CSV and registered by name.  Returns one row per
    table with its row count as seen through the registered name.
    """
    layers = Layers(root)
    staged_tickets, staged_lines = read_staged(spark, root)
    detailed = {
        "transactions": enrich.enrich_transactions(staged_tickets),
        "items": enrich.enrich_items(staged_lines),
    }
    run_together([df.count for df in detailed.values()])

    def publish(name: str, df: DataFrame, *order) -> Callable[[], None]:
        def task() -> None:
            tables.write_parquet(df, layers.processed(name))
            written = spark.read.parquet(layers.processed(name))
            staging_csv.write_staging_csv(written.orderBy(*order) if order else written, layers.export(name))

        return task

    run_together([publish(name, df) for name, df in detailed.items()])
    ensure_checkpoint_dir(spark)
    transactions, items = (spark.read.parquet(layers.processed(name)) for name in detailed)
    run_together(
        [
            publish("products", summaries.product_summary(items), F.col("ingresos_totales").desc(), "producto", "seccion"),
            publish("daily", summaries.daily_summary(transactions), "fecha"),
        ]
    )
    return tables.register_tables(spark, layers.processed_paths())


def answer_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the eight reports and the headline figures over the registered tables.

    The processed tickets and lines are each read once: their report cells (a
    few thousand ticket rows, one row per product) are checkpointed and every
    report is rolled up from them.  Each result is saved under
    ``reports/<name>``; returns the headline row.
    """
    layers = Layers(root)
    ensure_checkpoint_dir(spark)
    tickets = reports.ticket_cells(spark.table("transactions")).checkpoint()
    lines = reports.item_cells(spark.table("items")).checkpoint()
    products = spark.table("products")
    results = {
        "revenue_by_month": reports.revenue_by_month(tickets),
        "revenue_by_payment": reports.revenue_by_payment(tickets),
        "top_products": reports.top_products(lines),
        "revenue_by_menu_class": reports.revenue_by_menu_class(products),
        "revenue_by_daypart": reports.revenue_by_daypart(tickets),
        "revenue_by_weekday": reports.revenue_by_weekday(tickets),
        "weekend_vs_weekday": reports.weekend_vs_weekday(tickets),
        "top_sections": reports.top_sections(lines),
        "headline_kpis": reports.headline_kpis(tickets, lines),
    }
    run_together(
        [
            (lambda name=name, df=df: tables.write_parquet(df.coalesce(1), layers.report(name)))
            for name, df in results.items()
        ]
    )
    return spark.read.parquet(layers.report("headline_kpis"))


def refresh_all_layers(spark: SparkSession, sales_workbooks: str, cashflow_workbooks: str, root: str) -> DataFrame:
    """Full refresh: extract, transform, register, then answer the reports."""
    extract_job(spark, sales_workbooks, cashflow_workbooks, root)
    transform_job(spark, root)
    return answer_reports(spark, root)
