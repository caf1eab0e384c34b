"""Ticket totals against item lines while both exports still arrive.

Tickets and lines are two file streams in one query.  Each id keeps one row of state with the counts and sums of both
sides, so it does not matter which side comes first or how late: nothing is dropped and no raw row is kept.  Each
micro-batch stores the ids that it changed under its own number; a replayed batch stores the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.functions import MONEY, MONEY_SUM
from tillpark.operators import enrich, validate
from tillpark.schemas import RAW_LINES, RAW_TICKETS
from tillpark.session import fresh_folder
from tillpark.streaming.ingest import LINE_FILES, TICKET_FILES, _run, read_export_stream

_CHANGED = "id bigint, tickets bigint, total_ticket decimal(28,2), lineas bigint, ingresos_lineas decimal(28,2), lote bigint"


def read_reconciliation(spark: SparkSession, output: str) -> DataFrame:
    """The comparison of all rows that have arrived: of each id the row that the latest batch stored."""
    changed = spark.read.schema(_CHANGED).parquet(output)
    sides = [c for c in changed.columns if c not in ("id", "lote")]
    now = changed.groupBy("id").agg(F.max_by(F.struct(*sides), "lote").alias("now")).select("id", "now.*")
    return now.withColumn("diferencia", (F.col("total_ticket") - F.col("ingresos_lineas")).cast(MONEY_SUM))


def stream_reconciliation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the comparison of ticket totals and lines at ``output`` current from new export files in ``folder``.

    Runs until the files present at start are processed (or until stopped, with ``every``) and returns the comparison.
    """
    output = output or fresh_folder(spark, "stream-reconciliation")
    checkpoint = checkpoint or f"{output}_checkpoint"
    read = lambda pattern, schema: read_export_stream(spark, folder, pattern, schema, files_per_batch)
    tickets = enrich.enrich_transactions(validate.validate_transactions(read(TICKET_FILES, RAW_TICKETS)))
    lines = enrich.enrich_items(validate.validate_items(read(LINE_FILES, RAW_LINES)))
    one, no, nothing = F.lit(1), F.lit(0), F.lit(None).cast(MONEY)
    rows = tickets.select("id", one.alias("ticket"), "total", no.alias("line"), nothing.alias("revenue")).unionByName(
        lines.select("id", no.alias("ticket"), nothing.alias("total"), one.alias("line"), "revenue")
    )
    compared = rows.groupBy("id").agg(
        F.sum("ticket").alias("tickets"),
        F.sum("total").cast(MONEY_SUM).alias("total_ticket"),
        F.sum("line").alias("lineas"),
        F.sum("revenue").cast(MONEY_SUM).alias("ingresos_lineas"),
    )

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/lote={number}")

    _run(spark, compared.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish), every)
    return read_reconciliation(spark, output)
