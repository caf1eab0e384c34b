"""Structured Streaming ingest of exported tickets and lines.

Exports land as Parquet files in a folder; each stream picks up new files in
arrival order, runs the same validation and enrichment as the batch jobs, and
keeps its progress in a checkpoint so a restart neither loses nor repeats rows.

* Ticket and line ingest append to the processed tables through the Parquet
  file sink, which commits each micro-batch exactly once.
* Daily revenue is a streaming aggregate keyed by day with no watermark: a
  ticket arriving weeks late still lands in its own day.  The state holds one
  row per trading day, and each batch rewrites the (small) daily table.
* The product summary needs exact distinct tickets per product.  A stateful
  ``dropDuplicates`` on (product, section, ticket) marks the first line of each
  pair; it runs JVM-side with state spread by key hash, so a hot product is
  spread over many tasks.  Each batch's per-product deltas are added to a
  running total kept per batch id (so a replayed batch writes the same
  version), and the classes are recomputed from those totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.functions import MONEY_SUM
from tillpark.operators import enrich, summaries, validate
from tillpark.schemas import RAW_LINES, RAW_TICKETS
from tillpark.session import fresh_folder
from tillpark.sources import exports, tables

TICKET_FILES = f"{exports.TICKETS}*.parquet"
LINE_FILES = f"{exports.LINES}*.parquet"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Keep the state of a stream started here in RocksDB unless the session names a provider itself.

    The product stream remembers every (product, section, ticket) it has seen,
    which outgrows executor memory with the default in-memory store.  Spark
    records the provider in the checkpoint, so a restarted stream keeps the one
    it started with.  The session's own setting is as before once the stream has started.
    """
    if STATE_STORE_CONF in spark.conf.getAll:
        yield
        return
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_CONF)


def read_export_stream(
    spark: SparkSession, folder: str, pattern: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """New export files under ``folder``; each export is one Parquet file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(spark: SparkSession, writer, every: str | None = None) -> None:
    """Start the query; by default process the files present now and stop.

    With ``every`` (e.g. ``"1 minute"``) the query keeps running, one micro-batch
    per interval, until it is stopped or fails.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with disk_backed_state(spark):
        query = writer.trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ticket_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append validated, enriched tickets from new export files to ``output``.

    A batch with no valid ticket writes nothing.  A valid ticket with no date,
    or an impossible date or hour, stops the stream.  Runs until the files
    present at start are processed and returns the table.
    """
    output = output or fresh_folder(spark, "stream-transactions")
    checkpoint = checkpoint or f"{output}_checkpoint"
    stream = read_export_stream(spark, folder, TICKET_FILES, RAW_TICKETS, files_per_batch)
    enriched = enrich.enrich_transactions(validate.validate_transactions(stream))
    _run(spark, enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output), every)
    return spark.read.parquet(output)


def stream_item_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append validated, enriched item lines from new export files to ``output``."""
    output = output or fresh_folder(spark, "stream-items")
    checkpoint = checkpoint or f"{output}_checkpoint"
    stream = read_export_stream(spark, folder, LINE_FILES, RAW_LINES, files_per_batch)
    enriched = enrich.enrich_items(validate.validate_items(stream))
    _run(spark, enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output), every)
    return spark.read.parquet(output)


def stream_daily_revenue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the daily table current from the ticket stream; late tickets count in their day."""
    output = output or fresh_folder(spark, "stream-daily")
    checkpoint = checkpoint or f"{output}_checkpoint"
    stream = read_export_stream(spark, folder, TICKET_FILES, RAW_TICKETS, files_per_batch)
    transactions = enrich.enrich_transactions(validate.validate_transactions(stream))
    daily = transactions.groupBy(*summaries.DAILY_KEYS).agg(
        F.sum("total").cast(MONEY_SUM).alias("ingresos"),
        F.count("id").alias("transacciones"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("ticket_promedio"),
        F.sum("descuento").cast(MONEY_SUM).alias("descuentos"),
        F.sum("propina").cast(MONEY_SUM).alias("propinas"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.write_parquet(batch, output)

    _run(spark, daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish), every)
    return spark.read.parquet(output).orderBy("fecha")


def _totals_slot(state: str, batch_id: int) -> str:
    """Running totals alternate between two folders by batch parity.

    Batch ``n`` reads the slot batch ``n - 1`` wrote and rewrites the other one,
    so a replayed batch starts again from the same totals.
    """
    return f"{state}/totals/slot={batch_id % 2}"


def _previous_totals(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    stored = spark.read.parquet(_totals_slot(state, batch_id - 1))
    previous = stored.where(F.col("batch_id") == batch_id - 1)
    if previous.isEmpty() and not stored.isEmpty():
        raise RuntimeError(f"the running totals under {state} are not those of batch {batch_id - 1}")
    return previous.drop("batch_id")


def stream_product_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the products table and menu classes current from the line stream."""
    output = output or fresh_folder(spark, "stream-products")
    checkpoint = checkpoint or f"{output}_checkpoint"
    state = f"{output}_state"
    stream = read_export_stream(spark, folder, LINE_FILES, RAW_LINES, files_per_batch)
    items = enrich.enrich_items(validate.validate_items(stream)).where(
        F.col("producto").isNotNull() & F.col("seccion").isNotNull()
    )
    lines = items.select(
        "producto", "seccion", "revenue", "precio", F.lit(1).alias("linea"), F.lit(0).alias("ticket_nuevo")
    )
    first_of_pair = items.dropDuplicates(["producto", "seccion", "id"]).select(
        "producto",
        "seccion",
        F.lit(None).cast("decimal(18,2)").alias("revenue"),
        F.lit(None).cast("decimal(18,2)").alias("precio"),
        F.lit(0).alias("linea"),
        F.lit(1).alias("ticket_nuevo"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("producto", "seccion").agg(
            F.sum("linea").cast("bigint").alias("cantidad"),
            F.sum("revenue").cast(MONEY_SUM).alias("ingresos_totales"),
            F.sum("precio").cast(MONEY_SUM).alias("precio_suma"),
            F.count("precio").alias("precio_n"),
            F.sum("ticket_nuevo").cast("bigint").alias("n_transacciones"),
        )
        previous = _previous_totals(batch.sparkSession, state, batch_id)
        if previous is not None:
            delta = delta.unionByName(previous).groupBy("producto", "seccion").agg(
                F.sum("cantidad").cast("bigint").alias("cantidad"),
                F.sum("ingresos_totales").cast(MONEY_SUM).alias("ingresos_totales"),
                F.sum("precio_suma").cast(MONEY_SUM).alias("precio_suma"),
                F.sum("precio_n").cast("bigint").alias("precio_n"),
                F.sum("n_transacciones").cast("bigint").alias("n_transacciones"),
            )
        current = _totals_slot(state, batch_id)
        tables.write_parquet(delta.withColumn("batch_id", F.lit(batch_id)), current)
        totals = batch.sparkSession.read.parquet(current).drop("batch_id")
        classified = summaries.product_summary_from_pairs(summaries.with_mean_price(totals))
        tables.write_parquet(classified, output)

    query = lines.unionByName(first_of_pair)
    _run(spark, query.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish), every)
    return spark.read.parquet(output).orderBy(F.col("ingresos_totales").desc(), "producto", "seccion")
