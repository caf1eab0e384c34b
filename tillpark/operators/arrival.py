"""How late exported tickets arrive relative to the tickets before them.

Exports are not in sale order: a ticket can arrive after tickets of later days.
For each ticket row, in export order, its lateness is the number of days
between the latest sale date seen before it and its own sale date (0 when it
is not behind).  The distribution tells how long a stream must keep a day open.

The running maximum over export order is a distributed prefix scan: rows are
cut into chunks of consecutive positions, each chunk's maximum is taken, a
running maximum over the (few) chunk rows gives what came before each chunk,
and a window within each chunk gives the rest.  No partition holds more than
one chunk of rows, and the chunk table has one row per chunk: with chunks of a
million positions both stay near a million rows up to 10**12 exported rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpark.functions import sale_date

CHUNK_ROWS = 1_000_000


def arrival_lateness(positioned: DataFrame, position: str = "_pos", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Tickets per days of lateness, from ticket rows with an export position.

    Rows without a sale date in their opened-at text are left out.
    """
    dated = positioned.select(
        F.col(position).alias("_pos"), sale_date(F.col("fecha_ingreso"), required=False).alias("fecha")
    ).where(F.col("fecha").isNotNull())
    chunked = dated.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(chunk_rows)))
    before_chunk = (
        chunked.groupBy("_chunk")
        .agg(F.max("fecha").alias("_chunk_max"))
        .select(
            "_chunk",
            F.max("_chunk_max")
            .over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before_chunk"),
        )
    )
    within = Window.partitionBy("_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.greatest(F.max("fecha").over(within), F.col("_before_chunk"))
    lateness = F.greatest(F.coalesce(F.datediff(latest_before, F.col("fecha")), F.lit(0)), F.lit(0))
    return (
        chunked.join(before_chunk, "_chunk")
        .select(lateness.alias("dias_atraso"))
        .groupBy("dias_atraso")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .orderBy("dias_atraso")
    )
