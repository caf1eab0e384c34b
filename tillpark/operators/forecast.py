"""Units each product will sell per day, from the recent days of the same weekday."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpark.session import ensure_checkpoint_dir

WEEKS = 10
WINDOW_DAYS = 28


def units_per_day(items: DataFrame) -> DataFrame:
    """Lines per date, product and section; lines that lack one of the three are left out.

    Checkpointed, since a forecast reads it several times: a row per product and day, however many lines.
    """
    ensure_checkpoint_dir(items.sparkSession)
    known = items.where("fecha is not null and producto is not null and seccion is not null")
    return known.groupBy("fecha", "producto", "seccion").agg(F.count(F.lit(1)).alias("unidades")).checkpoint()


def forecast(history: DataFrame, dates: list[datetime.date], weeks: int = WEEKS) -> DataFrame:
    """Expected units of every product of ``history`` (see units_per_day) on each of ``dates``.

    The mean over the last ``weeks`` trading dates of the same weekday, days without a
    sale counting as 0.  On a weekday that never traded, the mean over all days so used.
    """
    # One row per trading date: the calendar, not the sales, bounds this window.
    recent = Window.partitionBy("weekday").orderBy(F.desc("fecha"))
    calendar = history.select("fecha").distinct().withColumn("weekday", F.weekday("fecha"))
    calendar = calendar.withColumn("back", F.row_number().over(recent)).where(F.col("back") <= weeks).drop("back")
    traded = {r["weekday"]: r["count"] for r in calendar.groupBy("weekday").count().collect()}

    products = history.groupBy("producto", "seccion").agg(F.max("fecha").alias("last"))
    sold = (
        history.join(calendar, "fecha")
        .groupBy("producto", "seccion")
        .agg(
            F.sum("unidades").alias("sold"),
            *(F.sum(F.when(F.col("weekday") == d, F.col("unidades"))).alias(f"sold_{d}") for d in traded),
        )
    )
    days = sum(traded.values())
    expected = [
        F.struct(
            F.lit(date).alias("fecha"),
            (
                F.coalesce(F.col(f"sold_{date.weekday()}"), F.lit(0)) / F.lit(float(traded[date.weekday()]))
                if date.weekday() in traded
                else F.coalesce(F.col("sold"), F.lit(0)) / F.lit(float(max(1, days)))
            ).alias("pronostico"),
        )
        for date in dates
    ]
    return products.join(sold, ["producto", "seccion"], "left").select("producto", "seccion", F.inline(F.array(*expected)))


def backtest(daily: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """Units sold on the last ``window`` trading dates beside a forecast made before them.

    Empty when there are no earlier trading dates to learn from.
    """
    last = [r["fecha"] for r in daily.select("fecha").distinct().orderBy(F.desc("fecha")).limit(window + 1).collect()]
    dates = last[:window]
    if len(last) <= window:
        return daily.where("false").withColumn("pronostico", F.lit(0.0))
    ahead = forecast(daily.where(F.col("fecha") < dates[-1]), dates)
    return ahead.join(daily.where(F.col("fecha") >= dates[-1]), ["fecha", "producto", "seccion"], "left").select(
        "fecha", "producto", "seccion", F.coalesce("unidades", F.lit(0)).cast("long").alias("unidades"), "pronostico"
    )


def next_days(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """The forecast for the ``days`` days after the last trading date, learned from all of ``daily``."""
    last = daily.agg(F.max("fecha")).first()[0]
    if last is None:
        return daily.select("producto", "seccion", "fecha", F.lit(0.0).alias("pronostico"))
    return forecast(daily, [last + datetime.timedelta(days=n) for n in range(1, days + 1)])
