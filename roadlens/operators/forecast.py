"""Expected passages per checkpoint and hour of a coming day, learned from the days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passages

# Four whole weeks, so that every day of the week counts alike.
DAYS = 28


def hourly_flow(p: DataFrame) -> DataFrame:
    """Passages per checkpoint, day and hour; hours without any have no row. -> monitor_id, day, hour, passages"""
    u = unique_passages(p, ["monitor_id", "action_time"])
    return u.groupBy("monitor_id", F.to_date("action_time").alias("day"), F.hour("action_time").alias("hour")).agg(F.count(F.lit(1)).alias("passages"))


def flow_forecast(flow: DataFrame, day: dt.date, days: int = DAYS) -> DataFrame:
    """The passages to expect on ``day`` at every checkpoint of ``flow`` in each hour, from the ``days`` before it alone.

    An hour's own mean is noisy, while the checkpoint's daily mean spread like
    all traffic is smooth but knows no habits of the place. The forecast lies
    between them: the more the means differ beyond what chance explains, the
    nearer to the own one. It is scaled by what the same day of the week had.
    Without earlier days it is 0.
    -> monitor_id, hour, forecast
    """
    cells = flow.select("monitor_id").distinct().select("monitor_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    past = flow.where((F.col("day") < F.lit(day)) & (F.col("day") >= F.lit(day - dt.timedelta(days=days))))
    totals = {r["day"]: r["n"] for r in past.groupBy("day").agg(F.sum("passages").alias("n")).collect()}
    if not totals:
        return cells.withColumn("forecast", F.lit(0.0))
    length = (day - min(totals)).days
    mean = sum(totals.values()) / length
    alike = [totals.get(day - dt.timedelta(days=back), 0) for back in range(7, length + 1, 7)]
    scale = sum(alike) / len(alike) / mean if alike else 1.0

    n = F.coalesce(F.col("passages"), F.lit(0))
    sums = cells.join(past, ["monitor_id", "hour"], "left").groupBy("monitor_id", "hour").agg(F.sum(n).alias("total"), F.sum(n * n).alias("squares"))
    own = F.col("total") / length
    noise = (F.col("squares") - F.col("total") * own) / max(1, length - 1) / length
    spread = F.sum("own").over(Window.partitionBy("monitor_id")) * F.sum("own").over(Window.partitionBy("hour")) / mean
    means = sums.select("monitor_id", "hour", own.alias("own"), noise.alias("noise")).withColumn("smooth", spread)
    by_chance, apart = means.agg(F.avg("noise"), F.avg(F.pow(F.col("own") - F.col("smooth"), 2))).first()
    trust = max(0.0, 1 - by_chance / apart) if apart else 0.0
    return means.select("monitor_id", "hour", (scale * (F.col("smooth") + trust * (F.col("own") - F.col("smooth")))).alias("forecast"))


def forecast_check(flow: DataFrame, day: dt.date) -> DataFrame:
    """The forecast for a known day beside what came. -> monitor_id, hour, actual, forecast"""
    actual = flow.where(F.col("day") == F.lit(day)).select("monitor_id", "hour", F.col("passages").alias("actual"))
    return flow_forecast(flow, day).join(actual, ["monitor_id", "hour"], "left").select("monitor_id", "hour", F.coalesce("actual", F.lit(0)).alias("actual"), "forecast")
