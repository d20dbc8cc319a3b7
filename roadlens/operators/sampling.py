"""Time-stratified car sampling: distinct cars per hour, per-hour quotas, an exact seeded draw.

Quotas spread a sample of about n cars over the days and hours of a range in
proportion to each hour's distinct cars, flooring in integers. The draw ranks
the distinct cars of each hour by a seeded 64-bit hash of (seed, hour, plate)
and keeps the first ``quota``: every subset of that size is equally likely
(for a well-mixed hash), and the same seed gives the same rows on any cluster
and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import date_hour
from roadlens.session import shared_root


def _cells(p: DataFrame) -> DataFrame:
    t = F.col("action_time")
    return p.where(F.col("car").isNotNull()).select(
        F.to_date(t).alias("date"), F.hour(t).alias("hour"), "car", "action_time"
    )


def hourly_cars(p: DataFrame) -> DataFrame:
    """Distinct cars per (date, hour) of action_time; a distinct aggregate, partially combined map-side.

    -> date, hour, cars
    """
    return _cells(p).groupBy("date", "hour").agg(F.count_distinct("car").alias("cars"))


def hourly_cars_approx(p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``hourly_cars`` with a HyperLogLog++ estimate (relative standard error ``rsd``)."""
    return _cells(p).groupBy("date", "hour").agg(F.approx_count_distinct("car", rsd).alias("cars"))


def monitor_daily_cars_approx(p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cars per (monitor, date of action_time). -> monitor_id, date, cars"""
    rows = p.where(F.col("car").isNotNull())
    return rows.groupBy("monitor_id", F.to_date("action_time").alias("date")).agg(
        F.approx_count_distinct("car", rsd).alias("cars")
    )


def quotas(hourly: DataFrame, n: int) -> DataFrame:
    """quota = min(cars, cars * (n div days) div day_total), all in integers.

    ``days`` is a scalar subquery; ``day_total`` a window per date over the small
    hourly table. Empty input gives no rows.
    -> date, hour, cars, quota
    """
    days = hourly.select(F.count_distinct("date")).scalar()
    with_totals = hourly.withColumn("days", days).withColumn("day_total", F.sum("cars").over(Window.partitionBy("date")))
    return with_totals.selectExpr(
        "date",
        "hour",
        "cars",
        f"least(cars, (cars * ({int(n)} div days)) div day_total) AS quota",
    )


def draw(p: DataFrame, quota: DataFrame, seed: int) -> DataFrame:
    """Exactly ``quota`` distinct cars from each (date, hour), uniformly without replacement.

    A car seen several times in an hour ties with itself on (hash, plate), so
    ``dense_rank`` numbers distinct cars and no separate distinct shuffle is
    needed. The largest quota is a literal bound, which lets Spark run a partial
    top-k (WindowGroupLimit) before the shuffle: each input partition sends at
    most that many cars per hour.
    The quota table (one row per hour cell) is checkpointed once, so its
    distinct-count shuffle is not repeated for the bound and the join.
    -> car, date, date_hour
    """
    shared_root(p.sparkSession)
    quota = quota.select("date", "hour", "quota").checkpoint()
    top = quota.agg(F.max("quota")).first()[0]
    if not top:
        return p.sparkSession.createDataFrame([], "car string, date date, date_hour string")
    cells = _cells(p).withColumn("date_hour", date_hour(F.col("action_time")))
    h = F.xxhash64(F.lit(int(seed)), F.col("date_hour"), F.col("car"))
    w = Window.partitionBy("date", "hour").orderBy(h, F.col("car"))
    ranked = cells.withColumn("dr", F.dense_rank().over(w)).where(F.col("dr") <= F.lit(int(top)))
    kept = ranked.join(quota, ["date", "hour"]).where(F.col("dr") <= F.col("quota"))
    return kept.select("car", "date", "date_hour").distinct()


def passages_of(p: DataFrame, sample: DataFrame) -> DataFrame:
    """Passages of the sampled cars in any hour."""
    return p.join(sample.select("car").distinct(), "car", "left_semi")
