"""Car sampling reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import sampling as SA
from roadlens.operators import visitors as VI
from roadlens.operators.common import unique_passages
from roadlens.session import new_run_dir
from roadlens.sinks.store import ResultStore
from roadlens.sources.tables import Tables

DETAIL_WITH_ID = ["passage_id", "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id"]


def hourly_distinct_cars(spark: SparkSession, root: str) -> DataFrame:
    return SA.hourly_cars(Tables(spark, root).passages)


def hourly_distinct_cars_approx(spark: SparkSession, root: str) -> DataFrame:
    return SA.hourly_cars_approx(Tables(spark, root).passages)


def monitor_distinct_cars_approx(spark: SparkSession, root: str) -> DataFrame:
    return SA.monitor_daily_cars_approx(Tables(spark, root).passages)


def sample_quotas(spark: SparkSession, root: str, n: int = 3000) -> DataFrame:
    return SA.quotas(SA.hourly_cars(Tables(spark, root).passages), n)


def stratified_sample(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    p = Tables(spark, root).passages
    return SA.draw(p, SA.quotas(SA.hourly_cars(p), n), seed)


def sampled_car_details(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    p = Tables(spark, root).passages
    sample = SA.draw(p, SA.quotas(SA.hourly_cars(p), n), seed)
    return unique_passages(SA.passages_of(p, sample), DETAIL_WITH_ID)


def date_range_cars(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each date's cars as table daily_cars, then answer every range of dates from it."""
    store = ResultStore(spark, new_run_dir(spark, "date_range_cars"))
    store.write(VI.daily_cars(Tables(spark, root).passages), "daily_cars")
    return VI.range_cars(store.read("daily_cars"))


# The same queries in SQL (DuckDB dialect).

HOURLY_DISTINCT_CARS_SQL = """
SELECT CAST(action_time AS DATE) AS date, CAST(hour(action_time) AS INTEGER) AS hour,
       CAST(count(DISTINCT car) AS BIGINT) AS cars
FROM passages WHERE car IS NOT NULL GROUP BY 1, 2
"""

SAMPLE_QUOTAS_SQL = f"""
WITH h AS ({HOURLY_DISTINCT_CARS_SQL}),
d AS (SELECT count(DISTINCT date) AS days FROM h),
t AS (SELECT *, sum(cars) OVER (PARTITION BY date) AS day_total FROM h)
SELECT date, hour, cars, CAST(least(cars, (cars * (3000 // days)) // day_total) AS BIGINT) AS quota
FROM t, d
"""

# Exact numbers; the summaries come within 2% of them.
DATE_RANGE_CARS_SQL = """
WITH d AS (SELECT DISTINCT date FROM passages), c AS (SELECT DISTINCT date, car FROM passages)
SELECT a.date AS start_date, b.date AS end_date, count(DISTINCT c.car) AS cars
FROM d a JOIN d b ON b.date >= a.date JOIN c ON c.date BETWEEN a.date AND b.date GROUP BY 1, 2
"""
