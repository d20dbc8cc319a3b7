"""Different cars in any range of dates, from one small summary a date.

A summary is a HyperLogLog sketch of the date's plates. Sketches of several
dates merge into that of all their plates, so a car seen on many days counts
once, and passages are read only when their date is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**16 registers of a sketch give a standard error of 0.4%.
SKETCH_BITS = 16


def daily_cars(p: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """-> date, cars_sketch"""
    return p.groupBy("date").agg(F.hll_sketch_agg("car", bits).alias("cars_sketch"))


def range_cars(daily: DataFrame) -> DataFrame:
    """About how many different cars each range of the stored dates had, single days included.

    From each start the sketches are merged day after day, so every range takes
    one merge and not one for each of its days.
    -> start_date, end_date, cars
    """
    starts = daily.select(F.col("date").alias("start_date"))
    days = starts.join(daily, F.col("date") >= F.col("start_date"))
    so_far = Window.partitionBy("start_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("cars_sketch").over(so_far)
    return days.select("start_date", F.col("date").alias("end_date"), F.hll_sketch_estimate(merged).alias("cars"))
