"""Routes that many cars share: sequences of checkpoints passed directly one after the other.

A route can only be common if the route without its last checkpoint and the one
without its first are. So common routes grow by one checkpoint at a time, from
the places where those of the last length were driven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passages
from roadlens.operators.trips import PAUSE_SECONDS, read_plates
from roadlens.session import new_run_dir


def _places(p: DataFrame, pause_seconds: int) -> DataFrame:
    """Every passage with its place in the car's track; a pause leaves one place free, so trips don't touch.

    Unread plates are left out, so a track is what one car can drive; its sorted
    rows pass through the window and may spill.
    -> car, place, route (the checkpoint)
    """
    track = Window.partitionBy("car").orderBy("action_time", "passage_id")
    rows = unique_passages(read_plates(p), ["car", "action_time", "monitor_id"])
    waited = F.unix_micros("action_time") - F.unix_micros(F.lag("action_time").over(track)) > pause_seconds * 1_000_000
    rows = rows.select("car", "action_time", "passage_id", "monitor_id", waited.alias("waited"))
    place = F.row_number().over(track) + F.count_if("waited").over(track.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("car", place.alias("place"), F.col("monitor_id").alias("route"))


def frequent_routes(p: DataFrame, percent: float = 1.0, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Routes of two or more checkpoints, within a trip, that at least ``percent`` of the cars have driven.

    A car has few different routes of one length, so the common ones number at
    most that many times 100 / ``percent``, however many cars there are. Each
    length's places are written under the session's shared folder: they are read
    for its counts and for the next length.
    -> route (checkpoints joined by commas), cars, occurrences
    """
    spark = p.sparkSession
    folder = new_run_dir(spark, "routes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    driven = stored(_places(p, pause_seconds), "length=1")
    least = driven.select("car").distinct().count() * percent / 100
    found: list[DataFrame] = []
    track = Window.partitionBy("car").orderBy("place")
    while True:
        length = len(found) + 2
        goes_on = F.lead("place").over(track) == F.col("place") + 1
        last = F.substring_index(F.lead("route").over(track), ",", -1)
        longer = driven.select("car", "place", F.when(goes_on, F.concat_ws(",", "route", last)).alias("route")).where("route is not null")
        longer = stored(longer, f"longer={length}")
        # Occurrences are first counted for each car, so that a route on every trip doesn't meet in one task.
        counts = longer.groupBy("route", "car").agg(F.count(F.lit(1)).alias("n")).groupBy("route").agg(
            F.count(F.lit(1)).alias("cars"), F.sum("n").alias("occurrences"))
        common = stored(counts.where(F.col("cars") >= least), f"routes={length}")
        found.append(common)
        if common.isEmpty():
            break
        driven = stored(longer.join(common.select("route"), "route", "left_semi").select("car", "place", "route"), f"length={length}")
    whole = found[0]
    for common in found[1:]:
        whole = whole.unionByName(common)
    return whole
