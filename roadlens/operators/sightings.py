"""Where each car was last seen, and where cars go next from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.tracks import with_previous
from roadlens.operators.trips import PAUSE_SECONDS, read_plates


def last_seen(sightings: DataFrame) -> DataFrame:
    """One row per car: its latest sighting, by time, then checkpoint and camera, and the time of its first.

    -> car, last (action_time, monitor_id, camera_id), first_time
    """
    return read_plates(sightings).groupBy("car").agg(F.max(F.struct("action_time", "monitor_id", "camera_id")).alias("last"), F.min("action_time").alias("first_time"))


def merge_last_seen(parts: DataFrame) -> DataFrame:
    """Rows of several ``last_seen`` tables as one; repeating any of them changes nothing."""
    return parts.groupBy("car").agg(F.max("last").alias("last"), F.min("first_time").alias("first_time"))


def next_checkpoints(p: DataFrame, n: int = 3, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The ``n`` checkpoints that most journeys from each checkpoint lead to, with their share and median time.

    A journey is two passages of one car in direct succession at different
    checkpoints, at most ``pause_seconds`` apart.
    -> seen_monitor_id, rank, next_monitor_id, share, median_seconds
    """
    micros = F.unix_micros("action_time") - F.unix_micros("prev_time")
    legs = with_previous(read_plates(p)).where((F.col("prev_monitor_id") != F.col("monitor_id")) & (micros <= pause_seconds * 1_000_000))
    # Half of the journeys take no more than the median, which is rounded up to whole seconds.
    onward = legs.select(F.col("prev_monitor_id").alias("seen_monitor_id"), F.col("monitor_id").alias("next_monitor_id"), F.ceil(micros / 1_000_000).cast("long").alias("seconds")).groupBy(
        "seen_monitor_id", "next_monitor_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_seconds"))
    place = Window.partitionBy("seen_monitor_id")
    share = F.col("journeys") / F.sum("journeys").over(place)
    rank = F.row_number().over(place.orderBy(F.desc("journeys"), "next_monitor_id"))
    return onward.select("seen_monitor_id", rank.alias("rank"), "next_monitor_id", share.alias("share"), "median_seconds").where(F.col("rank") <= n)


def intercept_points(alerts: DataFrame, onward: DataFrame) -> DataFrame:
    """Where each alerted car was last seen, and the checkpoints it will most likely pass next.

    -> car, seen_monitor_id, seen_time, rank, next_monitor_id, share, median_seconds
    """
    seen = alerts.groupBy("car").agg(F.max(F.struct("action_time", "monitor_id")).alias("seen")).select(
        "car", F.col("seen.monitor_id").alias("seen_monitor_id"), F.col("seen.action_time").alias("seen_time"))
    return seen.join(onward, "seen_monitor_id").select("car", "seen_monitor_id", "seen_time", "rank", "next_monitor_id", "share", "median_seconds")
