"""Camera outages: unbroken stretches of days on which an installed camera recorded nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def camera_outages(p: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per installed camera and outage, over all days from the first to the last with a passage.

    Passages shrink to the days on which a camera was seen before anything is
    shuffled. Each outage is the gap between two such days; the days around the
    whole span stand in for a camera's missing first or last sighting.
    -> monitor_id, camera_id, first_day, last_day, days
    """
    camera = ["monitor_id", "camera_id"]
    installed = registry.select(*camera).distinct()
    day = F.to_date("action_time")
    seen = p.select(*camera, day.alias("day")).distinct().join(installed, camera, "left_semi")
    span = p.agg(F.min(day).alias("first"), F.max(day).alias("last")).where(F.col("first").isNotNull())
    edges = installed.join(F.broadcast(span)).select(*camera, F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    after = F.lead("day").over(Window.partitionBy(*camera).orderBy("day"))
    days = F.date_diff("after", "day") - 1
    return seen.unionByName(edges).withColumn("after", after).where(days > 0).select(
        *camera, F.date_add("day", 1).alias("first_day"), F.date_sub("after", 1).alias("last_day"), days.alias("days"))
