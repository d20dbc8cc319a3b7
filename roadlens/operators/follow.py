"""Follow-car detection: cars that repeatedly pass the same checkpoints within minutes of a target car.

For each passage of a target car at monitor m and time t, the candidates are
the other cars' passages at m with |t' - t| <= ``within``. The pairing is an
equi-join on (monitor, time bucket of width ``within``): the target side is
replicated into the three buckets that can hold a match, so only passages
that can match meet, and the exact time test runs after the join. Pairs are
formed only against the (bounded) list of target cars, never between all cars
of a bucket. AQE's skew-join splits a hot (monitor, bucket) key on the large
side. A candidate is reported when it shares at least ``min_monitors``
distinct checkpoints with the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The placeholder written when a plate could not be read: not a car, never a target or a candidate.
UNREAD_PLATE = "未识别"


def follow_candidates(
    p: DataFrame,
    targets: Sequence[str] | DataFrame,
    within_seconds: int = 300,
    min_monitors: int = 3,
    unread_plate: str = UNREAD_PLATE,
) -> DataFrame:
    """-> car, follower, shared_monitors, shared_passages, mean_gap_seconds, first_seen, last_seen

    ``shared_passages`` counts the target's passages with the follower nearby;
    ``mean_gap_seconds`` is the follower's mean signed lag (positive: behind).
    """
    rows = p.where(F.col("car").isNotNull() & (F.col("car") != F.lit(unread_plate)))
    if isinstance(targets, DataFrame):
        t_cars = targets.select("car").distinct()
    else:
        t_cars = p.sparkSession.createDataFrame([(c,) for c in sorted(set(targets))], "car string")
    t_cars = t_cars.where(F.col("car") != F.lit(unread_plate))
    secs = F.unix_seconds("action_time")
    bucket = F.floor(secs / F.lit(within_seconds)).cast("long")
    target = (
        rows.join(t_cars, "car", "left_semi")
        .select(
            F.col("car").alias("t_car"),
            "monitor_id",
            F.col("passage_id").alias("t_pid"),
            secs.alias("t_sec"),
            bucket.alias("b"),
        )
        .withColumn("bucket", F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)))
        .drop("b")
    )
    other = rows.select(
        F.col("car").alias("o_car"), "monitor_id", F.col("passage_id").alias("o_pid"),
        F.col("action_time").alias("o_time"), secs.alias("o_sec"), bucket.alias("bucket"),
    )
    # Copies of a passage pair up more than once; the pairs (far fewer than passages) are made distinct.
    pairs = (
        target.join(other, ["monitor_id", "bucket"])
        .where((F.col("o_car") != F.col("t_car")) & (F.abs(F.col("o_sec") - F.col("t_sec")) <= F.lit(within_seconds)))
        .select("t_car", "o_car", "monitor_id", "t_pid", "o_pid", "t_sec", "o_sec", "o_time")
        .distinct()
    )
    agg = pairs.groupBy("t_car", "o_car").agg(
        F.count_distinct("monitor_id").alias("shared_monitors"),
        F.count_distinct("t_pid").alias("shared_passages"),
        F.avg(F.col("o_sec") - F.col("t_sec")).alias("mean_gap_seconds"),
        F.min("o_time").alias("first_seen"),
        F.max("o_time").alias("last_seen"),
    )
    return agg.where(F.col("shared_monitors") >= F.lit(min_monitors)).select(
        F.col("t_car").alias("car"),
        F.col("o_car").alias("follower"),
        "shared_monitors",
        "shared_passages",
        "mean_gap_seconds",
        "first_seen",
        "last_seen",
    )
