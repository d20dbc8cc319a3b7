"""Speed operators: bands, per-checkpoint histograms, speed rankings, fastest passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import SPEED_BANDS, band_count, speed_band
from roadlens.operators.common import unique_passages


def with_speed_band(p: DataFrame, bands=SPEED_BANDS) -> DataFrame:
    """Adds ``speed_band`` (NULL for NULL or negative speeds)."""
    return p.withColumn("speed_band", speed_band(F.col("speed"), bands))


def _band_counts(bands):
    edges = [lower for _, lower in bands] + [None]
    return [band_count(F.col("speed"), edges[i], edges[i + 1]).alias(name) for i, (name, _) in enumerate(bands)]


def speed_histogram(p: DataFrame, bands=SPEED_BANDS) -> DataFrame:
    """Per monitor: passages per speed band, a repeated passage once; one pass, partial aggregation.

    -> monitor_id, low, normal, medium, high
    """
    u = unique_passages(p, ["monitor_id", "speed"])
    return u.groupBy("monitor_id").agg(*_band_counts(bands))


def monitor_stats(p: DataFrame, bands=SPEED_BANDS) -> DataFrame:
    """Passage count and speed-band counts per monitor from one de-duplication and one aggregate.

    -> monitor_id, car_count, low, normal, medium, high
    """
    u = unique_passages(p, ["monitor_id", "speed"])
    return u.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"), *_band_counts(bands))


def top_speeding(histogram: DataFrame, n: int = 5) -> DataFrame:
    """Monitors ranked by high, medium, normal, low counts (all descending), ties by id; first ``n``.

    A global top-k: Spark plans it as TakeOrderedAndProject, a per-partition
    top-n followed by a merge of n rows per partition.
    """
    return (
        histogram.orderBy(F.desc("high"), F.desc("medium"), F.desc("normal"), F.desc("low"), F.asc("monitor_id"))
        .limit(n)
        .select("monitor_id", "high", "medium", "normal", "low")
    )


def fastest(p: DataFrame, n: int = 10) -> DataFrame:
    """Per monitor the ``n`` fastest passages (speed descending, then passage_id), each passage once.

    Copies of a passage tie on (speed, passage_id), so ``dense_rank`` gives them
    the same rank and ``dense_rank <= n`` keeps exactly the n fastest distinct
    passages. With a literal bound Spark inserts a partial WindowGroupLimit before
    the shuffle, so a busy checkpoint sends only n rows per input partition; the
    de-duplication then runs on that small remainder instead of the whole table.
    -> monitor_id, rank, passage_id, date, camera_id, car, action_time, speed, road_id
    """
    w = Window.partitionBy("monitor_id").orderBy(F.desc("speed"), F.asc("passage_id"))
    ranked = p.where(F.col("speed").isNotNull()).withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    cols = ["monitor_id", "rank", "passage_id", "date", "camera_id", "car", "action_time", "speed", "road_id"]
    return ranked.select(*cols).distinct().withColumn("rank", F.col("rank").cast("int")).select(*cols)


def speed_profile(p: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per monitor and hour of the day: passages, failed readings and the quartiles of the other speeds.

    A failed reading is a NULL or negative speed. The quartiles come from a
    mergeable sketch, off by at most a share 1 / ``accuracy`` of the readings.
    -> monitor_id, hour, passages, failed, q1, median, q3
    """
    u = unique_passages(p, ["monitor_id", "action_time", "speed"])
    good = F.when(F.col("speed") >= 0, F.col("speed"))
    rows = u.groupBy("monitor_id", F.hour("action_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(good.isNull()).alias("failed"),
        F.percentile_approx(good, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return rows.select("monitor_id", "hour", "passages", "failed", *[F.get("q", F.lit(i)).alias(n) for i, n in enumerate(("q1", "median", "q3"))])
