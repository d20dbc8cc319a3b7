"""Sliding-window speed totals per checkpoint over stored passages (the batch twin of the live job).

A window of ``size`` seconds starting every ``slide`` seconds holds size/slide
slots of ``slide`` seconds. Passages are dealt out once, by checkpoint and hour,
and sorted by slot there; frames over that order give all totals. So passages
are shuffled, never windows, and a task holds little more than its sort buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 60
SLIDE = 10


def _slot(slide: int) -> Column:
    return F.floor(F.unix_seconds("action_time") / F.lit(slide)).cast("long")


def _chunk(slot: Column, slots: int) -> Column:
    return F.floor(slot / F.lit(slots)).cast("long")


def _once(rows: DataFrame) -> DataFrame:
    """``rows`` of a checkpoint and chunk in order of slots, each passage once, with the slot before as ``previous``."""
    in_order = Window.partitionBy("monitor_id", "chunk").orderBy("slot", "passage_id", "speed")
    passage = F.struct("slot", "passage_id", "speed")
    marked = rows.withColumn("last", F.lag(passage).over(in_order))
    return marked.where(~F.col("last").eqNullSafe(passage)).withColumn("previous", F.col("last.slot")).drop("last")


def _totals(frame) -> Column:
    return F.struct(F.coalesce(F.sum("speed").over(frame), F.lit(0).cast("long")).alias("speed_sum"), F.count(F.lit(1)).over(frame).alias("car_count"))


def window_totals(p: DataFrame, size: int = SIZE, slide: int = SLIDE, chunk_seconds: int = 3600) -> DataFrame:
    """-> window_start, window_end, monitor_id, speed_sum (0 if no speeds), car_count (NULL speeds included)."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    per, slots = size // slide, max(1, chunk_seconds // slide)
    slot = F.col("slot")
    # A window belongs to the chunk it starts in, so a chunk also needs the first slots of the next one.
    rows = p.select("passage_id", "monitor_id", "speed", _slot(slide).alias("slot")).withColumn(
        "chunk", F.explode(F.sequence(_chunk(slot - (per - 1), slots), _chunk(slot, slots))))
    by_slot = Window.partitionBy("monitor_id", "chunk").orderBy("slot")
    # Totals of a slot and the next 0, 1, ... slots: those of the windows whose first passage is in it.
    totals = F.array(*[_totals(by_slot.rangeBetween(0, k)) for k in range(per)])
    firsts = _once(rows).withColumn("totals", totals).where("previous is null or previous < slot")
    first = F.greatest(F.col("previous") + 1, slot - (per - 1), F.col("chunk") * slots)
    last = F.least(slot, F.col("chunk") * slots + (slots - 1))
    windows = firsts.where(first <= last).select("monitor_id", "slot", "totals", F.explode(F.sequence(first, last)).alias("w"))
    total = F.get("totals", (F.col("w") + (per - 1) - slot).cast("int"))
    return windows.select(
        F.timestamp_seconds(F.col("w") * F.lit(slide)).alias("window_start"),
        F.timestamp_seconds(F.col("w") * F.lit(slide) + F.lit(size)).alias("window_end"),
        "monitor_id",
        total["speed_sum"].alias("speed_sum"),
        total["car_count"].alias("car_count"),
    )


def traffic_before(p: DataFrame, min_speed: int = 120, chunk_seconds: int = 3600) -> DataFrame:
    """Each passage of at least ``min_speed`` with the latest window at its checkpoint that ended before it.

    If any of the slots just before a passage's own holds passages, that window is
    made of them. Otherwise it starts with the last slot before that has any, and
    holds no other. Each checkpoint is ordered hour by hour; the first passages of
    an hour take the last slot of the hours before, from a table of one row per
    checkpoint and hour.
    -> passage_id, monitor_id, car, action_time, speed, window_end, speed_sum, car_count
    """
    per, slots = SIZE // SLIDE, max(1, chunk_seconds // SLIDE)
    slot = F.col("slot")
    # The last slots of a chunk also count for the first passages of the next one.
    rows = p.select("passage_id", "monitor_id", "car", "action_time", "speed", _slot(SLIDE).alias("slot")).withColumn(
        "chunk", F.explode(F.sequence(_chunk(slot, slots), _chunk(slot + per, slots))))
    by_slot = Window.partitionBy("monitor_id", "chunk").orderBy("slot")
    own = F.col("chunk") == _chunk(slot, slots)
    ordered = _once(rows).withColumn("at", F.struct("slot", _totals(by_slot.rangeBetween(0, 0)).alias("totals")))
    fast = ordered.select(
        "*", _totals(by_slot.rangeBetween(-per, -1)).alias("recent"),
        F.last("at").over(by_slot.rangeBetween(Window.unboundedPreceding, -1)).alias("latest"),
    ).where(own & (F.col("speed") >= min_speed))
    hours = ordered.where(own).groupBy("monitor_id", "chunk").agg(F.max("at").alias("at"))
    earlier = Window.partitionBy("monitor_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("monitor_id", "chunk", F.last("at").over(earlier).alias("before"))
    found = fast.join(before, ["monitor_id", "chunk"]).withColumn("latest", F.coalesce("latest", "before"))
    busy = F.col("recent.car_count") > 0
    totals = F.when(busy, F.col("recent")).otherwise(F.col("latest.totals"))
    end = F.when(busy, slot).otherwise(F.col("latest.slot") + per)
    return found.select(
        "passage_id", "monitor_id", "car", "action_time", "speed", F.timestamp_seconds(end * SLIDE).alias("window_end"),
        totals["speed_sum"].alias("speed_sum"), totals["car_count"].alias("car_count"),
    )
