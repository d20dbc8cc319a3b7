"""Journeys between checkpoints: travel times, trips and plates that are in two places at once.

A car's passages are ordered by (action_time, passage_id), chunk by chunk (see
``tracks``), so no task orders all passages of one plate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passages
from roadlens.operators.follow import UNREAD_PLATE
from roadlens.operators.tracks import segments, with_previous

PAUSE_SECONDS = 1800


def read_plates(p: DataFrame) -> DataFrame:
    """Passages whose plate was read."""
    return p.where(F.col("car").isNotNull() & (F.col("car") != UNREAD_PLATE))


def _micros(start: str, end: str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def travel_times(p: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Per pair of checkpoints passed in succession and hour of the day: journeys and their median seconds.

    A journey's whole seconds lie between 0 and ``pause_seconds``, so the exact
    median comes from a small table of counts a group, combined before the shuffle.
    -> from_monitor_id, to_monitor_id, hour, journeys, median_seconds
    """
    took = _micros("prev_time", "action_time")
    legs = with_previous(read_plates(p)).where((F.col("prev_monitor_id") != F.col("monitor_id")) & (took <= pause_seconds * 1_000_000))
    return (
        legs.select(
            F.col("prev_monitor_id").alias("from_monitor_id"), F.col("monitor_id").alias("to_monitor_id"),
            F.hour("prev_time").alias("hour"), F.floor(took / 1_000_000).cast("long").alias("seconds"),
        )
        .groupBy("from_monitor_id", "to_monitor_id", "hour")
        .agg(F.count(F.lit(1)).alias("journeys"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_seconds"))
    )


def trips(p: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Every car's trips: a passage more than ``pause_seconds`` after the car's previous one starts a new trip.

    Each chunk of a track is cut at its pauses; the pieces, far fewer than
    passages, are then joined across the chunks' borders where no pause lies.
    -> car, origin, start_time, destination, end_time, passages
    """
    at = lambda i: F.get("visits", i)
    paused = lambda i: F.unix_micros(at(i)["action_time"]) - F.unix_micros(at(i - 1)["action_time"]) > pause_seconds * 1_000_000
    n = F.size("visits")
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | paused(i))
    cut = segments(read_plates(p)).select("car", "visits", starts.alias("starts"), n.alias("n"))
    ends = lambda start, i: F.coalesce(F.get("starts", i + 1), F.col("n"))
    pieces = cut.select("car", F.inline(F.transform("starts", lambda start, i: F.struct(
        at(start).alias("first"), at(ends(start, i) - 1).alias("last"), (ends(start, i) - start).alias("passages")))))
    in_order = Window.partitionBy("car").orderBy("first")
    pause = _micros("before", "first.action_time") > pause_seconds * 1_000_000
    joined = pieces.withColumn("before", F.lag("last.action_time").over(in_order)).withColumn(
        "trip", F.count_if(F.col("before").isNull() | pause).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = joined.groupBy("car", "trip").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("passages").alias("passages"))
    return whole.select(
        "car", F.col("first.monitor_id").alias("origin"), F.col("first.action_time").alias("start_time"),
        F.col("last.monitor_id").alias("destination"), F.col("last.action_time").alias("end_time"), "passages",
    )


def trip_flows(t: DataFrame) -> DataFrame:
    """Trips of two or more passages by first and last checkpoint.

    -> origin, destination, trips, cars, avg_seconds
    """
    return t.where("passages >= 2").groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("car").alias("cars"),
        (F.sum(_micros("start_time", "end_time")) / F.count(F.lit(1)) / 1_000_000).alias("avg_seconds"),
    )


def cloned_plates(p: DataFrame, seconds: int = 10) -> DataFrame:
    """Pairs of a car's passages at different checkpoints less than ``seconds`` apart.

    Passages meet in time slots of that length: each looks into its own slot
    and the next one, so only passages close in time are compared.
    -> car, first_passage_id, first_monitor_id, first_time, second_passage_id, second_monitor_id, second_time
    """
    span = seconds * 1_000_000
    u = unique_passages(read_plates(p), ["car", "monitor_id", "action_time"])
    slot = F.floor(F.unix_micros("action_time") / span)

    def side(name: str) -> list[Column]:
        return [F.col(c).alias(f"{name}_{n}") for c, n in (("passage_id", "passage_id"), ("monitor_id", "monitor_id"), ("action_time", "time"))]

    first = u.select("car", *side("first"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    second = u.select("car", *side("second"), slot.alias("slot"))
    in_order = F.struct("first_time", "first_passage_id") < F.struct("second_time", "second_passage_id")
    near = _micros("first_time", "second_time") < span
    return first.join(second, ["car", "slot"]).where(in_order & near & (F.col("first_monitor_id") != F.col("second_monitor_id"))).drop("slot")
