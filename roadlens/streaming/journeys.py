"""Cars followed on the live feed: trips once they have ended, and plates at two checkpoints almost at once.

Both keep state only while it can still matter. A record counts if it is less
than ``LATENESS`` behind the latest passage that came before it; what is older
has been reported or forgotten. Results are appended to files once, so a
restart from the same checkpoint neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.trips import read_plates

LATENESS = "60 minutes"
PAUSE = "30 minutes"


def ended_trips(records: DataFrame, pause: str = PAUSE, lateness: str = LATENESS) -> DataFrame:
    """Each car's trips over a stream of parsed records, given out once no record can prolong them.

    A record more than ``pause`` after the car's previous one starts a new trip.
    A message sent again (identical value) counts once. Of several checkpoints at
    one time, the lowest is the first and the highest the last.
    -> car, first_time, last_time, first_monitor_id, last_monitor_id, passages
    """
    once = read_plates(records).withWatermark("action_time", lateness).dropDuplicatesWithinWatermark(["value"])
    first = F.min(F.struct("action_time", F.col("monitor_id").isNull().alias("unknown"), "monitor_id"))
    trips = once.groupBy("car", F.session_window("action_time", pause)).agg(
        first.alias("first"), F.max(F.struct("action_time", "monitor_id")).alias("last"), F.count(F.lit(1)).alias("passages"))
    return trips.select(
        "car", F.col("first.action_time").alias("first_time"), F.col("last.action_time").alias("last_time"),
        F.col("first.monitor_id").alias("first_monitor_id"), F.col("last.monitor_id").alias("last_monitor_id"), "passages",
    )


def cloned_plates(records: DataFrame, others: DataFrame, seconds: int = 10, lateness: str = LATENESS) -> DataFrame:
    """Pairs of sightings of one plate at different checkpoints less than ``seconds`` apart.

    ``records`` and ``others`` are two readings of the same feed, joined as
    streams; whichever sighting comes first, its pair is found when the other
    arrives. The bound on their times lets Spark forget sightings that can have
    no further partner.
    -> car, first_monitor_id, first_time, second_monitor_id, second_time
    """
    def side(stream: DataFrame, name: str) -> DataFrame:
        seen = read_plates(stream).where(F.col("monitor_id").isNotNull()).select(
            F.col("car").alias(f"{name}_car"), F.col("monitor_id").alias(f"{name}_monitor_id"), F.col("action_time").alias(f"{name}_time"))
        return seen.withWatermark(f"{name}_time", lateness).dropDuplicatesWithinWatermark([f"{name}_car", f"{name}_monitor_id", f"{name}_time"])

    near = (F.col("second_time") >= F.col("first_time")) & (F.col("second_time") < F.col("first_time") + F.expr(f"interval {int(seconds)} seconds"))
    # At equal times the lower checkpoint is the first.
    in_order = (F.col("second_time") > F.col("first_time")) | (F.col("second_monitor_id") > F.col("first_monitor_id"))
    pairs = side(records, "first").join(side(others, "second"), (F.col("first_car") == F.col("second_car")) & near & in_order)
    return pairs.where(F.col("first_monitor_id") != F.col("second_monitor_id")).select(
        F.col("first_car").alias("car"), "first_monitor_id", "first_time", "second_monitor_id", "second_time")
