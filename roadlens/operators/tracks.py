"""Car tracks: time-ordered passages per car, the gaps between them, the co-presence index.

A car's track is ordered by (action_time, passage_id). No task orders all
passages of one car: they are split into *chunks* of an hour, and of seconds
for the plate of unread cars, which holds a few percent of all rows. A chunk is
one row with its passages in order, and what crosses its borders comes from the
same table with one row per (car, chunk). Results are the same for any chunk
size.

Track arrays are built in two aggregation levels (per chunk, then per car), so
their sorting is spread over the chunks. ``track_steps`` returns the same order
as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import bucket_label, five_minute_start
from roadlens.operators.follow import UNREAD_PLATE

CHUNK_SECONDS = 3600
UNREAD_CHUNK_SECONDS = 10


def chunk_of(ts: Column, seconds: int = CHUNK_SECONDS, car: str = "car") -> Column:
    width = F.when(F.col(car) == UNREAD_PLATE, min(seconds, UNREAD_CHUNK_SECONDS)).otherwise(seconds)
    return F.floor(F.unix_seconds(ts) / width).cast("long")


def segments(p: DataFrame, chunk_seconds: int = CHUNK_SECONDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """The track in pieces: each car's passages of one chunk in order, copies once.

    Rows are dealt by (car, chunk) before they are grouped, as few of them would
    meet in a partial aggregate.
    -> car, chunk, visits (array of action_time, passage_id, monitor_id, extra...)
    """
    visit = F.struct("action_time", "passage_id", "monitor_id", *extra).alias("visit")
    rows = p.where(F.col("car").isNotNull()).select("car", chunk_of(F.col("action_time"), chunk_seconds).alias("chunk"), visit)
    return rows.repartition("car", "chunk").groupBy("car", "chunk").agg(F.array_sort(F.collect_set("visit")).alias("visits"))


def with_previous(p: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each passage with the car's previous passage (monitor, time).

    -> passage_id, car, monitor_id, action_time, prev_monitor_id, prev_time
    """
    parts = segments(p, chunk_seconds)
    before = F.lag("last").over(Window.partitionBy("car").orderBy("chunk")).alias("before")
    ends = parts.select("car", "chunk", F.element_at("visits", -1).alias("last")).select("car", "chunk", before)
    earlier = F.concat(F.array("before"), F.slice("visits", F.lit(1), F.size("visits") - 1)).alias("earlier")
    pairs = parts.join(ends, ["car", "chunk"]).select("car", "visits", earlier).select("car", F.inline(F.arrays_zip("visits", "earlier")))
    return pairs.select(
        "visits.passage_id", "car", "visits.monitor_id", "visits.action_time",
        F.col("earlier.monitor_id").alias("prev_monitor_id"), F.col("earlier.action_time").alias("prev_time"),
    )


def passage_gaps(p: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """-> passage_id, car, monitor_id, action_time, prev_monitor_id, gap_seconds (NULL for a car's first passage)."""
    v = with_previous(p, chunk_seconds)
    gap = F.timestamp_diff("SECOND", F.col("prev_time"), F.col("action_time")).cast("long")
    return v.select("passage_id", "car", "monitor_id", "action_time", "prev_monitor_id", gap.alias("gap_seconds"))


def track_steps(p: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """A car's track as rows: one per passage with its position (step, from 1) in the car's time order.

    The long form of ``tracks`` for cars whose track is too long to hold as one
    value. Passages are numbered per chunk, and each chunk's numbers are shifted
    by the passages of the car's earlier chunks.
    -> car, step, passage_id, action_time, monitor_id, date
    """
    parts = segments(p, chunk_seconds, extra=("date",))
    before = Window.partitionBy("car").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.select("car", "chunk", F.size("visits").alias("n"))
    offsets = sizes.select("car", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    steps = parts.join(offsets, ["car", "chunk"]).select("car", "offset", F.posexplode("visits").alias("pos", "visit"))
    return steps.select("car", (F.col("offset") + F.col("pos") + 1).alias("step"), "visit.passage_id", "visit.action_time", "visit.monitor_id", "visit.date")


def tracks(p: DataFrame, timed: bool = False, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per car: its monitors (or (monitor, time) visits) in time order, repeats kept, dated by the last passage.

    Visits are sorted per chunk, where copies of a passage collapse, and the
    per-car step only orders the chunks and concatenates them. The track of one
    car is one value, so its size is bounded by that car's passages.
    -> car, date, track
    """
    visits = F.array_sort(F.collect_set(F.struct("action_time", "passage_id", "monitor_id")))
    last = F.max(F.struct("action_time", "passage_id", "date"))
    rows = p.where(F.col("car").isNotNull()).withColumn("chunk", chunk_of(F.col("action_time"), chunk_seconds))
    seg = rows.groupBy("car", "chunk").agg(visits.alias("seg"), last.alias("last"))
    if timed:
        seen = lambda x: F.struct(x["monitor_id"].alias("monitor_id"), x["action_time"].alias("action_time"))
    else:
        seen = lambda x: x["monitor_id"]
    seg = seg.select("car", "chunk", F.transform("seg", seen).alias("seg"), "last")
    per_car = seg.groupBy("car").agg(F.array_sort(F.collect_list(F.struct("chunk", "seg"))).alias("segs"), F.max("last").alias("last"))
    return per_car.select("car", F.col("last.date").alias("date"), F.flatten(F.transform("segs", lambda s: s["seg"])).alias("track"))


def copresence(p: DataFrame, minutes: int = 5, visits: str = "all") -> DataFrame:
    """Per monitor and ``minutes``-long bucket: every (car, action_time) seen, ordered by time then car.

    ``visits='all'`` lists every passage (a car seen twice is listed twice);
    ``visits='last'`` keeps only each car's latest passage at each monitor, as
    an index keyed by (car, monitor) would. Copies of a passage collapse in the
    per-bucket set, so no separate de-duplication shuffle is needed.
    -> monitor_id, range_time, cars
    """
    rows = p.where(F.col("car").isNotNull())
    if visits == "last":
        # Only (car, action_time) of the latest visit is listed; passages tied on the latest time give the
        # same entry, so the latest time alone (a hash aggregate) identifies it.
        rows = rows.groupBy("car", "monitor_id").agg(F.max("action_time").alias("action_time")).withColumn(
            "passage_id", F.lit(None).cast("long"))
    elif visits != "all":
        raise ValueError(f"visits must be 'all' or 'last', not {visits!r}")
    start = five_minute_start(F.col("action_time"), minutes)
    grouped = rows.groupBy("monitor_id", start.alias("bucket")).agg(
        F.array_sort(F.collect_set(F.struct("action_time", "car", "passage_id"))).alias("v")
    )
    cars = F.transform("v", lambda x: F.struct(x["car"].alias("car"), x["action_time"].alias("action_time")))
    return grouped.select("monitor_id", bucket_label(F.col("bucket"), minutes).alias("range_time"), cars.alias("cars"))
