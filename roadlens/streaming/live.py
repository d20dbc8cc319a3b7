"""Live monitoring: sliding-window speed totals per checkpoint and watchlist alerts.

Window totals use event time (action_time) with windows of 60 s starting every
10 s, so each record lands in six windows. The default keeps every window open
(no record is dropped for lateness) and runs in update mode into a *changelog*
sink: each micro-batch appends the windows it changed, tagged with its batch
id, and the current result is the latest row per (window, monitor). The
changelog is append-only files, so a micro-batch replayed after a failure only
repeats identical rows. ``watermark='1 minute'`` instead drops late records,
frees old state and emits final windows in append mode.

Watchlist alerts re-read the watchlist in every micro-batch (``foreachBatch``)
and alert on a record whose plate was listed at or before the message's
arrival; the watchlist grows with the data, so the join strategy is left to
the planner (a broadcast when it is small).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.sightings import last_seen
from roadlens.sources.tables import read_watchlist_entries
from roadlens.streaming.feed import MESSAGE_KEY, malformed, parse, valid

WINDOW = "60 seconds"
SLIDE = "10 seconds"
TRIGGER = "5 seconds"
ALERT_COLUMNS = [*MESSAGE_KEY, "arrival_time", "car", "monitor_id", "camera_id", "action_time", "speed"]
WINDOW_KEY = ["window_start", "monitor_id"]


def window_totals(records: DataFrame, clock: str = "event", watermark: str | None = None,
                  size: str = WINDOW, slide: str = SLIDE, dedup_within: str | None = None) -> DataFrame:
    """-> window_start, window_end, monitor_id, speed_sum, car_count over a stream of parsed records.

    ``clock='event'`` windows on action_time and counts a repeated message
    (identical value) once; ``clock='arrival'`` windows on the message's
    arrival time and counts every message, as a processing-time job would.

    Without a watermark, repeated messages are recognised for the whole run,
    which keeps every distinct value in state. ``dedup_within`` (for example
    '10 minutes') bounds that state: a copy is recognised when it arrives
    within that time of the original (an arrival-time watermark), and no
    record is dropped for a late action_time.
    """
    if clock == "event":
        t = "action_time"
        if watermark:
            records = records.withWatermark(t, watermark).dropDuplicatesWithinWatermark(["value"])
        elif dedup_within:
            records = records.withWatermark("arrival_time", dedup_within).dropDuplicatesWithinWatermark(["value"])
        else:
            records = records.dropDuplicates(["value"])
    elif clock == "arrival":
        t = "arrival_time"
        if watermark:
            records = records.withWatermark(t, watermark)
    else:
        raise ValueError(f"clock must be 'event' or 'arrival', not {clock!r}")
    agg = records.groupBy(F.window(t, size, slide).alias("w"), "monitor_id").agg(
        F.sum(F.col("speed").cast("long")).alias("speed_sum"), F.count(F.lit(1)).alias("car_count")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "monitor_id", "speed_sum",
        "car_count",
    )


def alerts(batch: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Records whose car equals a plate listed at or before the message's arrival (one row per message)."""
    listed = watchlist.where(F.col("plate").isNotNull()).select(
        F.col("plate").alias("car"), F.col("listed_at")
    )
    hit = batch.where(F.col("car").isNotNull()).join(
        listed, (batch["car"] == listed["car"]) & (listed["listed_at"] <= batch["arrival_time"]), "left_semi"
    )
    return hit.select(*ALERT_COLUMNS)


@dataclass
class LivePaths:
    """Where a live run keeps its outputs and one checkpoint per query."""

    root: str

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def start_changelog(df: DataFrame, paths: LivePaths, name: str, trigger: str | None = TRIGGER) -> StreamingQuery:
    """Update-mode aggregate into an append-only changelog (rows tagged with their batch id)."""
    target = paths.out(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

    w = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint(name))
    return _trigger(w, trigger).start()


def read_changelog(spark: SparkSession, paths: LivePaths, name: str, key=WINDOW_KEY) -> DataFrame:
    """The current rows of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(paths.out(name))
    cols = [c for c in log.columns if c not in (*key, "batch_id")]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])


def start_files(df: DataFrame, paths: LivePaths, name: str, mode: str = "append",
                trigger: str | None = TRIGGER, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append-mode output as Parquet files; the file sink's log makes it exactly-once."""
    w = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", paths.out(name))
        .option("checkpointLocation", paths.checkpoint(name))
        .partitionBy(*partition_by)
    )
    return _trigger(w, trigger).start()


def start_alerts(records: DataFrame, watchlist_path: str, paths: LivePaths, name: str = "alerts",
                 trigger: str | None = TRIGGER) -> StreamingQuery:
    """Watchlist alerts; the list is read again inside every micro-batch, so edits apply from the next batch."""
    target = paths.out(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        watch = read_watchlist_entries(batch.sparkSession, watchlist_path)
        alerts(batch, watch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

    w = records.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(name))
    return _trigger(w, trigger).start()


def read_alerts(spark: SparkSession, paths: LivePaths, name: str = "alerts") -> DataFrame:
    """Alerts once per message: a replayed micro-batch writes identical rows, which ``distinct`` removes."""
    return spark.read.parquet(paths.out(name)).select(*ALERT_COLUMNS).distinct()


def start_last_seen(records: DataFrame, paths: LivePaths, name: str = "last_seen", trigger: str | None = TRIGGER) -> StreamingQuery:
    """Each micro-batch adds the cars it saw, one row a car, to files beside the stored table (see ``sightings``)."""
    target = paths.out(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        last_seen(batch).write.mode("append").parquet(target)

    return _trigger(records.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(name)), trigger).start()


@dataclass
class LiveRun:
    paths: LivePaths
    queries: dict[str, StreamingQuery]

    def await_all(self) -> None:
        for q in self.queries.values():
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()


def start_live(messages: DataFrame, watchlist_path: str, root: str, trigger: str | None = TRIGGER,
               dedup_within: str | None = None) -> LiveRun:
    """Start the live job: window totals, watchlist alerts and the quarantine of malformed messages.

    Each query has its own checkpoint under ``root``; starting again with the
    same ``root`` resumes every query where it stopped, so no message is lost
    or counted twice across a restart. ``trigger=None`` processes what is
    available and stops (for replays and tests). ``dedup_within`` bounds the
    state kept to recognise re-sent messages (see ``window_totals``).
    """
    paths = LivePaths(root)
    parsed = parse(messages)
    records = valid(parsed)
    queries = {
        "congestion": start_changelog(window_totals(records, dedup_within=dedup_within), paths, "congestion", trigger),
        "alerts": start_alerts(records, watchlist_path, paths, "alerts", trigger),
        "malformed": start_files(malformed(parsed), paths, "malformed", "append", trigger),
    }
    return LiveRun(paths, queries)
