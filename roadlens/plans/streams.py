"""Streaming reports over a folder of tables: the message log is replayed as a stream.

Each function runs its streaming query to completion (``availableNow``) into a
fresh folder under the session's shared checkpoint root and returns the
sink's final contents as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import sightings as SI
from roadlens.schema import FACT_FIELDS
from roadlens.session import new_run_dir
from roadlens.sinks.store import ResultStore
from roadlens.sources.tables import Tables
from roadlens.streaming import feed as FD
from roadlens.streaming import journeys as JO
from roadlens.streaming import live as LV

TOPICS = "checkpoint_feed_north,checkpoint_feed_south"


def _messages(spark: SparkSession, root: str, topics: str = TOPICS) -> DataFrame:
    return FD.subscribe(spark, topics, Tables(spark, root).feed_glob)


def _paths(spark: SparkSession, label: str) -> LV.LivePaths:
    return LV.LivePaths(new_run_dir(spark, label))


def stream_source(spark: SparkSession, root: str, topics: str = TOPICS) -> DataFrame:
    paths = _paths(spark, "stream_source")
    out = _messages(spark, root, topics).select("topic", "kafka_partition", "msg_offset", "value")
    LV.start_files(out, paths, "messages", trigger=None).awaitTermination()
    return spark.read.parquet(paths.out("messages"))


def stream_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of valid messages; malformed ones are set aside by a second query into their own folder."""
    paths = _paths(spark, "stream_parse")
    parsed = FD.parse(_messages(spark, root))
    q1 = LV.start_files(FD.valid(parsed).select(*FD.PARSED_COLUMNS), paths, "records", trigger=None)
    q2 = LV.start_files(FD.malformed(parsed), paths, "malformed", trigger=None)
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(paths.out("records")).select(*FD.PARSED_COLUMNS)


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages that can't be read as passages, with a reason, so that faulty senders can be found."""
    paths = _paths(spark, "stream_rejects")
    rejects = FD.malformed(FD.parse(_messages(spark, root)))
    LV.start_files(rejects, paths, "malformed", trigger=None).awaitTermination()
    return spark.read.schema(rejects.schema).parquet(paths.out("malformed"))


def feed_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the feed as typed passages by date, each message text once; malformed messages are set aside.

    A text that came before is recognised by its digest, which keeps the state
    small, however late it comes again. Both queries resume from their checkpoints.
    """
    paths = _paths(spark, "feed_archive")
    parsed = FD.parse(_messages(spark, root))
    once = FD.valid(parsed).withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"]).select(*FACT_FIELDS)
    archive = LV.start_files(once, paths, "passages", trigger=None, partition_by=("date",))
    rejects = LV.start_files(FD.malformed(parsed), paths, "malformed", trigger=None)
    archive.awaitTermination()
    rejects.awaitTermination()
    return spark.read.schema(once.schema).parquet(paths.out("passages")).select(*FACT_FIELDS)


def _congestion(spark: SparkSession, root: str, label: str, **kw) -> DataFrame:
    paths = _paths(spark, label)
    records = FD.valid(FD.parse(_messages(spark, root)))
    LV.start_changelog(LV.window_totals(records, **kw), paths, "congestion", trigger=None).awaitTermination()
    return LV.read_changelog(spark, paths, "congestion").select(
        "window_start", "window_end", "monitor_id", "speed_sum", "car_count")


def stream_congestion(spark: SparkSession, root: str) -> DataFrame:
    return _congestion(spark, root, "stream_congestion")


def stream_congestion_arrival(spark: SparkSession, root: str) -> DataFrame:
    return _congestion(spark, root, "stream_congestion_arrival", clock="arrival")


def stream_congestion_watermarked(spark: SparkSession, root: str, watermark: str = "1 minute") -> DataFrame:
    """Final windows only: late records beyond the watermark are dropped and old state is freed."""
    paths = _paths(spark, "stream_congestion_watermarked")
    records = FD.valid(FD.parse(_messages(spark, root)))
    LV.start_files(LV.window_totals(records, watermark=watermark), paths, "congestion", trigger=None).awaitTermination()
    return spark.read.parquet(paths.out("congestion"))


def stream_watchlist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    paths = _paths(spark, "stream_watchlist")
    records = FD.valid(FD.parse(_messages(spark, root)))
    LV.start_alerts(records, t.path("watchlist"), paths, trigger=None).awaitTermination()
    return LV.read_alerts(spark, paths)


def live_monitoring_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole live job replayed over the message log; returns the final window totals."""
    t = Tables(spark, root)
    run = LV.start_live(_messages(spark, root), t.path("watchlist"), new_run_dir(spark, "live_monitoring"), trigger=None)
    run.await_all()
    return LV.read_changelog(spark, run.paths, "congestion").select(
        "window_start", "window_end", "monitor_id", "speed_sum", "car_count")


def live_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow every car's trip on the feed and report it once it has ended."""
    return run_trips(_messages(spark, root), _paths(spark, "live_trips"))


def run_trips(messages: DataFrame, paths: LV.LivePaths) -> DataFrame:
    """Take in what the feed has, going on from the checkpoint in ``paths``; all trips reported so far."""
    trips = JO.ended_trips(FD.valid(FD.parse(messages)))
    LV.start_files(trips, paths, "trips", trigger=None).awaitTermination()
    return messages.sparkSession.read.schema(trips.schema).parquet(paths.out("trips"))


def live_cloned_plates_job(spark: SparkSession, root: str) -> DataFrame:
    """Report plates that the feed shows at two checkpoints almost at once."""
    return run_cloned_plates(_messages(spark, root), _messages(spark, root), _paths(spark, "live_cloned_plates"))


def run_cloned_plates(messages: DataFrame, again: DataFrame, paths: LV.LivePaths) -> DataFrame:
    """Take in what the feed, read twice, has, going on from the checkpoint in ``paths``; all pairs reported so far."""
    pairs = JO.cloned_plates(*[FD.valid(FD.parse(m)) for m in (messages, again)])
    LV.start_files(pairs, paths, "pairs", trigger=None).awaitTermination()
    return messages.sparkSession.read.schema(pairs.schema).parquet(paths.out("pairs"))


def last_seen_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep a table of where each car was last seen, from the stored passages and then the feed."""
    return run_last_seen(_messages(spark, root), Tables(spark, root).passages, _paths(spark, "last_seen"))


def run_last_seen(messages: DataFrame, passages: DataFrame, paths: LV.LivePaths) -> DataFrame:
    """Take in what the feed has, going on from the checkpoint in ``paths``; the whole table as it stands then.

    The first run starts the table from ``passages``. The feed's batches are
    merged into its next version at the end of a run; a batch that is written
    again after a failure, or merged twice, changes nothing.
    """
    spark = messages.sparkSession
    store = ResultStore(spark, f"{paths.root}/store")
    if not store.exists("last_seen"):
        store.write(SI.last_seen(passages), "last_seen")
    table = store.read("last_seen")
    # An empty feed brings no batch, so the folder is made here.
    table.limit(0).write.mode("append").parquet(paths.out("last_seen"))
    LV.start_last_seen(FD.valid(FD.parse(messages)), paths, trigger=None).awaitTermination()
    seen = spark.read.schema(table.schema).parquet(paths.out("last_seen"))
    store.write(SI.merge_last_seen(table.unionByName(seen)), "last_seen")
    return store.read("last_seen").select("car", "last.monitor_id", "last.camera_id", "last.action_time", "first_time")


def intercept_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each watchlisted car on the feed was last seen, and where it will most likely pass next."""
    return SI.intercept_points(stream_watchlist(spark, root), SI.next_checkpoints(Tables(spark, root).passages))


# The same queries in SQL (DuckDB dialect) over the message table read as a whole.

_PARSED_SQL = r"""
WITH m AS (SELECT topic, kafka_partition, msg_offset, arrival_time, value, string_split(value, chr(9)) AS f
           FROM feed_messages WHERE value IS NOT NULL),
p AS (SELECT *, CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS t,
                CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS sp
      FROM m WHERE len(f) = 8)
SELECT msg_offset, topic, kafka_partition, arrival_time, value,
       CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE)
       END AS date,
       nullif(f[2], '') AS monitor_id, nullif(f[3], '') AS camera_id, nullif(f[4], '') AS car, t AS action_time,
       sp AS speed, nullif(f[7], '') AS road_id, nullif(f[8], '') AS area_id
FROM p WHERE t IS NOT NULL AND sp IS NOT NULL
"""

STREAM_SOURCE_SQL = "SELECT topic, kafka_partition, msg_offset, value FROM feed_messages"

STREAM_PARSE_SQL = f"""
SELECT msg_offset, topic, kafka_partition, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM ({_PARSED_SQL})
"""

_WINDOWS_SQL = """
WITH w AS (SELECT r.*, k FROM ({rows}) r, range(6) t(k))
SELECT to_timestamp((floor(epoch({t}) / 10) - k) * 10) AS window_start,
       to_timestamp((floor(epoch({t}) / 10) - k) * 10 + 60) AS window_end,
       monitor_id, CAST(sum(speed) AS BIGINT) AS speed_sum, CAST(count(*) AS BIGINT) AS car_count
FROM w GROUP BY 1, 2, 3
"""

STREAM_CONGESTION_SQL = _WINDOWS_SQL.format(
    rows=f"SELECT DISTINCT value, monitor_id, action_time, speed FROM ({_PARSED_SQL})", t="action_time")

LIVE_MONITORING_JOB_SQL = STREAM_CONGESTION_SQL

STREAM_CONGESTION_ARRIVAL_SQL = _WINDOWS_SQL.format(
    rows=f"SELECT monitor_id, arrival_time, speed FROM ({_PARSED_SQL})", t="arrival_time")

STREAM_WATCHLIST_SQL = f"""
SELECT topic, kafka_partition, msg_offset, arrival_time, car, monitor_id, camera_id, action_time, speed
FROM ({_PARSED_SQL}) r
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.plate = r.car AND w.listed_at <= r.arrival_time)
"""

FEED_ARCHIVE_JOB_SQL = f"""
SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM (SELECT DISTINCT value, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM ({_PARSED_SQL}))
"""

LIVE_TRIPS_JOB_SQL = f"""
WITH r AS (SELECT DISTINCT value, car, monitor_id, action_time FROM ({_PARSED_SQL}) WHERE car IS NOT NULL AND car <> '未识别'),
s AS (SELECT *, lag(action_time) OVER (PARTITION BY car ORDER BY action_time) AS before FROM r),
n AS (SELECT *, count(*) FILTER (before IS NULL OR action_time > before + INTERVAL 30 MINUTE)
             OVER (PARTITION BY car ORDER BY action_time) AS trip FROM s),
t AS (SELECT car, min(action_time) AS first_time, max(action_time) AS last_time,
             arg_min(monitor_id, (action_time, monitor_id)) AS first_monitor_id,
             arg_max(monitor_id, (action_time, monitor_id)) AS last_monitor_id, count(*) AS passages
      FROM n GROUP BY car, trip)
SELECT * FROM t WHERE last_time <= (SELECT max(action_time) FROM r) - INTERVAL 90 MINUTE
"""

LIVE_CLONED_PLATES_JOB_SQL = f"""
WITH r AS (SELECT DISTINCT car, monitor_id, action_time FROM ({_PARSED_SQL})
           WHERE car IS NOT NULL AND car <> '未识别' AND monitor_id IS NOT NULL)
SELECT a.car, a.monitor_id AS first_monitor_id, a.action_time AS first_time,
       b.monitor_id AS second_monitor_id, b.action_time AS second_time
FROM r a JOIN r b ON a.car = b.car AND a.monitor_id <> b.monitor_id AND (a.action_time, a.monitor_id) < (b.action_time, b.monitor_id)
  AND b.action_time < a.action_time + INTERVAL 10 SECOND
"""

LAST_SEEN_JOB_SQL = f"""
WITH s AS (SELECT car, monitor_id, camera_id, action_time FROM passages
           UNION ALL SELECT car, monitor_id, camera_id, action_time FROM ({_PARSED_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY car ORDER BY action_time DESC, monitor_id DESC NULLS LAST, camera_id DESC NULLS LAST) AS place,
             min(action_time) OVER (PARTITION BY car) AS first_time
      FROM s WHERE car IS NOT NULL AND car <> '未识别')
SELECT car, monitor_id, camera_id, action_time, first_time FROM r WHERE place = 1
"""

INTERCEPT_POINTS_JOB_SQL = f"""
WITH a AS ({STREAM_WATCHLIST_SQL}),
seen AS (SELECT car, arg_max(monitor_id, (action_time, monitor_id)) AS seen_monitor_id, max(action_time) AS seen_time FROM a GROUP BY car),
u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL AND car <> '未识别'),
g AS (SELECT lag(monitor_id) OVER w AS f, monitor_id AS t, epoch_us(action_time) - epoch_us(lag(action_time) OVER w) AS took
      FROM u WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id)),
j AS (SELECT f, t, count(*) AS n, CAST(quantile_disc(CAST(ceil(took / 1e6) AS BIGINT), 0.5) AS BIGINT) AS median_seconds
      FROM g WHERE f <> t AND took <= 1800000000 GROUP BY f, t),
r AS (SELECT *, n / sum(n) OVER (PARTITION BY f) AS share, row_number() OVER (PARTITION BY f ORDER BY n DESC, t) AS rank FROM j)
SELECT car, seen_monitor_id, seen_time, CAST(rank AS INTEGER) AS rank, t AS next_monitor_id, share, median_seconds
FROM seen JOIN r ON f = seen_monitor_id WHERE rank <= 3
"""
