"""Checkpoint reports over a folder of tables: each function takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import monitors as M
from roadlens.operators import outages as OU
from roadlens.operators import speed as SP
from roadlens.operators.common import unique_passages
from roadlens.sources.tables import Tables

DETAIL_WITH_ID = ["passage_id", "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id"]


def scan_passages(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as stored, schema checked."""
    return Tables(spark, root).passages


def scan_registry(spark: SparkSession, root: str) -> DataFrame:
    """Installed (monitor, camera) pairs, each once."""
    return Tables(spark, root).registry


def monitor_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.monitor_summary(Tables(spark, root).passages)


def registry_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.registry_summary(Tables(spark, root).registry)


def monitor_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.monitor_health(t.passages, t.registry)


def network_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.network_health(t.passages, t.registry)


def network_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Health totals for every load date from the first to the last, days without passages included."""
    t = Tables(spark, root)
    p = t.passages
    span = p.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    health = M.health_by(p, t.registry, days, "date")
    return M.totals(health, ["date"]).select(
        "date",
        "normal_monitor_count",
        "normal_camera_count",
        "abnormal_monitor_count",
        "abnormal_camera_count",
        "abnormal_monitor_camera_infos",
    )


def missing_cameras(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.missing_cameras(t.passages, t.registry)


def top_monitors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return M.top_monitors(M.monitor_health(t.passages, t.registry), n)


def top_monitor_details(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """All passages at the n busiest registered monitors; filtered before de-duplication."""
    t = Tables(spark, root)
    p = t.passages
    top = M.top_monitors(M.monitor_health(p, t.registry), n)
    return unique_passages(M.passages_at(p, top), DETAIL_WITH_ID)


def speed_band(spark: SparkSession, root: str) -> DataFrame:
    u = unique_passages(Tables(spark, root).passages, ["monitor_id", "speed"])
    return SP.with_speed_band(u)


def speed_histogram(spark: SparkSession, root: str) -> DataFrame:
    return SP.speed_histogram(Tables(spark, root).passages)


def top_speeding_monitors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return SP.top_speeding(SP.speed_histogram(Tables(spark, root).passages), n)


def speeding_monitor_passages(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    p = Tables(spark, root).passages
    top = SP.top_speeding(SP.speed_histogram(p), n)
    return unique_passages(M.passages_at(p, top), ["monitor_id", "camera_id", "car", "action_time", "speed"])


def fastest_passages(spark: SparkSession, root: str, n: int = 5, per_monitor: int = 10) -> DataFrame:
    p = Tables(spark, root).passages
    top = SP.top_speeding(SP.speed_histogram(p), n)
    return SP.fastest(M.passages_at(p, top), per_monitor)


def monitor_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Speed quartiles and failed readings per checkpoint and hour of the day, to spot radar faults."""
    return SP.speed_profile(Tables(spark, root).passages)


def camera_outages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken outage of each installed camera: which ones fail, since when and for how long."""
    t = Tables(spark, root)
    return OU.camera_outages(t.passages, t.registry)


# The same queries in SQL (DuckDB dialect, tables registered as views under their names).
# Tests compare each query above with the statement of the same name.

MONITOR_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT passage_id, monitor_id, camera_id, area_id, action_time FROM passages)
SELECT monitor_id,
       arg_max(area_id, (action_time, passage_id)) FILTER (WHERE area_id IS NOT NULL) AS area_id,
       coalesce(list_sort(list_distinct(list(camera_id) FILTER (WHERE camera_id IS NOT NULL))), []) AS camera_ids,
       CAST(len(coalesce(list_distinct(list(camera_id) FILTER (WHERE camera_id IS NOT NULL)), [])) AS INTEGER)
           AS camera_count,
       CAST(count(*) AS BIGINT) AS car_count
FROM u GROUP BY monitor_id
"""

REGISTRY_SUMMARY_SQL = """
SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS camera_ids,
       CAST(count(DISTINCT camera_id) AS INTEGER) AS camera_count
FROM monitor_cameras GROUP BY monitor_id
"""

MONITOR_HEALTH_SQL = """
WITH reg AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS ids FROM monitor_cameras
             GROUP BY monitor_id),
seen AS (SELECT monitor_id, list_distinct(list(camera_id) FILTER (WHERE camera_id IS NOT NULL)) AS ids,
                count(DISTINCT passage_id) AS n
         FROM passages GROUP BY monitor_id),
h AS (SELECT r.monitor_id, r.ids AS reg_ids, s.ids AS seen_ids, s.n,
             CASE WHEN s.monitor_id IS NULL THEN r.ids
                  WHEN len(coalesce(s.ids, [])) = len(r.ids) THEN []
                  ELSE list_sort(list_filter(r.ids, lambda x: NOT list_contains(coalesce(s.ids, []), x))) END AS bad
      FROM reg r LEFT JOIN seen s USING (monitor_id))
SELECT monitor_id,
       (n IS NOT NULL AND len(coalesce(seen_ids, [])) = len(reg_ids)) AS is_normal,
       CAST(len(reg_ids) - len(bad) AS INTEGER) AS normal_cameras,
       CAST(len(bad) AS INTEGER) AS abnormal_cameras,
       bad AS abnormal_ids,
       CAST(coalesce(n, 0) AS BIGINT) AS car_count
FROM h
"""

NETWORK_HEALTH_SQL = f"""
WITH h AS ({MONITOR_HEALTH_SQL})
SELECT CAST(count(*) FILTER (WHERE is_normal) AS BIGINT) AS normal_monitor_count,
       CAST(coalesce(sum(normal_cameras), 0) AS BIGINT) AS normal_camera_count,
       CAST(count(*) FILTER (WHERE NOT is_normal) AS BIGINT) AS abnormal_monitor_count,
       CAST(coalesce(sum(abnormal_cameras), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(map_from_entries(list((monitor_id, abnormal_ids)) FILTER (WHERE NOT is_normal)), MAP {{}})
           AS abnormal_monitor_camera_infos
FROM h
"""

MISSING_CAMERAS_SQL = """
SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras r
WHERE NOT EXISTS (SELECT 1 FROM passages p WHERE p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id)
"""

TOP_MONITORS_SQL = f"""
SELECT monitor_id, car_count FROM ({MONITOR_HEALTH_SQL}) WHERE car_count > 0
ORDER BY car_count DESC, monitor_id LIMIT 5
"""

TOP_MONITOR_DETAILS_SQL = f"""
SELECT DISTINCT passage_id, date, monitor_id, camera_id, car, action_time, speed, road_id FROM passages
WHERE monitor_id IN (SELECT monitor_id FROM ({TOP_MONITORS_SQL}))
"""

SPEED_BAND_SQL = """
SELECT DISTINCT passage_id, monitor_id, speed,
       CASE WHEN speed >= 120 THEN 'high' WHEN speed >= 90 THEN 'medium' WHEN speed >= 60 THEN 'normal'
            WHEN speed >= 0 THEN 'low' END AS speed_band
FROM passages
"""

SPEED_HISTOGRAM_SQL = """
WITH u AS (SELECT DISTINCT passage_id, monitor_id, speed FROM passages)
SELECT monitor_id,
       CAST(count(*) FILTER (WHERE speed >= 0 AND speed < 60) AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE speed >= 120) AS BIGINT) AS high
FROM u GROUP BY monitor_id
"""

TOP_SPEEDING_MONITORS_SQL = f"""
SELECT monitor_id, high, medium, normal, low FROM ({SPEED_HISTOGRAM_SQL})
ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id LIMIT 5
"""

SPEEDING_MONITOR_PASSAGES_SQL = f"""
SELECT DISTINCT passage_id, monitor_id, camera_id, car, action_time, speed FROM passages
WHERE monitor_id IN (SELECT monitor_id FROM ({TOP_SPEEDING_MONITORS_SQL}))
"""

FASTEST_PASSAGES_SQL = f"""
WITH u AS (SELECT DISTINCT passage_id, date, monitor_id, camera_id, car, action_time, speed, road_id FROM passages
           WHERE speed IS NOT NULL
             AND monitor_id IN (SELECT monitor_id FROM ({TOP_SPEEDING_MONITORS_SQL}))),
r AS (SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY speed DESC, passage_id) AS rk FROM u)
SELECT monitor_id, CAST(rk AS INTEGER) AS rank, passage_id, date, camera_id, car, action_time, speed, road_id
FROM r WHERE rk <= 10
"""

NETWORK_HEALTH_DAILY_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM passages),
reg AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS ids FROM monitor_cameras GROUP BY monitor_id),
seen AS (SELECT date, monitor_id, list_distinct(list(camera_id) FILTER (WHERE camera_id IS NOT NULL)) AS ids
         FROM passages GROUP BY date, monitor_id),
h AS (SELECT d.date, r.monitor_id, len(r.ids) AS n_reg,
             CASE WHEN s.monitor_id IS NULL THEN r.ids
                  WHEN len(coalesce(s.ids, [])) = len(r.ids) THEN []
                  ELSE list_sort(list_filter(r.ids, lambda x: NOT list_contains(coalesce(s.ids, []), x))) END AS bad,
             (s.monitor_id IS NOT NULL AND len(coalesce(s.ids, [])) = len(r.ids)) AS ok
      FROM d CROSS JOIN reg r LEFT JOIN seen s ON s.date = d.date AND s.monitor_id = r.monitor_id)
SELECT date, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS normal_monitor_count,
       CAST(coalesce(sum(n_reg - len(bad)), 0) AS BIGINT) AS normal_camera_count,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS abnormal_monitor_count,
       CAST(coalesce(sum(len(bad)), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(map_from_entries(list((monitor_id, bad)) FILTER (WHERE NOT ok)), MAP {}) AS abnormal_monitor_camera_infos
FROM h GROUP BY date
"""

SCAN_PASSAGES_SQL = "SELECT * FROM passages"

SCAN_REGISTRY_SQL = "SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras"

CAMERA_OUTAGES_JOB_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(CAST(min(action_time) AS DATE), CAST(max(action_time) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM passages),
s AS (SELECT DISTINCT monitor_id, camera_id, CAST(action_time AS DATE) AS day FROM passages),
o AS (SELECT c.monitor_id, c.camera_id, d.day FROM (SELECT DISTINCT monitor_id, camera_id FROM monitor_cameras) c CROSS JOIN d
      ANTI JOIN s ON s.monitor_id = c.monitor_id AND s.camera_id = c.camera_id AND s.day = d.day),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY monitor_id, camera_id ORDER BY day) AS INTEGER) AS run FROM o)
SELECT monitor_id, camera_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY monitor_id, camera_id, run
"""
