"""Filters, projections, landing-line typing, task checks and history searches over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import congestion as CG
from roadlens.operators import filters as FL
from roadlens.operators import prepare as PR
from roadlens.operators import tasks as TK
from roadlens.operators.common import unique_passages
from roadlens.sources.tables import Tables, read_watchlist, watchlist_plates

FILTER_START = "2024-03-05"
FILTER_END = "2024-03-20"
WINDOW_START = "2024-03-10 07:00:00"
WINDOW_END = "2024-03-10 09:00:00"
WINDOW_MONITORS = ("0007", "0001", "0002", "0003")


def filter_dates(spark: SparkSession, root: str, start: str = FILTER_START, end: str = FILTER_END) -> DataFrame:
    return FL.in_dates(Tables(spark, root).passages, start, end)


def filter_cars(spark: SparkSession, root: str, start: str = FILTER_START, end: str = FILTER_END) -> DataFrame:
    """Passages in range of the plates listed by the first task (by id) that lists plates."""
    t = Tables(spark, root)
    cars = TK.first_task(t.tasks, require="cars").cars
    return FL.for_cars(t.passages, start, end, cars)


def filter_time_monitors(
    spark: SparkSession, root: str, start: str = WINDOW_START, end: str = WINDOW_END, monitors=WINDOW_MONITORS
) -> DataFrame:
    return FL.at_monitors(Tables(spark, root).passages, start, end, monitors)


def project_details(spark: SparkSession, root: str) -> DataFrame:
    return FL.details(Tables(spark, root).passages)


def normalize_passages(spark: SparkSession, root: str) -> DataFrame:
    typed, _ = PR.normalize(Tables(spark, root).passage_log)
    return typed


def normalize_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = PR.normalize(Tables(spark, root).passage_log)
    return rejects


def task_params(spark: SparkSession, root: str) -> DataFrame:
    return TK.task_params(Tables(spark, root).tasks)


def validate_tasks(spark: SparkSession, root: str) -> DataFrame:
    return TK.validity(Tables(spark, root).tasks).select("task_id", "task_type", "valid", "reason")


def scan_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plates of the watchlist exactly as written; a missing list is an error."""
    t = Tables(spark, root)
    return read_watchlist(spark, t.path("watchlist"))


def watchlist_history_hits(spark: SparkSession, root: str) -> DataFrame:
    """Stored passages of watchlisted plates; the semi-join runs before the de-duplication.

    The watchlist grows with the data, so no broadcast is forced: AQE picks a
    broadcast from its runtime size when it is small.
    """
    t = Tables(spark, root)
    plates = watchlist_plates(t.watchlist_entries).withColumnRenamed("plate", "car")
    hits = t.passages.join(plates, "car", "left_semi")
    return unique_passages(hits, ["car", "monitor_id", "camera_id", "action_time", "speed"])


def batch_congestion(spark: SparkSession, root: str) -> DataFrame:
    return CG.window_totals(Tables(spark, root).passages)


def fast_passage_traffic(spark: SparkSession, root: str) -> DataFrame:
    """How busy the checkpoint was just before each fast passage, to tell speeding on an empty road from speeding in traffic."""
    return CG.traffic_before(Tables(spark, root).passages)


# The same queries in SQL (DuckDB dialect).

FILTER_DATES_SQL = "SELECT * FROM passages WHERE date BETWEEN DATE '2024-03-05' AND DATE '2024-03-20'"

FILTER_TIME_MONITORS_SQL = """
SELECT * FROM passages
WHERE action_time > TIMESTAMPTZ '2024-03-10 07:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-10 09:00:00+00'
  AND monitor_id IN ('0007', '0001', '0002', '0003')
"""

PROJECT_DETAILS_SQL = "SELECT date, monitor_id, camera_id, car, action_time, speed, road_id FROM passages"

SCAN_WATCHLIST_SQL = "SELECT DISTINCT plate FROM watchlist WHERE plate IS NOT NULL AND plate <> ''"

WATCHLIST_HISTORY_HITS_SQL = """
SELECT DISTINCT passage_id, car, monitor_id, camera_id, action_time, speed FROM passages
WHERE car IN (SELECT plate FROM watchlist WHERE plate IS NOT NULL AND plate <> '')
"""

BATCH_CONGESTION_SQL = """
WITH u AS (SELECT DISTINCT passage_id, monitor_id, action_time, speed FROM passages),
w AS (SELECT u.*, k FROM u, range(6) t(k))
SELECT to_timestamp((floor(epoch(action_time) / 10) - k) * 10) AS window_start,
       to_timestamp((floor(epoch(action_time) / 10) - k) * 10 + 60) AS window_end,
       monitor_id, CAST(coalesce(sum(speed), 0) AS BIGINT) AS speed_sum, CAST(count(*) AS BIGINT) AS car_count
FROM w GROUP BY 1, 2, 3
"""

NORMALIZE_PASSAGES_SQL = """
WITH e AS (SELECT log_id, nullif(date, '') AS d, nullif(monitor_id, '') AS m, nullif(camera_id, '') AS c,
                  nullif(car, '') AS car, nullif(action_time, '') AS t, nullif(speed, '') AS s,
                  nullif(road_id, '') AS road_id, nullif(area_id, '') AS a FROM passage_log),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts,
                CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS dd,
                CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS sp FROM e)
SELECT log_id, dd AS date,
       CASE WHEN length(m) < 4 THEN lpad(m, 4, '0') ELSE m END AS monitor_id,
       CASE WHEN length(c) < 5 THEN lpad(c, 5, '0') ELSE c END AS camera_id,
       car, ts AS action_time, sp AS speed, road_id,
       CASE WHEN length(a) < 2 THEN lpad(a, 2, '0') ELSE a END AS area_id
FROM p WHERE ts IS NOT NULL AND (s IS NULL OR sp IS NOT NULL) AND (d IS NULL OR dd IS NOT NULL)
"""

PASSAGE_INGEST_JOB_SQL = NORMALIZE_PASSAGES_SQL

FILTER_CARS_SQL = """
WITH t AS (SELECT task_id, list_filter(list_transform(string_split(trim(json_extract_string(task_param, '$.cars[0]')), ','),
                                                     lambda x: trim(x)), lambda x: x <> '') AS cars
           FROM tasks WHERE json_valid(task_param)),
c AS (SELECT cars FROM t WHERE len(cars) > 0 ORDER BY task_id LIMIT 1)
SELECT * FROM passages
WHERE date BETWEEN DATE '2024-03-05' AND DATE '2024-03-20' AND list_contains((SELECT cars FROM c), car)
"""

_DATE = ("CASE WHEN regexp_full_match(trim(json_extract_string(task_param, '$.{k}[0]')), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
         " THEN TRY_CAST(trim(json_extract_string(task_param, '$.{k}[0]')) AS DATE) END")
_INT = ("CASE WHEN regexp_full_match(trim(json_extract_string(task_param, '$.{k}[0]')), '[+-]?[0-9]+')"
        " THEN TRY_CAST(trim(json_extract_string(task_param, '$.{k}[0]')) AS INTEGER) END")
_LIST = ("list_filter(list_transform(string_split(trim(json_extract_string(task_param, '$.{k}[0]')), ','),"
         " lambda x: trim(x)), lambda x: x <> '')")

TASK_PARAMS_SQL = f"""
WITH v AS (SELECT task_id, task_type, CASE WHEN json_valid(task_param) THEN task_param END AS task_param FROM tasks)
SELECT task_id, task_type, {_DATE.format(k='startDate')} AS start_date, {_DATE.format(k='endDate')} AS end_date,
       {_INT.format(k='topNum')} AS top_num, {_INT.format(k='extractNum')} AS extract_num,
       {_LIST.format(k='roadFlow')} AS road_flow, {_LIST.format(k='cars')} AS cars,
       trim(json_extract_string(task_param, '$.areaName[0]')) AS area_name
FROM v
"""

FAST_PASSAGE_TRAFFIC_SQL = f"""
WITH w AS ({BATCH_CONGESTION_SQL}),
f AS (SELECT DISTINCT passage_id, monitor_id, car, action_time, speed FROM passages WHERE speed >= 120)
SELECT f.passage_id, f.monitor_id, f.car, f.action_time, f.speed, w.window_end, w.speed_sum, w.car_count
FROM f ASOF LEFT JOIN w ON f.monitor_id = w.monitor_id AND f.action_time >= w.window_end
"""
