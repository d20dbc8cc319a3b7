"""Track, co-presence, gap, time-key and route-funnel reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import (
    DAY_KEY_FORMAT,
    MINUTE_KEY_FORMAT,
    bucket_label,
    date_hour,
    five_minute_start,
)
from roadlens.operators import follow as FO
from roadlens.operators import funnel as FN
from roadlens.operators import routes as RO
from roadlens.operators import tasks as TK
from roadlens.operators import tracks as TR
from roadlens.operators import trips as TP
from roadlens.operators.common import unique_passages
from roadlens.sources.tables import Tables


def car_tracks(spark: SparkSession, root: str) -> DataFrame:
    return TR.tracks(Tables(spark, root).passages)


def car_tracks_timed(spark: SparkSession, root: str) -> DataFrame:
    return TR.tracks(Tables(spark, root).passages, timed=True)


def track_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every car's track as rows, for tracks of any length."""
    return TR.track_steps(Tables(spark, root).passages).select("car", "step", "passage_id", "monitor_id", "action_time")


def section_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical travel time between checkpoints passed in succession, by hour of the day."""
    return TP.travel_times(Tables(spark, root).passages)


def cloned_plates_job(spark: SparkSession, root: str) -> DataFrame:
    """Plates seen at two checkpoints almost at once, a sign that two cars carry them."""
    return TP.cloned_plates(Tables(spark, root).passages)


def copresence_index(spark: SparkSession, root: str) -> DataFrame:
    return TR.copresence(Tables(spark, root).passages)


def copresence_index_last_visit(spark: SparkSession, root: str) -> DataFrame:
    return TR.copresence(Tables(spark, root).passages, visits="last")


def follow_car_candidates(spark: SparkSession, root: str, within_seconds: int = 300, min_monitors: int = 3) -> DataFrame:
    """Followers of the cars listed by the first valid follow_car task, over that task's load dates."""
    t = Tables(spark, root)
    spec = TK.first_task(t.tasks, "follow_car", require="cars", valid=True)
    p = t.passages.where(F.col("date").between(F.lit(spec.start_date), F.lit(spec.end_date)))
    return FO.follow_candidates(p, spec.cars, within_seconds, min_monitors)


def passage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return TR.passage_gaps(Tables(spark, root).passages)


def time_keys(spark: SparkSession, root: str) -> DataFrame:
    u = unique_passages(Tables(spark, root).passages, ["action_time"])
    t = F.col("action_time")
    return u.select(
        "passage_id",
        date_hour(t).alias("date_hour"),
        bucket_label(five_minute_start(t)).alias("range_time"),
        F.date_format(t, DAY_KEY_FORMAT).alias("day_key"),
        F.date_format(t, MINUTE_KEY_FORMAT).alias("minute_key"),
    )


def funnel_route(tables: Tables) -> list[str]:
    """The route of the first route_funnel task (by id) that lists checkpoints."""
    return TK.first_task(tables.tasks, "route_funnel", require="road_flow").road_flow


def route_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FN.route_matches(t.passages, funnel_route(t))


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FN.route_counts(t.passages, funnel_route(t))


def route_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FN.conversion(FN.route_counts(t.passages, funnel_route(t)))


def frequent_routes_job(spark: SparkSession, root: str) -> DataFrame:
    """Routes of any length that at least one in a hundred cars has driven."""
    return RO.frequent_routes(Tables(spark, root).passages)


# The same queries in SQL (DuckDB dialect).

CAR_TRACKS_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time, date FROM passages WHERE car IS NOT NULL)
SELECT car, arg_max(date, (action_time, passage_id)) AS date,
       list(monitor_id ORDER BY action_time, passage_id) AS track
FROM u GROUP BY car
"""

CAR_TRACKS_TIMED_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time, date FROM passages WHERE car IS NOT NULL)
SELECT car, arg_max(date, (action_time, passage_id)) AS date,
       list({'monitor_id': monitor_id, 'action_time': action_time} ORDER BY action_time, passage_id) AS track
FROM u GROUP BY car
"""

_BUCKET = "time_bucket(INTERVAL 5 MINUTE, action_time)"
_LABEL = ("strftime({b}, '%Y-%m-%d %H:%M') || '~' || strftime({b} + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M')")

COPRESENCE_INDEX_SQL = f"""
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL)
SELECT monitor_id, {_LABEL.format(b=_BUCKET)} AS range_time,
       list({{'car': car, 'action_time': action_time}} ORDER BY action_time, car, passage_id) AS cars
FROM u GROUP BY monitor_id, {_BUCKET}
"""

COPRESENCE_INDEX_LAST_VISIT_SQL = f"""
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL),
l AS (SELECT car, monitor_id, arg_max(action_time, (action_time, passage_id)) AS action_time,
             max(passage_id) AS pid FROM u GROUP BY car, monitor_id)
SELECT monitor_id, {_LABEL.format(b=_BUCKET)} AS range_time,
       list({{'car': car, 'action_time': action_time}} ORDER BY action_time, car) AS cars
FROM l GROUP BY monitor_id, {_BUCKET}
"""

PASSAGE_GAPS_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL)
SELECT passage_id, car, monitor_id, action_time,
       lag(monitor_id) OVER w AS prev_monitor_id,
       CAST(date_diff('second', lag(action_time) OVER w, action_time) AS BIGINT) AS gap_seconds
FROM u WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id)
"""

TIME_KEYS_SQL = f"""
SELECT DISTINCT passage_id, strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
       {_LABEL.format(b=_BUCKET)} AS range_time,
       strftime(action_time, '%Y%m%d') AS day_key, strftime(action_time, '%Y%m%d%H%M') AS minute_key
FROM passages
"""

_ROUTE_SQL = """
SELECT route FROM (
    SELECT task_id, list_filter(list_transform(string_split(trim(json_extract_string(task_param, '$.roadFlow[0]')), ','),
                                           lambda x: trim(x)), lambda x: x <> '') AS route
    FROM tasks WHERE task_type = 'route_funnel' AND json_valid(task_param))
WHERE len(route) > 0 ORDER BY task_id LIMIT 1
"""

_ROUTE_MATCHES_SQL = """
WITH r AS ({route}),
t AS (SELECT car, list(monitor_id ORDER BY action_time, passage_id) AS track
      FROM (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages
            WHERE car IS NOT NULL {where}) GROUP BY car),
s AS (SELECT i AS step, list_slice(route, 1, i) AS pre FROM r, range(1, len(route) + 1) g(i))
SELECT car, CAST(step AS INTEGER) AS step, array_to_string(pre, ',') AS prefix,
       CAST(len(list_filter(range(1, len(track) + 1), lambda j: list_slice(track, j, j + step - 1) = pre)) AS BIGINT)
           AS matches
FROM t, s
"""

ROUTE_MATCHES_SQL = _ROUTE_MATCHES_SQL.format(route=_ROUTE_SQL, where="")

ROUTE_COUNTS_SQL = f"""
WITH r AS ({_ROUTE_SQL}),
s AS (SELECT CAST(i AS INTEGER) AS step, array_to_string(list_slice(route, 1, i), ',') AS prefix
      FROM r, range(1, len(route) + 1) g(i)),
m AS (SELECT step, sum(matches) AS n FROM ({ROUTE_MATCHES_SQL}) GROUP BY step)
SELECT s.step, s.prefix, CAST(coalesce(m.n, 0) AS BIGINT) AS matches FROM s LEFT JOIN m USING (step)
"""

ROUTE_CONVERSION_SQL = f"""
WITH c AS ({ROUTE_COUNTS_SQL}),
l AS (SELECT step, prefix, matches, lag(matches) OVER (ORDER BY step) AS prev FROM c)
SELECT step, prefix, CAST((200 * matches + prev) // (2 * prev) AS DOUBLE) / 100 AS rate FROM l WHERE prev > 0
"""

TRACK_STEPS_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL)
SELECT car, row_number() OVER (PARTITION BY car ORDER BY action_time, passage_id) AS step, passage_id, monitor_id, action_time FROM u
"""

_LEGS = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car <> '未识别'),
l AS (SELECT *, lag(monitor_id) OVER w AS prev_monitor, lag(action_time) OVER w AS prev_time
      FROM u WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id))
"""

SECTION_TRAVEL_TIMES_SQL = f"""
{_LEGS},
j AS (SELECT prev_monitor AS a, monitor_id AS b, CAST(hour(prev_time) AS INTEGER) AS h, (epoch_us(action_time) - epoch_us(prev_time)) // 1000000 AS s
      FROM l WHERE prev_monitor <> monitor_id AND action_time - prev_time <= INTERVAL 30 MINUTE),
r AS (SELECT *, cume_dist() OVER (PARTITION BY a, b, h ORDER BY s) AS share FROM j)
SELECT a AS from_monitor_id, b AS to_monitor_id, h AS hour, count(*) AS journeys, min(s) FILTER (WHERE share >= 0.5) AS median_seconds
FROM r GROUP BY a, b, h
"""

CLONED_PLATES_JOB_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car <> '未识别')
SELECT a.car, a.passage_id AS first_passage_id, a.monitor_id AS first_monitor_id, a.action_time AS first_time,
       b.passage_id AS second_passage_id, b.monitor_id AS second_monitor_id, b.action_time AS second_time
FROM u a JOIN u b ON a.car = b.car AND a.monitor_id <> b.monitor_id AND (a.action_time, a.passage_id) < (b.action_time, b.passage_id)
                  AND b.action_time - a.action_time < INTERVAL 10 SECOND
"""

TRIP_FLOWS_JOB_SQL = f"""
{_LEGS},
n AS (SELECT *, sum(CASE WHEN prev_time IS NULL OR action_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY car ORDER BY action_time, passage_id) AS trip FROM l),
t AS (SELECT car, arg_min(monitor_id, (action_time, passage_id)) AS o, arg_max(monitor_id, (action_time, passage_id)) AS d,
             epoch_us(max(action_time)) - epoch_us(min(action_time)) AS us FROM n GROUP BY car, trip HAVING count(*) > 1)
SELECT o AS origin, d AS destination, count(*) AS trips, count(DISTINCT car) AS cars, CAST(sum(us) AS DOUBLE) / count(*) / 1000000 AS avg_seconds
FROM t GROUP BY o, d
"""

FREQUENT_ROUTES_JOB_SQL = """
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages WHERE car IS NOT NULL AND car <> '未识别'),
s AS (SELECT *, lag(action_time) OVER (PARTITION BY car ORDER BY action_time, passage_id) AS before FROM u),
n AS (SELECT *, count(*) FILTER (action_time > before + INTERVAL 30 MINUTE) OVER (PARTITION BY car ORDER BY action_time, passage_id) AS trip FROM s),
t AS (SELECT car, list(monitor_id ORDER BY action_time, passage_id) AS m FROM n GROUP BY car, trip),
a AS (SELECT car, m, unnest(range(1, len(m))) AS i FROM t),
r AS (SELECT car, array_to_string(m[i : j], ',') AS route FROM (SELECT car, m, i, unnest(range(i + 1, len(m) + 1)) AS j FROM a))
SELECT route, count(DISTINCT car) AS cars, count(*) AS occurrences FROM r GROUP BY route
HAVING 100 * count(DISTINCT car) >= (SELECT count(DISTINCT car) FROM u)
"""
