"""End-to-end batch jobs, each run from one task row.

A job fetches its task's parameters (the only ``collect`` of a run), filters
the passages to the task's load dates (a predicate pushed into the scan and,
for date-partitioned tables, partition pruning), composes operators into one
Catalyst plan per result table and writes every result table, tagged with the
task id, through a ``ResultStore`` so that a rerun replaces the task's rows.

Small per-monitor aggregates that feed several results are cached once per
run; the fact table itself is never cached, only re-scanned with the columns
each result needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import areas as A
from roadlens.operators import forecast as FC
from roadlens.operators import funnel as FN
from roadlens.operators import monitors as M
from roadlens.operators import prepare as PR
from roadlens.operators import sampling as SA
from roadlens.operators import speed as SP
from roadlens.operators import tasks as TK
from roadlens.operators import tracks as TR
from roadlens.operators import trips as TP
from roadlens.operators.common import in_dates, unique_passages
from roadlens.plans.streams import TOPICS
from roadlens.session import new_run_dir
from roadlens.sinks.console import console_stream, show
from roadlens.sinks.index import INDEX_TABLE, upsert_index
from roadlens.sinks.store import ResultStore
from roadlens.sources.tables import Tables
from roadlens.streaming import feed as FD
from roadlens.streaming import live as LV

DETAIL_WITH_ID = ["passage_id", "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id"]
STATE_COLUMNS = [
    "normal_monitor_count",
    "normal_camera_count",
    "abnormal_monitor_count",
    "abnormal_camera_count",
    "abnormal_monitor_camera_infos",
]


@dataclass
class JobResult:
    """The job's main result and every table it wrote (as read back from the store)."""

    result: DataFrame
    written: dict[str, DataFrame]


def _tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("long").alias("task_id"), *df.columns)


def _task(tables: Tables, task: int | TK.TaskSpec, task_type: str) -> TK.TaskSpec:
    spec = task if isinstance(task, TK.TaskSpec) else TK.fetch(tables.tasks, task)
    task_id = spec.task_id
    if spec.task_type != task_type:
        raise ValueError(f"task {task_id} is a {spec.task_type} task, not {task_type}")
    if spec.start_date is None or spec.end_date is None or spec.start_date > spec.end_date:
        raise ValueError(f"task {task_id} has no valid date range")
    return spec


def _write(store: ResultStore, tables: dict[str, DataFrame], task_id: int) -> dict[str, DataFrame]:
    store.write_all(tables, task_id)
    return {name: store.read(name, task_id) for name in tables}


def monitor_report(tables: Tables, task_id: int | TK.TaskSpec, store: ResultStore) -> JobResult:
    """Health totals, busiest monitors and their passages, fastest passages at the top speeding monitors."""
    spec = _task(tables, task_id, "monitor_report")
    task_id = spec.task_id
    if not spec.top_num or spec.top_num <= 0:
        raise ValueError(f"task {task_id} needs a positive topNum")
    p = in_dates(tables.passages, spec.start_date, spec.end_date)
    stats = SP.monitor_stats(p).cache()
    health = M.monitor_health(p, tables.registry, counts=stats).cache()
    state = _tag(M.totals(health), task_id)
    top = M.top_monitors(health, spec.top_num)
    top_details = unique_passages(M.passages_at(p, top), DETAIL_WITH_ID)
    speeding = SP.top_speeding(stats, 5)
    fastest = SP.fastest(M.passages_at(p, speeding), 10)
    written = _write(
        store,
        {
            "monitor_state": state,
            "topn_monitor_car_count": _tag(top, task_id),
            "topn_monitor_detail_info": _tag(top_details, task_id),
            "top10_speed_detail": _tag(fastest, task_id),
        },
        task_id,
    )
    stats.unpersist()
    health.unpersist()
    result = written["monitor_state"].select(F.col("task_id").cast("long"), *STATE_COLUMNS)
    return JobResult(result, written)


def car_sample(tables: Tables, task_id: int | TK.TaskSpec, store: ResultStore, seed: int = 42) -> JobResult:
    """A seeded, time-stratified sample of cars, all their in-range passages and their tracks."""
    spec = _task(tables, task_id, "car_sample")
    task_id = spec.task_id
    if not spec.extract_num or spec.extract_num <= 0:
        raise ValueError(f"task {task_id} needs a positive extractNum")
    p = in_dates(tables.passages, spec.start_date, spec.end_date).where(F.col("car").isNotNull())
    quota = SA.quotas(SA.hourly_cars(p), spec.extract_num).cache()
    sample = SA.draw(p, quota, seed).cache()
    sampled = SA.passages_of(p, sample)
    details = unique_passages(sampled, DETAIL_WITH_ID).drop("passage_id")
    track = TR.tracks(sampled, timed=True).select("date", "car", "track")
    written = _write(
        store,
        {
            "random_extract_car": _tag(sample.select("car", "date", "date_hour"), task_id),
            "random_extract_car_detail_info": _tag(details, task_id),
            "car_track": _tag(track, task_id),
        },
        task_id,
    )
    quota.unpersist()
    sample.unpersist()
    result = written["random_extract_car"].select(F.col("task_id").cast("long"), "car", "date", "date_hour")
    return JobResult(result, written)


def follow_car_index(tables: Tables, task_id: int | TK.TaskSpec, store: ResultStore) -> JobResult:
    """Timed tracks of every car and the five-minute co-presence index, merged into the stored index."""
    spec = _task(tables, task_id, "follow_car")
    task_id = spec.task_id
    p = in_dates(tables.passages, spec.start_date, spec.end_date)
    index = _tag(TR.copresence(p), task_id)
    track = _tag(TR.tracks(p, timed=True).select("date", "car", "track"), task_id)
    # The task's own rows are stored first, so that they are computed once for the merge and the result.
    written = _write(store, {"car_track": track, "copresence_batch": index}, task_id)
    index = written["copresence_batch"]
    written[INDEX_TABLE] = upsert_index(store, index.drop("task_id"), task_id)
    return JobResult(index, written)


def _shown(result: DataFrame, label: str) -> DataFrame:
    """Print a small result and return it; it is computed once, and both read the written rows."""
    path = new_run_dir(result.sparkSession, label)
    result.write.parquet(path)
    return show(result.sparkSession.read.schema(result.schema).parquet(path))


def top_roads(tables: Tables, task_id: int | TK.TaskSpec, areas: DataFrame, n: int = 3, echo: bool = True) -> JobResult:
    """The ``n`` busiest roads of each named area with per-monitor counts and a flow grade; shown on the console."""
    spec = _task(tables, task_id, "top_roads")
    task_id = spec.task_id
    p = in_dates(tables.passages, spec.start_date, spec.end_date).where(F.col("road_id").isNotNull())
    named = A.with_area(p.select("passage_id", "area_id", "road_id", "monitor_id"), areas, "inner")
    result = A.top_roads(A.road_flow(named), n)
    if echo:
        result = _shown(result, "top_roads")
    return JobResult(result, {})


def route_funnel(tables: Tables, task_id: int | TK.TaskSpec, echo: bool = True) -> JobResult:
    """Prefix occurrence counts and step conversion along the task's route; shown on the console."""
    spec = _task(tables, task_id, "route_funnel")
    task_id = spec.task_id
    if not spec.road_flow:
        raise ValueError(f"task {task_id} lists no roadFlow checkpoints")
    p = in_dates(tables.passages, spec.start_date, spec.end_date)
    result = FN.with_rates(FN.route_counts(p, spec.road_flow)).select("step", "prefix", "matches", "rate")
    if echo:
        result = _shown(result, "route_funnel")
    return JobResult(result, {})


def passage_ingest(spark: SparkSession, raw: DataFrame, store: ResultStore) -> JobResult:
    """Type the landing lines into a date-partitioned passages table and quarantine the rest.

    Typing is a per-line projection with no shuffle, so the log is scanned once
    per output rather than cached: a cached copy of a whole day's landing log
    would cost more memory and disk than a second scan.
    """
    typed, rejects = PR.normalize(raw)
    # Rows of a date meet in few tasks, however large the log, and a large date is split.
    store.write(typed.hint("rebalance", "date"), "passages", partition_by=["date"])
    store.write(rejects, "passage_rejects")
    stored = store.read("passages").select(*PR.TYPED_COLUMNS)
    return JobResult(stored, {"passages": stored, "passage_rejects": store.read("passage_rejects")})


def monitor_report_tasks(tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runnable monitor_report tasks (task_id, start_date, end_date) and skipped ones (task_id, reason)."""
    d = TK.validity(tasks).where(F.col("task_type") == "monitor_report")
    ok = F.col("json_ok") & F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (
        F.col("start_date") <= F.col("end_date")
    )
    runnable = d.where(ok).select("task_id", "start_date", "end_date")
    skipped = d.where(~F.coalesce(ok, F.lit(False))).select("task_id", "reason")
    return runnable, skipped


def all_monitor_states(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Health totals for every runnable monitor_report task in one pass over the passages.

    Passages are reduced once to seen-camera sets per (load date, monitor). Health
    is computed once per distinct date range, however many tasks ask for it, from
    an equi-join on date with the exploded ranges; tasks then look up their range.
    -> (states: task_id + totals, skipped: task_id, reason)
    """
    runnable, skipped = monitor_report_tasks(tables.tasks)
    lo, hi = runnable.agg(F.min("start_date"), F.max("end_date")).first()
    empty = tables.spark.createDataFrame(
        [], "task_id long, normal_monitor_count long, normal_camera_count long, abnormal_monitor_count long, "
            "abnormal_camera_count long, abnormal_monitor_camera_infos map<string,array<string>>")
    if lo is None:
        return empty, skipped
    p = in_dates(tables.passages, lo, hi)
    daily = M.seen_cameras(p, ["date", "monitor_id"])
    span = ["start_date", "end_date"]
    ranges = runnable.select(*span).distinct()
    per_range = (
        daily.join(ranges.select("*", F.explode(F.sequence(*span)).alias("date")), "date")
        .groupBy(*span, "monitor_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("seen_ids"))).alias("seen_ids"))
    )
    every_range = ranges.select(F.collect_list(F.struct(*span))).scalar()
    reg = M.registry_summary(tables.registry).select("*", F.inline(every_range))
    health = M.health_rules(reg, per_range, ["monitor_id", *span])
    states = runnable.join(M.totals(health, span), span).select(F.col("task_id").cast("long"), *STATE_COLUMNS)
    return states, skipped


# Entry points over a folder of tables. Written tables go to a fresh run folder
# under the session's shared checkpoint root.


def _store(spark: SparkSession, label: str) -> ResultStore:
    return ResultStore(spark, new_run_dir(spark, label))


def _first_valid(tables: Tables, task_type: str) -> TK.TaskSpec:
    return TK.first_task(tables.tasks, task_type, valid=True)


def monitor_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monitor_report(t, _first_valid(t, "monitor_report"), _store(spark, "monitor_report")).result


def car_sample_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    t = Tables(spark, root)
    return car_sample(t, _first_valid(t, "car_sample"), _store(spark, "car_sample"), seed).result


def follow_car_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return follow_car_index(t, _first_valid(t, "follow_car"), _store(spark, "follow_car")).result


def top_roads_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_roads(t, _first_valid(t, "top_roads"), t.areas).result


def route_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_funnel(t, _first_valid(t, "route_funnel")).result


def passage_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return passage_ingest(spark, t.passage_log, _store(spark, "passage_ingest")).result


def trip_flows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every trip as table car_trips, then count trips by first and last checkpoint."""
    store = _store(spark, "trip_flows")
    store.write(TP.trips(Tables(spark, root).passages), "car_trips")
    return TP.trip_flows(store.read("car_trips"))


def flow_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecast for the day after the last one as table flow_forecast; return that for the last day beside what came."""
    store = _store(spark, "flow_forecast")
    store.write(FC.hourly_flow(Tables(spark, root).passages), "hourly_flow")
    flow = store.read("hourly_flow")
    last = flow.agg(F.max("day")).first()[0]
    if last is None:
        return FC.forecast_check(flow, date.min)
    store.write(FC.flow_forecast(flow, last + timedelta(days=1)), "flow_forecast")
    return FC.forecast_check(flow, last)


def all_tasks_monitor_state(spark: SparkSession, root: str) -> DataFrame:
    states, _ = all_monitor_states(Tables(spark, root))
    return states


def skipped_monitor_tasks(spark: SparkSession, root: str) -> DataFrame:
    return monitor_report_tasks(Tables(spark, root).tasks)[1]


def sink_results(spark: SparkSession, root: str) -> DataFrame:
    """Store the busiest monitors of the first monitor_report task twice; the second write replaces the first."""
    t = Tables(spark, root)
    spec = TK.first_task(t.tasks, "monitor_report", valid=True)
    p = in_dates(t.passages, spec.start_date, spec.end_date)
    top = _tag(M.top_monitors(M.monitor_health(p, t.registry), spec.top_num), spec.task_id)
    store = _store(spark, "sink_results")
    store.write(top, "topn_monitor_car_count", spec.task_id)
    store.write(top, "topn_monitor_car_count", spec.task_id)
    return store.read("topn_monitor_car_count").select(F.col("task_id").cast("long"), "monitor_id", "car_count")


def sink_upsert_index(spark: SparkSession, root: str, task_id: int = 1, stored_until: str = "2024-03-15",
                      new_from: str = "2024-03-14") -> DataFrame:
    """Build an index over early load dates, then merge an overlapping later batch into it."""
    p = Tables(spark, root).passages
    store = _store(spark, "sink_upsert_index")
    upsert_index(store, TR.copresence(p.where(F.col("date") <= F.lit(stored_until).cast("date"))), task_id)
    merged = upsert_index(store, TR.copresence(p.where(F.col("date") >= F.lit(new_from).cast("date"))), task_id)
    return merged.select(F.col("task_id").cast("long"), "monitor_id", "range_time", "cars")


def sink_console(spark: SparkSession, root: str) -> DataFrame:
    """Print the live feed's window totals, then the busiest roads of each area; return the roads."""
    t = Tables(spark, root)
    records = FD.valid(FD.parse(FD.subscribe(spark, TOPICS, t.feed_glob)))
    console_stream(LV.window_totals(records), new_run_dir(spark, "sink_console"), trigger_seconds=None).awaitTermination()
    return _shown(A.top_roads(A.road_flow(t.passages)), "sink_console")


# The same queries in SQL (DuckDB dialect). A task's parameter is the first element of
# its JSON array, trimmed; dates must be yyyy-MM-dd.

_DATE_PARAM = (
    "CASE WHEN regexp_full_match(trim(json_extract_string(task_param, '$.{k}[0]')), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    " THEN TRY_CAST(trim(json_extract_string(task_param, '$.{k}[0]')) AS DATE) END"
)
_INT_PARAM = (
    "CASE WHEN regexp_full_match(trim(json_extract_string(task_param, '$.{k}[0]')), '[+-]?[0-9]+')"
    " THEN TRY_CAST(trim(json_extract_string(task_param, '$.{k}[0]')) AS INTEGER) END"
)

TASK_VIEW_SQL = f"""
SELECT task_id, task_type, {_DATE_PARAM.format(k='startDate')} AS s, {_DATE_PARAM.format(k='endDate')} AS e,
       {_INT_PARAM.format(k='topNum')} AS top_num, {_INT_PARAM.format(k='extractNum')} AS extract_num,
       trim(json_extract_string(task_param, '$.roadFlow[0]')) AS road_flow
FROM tasks WHERE json_valid(task_param) AND starts_with(ltrim(task_param), '{{')
"""


def _first_valid_sql(task_type: str, extra: str = "") -> str:
    return (f"SELECT * FROM ({TASK_VIEW_SQL}) WHERE task_type = '{task_type}' AND s IS NOT NULL AND e IS NOT NULL "
            f"AND s <= e {extra} ORDER BY task_id LIMIT 1")


def _health_totals_sql(passages: str, keys: str = "") -> str:
    return f"""
WITH reg AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS ids FROM monitor_cameras GROUP BY monitor_id),
seen AS (SELECT monitor_id, list_distinct(list(camera_id) FILTER (WHERE camera_id IS NOT NULL)) AS ids
         FROM ({passages}) GROUP BY monitor_id),
h AS (SELECT r.monitor_id, len(r.ids) AS n_reg,
             CASE WHEN s.monitor_id IS NULL THEN r.ids
                  WHEN len(coalesce(s.ids, [])) = len(r.ids) THEN []
                  ELSE list_sort(list_filter(r.ids, lambda x: NOT list_contains(coalesce(s.ids, []), x))) END AS bad,
             (s.monitor_id IS NOT NULL AND len(coalesce(s.ids, [])) = len(r.ids)) AS ok
      FROM reg r LEFT JOIN seen s USING (monitor_id))
SELECT {keys} CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS normal_monitor_count,
       CAST(coalesce(sum(n_reg - len(bad)), 0) AS BIGINT) AS normal_camera_count,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS abnormal_monitor_count,
       CAST(coalesce(sum(len(bad)), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(map_from_entries(list((monitor_id, bad)) FILTER (WHERE NOT ok)), MAP {{}}) AS abnormal_monitor_camera_infos
FROM h
"""


_REPORT_TASK = _first_valid_sql("monitor_report", "AND top_num > 0")

MONITOR_REPORT_JOB_SQL = f"""
SELECT (SELECT task_id FROM ({_REPORT_TASK})) AS task_id, *
FROM ({_health_totals_sql(f"SELECT * FROM passages WHERE date BETWEEN (SELECT s FROM ({_REPORT_TASK})) "
                          f"AND (SELECT e FROM ({_REPORT_TASK}))")})
"""

SINK_RESULTS_SQL = f"""
WITH p AS (SELECT DISTINCT passage_id, monitor_id FROM passages
           WHERE date BETWEEN (SELECT s FROM ({_REPORT_TASK})) AND (SELECT e FROM ({_REPORT_TASK}))),
c AS (SELECT monitor_id, count(*) AS n FROM p GROUP BY monitor_id)
SELECT CAST((SELECT task_id FROM ({_REPORT_TASK})) AS BIGINT) AS task_id, monitor_id, CAST(n AS BIGINT) AS car_count
FROM c WHERE monitor_id IN (SELECT monitor_id FROM monitor_cameras)
ORDER BY n DESC, monitor_id LIMIT (SELECT top_num FROM ({_REPORT_TASK}))
"""

_ROADS_TASK = _first_valid_sql("top_roads")

TOP_ROADS_JOB_SQL = f"""
WITH a AS (SELECT CASE WHEN length(area_id) < 2 THEN lpad(area_id, 2, '0') ELSE area_id END AS area_id FROM area_info),
u AS (SELECT DISTINCT passage_id, CASE WHEN length(area_id) < 2 THEN lpad(area_id, 2, '0') ELSE area_id END AS area_id,
             road_id, monitor_id
      FROM passages WHERE road_id IS NOT NULL
        AND date BETWEEN (SELECT s FROM ({_ROADS_TASK})) AND (SELECT e FROM ({_ROADS_TASK}))),
m AS (SELECT area_id, road_id, monitor_id, count(*) AS n FROM u WHERE area_id IN (SELECT area_id FROM a)
      GROUP BY area_id, road_id, monitor_id),
f AS (SELECT area_id, road_id, CAST(sum(n) AS BIGINT) AS car_count,
             map_from_entries(list((monitor_id, CAST(n AS BIGINT)))) AS monitor_infos FROM m GROUP BY area_id, road_id),
r AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY car_count DESC, road_id) AS rn FROM f)
SELECT area_id, road_id, car_count, monitor_infos,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM r WHERE rn <= 3
"""

ALL_TASKS_MONITOR_STATE_SQL = f"""
WITH tk AS (SELECT task_id, s, e FROM ({TASK_VIEW_SQL}) WHERE task_type = 'monitor_report' AND s IS NOT NULL
            AND e IS NOT NULL AND s <= e),
reg AS (SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS ids FROM monitor_cameras GROUP BY monitor_id),
seen AS (SELECT tk.task_id, p.monitor_id,
                list_distinct(list(p.camera_id) FILTER (WHERE p.camera_id IS NOT NULL)) AS ids
         FROM tk JOIN passages p ON p.date BETWEEN tk.s AND tk.e GROUP BY tk.task_id, p.monitor_id),
h AS (SELECT tk.task_id, r.monitor_id, len(r.ids) AS n_reg,
             CASE WHEN s.monitor_id IS NULL THEN r.ids
                  WHEN len(coalesce(s.ids, [])) = len(r.ids) THEN []
                  ELSE list_sort(list_filter(r.ids, lambda x: NOT list_contains(coalesce(s.ids, []), x))) END AS bad,
             (s.monitor_id IS NOT NULL AND len(coalesce(s.ids, [])) = len(r.ids)) AS ok
      FROM tk CROSS JOIN reg r LEFT JOIN seen s ON s.task_id = tk.task_id AND s.monitor_id = r.monitor_id)
SELECT CAST(task_id AS BIGINT) AS task_id, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS normal_monitor_count,
       CAST(coalesce(sum(n_reg - len(bad)), 0) AS BIGINT) AS normal_camera_count,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS abnormal_monitor_count,
       CAST(coalesce(sum(len(bad)), 0) AS BIGINT) AS abnormal_camera_count,
       coalesce(map_from_entries(list((monitor_id, bad)) FILTER (WHERE NOT ok)), MAP {{}}) AS abnormal_monitor_camera_infos
FROM h GROUP BY task_id
"""

_FUNNEL_TASK = _first_valid_sql("route_funnel", "AND len(list_filter(string_split(road_flow, ','), lambda x: trim(x) <> '')) > 0")

ROUTE_FUNNEL_JOB_SQL = """
WITH r AS (SELECT list_filter(list_transform(string_split(road_flow, ','), lambda x: trim(x)), lambda x: x <> '') AS route,
                  s, e FROM ({task})),
t AS (SELECT car, list(monitor_id ORDER BY action_time, passage_id) AS track
      FROM (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages
            WHERE car IS NOT NULL AND date BETWEEN (SELECT s FROM r) AND (SELECT e FROM r)) GROUP BY car),
st AS (SELECT i AS step, list_slice(route, 1, i) AS pre FROM r, range(1, len(route) + 1) g(i)),
m AS (SELECT step, sum(len(list_filter(range(1, len(track) + 1), lambda j: list_slice(track, j, j + step - 1) = pre)))
             AS n FROM t, st GROUP BY step),
c AS (SELECT CAST(st.step AS INTEGER) AS step, array_to_string(st.pre, ',') AS prefix,
             CAST(coalesce(m.n, 0) AS BIGINT) AS matches FROM st LEFT JOIN m USING (step)),
l AS (SELECT *, lag(matches) OVER (ORDER BY step) AS prev FROM c)
SELECT step, prefix, matches,
       CASE WHEN prev > 0 THEN CAST((200 * matches + prev) // (2 * prev) AS DOUBLE) / 100 END AS rate
FROM l
""".format(task=_FUNNEL_TASK)

_FOLLOW_TASK = _first_valid_sql("follow_car")

FOLLOW_CAR_INDEX_JOB_SQL = f"""
WITH u AS (SELECT DISTINCT passage_id, car, monitor_id, action_time FROM passages
           WHERE car IS NOT NULL AND date BETWEEN (SELECT s FROM ({_FOLLOW_TASK})) AND (SELECT e FROM ({_FOLLOW_TASK})))
SELECT CAST((SELECT task_id FROM ({_FOLLOW_TASK})) AS BIGINT) AS task_id, monitor_id,
       strftime(time_bucket(INTERVAL 5 MINUTE, action_time), '%Y-%m-%d %H:%M') || '~'
           || strftime(time_bucket(INTERVAL 5 MINUTE, action_time) + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       list({{'car': car, 'action_time': action_time}} ORDER BY action_time, car, passage_id) AS cars
FROM u GROUP BY monitor_id, time_bucket(INTERVAL 5 MINUTE, action_time)
"""

SINK_UPSERT_INDEX_SQL = """
WITH u AS (SELECT DISTINCT monitor_id, car, action_time FROM passages
           WHERE car IS NOT NULL AND (date <= DATE '2024-03-15' OR date >= DATE '2024-03-14'))
SELECT CAST(1 AS BIGINT) AS task_id, monitor_id,
       strftime(time_bucket(INTERVAL 5 MINUTE, action_time), '%Y-%m-%d %H:%M') || '~'
           || strftime(time_bucket(INTERVAL 5 MINUTE, action_time) + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       list({'car': car, 'action_time': action_time} ORDER BY action_time, car) AS cars
FROM u GROUP BY monitor_id, time_bucket(INTERVAL 5 MINUTE, action_time)
"""
