import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators import follow as FO
from roadlens.plans import jobs as J
from roadlens.plans import passages as PP
from roadlens.sinks.index import merge_index
from tests.oracle import assert_same, duck, rows_of


def index_rows(spark, rows):
    data = [(1, m, rt, [(c, dt.datetime(2024, 1, 1, 0, 0, s)) for c, s in cars]) for m, rt, cars in rows]
    return spark.createDataFrame(data, "task_id long, monitor_id string, range_time string, "
                                       "cars array<struct<car:string,action_time:timestamp>>")


def test_merge_index_unions_and_deduplicates(spark):
    old = index_rows(spark, [("m", "b1", [("A", 5), ("B", 1)]), ("m", "b2", [("C", 2), ("C", 2)])])
    new = index_rows(spark, [("m", "b1", [("A", 5), ("D", 3)]), ("n", "b1", [("E", 0)])])
    got = {(r["monitor_id"], r["range_time"]): [(c["car"], c["action_time"].second) for c in r["cars"]]
           for r in merge_index(old, new).collect()}
    assert got == {("m", "b1"): [("B", 1), ("D", 3), ("A", 5)], ("m", "b2"): [("C", 2)], ("n", "b1"): [("E", 0)]}


def test_sink_upsert_index_covers_both_ranges(spark, folder):
    merged = J.sink_upsert_index(spark, folder)
    p = spark.read.parquet(f"{folder}/passages.parquet").where("car is not null")
    want = p.select("monitor_id", "car", "action_time").distinct().count()
    got = merged.select("monitor_id", F.explode("cars").alias("c")).select("monitor_id", "c.car", "c.action_time")
    assert got.count() == want


def test_sink_results_rerun_replaces(spark, folder):
    got = J.sink_results(spark, folder)
    assert got.count() == got.select("monitor_id").distinct().count() > 0


def test_route_funnel_job_consistent(spark, folder):
    got = J.route_funnel_job(spark, folder).orderBy("step").collect()
    assert got[0]["rate"] is None
    for a, b in zip(got, got[1:]):
        assert b["matches"] <= a["matches"]
        if a["matches"]:
            assert abs(b["rate"] - b["matches"] / a["matches"]) <= 0.005 + 1e-9


def test_ingest_matches_normalize(spark, folder):
    assert sorted(rows_of(J.passage_ingest_job(spark, folder))) == sorted(rows_of(PP.normalize_passages(spark, folder)))


def test_follow_candidates_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 8)
    # made-up passages: F follows T through three checkpoints a minute behind; X meets T once; U is an unread plate
    rows = []
    for i, m in enumerate(["a", "b", "c", "d"]):
        rows.append(("T", m, i * 600))
        rows.append(("F", m, i * 600 + 60))
        rows.append(("U", m, i * 600 + 30))
    rows += [("X", "a", 100), ("X", "b", 5000), ("F", "a", 60)]
    data = [(k, base.date(), m, "c", car, base + dt.timedelta(seconds=s), 50, "1", "01") for k, (car, m, s) in enumerate(rows)]
    p = spark.createDataFrame(data, "passage_id long, date date, monitor_id string, camera_id string, car string, "
                                    "action_time timestamp, speed int, road_id string, area_id string")
    got = {(r["car"], r["follower"]): r["shared_monitors"] for r in FO.follow_candidates(p, ["T"], 300, 3, "U").collect()}
    brute = {}
    for car, m, s in rows:
        if car in ("T", "U"):
            continue
        for tc, tm, ts in rows:
            if tc == "T" and tm == m and abs(ts - s) <= 300:
                brute.setdefault(car, set()).add(m)
    assert got == {("T", c): len(ms) for c, ms in brute.items() if len(ms) >= 3}


@pytest.mark.parametrize("name", ["monitor_report_job", "sink_results", "top_roads_job", "all_tasks_monitor_state",
                                  "route_funnel_job", "follow_car_index_job", "sink_upsert_index"])
def test_jobs_match_sql(spark, folder, name):
    assert_same(getattr(J, name)(spark, folder), duck(folder), getattr(J, f"{name.upper()}_SQL"))


def test_skipped_tasks_are_reported(spark, tmp_path):
    # made-up task rows: one runnable, three that cannot run
    rows = [
        (1, "monitor_report", '{"startDate": ["2024-03-01"], "endDate": ["2024-03-02"], "topNum": ["5"]}'),
        (2, "monitor_report", '{"startDate": ["2024-03-05"], "endDate": ["2024-03-01"]}'),
        (3, "monitor_report", '{"startDate": ["2024-03-05"'),
        (4, "monitor_report", None),
        (5, "car_sample", '{"startDate": ["2024-03-01"], "endDate": ["2024-03-02"], "extractNum": ["5"]}'),
    ]
    tasks = spark.createDataFrame(
        [(i, f"t{i}", "x", None, None, ty, "new", js) for i, ty, js in rows],
        "task_id long, task_name string, create_time string, start_time string, finish_time string, "
        "task_type string, task_status string, task_param string")
    runnable, skipped = J.monitor_report_tasks(tasks)
    assert [r["task_id"] for r in runnable.collect()] == [1]
    got = {r["task_id"]: r["reason"] for r in skipped.collect()}
    assert set(got) == {2, 3, 4} and all(got.values())


def test_shown_results_are_computed_once(spark, folder):
    for job in (J.top_roads_job, J.route_funnel_job, J.sink_console):
        assert not any("passages" in f for f in job(spark, folder).inputFiles())
