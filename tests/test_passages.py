import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators import congestion as CG
from roadlens.operators import prepare as PR
from roadlens.plans import passages as PP
from tests.oracle import assert_same, duck
from tests.test_cases import passages as made

CASES = [
    ("filter_dates", PP.FILTER_DATES_SQL),
    ("filter_time_monitors", PP.FILTER_TIME_MONITORS_SQL),
    ("project_details", PP.PROJECT_DETAILS_SQL),
    ("scan_watchlist", PP.SCAN_WATCHLIST_SQL),
    ("watchlist_history_hits", PP.WATCHLIST_HISTORY_HITS_SQL),
    ("batch_congestion", PP.BATCH_CONGESTION_SQL),
    ("normalize_passages", PP.NORMALIZE_PASSAGES_SQL),
    ("filter_cars", PP.FILTER_CARS_SQL),
    ("task_params", PP.TASK_PARAMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PP, name)(spark, folder), duck(folder), sql)


def test_normalize_rules(spark):
    # made-up landing lines covering each rejection rule
    rows = [
        (1, "2024-03-01", "7", "123", "京A00001", "2024-03-01 08:00:00", "87", "3", "5"),
        (2, "2024-03-01", "0001", "00001", "X", "2024-03-01 24:10:00", "87", "3", "05"),
        (3, "2024-03-01", "0001", "00001", "X", "2024-03-01 08:00:00", "x", "3", "05"),
        (4, "2024-03-01", "0001", "00001", "X", "2024-03-01 08:00:00", " 87", "3", "05"),
        (5, "", "12345", "", "", "2024-03-01 08:00:00", "", "", ""),
        (6, "2024-13-01", "0001", "00001", "X", "2024-03-01 08:00:00", "-1", "3", "05"),
        (7, None, "0001", "00001", "x ", "", "5", "3", None),
    ]
    raw = spark.createDataFrame(rows, "log_id long, date string, monitor_id string, camera_id string, car string, "
                                      "action_time string, speed string, road_id string, area_id string")
    typed, rejects = PR.normalize(raw)
    t = {r["log_id"]: r for r in typed.collect()}
    assert sorted(t) == [1, 5]
    assert (t[1]["monitor_id"], t[1]["camera_id"], t[1]["area_id"], t[1]["speed"]) == ("0007", "00123", "05", 87)
    assert (t[5]["monitor_id"], t[5]["camera_id"], t[5]["car"], t[5]["speed"], t[5]["date"]) == ("12345", None, None, None, None)
    assert t[1]["action_time"] == dt.datetime(2024, 3, 1, 8, 0, 0)
    assert sorted(r["log_id"] for r in rejects.collect()) == [2, 3, 4, 6, 7]
    assert all(r["reason"] for r in rejects.collect())


def test_window_totals_six_windows(spark):
    p = spark.createDataFrame([(1, dt.date(2024, 1, 1), "m", "c", "car", dt.datetime(2024, 1, 1, 0, 0, 35), 40, "1", "01")],
                              "passage_id long, date date, monitor_id string, camera_id string, car string, "
                              "action_time timestamp, speed int, road_id string, area_id string")
    got = sorted((r["window_start"].second, r["window_start"].minute, r["car_count"], r["speed_sum"])
                 for r in CG.window_totals(p).collect())
    assert len(got) == 6 and all(r[2] == 1 and r[3] == 40 for r in got)


def test_window_totals_shuffle_passages_and_no_windows(spark):
    # Made-up passages: id, checkpoint, camera, plate, second, speed, hour; one of them twice.
    rows = [(i, "m", "c", "X", i * i % 997, i % 90 or None, 0) for i in range(200)]
    p = made(spark, [*rows, rows[7]])
    want = {}
    for _, _, _, _, second, speed, _ in rows:
        for k in range(6):
            total = want.setdefault((second // 10 - k) * 10, [0, 0])
            total[0] += speed or 0
            total[1] += 1
    first = p.agg(F.min(F.unix_seconds("action_time"))).first()[0] - min(r[4] for r in rows)
    for chunk in (10, 30, 3600):
        totals = CG.window_totals(p, chunk_seconds=chunk)
        assert {r["s"] - first: [r["speed_sum"], r["car_count"]] for r in totals.withColumn("s", F.unix_seconds("window_start")).collect()} == want
        assert totals._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 0


def test_missing_watchlist_is_an_error(spark, tmp_path):
    from roadlens.sources.tables import read_watchlist

    with pytest.raises(FileNotFoundError):
        read_watchlist(spark, str(tmp_path / "no_such_list.parquet"))


def test_accepted_and_rejected_lines_partition_the_log(spark, folder):
    accepted = {r["log_id"] for r in PP.normalize_passages(spark, folder).select("log_id").collect()}
    rejected = {r["log_id"]: r["reason"] for r in PP.normalize_rejects(spark, folder).collect()}
    every = {r["log_id"] for r in spark.read.parquet(f"{folder}/passage_log.parquet").select("log_id").collect()}
    assert accepted | set(rejected) == every and not accepted & set(rejected)
    assert all(rejected.values())
