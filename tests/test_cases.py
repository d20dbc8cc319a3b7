"""Small hand-built cases for the edge rules of the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions.columns import flow_level, speed_band
from roadlens.operators import filters as FL
from roadlens.operators import monitors as M
from roadlens.operators import sampling as SA
from roadlens.operators import speed as SP
from tests.oracle import rows_of

SCHEMA = ("passage_id long, date date, monitor_id string, camera_id string, car string, action_time timestamp, "
          "speed int, road_id string, area_id string")
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def passages(spark, rows):
    """rows: (passage_id, monitor, camera, car, seconds after 08:00, speed, day offset)."""
    data = [(pid, (T0 + dt.timedelta(days=d)).date(), m, c, car, T0 + dt.timedelta(days=d, seconds=s), sp, "1", "01")
            for pid, m, c, car, s, sp, d in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_date_bounds_inclusive_time_bounds_exclusive(spark):
    p = passages(spark, [(1, "m", "c", "A", 0, 50, 0), (2, "m", "c", "A", 0, 50, 2), (3, "m", "c", "A", 0, 50, 1)])
    assert sorted(r["passage_id"] for r in FL.in_dates(p, "2024-01-01", "2024-01-03").collect()) == [1, 2, 3]
    assert sorted(r["passage_id"] for r in FL.in_dates(p, "2024-01-02", "2024-01-02").collect()) == [3]
    exact = FL.at_monitors(p, "2024-01-01 08:00:00", "2024-01-03 08:00:00", ["m"])
    assert [r["passage_id"] for r in exact.collect()] == [3]


def test_band_and_level_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 59, 60, 89, 90, 119, 120, None]], "v int")
    bands = [r[0] for r in df.select(speed_band(F.col("v"))).collect()]
    assert bands == [None, "low", "low", "normal", "normal", "medium", "medium", "high", None]
    df = spark.createDataFrame([(v,) for v in [150, 151, 160, 161, 170, 171]], "v long")
    assert [r[0] for r in df.select(flow_level(F.col("v"))).collect()] == [
        "D LEVEL", "C LEVEL", "C LEVEL", "B LEVEL", "B LEVEL", "A LEVEL"]


def test_health_cases(spark):
    # registered {a,b} at every monitor; seen {a,b}, {a}, {a,c}, {a,b,c}, nothing
    registry = spark.createDataFrame([(m, c) for m in "12345" for c in "ab"] + [("1", "a")], "monitor_id string, camera_id string")
    seen = {"1": "ab", "2": "a", "3": "ac", "4": "abc"}
    pairs = [(m, c) for m, cs in seen.items() for c in cs]
    rows = [(i, m, c, "X", i, 50, 0) for i, (m, c) in enumerate(pairs)]
    h = {r["monitor_id"]: (r["is_normal"], list(r["abnormal_ids"]), r["normal_cameras"], r["abnormal_cameras"])
         for r in M.monitor_health(passages(spark, rows), registry.distinct()).collect()}
    assert h == {
        "1": (True, [], 2, 0),
        "2": (False, ["b"], 1, 1),
        "3": (True, [], 2, 0),
        "4": (False, [], 2, 0),
        "5": (False, ["a", "b"], 0, 2),
    }


def test_speed_ranking_ties_and_short_monitors(spark):
    hist = spark.createDataFrame([("x", 0, 99, 0, 1), ("y", 0, 0, 0, 2), ("a", 0, 0, 0, 2)],
                                 "monitor_id string, low long, normal long, medium long, high long")
    assert [r["monitor_id"] for r in SP.top_speeding(hist, 3).collect()] == ["a", "y", "x"]
    p = passages(spark, [(1, "m", "c", "A", 0, 9, 0), (2, "m", "c", "A", 1, 100, 0), (3, "m", "c", "B", 2, 20, 0),
                         (3, "m", "c", "B", 2, 20, 0), (4, "m", "c", "C", 3, None, 0)])
    got = [(r["rank"], r["speed"]) for r in SP.fastest(p, 10).orderBy("rank").collect()]
    assert got == [(1, 100), (2, 20), (3, 9)]


def test_sample_details_cover_the_whole_range(spark):
    rows = [(i, "m", "c", "A", h * 3600, 50, 0) for i, h in enumerate(range(4))]
    p = passages(spark, rows)
    sample = spark.createDataFrame([("A", T0.date(), "2024-01-01_09"), ("A", T0.date(), "2024-01-01_10")],
                                   "car string, date date, date_hour string")
    assert SA.passages_of(p, sample).count() == 4


@pytest.mark.parametrize("parts", [1, 13])
def test_results_survive_repartitioning(spark, folder, parts):
    p = spark.read.parquet(f"{folder}/passages.parquet")
    reg = spark.read.parquet(f"{folder}/monitor_cameras.parquet")
    base = sorted(rows_of(M.monitor_health(p, reg)))
    assert sorted(rows_of(M.monitor_health(p.repartition(parts), reg.repartition(parts)))) == base
