import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators import sampling as SA
from roadlens.plans import sampling as PS
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("hourly_distinct_cars", PS.HOURLY_DISTINCT_CARS_SQL),
    ("sample_quotas", PS.SAMPLE_QUOTAS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PS, name)(spark, folder), duck(folder), sql)


def test_sample_sizes_equal_quotas(spark, folder):
    sample = PS.stratified_sample(spark, folder)
    quotas = PS.sample_quotas(spark, folder)
    per_hour = sample.groupBy("date_hour").count()
    want = {f"{r['date']}_{r['hour']:02d}": r["quota"] for r in quotas.collect() if r["quota"] > 0}
    got = {r["date_hour"]: r["count"] for r in per_hour.collect()}
    assert got == want
    assert sample.count() == sample.select("car", "date_hour").distinct().count()


def test_sample_cars_were_seen_in_their_hour(spark, folder):
    sample = PS.stratified_sample(spark, folder)
    p = spark.read.parquet(f"{folder}/passages.parquet").select(
        "car", F.date_format("action_time", "yyyy-MM-dd_HH").alias("date_hour"))
    assert sample.join(p, ["car", "date_hour"], "left_anti").count() == 0


def test_same_seed_same_rows_other_seed_other_rows(spark, folder):
    a = sorted(rows_of(PS.stratified_sample(spark, folder, seed=7)))
    b = sorted(rows_of(PS.stratified_sample(spark, folder, seed=7)))
    c = sorted(rows_of(PS.stratified_sample(spark, folder, seed=8)))
    assert a == b and a != c


def test_quota_floor_rules(spark):
    hourly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0, 5), (dt.date(2024, 1, 1), 1, 3), (dt.date(2024, 1, 1), 2, 2)],
        "date date, hour int, cars long")
    assert [r["quota"] for r in SA.quotas(hourly, 5).orderBy("hour").collect()] == [2, 1, 1]
    assert [r["quota"] for r in SA.quotas(hourly, 100).orderBy("hour").collect()] == [5, 3, 2]
    assert SA.quotas(hourly.limit(0), 100).count() == 0


def test_draw_is_roughly_uniform(spark):
    base = dt.datetime(2024, 1, 1, 8)
    rows = [(i, base.date(), "0001", "00001", f"P{i % 10}", base + dt.timedelta(seconds=i), 50, "1", "01") for i in range(40)]
    p = spark.createDataFrame(rows, "passage_id long, date date, monitor_id string, camera_id string, car string, "
                                    "action_time timestamp, speed int, road_id string, area_id string")
    quota = spark.createDataFrame([(base.date(), 8, 10, 3)], "date date, hour int, cars long, quota long")
    hits = {}
    for seed in range(60):
        for r in SA.draw(p, quota, seed).collect():
            hits[r["car"]] = hits.get(r["car"], 0) + 1
    assert sum(hits.values()) == 180
    assert len(hits) == 10 and min(hits.values()) > 4 and max(hits.values()) < 36


def test_details_are_all_passages_of_sampled_cars(spark, folder):
    details = PS.sampled_car_details(spark, folder)
    cars = PS.stratified_sample(spark, folder).select("car").distinct()
    p = spark.read.parquet(f"{folder}/passages.parquet")
    want = p.join(cars, "car", "left_semi").select("passage_id").distinct().count()
    assert details.count() == want == details.select("passage_id").distinct().count()


def test_approx_counts_within_tolerance(spark, folder):
    exact = {(r["date"], r["hour"]): r["cars"] for r in PS.hourly_distinct_cars(spark, folder).collect()}
    approx = {(r["date"], r["hour"]): r["cars"] for r in PS.hourly_distinct_cars_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())


def test_monitor_approx_counts_within_tolerance(spark, folder):
    p = spark.read.parquet(f"{folder}/passages.parquet").where("car is not null")
    exact = {(r["monitor_id"], r["date"]): r["n"] for r in p.groupBy("monitor_id", F.to_date("action_time").alias("date"))
             .agg(F.count_distinct("car").alias("n")).collect()}
    approx = {(r["monitor_id"], r["date"]): r["cars"] for r in PS.monitor_distinct_cars_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
