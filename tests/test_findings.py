"""Camera outages, cars in ranges of dates, shared routes and the traffic before fast passages."""

import datetime as dt

import pytest

from roadlens.operators import congestion as CG
from roadlens.operators import forecast as FC
from roadlens.operators import outages as OU
from roadlens.operators import routes as RO
from roadlens.operators import visitors as VI
from roadlens.plans import jobs, monitors, passages, sampling, tracks
from tests.oracle import assert_same, duck, rows_of, sql_rows
from tests.test_cases import passages as made


@pytest.mark.parametrize("fn, sql", [
    (monitors.camera_outages_job, monitors.CAMERA_OUTAGES_JOB_SQL),
    (passages.fast_passage_traffic, passages.FAST_PASSAGE_TRAFFIC_SQL),
    (tracks.frequent_routes_job, tracks.FREQUENT_ROUTES_JOB_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), duck(folder), sql)


def test_ranges_of_dates_are_close_to_exact(spark, folder):
    got = sampling.date_range_cars(spark, folder)
    want = {r[:2]: r[2] for r in sql_rows(duck(folder), sampling.DATE_RANGE_CARS_SQL, got.schema)}
    found = {r[:2]: r[2] for r in rows_of(got)}
    assert set(found) == set(want)
    assert all(abs(found[r] - n) <= 0.02 * n for r, n in want.items())


def test_a_date_without_plates_has_no_cars(spark):
    day = lambda d: dt.date(2024, 3, d)
    p = spark.createDataFrame([(day(1), None), (day(2), "A"), (day(2), "A"), (day(4), "A"), (day(4), "B")], "date date, car string")
    got = {(r["start_date"].day, r["end_date"].day): r["cars"] for r in VI.range_cars(VI.daily_cars(p)).collect()}
    assert got == {(1, 1): 0, (1, 2): 1, (1, 4): 2, (2, 2): 1, (2, 4): 2, (4, 4): 2}
    assert VI.range_cars(VI.daily_cars(p.where("false"))).count() == 0


def test_outages_run_on_across_the_end_of_a_month(spark):
    at = lambda month, day: dt.datetime(2024, month, day, 23, 59)
    p = spark.createDataFrame([("1", "a", at(2, 27)), ("1", "a", at(3, 2)), ("1", "b", at(3, 4)), ("2", "a", at(2, 28)), (None, None, at(3, 1))],
                              "monitor_id string, camera_id string, action_time timestamp")
    registry = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b")], "monitor_id string, camera_id string")
    got = sorted((r["monitor_id"], str(r["first_day"]), str(r["last_day"]), r["days"]) for r in OU.camera_outages(p, registry).collect())
    assert got == [("1", "2024-02-28", "2024-03-01", 3), ("1", "2024-03-03", "2024-03-04", 2), ("2", "2024-02-27", "2024-03-04", 7)]
    assert OU.camera_outages(p.where("false"), registry).count() == 0


def test_routes_end_at_pauses_and_may_overlap(spark):
    # id, checkpoint, camera, car, seconds, speed, day
    track = [("a", 0), ("a", 60), ("a", 120), ("b", 180), ("c", 180 + 1801), ("b", 4000)]
    rows = [(i, m, "c", "X", s, 50, 0) for i, (m, s) in enumerate(track)] + [(10, "a", "c", "未识别", 0, 50, 0), (11, "z", "c", "未识别", 1, 50, 0)]
    got = {r["route"]: (r["cars"], r["occurrences"]) for r in RO.frequent_routes(made(spark, rows)).collect()}
    assert got == {"a,a": (1, 2), "a,b": (1, 1), "a,a,a": (1, 1), "a,a,b": (1, 1), "a,a,a,b": (1, 1)}
    assert RO.frequent_routes(made(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("chunk", [10, 3600])
def test_traffic_comes_from_the_last_window_that_ended(spark, chunk):
    rows = [(1, "m", "c", "X", 5, 50, 0), (2, "m", "c", "Y", 60, 130, 0), (3, "m", "c", None, 59, 120, 0), (4, "m", "c", "Z", 9000, 140, 0), (5, "n", "c", "Z", 9000, 119, 0)]
    got = {r["passage_id"]: (r["speed_sum"], r["car_count"]) for r in CG.traffic_before(made(spark, rows), chunk_seconds=chunk).collect()}
    # The last window before passage 4 began at second 60.
    assert got == {2: (170, 2), 3: (50, 1), 4: (130, 1)}


def test_traffic_makes_no_windows_that_no_fast_passage_needs(spark):
    # A made-up passage; it is repeated only for the hours before and the slots at an hour's end.
    plan = CG.traffic_before(made(spark, [(1, "m", "c", "X", 5, 130, 0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 0 and plan.count("Aggregate") == 1


def test_forecast_beats_the_day_before(spark, folder):
    got = {(r["monitor_id"], r["hour"]): r for r in jobs.flow_forecast_job(spark, folder).collect()}
    con = duck(folder)
    counts = dict(((m, h, d), n) for m, h, d, n in con.execute("""
        SELECT monitor_id, hour(action_time), date_diff('day', CAST(action_time AS DATE), (SELECT CAST(max(action_time) AS DATE) FROM passages)), count(DISTINCT passage_id)
        FROM passages GROUP BY ALL""").fetchall())
    assert set(got) == {(m, h) for m, _, _ in counts for h in range(24)}
    assert all(r["actual"] == counts.get((*k, 0), 0) and r["forecast"] >= 0 for k, r in got.items())
    missed = sum((r["forecast"] - r["actual"]) ** 2 for r in got.values())
    assert missed <= 0.7 * sum((counts.get((*k, 1), 0) - r["actual"]) ** 2 for k, r in got.items())


def test_forecast_follows_the_day_of_the_week_and_no_later_day(spark):
    # Five passages an hour on workdays, one at weekends; the last day is a Monday.
    day = lambda i: dt.date(2024, 3, 4) + dt.timedelta(days=i)
    rows = [("m", day(i), h, 1 if i % 7 > 4 else 5) for i in range(28) for h in range(24)]
    flow = lambda last: spark.createDataFrame([*rows, ("m", day(28), 3, last), ("new", day(28), 3, 2)], "monitor_id string, day date, hour int, passages long")
    for last in (5, 500):
        got = {(r["monitor_id"], r["hour"]): r["forecast"] for r in FC.flow_forecast(flow(last), day(28)).collect()}
        assert len(got) == 48 and all(f == pytest.approx(5 if m == "m" else 0) for (m, _), f in got.items())
    assert {r["forecast"] for r in FC.flow_forecast(flow(5), day(0)).collect()} == {0.0}
