import datetime as dt

import pytest

from roadlens.operators import funnel as FN
from roadlens.operators import tracks as TR
from roadlens.operators import trips as TP
from roadlens.plans import tracks as PT
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("car_tracks", PT.CAR_TRACKS_SQL),
    ("car_tracks_timed", PT.CAR_TRACKS_TIMED_SQL),
    ("copresence_index", PT.COPRESENCE_INDEX_SQL),
    ("copresence_index_last_visit", PT.COPRESENCE_INDEX_LAST_VISIT_SQL),
    ("passage_gaps", PT.PASSAGE_GAPS_SQL),
    ("time_keys", PT.TIME_KEYS_SQL),
    ("route_matches", PT.ROUTE_MATCHES_SQL),
    ("route_counts", PT.ROUTE_COUNTS_SQL),
    ("route_conversion", PT.ROUTE_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PT, name)(spark, folder), duck(folder), sql)


def passages(spark, rows):
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    data = [
        (i, base.date(), m, "00001", car, base + dt.timedelta(seconds=s), 50, "1", "01")
        for i, (car, m, s) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "passage_id long, date date, monitor_id string, camera_id string, car string, action_time timestamp, "
        "speed int, road_id string, area_id string",
    )


def counts(spark, track, route, chunk=3600, spacing=60):
    p = passages(spark, [("C1", m, i * spacing) for i, m in enumerate(track)])
    return [r["matches"] for r in FN.route_counts(p, route, chunk).orderBy("step").collect()]


def test_funnel_golden_case(spark):
    assert counts(spark, ["1", "2", "3", "6", "7", "8", "1", "2"], ["1", "2", "3", "4", "5"]) == [2, 2, 1, 0, 0]


def test_funnel_overlaps_and_whole_ids(spark):
    assert counts(spark, ["1", "1", "1"], ["1", "1"]) == [3, 2]
    assert counts(spark, ["11", "2"], ["1", "2"]) == [0, 0]


@pytest.mark.parametrize("chunk", [1, 60, 120, 3600])
def test_funnel_exact_across_chunk_boundaries(spark, chunk):
    track = ["1", "2", "3", "1", "2", "3", "4", "1", "2", "1", "2", "3", "4", "5"]
    assert counts(spark, track, ["1", "2", "3", "4", "5"], chunk=chunk, spacing=37) == [4, 4, 3, 2, 1]


@pytest.mark.parametrize("chunk", [1, 30, 3600, 10**9])
def test_gaps_and_tracks_exact_across_chunks(spark, chunk):
    rows = [("C1", "a", 0), ("C1", "b", 50), ("C2", "a", 55), ("C1", "c", 200), ("C1", "c", 200), ("C2", "x", 3000)]
    p = passages(spark, rows)
    gaps = {r["passage_id"]: (r["prev_monitor_id"], r["gap_seconds"]) for r in TR.passage_gaps(p, chunk).collect()}
    assert gaps == {0: (None, None), 1: ("a", 50), 2: (None, None), 3: ("b", 150), 4: ("c", 0), 5: ("a", 2945)}
    t = {r["car"]: list(r["track"]) for r in TR.tracks(p, chunk_seconds=chunk).collect()}
    assert t == {"C1": ["a", "b", "c", "c"], "C2": ["a", "x"]}


def test_route_matches_sum_to_counts(spark, folder):
    matches = PT.route_matches(spark, folder)
    assert sorted(rows_of(FN.sum_matches(matches).select("step", "prefix", "matches"))) == sorted(
        rows_of(PT.route_counts(spark, folder))
    )
    steps = [r["matches"] for r in PT.route_counts(spark, folder).orderBy("step").collect()]
    assert steps == sorted(steps, reverse=True)


def test_rates_half_up(spark):
    df = spark.createDataFrame([(1, "a", 200), (2, "a,b", 29), (3, "a,b,c", 0), (4, "a,b,c,d", 0)],
                               "step int, prefix string, matches long")
    got = {r["step"]: r["rate"] for r in FN.with_rates(df).collect()}
    assert got == {1: None, 2: 0.15, 3: 0.0, 4: None}


def test_copresence_bucket_edges(spark):
    p = passages(spark, [("C1", "m", 299), ("C1", "m", 300)])
    got = sorted((r["range_time"], len(r["cars"])) for r in TR.copresence(p).collect())
    assert got == [("2024-03-01 08:00~2024-03-01 08:05", 1), ("2024-03-01 08:05~2024-03-01 08:10", 1)]
    last = [r["range_time"] for r in TR.copresence(p, visits="last").collect()]
    assert last == ["2024-03-01 08:05~2024-03-01 08:10"]


def test_hot_split_equals_plain_on_real_tracks(spark, folder):
    p = spark.read.parquet(f"{folder}/passages.parquet")
    route = ["0007", "0004", "0016", "0026", "0010"]
    plain = rows_of(FN.route_counts(p, route))
    assert rows_of(FN.route_counts(p, route, chunk_seconds=600)) == plain
    gaps_plain = sorted(rows_of(TR.passage_gaps(p)))
    assert sorted(rows_of(TR.passage_gaps(p, chunk_seconds=600))) == gaps_plain
    tracks_plain = sorted(rows_of(TR.tracks(p, timed=True)))
    assert sorted(rows_of(TR.tracks(p, timed=True, chunk_seconds=600))) == tracks_plain


@pytest.mark.parametrize("chunk", [3600, 60, 86400])
def test_track_steps_number_each_car_in_time_order(spark, folder, chunk):
    p = spark.read.parquet(f"{folder}/passages.parquet")
    steps = TR.track_steps(p, chunk)
    got = {}
    for r in steps.collect():
        got.setdefault(r["car"], {})[r["step"]] = r["monitor_id"]
    arrays = {r["car"]: list(r["track"]) for r in TR.tracks(p).collect()}
    assert {car: [m[i] for i in range(1, len(m) + 1)] for car, m in got.items()} == arrays


def test_funnel_and_trips_join_no_passages(spark, folder):
    p = spark.read.parquet(f"{folder}/passages.parquet")
    for df in (FN.route_counts(p, ["0007", "0004"]), FN.route_matches(p, ["0007", "0004"]), TP.trips(p)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("Scan parquet") == 1
