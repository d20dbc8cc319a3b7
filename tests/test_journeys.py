"""Trips and cloned plates on the live feed: in one batch, in several, after a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.plans import streams as PS
from roadlens.streaming import feed as FD
from roadlens.streaming import live as LV
from tests.oracle import assert_same, duck, rows_of
from tests.test_cases import passages as made


@pytest.mark.parametrize("fn, sql", [
    (PS.live_trips_job, PS.LIVE_TRIPS_JOB_SQL), (PS.live_cloned_plates_job, PS.LIVE_CLONED_PLATES_JOB_SQL),
    (PS.last_seen_job, PS.LAST_SEEN_JOB_SQL), (PS.intercept_points_job, PS.INTERCEPT_POINTS_JOB_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), duck(folder), sql)


def land(spark, rows, folder, hour):
    """Messages made up for these tests: (plate, checkpoint, seconds after eight), all arriving within one hour."""
    time = lambda s: dt.datetime(2024, 3, 30, 8) + dt.timedelta(seconds=s)
    text = lambda car, m, s: "\t".join(["2024-03-30", m, "00001", car, str(time(s)), "50", "1", "01"])
    data = [("checkpoint_feed_north", 0, 100 * hour + i, time(3600 * hour + i), text(*r)) for i, r in enumerate(rows)]
    spark.createDataFrame(data, "topic string, kafka_partition int, msg_offset long, arrival_time timestamp, value string").coalesce(1).write.mode("append").parquet(folder)


def feed(spark, folder):
    return FD.subscribe(spark, PS.TOPICS, f"{folder}/*.parquet", max_files_per_trigger=1)


def test_trips_are_reported_once_when_they_have_ended(spark, tmp_path):
    folder, paths = str(tmp_path / "feed"), LV.LivePaths(str(tmp_path / "run"))
    trips = lambda: sorted((r["car"], r["first_monitor_id"], r["last_monitor_id"], r["passages"]) for r in PS.run_trips(feed(spark, folder), paths).collect())
    land(spark, [("A", "1", 0), ("A", "2", 1800), ("A", "3", 3601), ("B", "9", 60), ("B", "8", 60), ("B", "9", 60), ("未识别", "1", 0)], folder, 0)
    assert trips() == []
    # A late record joins a trip that is still open.
    land(spark, [("B", "7", 1000), ("C", "1", 7200)], folder, 1)
    assert trips() == [("A", "1", "2", 2), ("B", "8", "7", 3)]
    land(spark, [("C", "2", 9001), ("A", "4", 3601 + 5400)], folder, 2)
    assert trips() == [("A", "1", "2", 2), ("A", "3", "3", 1), ("B", "8", "7", 3)]
    assert trips() == [("A", "1", "2", 2), ("A", "3", "3", 1), ("B", "8", "7", 3)]


def test_cloned_plates_meet_across_batches_and_restarts(spark, tmp_path):
    folder, paths = str(tmp_path / "feed"), LV.LivePaths(str(tmp_path / "run"))
    pairs = lambda: sorted((r["car"], r["first_monitor_id"], r["second_monitor_id"]) for r in
                           PS.run_cloned_plates(feed(spark, folder), feed(spark, folder), paths).collect())
    land(spark, [("A", "2", 100), ("A", "2", 100), ("B", "1", 0), ("B", "2", 10), ("C", "1", 5)], folder, 0)
    assert pairs() == []
    land(spark, [("A", "1", 100), ("A", "3", 91), ("C", "1", 9), ("未识别", "1", 5)], folder, 1)
    want = [("A", "1", "2"), ("A", "3", "1"), ("A", "3", "2")]
    assert pairs() == want
    land(spark, [("A", "2", 100), ("C", "2", 0), ("C", "3", 1800)], folder, 2)
    assert pairs() == sorted([*want, ("C", "2", "1"), ("C", "2", "1")])


def test_last_seen_table_goes_on_from_its_checkpoint(spark, tmp_path):
    folder, paths = str(tmp_path / "feed"), LV.LivePaths(str(tmp_path / "run"))
    stored = made(spark, [(1, "5", "c", "A", 0, 50, 0), (2, "6", "c", "B", 0, 50, 200), (3, "6", "c", None, 0, 50, 0)])
    table = lambda: {r["car"]: (r["monitor_id"], str(r["action_time"]), str(r["first_time"])) for r in PS.run_last_seen(feed(spark, folder), stored, paths).collect()}
    land(spark, [], folder, 0)
    assert set(table()) == {"A", "B"}
    land(spark, [("A", "1", 0), ("A", "2", 0), ("C", "1", 60)], folder, 0)
    first = {
        "A": ("2", "2024-03-30 08:00:00", "2024-01-01 08:00:00"), "B": ("6", "2024-07-19 08:00:00", "2024-07-19 08:00:00"),
        "C": ("1", "2024-03-30 08:01:00", "2024-03-30 08:01:00"),
    }
    assert table() == first == table()
    # A late message moves only the first time.
    land(spark, [("C", "9", 30), ("A", "1", 0)], folder, 1)
    assert table() == first | {"C": ("1", "2024-03-30 08:01:00", "2024-03-30 08:00:30")}


@pytest.mark.parametrize("run, one", [(PS.run_trips, PS.live_trips_job), (PS.run_cloned_plates, PS.live_cloned_plates_job)], ids=["trips", "clones"])
def test_batches_in_order_of_arrival_give_the_same(spark, folder, tmp_path, run, one):
    landing = str(tmp_path / "feed")
    messages = spark.read.parquet(f"{folder}/feed_messages.parquet")
    hours = [r[0] for r in messages.select(F.hour("arrival_time")).distinct().collect()]
    for hour in sorted(hours):
        if hour % 4 == 0:
            messages.where(F.hour("arrival_time").between(hour, hour + 3)).coalesce(1).write.mode("append").parquet(landing)
    feeds = [feed(spark, landing) for _ in range(1 if run is PS.run_trips else 2)]
    assert sorted(rows_of(run(*feeds, LV.LivePaths(str(tmp_path / "run"))))) == sorted(rows_of(one(spark, folder)))
