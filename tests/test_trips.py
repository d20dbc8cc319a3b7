"""Trips, travel times, cloned plates, speed profiles and the feed's archive and rejects."""

import pytest

from roadlens.operators import trips as TP
from roadlens.plans import jobs, monitors, streams, tracks
from tests.oracle import assert_same, duck
from tests.test_cases import passages


@pytest.mark.parametrize("fn, sql", [
    (tracks.track_steps, tracks.TRACK_STEPS_SQL),
    (tracks.section_travel_times, tracks.SECTION_TRAVEL_TIMES_SQL),
    (tracks.cloned_plates_job, tracks.CLONED_PLATES_JOB_SQL),
    (jobs.trip_flows_job, tracks.TRIP_FLOWS_JOB_SQL),
    (streams.feed_archive_job, streams.FEED_ARCHIVE_JOB_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, folder, fn, sql):
    assert_same(fn(spark, folder), duck(folder), sql)


def test_trips_part_after_more_than_the_pause(spark):
    rows = [(1, "a", "c", "X", 0, 50, 0), (2, "b", "c", "X", 1800, 50, 0), (3, "c", "c", "X", 3601, 50, 0), (4, "d", "c", "X", 5400, 50, 0)]
    got = sorted((r["origin"], r["destination"], r["passages"]) for r in TP.trips(passages(spark, rows)).collect())
    assert got == [("a", "b", 2), ("c", "d", 2)]


def test_cloned_plates_need_less_than_ten_seconds(spark):
    rows = [(1, "a", "c", "X", 0, 50, 0), (2, "b", "c", "X", 9, 50, 0), (3, "c", "c", "X", 10, 50, 0), (4, "a", "c", "X", 0, 50, 0)]
    got = sorted((r["first_passage_id"], r["second_passage_id"]) for r in TP.cloned_plates(passages(spark, rows)).collect())
    assert got == [(1, 2), (2, 3), (4, 2)]


def test_speed_profile_quartiles(spark, folder):
    seen = {}
    for m, t, s in duck(folder).execute(
            "SELECT monitor_id, action_time, speed FROM (SELECT DISTINCT passage_id, monitor_id, action_time, speed FROM passages)").fetchall():
        seen.setdefault((m, t.hour), []).append(s)
    got = monitors.monitor_speed_profile(spark, folder).collect()
    assert {(r["monitor_id"], r["hour"]) for r in got} == set(seen)
    for r in got:
        speeds = seen[r["monitor_id"], r["hour"]]
        good = [s for s in speeds if s is not None and s >= 0]
        assert (r["passages"], r["failed"]) == (len(speeds), len(speeds) - len(good))
        for share, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            if not good:
                assert v is None
                continue
            assert v in good and sum(s < v for s in good) <= (share + 0.01) * len(good) and sum(s <= v for s in good) >= (share - 0.01) * len(good)


def test_every_message_is_archived_or_rejected(spark, folder):
    key = ["topic", "kafka_partition", "msg_offset"]
    rejects = streams.stream_rejects(spark, folder)
    parsed = streams.stream_parse(spark, folder)
    assert rejects.where("reason is null or reason = ''").count() == 0
    assert rejects.join(parsed, key).count() == 0
    assert rejects.count() + parsed.count() == spark.read.parquet(f"{folder}/feed_messages.parquet").count()
