import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.plans import streams as PS
from roadlens.streaming import feed as FD
from roadlens.streaming import live as LV
from tests.oracle import assert_same, duck

CASES = [
    ("stream_source", PS.STREAM_SOURCE_SQL),
    ("stream_parse", PS.STREAM_PARSE_SQL),
    ("stream_congestion", PS.STREAM_CONGESTION_SQL),
    ("stream_congestion_arrival", PS.STREAM_CONGESTION_ARRIVAL_SQL),
    ("stream_watchlist", PS.STREAM_WATCHLIST_SQL),
    ("live_monitoring_job", PS.LIVE_MONITORING_JOB_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PS, name)(spark, folder), duck(folder), sql)


def test_topics_filter(spark, folder):
    north = PS.stream_source(spark, folder, topics="checkpoint_feed_north")
    assert north.count() > 0 and north.where(F.col("topic") != "checkpoint_feed_north").count() == 0


def test_watermarked_windows_are_final_counts(spark, folder):
    got = {(r["window_start"], r["monitor_id"]): r["car_count"] for r in PS.stream_congestion_watermarked(spark, folder).collect()}
    full = {(r["window_start"], r["monitor_id"]): r["car_count"] for r in PS.stream_congestion(spark, folder).collect()}
    assert got and set(got) <= set(full)
    assert all(v <= full[k] for k, v in got.items())


def test_parse_rules(spark):
    # made-up feed messages covering each malformation
    tab = "\t"
    good = tab.join(["2024-03-30", "0007", "00001", "京A00001", "2024-03-30 08:00:00", "87", "1", "05"])
    rows = [
        ("t", 0, 0, good),
        ("t", 0, 1, tab.join(["2024-03-30", "0007", "00001", "京A00001", "2024-03-30 08:00:00"])),
        ("t", 0, 2, good.replace("\t87\t", "\tfast\t")),
        ("t", 0, 3, good.replace("08:00:00", "24:00:00")),
        ("t", 0, 4, None),
        ("t", 0, 5, good.replace("2024-03-30\t0007", "bad\t0007").replace("\t00001\t", "\t\t")),
    ]
    msgs = spark.createDataFrame([(a, b, c, dt.datetime(2024, 3, 30, 8), v) for a, b, c, v in rows],
                                 "topic string, kafka_partition int, msg_offset long, arrival_time timestamp, value string")
    parsed = {r["msg_offset"]: r for r in FD.parse(msgs).collect()}
    assert [k for k, r in parsed.items() if r["reason"] is None] == [0, 5]
    assert parsed[5]["date"] is None and parsed[5]["camera_id"] is None and parsed[5]["speed"] == 87


def test_watchlist_edit_applies_from_next_batch(spark, tmp_path):
    # made-up feed messages and watchlist plates, landed in two batches
    feed_dir = tmp_path / "feed"
    watch_dir = tmp_path / "watch"
    schema = "topic string, kafka_partition int, msg_offset long, arrival_time timestamp, value string"
    tab = "\t"

    def message(offset, plate):
        value = tab.join(["2024-03-30", "0007", "00001", plate, "2024-03-30 08:00:00", "50", "1", "05"])
        return ("checkpoint_feed_north", 0, offset, dt.datetime(2024, 3, 30, 8, 0, offset), value)

    def land(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(feed_dir / name))

    def listing(plates):
        rows = [(i, p, dt.datetime(2024, 3, 1)) for i, p in enumerate(plates)]
        spark.createDataFrame(rows, "entry_id long, plate string, listed_at timestamp").coalesce(1).write.mode(
            "overwrite").parquet(str(watch_dir))

    listing(["A1"])
    land("b1", [message(1, "A1"), message(2, "B2")])
    paths = LV.LivePaths(str(tmp_path / "run"))
    records = FD.valid(FD.parse(FD.subscribe(spark, "checkpoint_feed_north", str(feed_dir / "*" / "*.parquet"))))
    LV.start_alerts(records, str(watch_dir), paths, trigger=None).awaitTermination()
    listing(["A1", "B2"])
    land("b2", [message(3, "B2")])
    LV.start_alerts(records, str(watch_dir), paths, trigger=None).awaitTermination()
    got = sorted(r["msg_offset"] for r in LV.read_alerts(spark, paths).collect())
    assert got == [1, 3]


def test_bounded_dedup_equals_exact_on_this_feed(spark, folder, tmp_path):
    records = FD.valid(FD.parse(FD.subscribe(spark, PS.TOPICS, f"{folder}/feed_messages*.parquet")))
    paths = LV.LivePaths(str(tmp_path / "run"))
    LV.start_changelog(LV.window_totals(records, dedup_within="10 minutes"), paths, "c", trigger=None).awaitTermination()
    got = sorted(tuple(r) for r in LV.read_changelog(spark, paths, "c").select(
        "window_start", "window_end", "monitor_id", "speed_sum", "car_count").collect())
    want = sorted(tuple(r) for r in PS.stream_congestion(spark, folder).collect())
    assert got == want


def test_late_row_dropped_only_with_watermark(spark, tmp_path):
    # made-up feed messages: batch 2 carries a record ten minutes older than batch 1's
    tab = "\t"
    schema = "topic string, kafka_partition int, msg_offset long, arrival_time timestamp, value string"

    def message(offset, minute):
        value = tab.join(["2024-03-30", "0007", "00001", f"P{offset}", f"2024-03-30 08:{minute:02d}:05", "50", "1", "05"])
        return ("checkpoint_feed_north", 0, offset, dt.datetime(2024, 3, 30, 8, 30, offset), value)

    def land(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "feed" / name))

    def run(label, **kw):
        paths = LV.LivePaths(str(tmp_path / label))
        records = FD.valid(FD.parse(FD.subscribe(spark, "checkpoint_feed_north", str(tmp_path / "feed" / "*" / "*.parquet"),
                                                 max_files_per_trigger=1)))
        if kw.get("watermark"):
            LV.start_files(LV.window_totals(records, **kw), paths, "c", trigger=None).awaitTermination()
            return spark.read.parquet(paths.out("c"))
        LV.start_changelog(LV.window_totals(records, **kw), paths, "c", trigger=None).awaitTermination()
        return LV.read_changelog(spark, paths, "c")

    land("b1", [message(1, 20)])
    land("b2", [message(2, 10)])
    exact = run("exact").agg(F.sum("car_count")).first()[0]
    late = run("late", watermark="1 minute").agg(F.sum("car_count")).first()[0]
    assert exact == 12 and late == 6


def test_console_stream_prints_window_totals(spark, tmp_path):
    from roadlens.sinks.console import console_stream
    from tests.conftest import data_dir

    records = FD.valid(FD.parse(FD.subscribe(spark, PS.TOPICS, f"{data_dir('sf0.001')}/feed_messages*.parquet")))
    q = console_stream(LV.window_totals(records), str(tmp_path / "cp"), trigger_seconds=None, rows=5)
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) > 0


def test_console_stream_prints_few_rows_and_keeps_all_state(spark, tmp_path, capsys):
    from roadlens.sinks.console import console_stream

    # Made-up numbers, in two files that are read one after the other.
    for k in range(2):
        spark.range(1000).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    totals = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in")).groupBy("id").count()
    console_stream(totals, str(tmp_path / "cp"), trigger_seconds=None, rows=5).awaitTermination()
    first, second = capsys.readouterr().out.split("Batch: ")[1:]
    assert "1000 rows" in first and first.count("|1    |\n") == 5
    assert "1000 rows" in second and second.count("|2    |\n") == 5
