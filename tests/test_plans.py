import contextlib
import io

import pytest

from roadlens.plans import areas, monitors, passages, sampling, tracks


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

QUERIES = [
    monitors.monitor_summary, monitors.monitor_health, monitors.network_health_daily, monitors.top_monitor_details,
    monitors.fastest_passages, areas.area_road_flow_salted, areas.counted_concat, areas.unpack_records,
    tracks.car_tracks, tracks.copresence_index, tracks.passage_gaps, tracks.route_matches,
    tracks.follow_car_candidates, sampling.stratified_sample, passages.normalize_passages, passages.task_params,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_in_plans(spark, fn):
    text = plan(fn(spark, _dir()))
    assert not any(op in text for op in PYTHON_OPERATORS)


def _dir():
    from tests.conftest import data_dir

    return data_dir("sf0.01")


def test_date_filter_reaches_the_scan(spark):
    text = plan(passages.filter_dates(spark, _dir()))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-03-05), LessThanOrEqual(date,2024-03-20)]" in text


def test_time_and_monitor_filter_reach_the_scan(spark):
    text = plan(passages.filter_time_monitors(spark, _dir()))
    assert "In(monitor_id" in text and "GreaterThan(action_time" in text


def test_columns_are_pruned(spark):
    text = plan(monitors.speed_histogram(spark, _dir()))
    assert "ReadSchema: struct<passage_id:bigint,monitor_id:string,speed:int>" in text


def test_bounded_sides_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan(areas.passages_with_area(spark, _dir()))
    assert "BroadcastHashJoin" in plan(monitors.top_monitor_details(spark, _dir()))
    assert "BroadcastHashJoin" in plan(sampling.sampled_car_details(spark, _dir()))


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    text = plan(monitors.fastest_passages(spark, _dir()))
    assert "WindowGroupLimit" in text and "Partial" in text
