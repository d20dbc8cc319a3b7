import pytest

from roadlens.plans import monitors as PM
from tests.oracle import assert_same, duck

CASES = [
    ("scan_passages", PM.SCAN_PASSAGES_SQL),
    ("scan_registry", PM.SCAN_REGISTRY_SQL),
    ("monitor_summary", PM.MONITOR_SUMMARY_SQL),
    ("registry_summary", PM.REGISTRY_SUMMARY_SQL),
    ("monitor_health", PM.MONITOR_HEALTH_SQL),
    ("network_health", PM.NETWORK_HEALTH_SQL),
    ("missing_cameras", PM.MISSING_CAMERAS_SQL),
    ("top_monitors", PM.TOP_MONITORS_SQL),
    ("top_monitor_details", PM.TOP_MONITOR_DETAILS_SQL),
    ("speed_band", PM.SPEED_BAND_SQL),
    ("speed_histogram", PM.SPEED_HISTOGRAM_SQL),
    ("top_speeding_monitors", PM.TOP_SPEEDING_MONITORS_SQL),
    ("speeding_monitor_passages", PM.SPEEDING_MONITOR_PASSAGES_SQL),
    ("fastest_passages", PM.FASTEST_PASSAGES_SQL),
    ("network_health_daily", PM.NETWORK_HEALTH_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PM, name)(spark, folder), duck(folder), sql)
