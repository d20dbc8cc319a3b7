"""Fixed schemas of the inputs and the stored result tables."""

from __future__ import annotations

from pyspark.sql import types as T

PASSAGES = T.StructType(
    [
        T.StructField("passage_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("monitor_id", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("car", T.StringType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("area_id", T.StringType()),
    ]
)

# The eight fact fields in the order the cameras deliver them (landing lines, feed messages).
FACT_FIELDS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]

PASSAGE_LOG = T.StructType(
    [T.StructField("log_id", T.LongType())] + [T.StructField(f, T.StringType()) for f in FACT_FIELDS]
)

REGISTRY = T.StructType([T.StructField("monitor_id", T.StringType()), T.StructField("camera_id", T.StringType())])

AREAS = T.StructType([T.StructField("area_id", T.StringType()), T.StructField("area_name", T.StringType())])

WATCHLIST = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("plate", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

TASKS = T.StructType(
    [T.StructField("task_id", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in ("task_name", "create_time", "start_time", "finish_time", "task_type", "task_status", "task_param")
    ]
)

FEED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns kept in the stored detail tables (the area is not stored there).
DETAIL_COLUMNS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id"]

# Width of the zero-padded text ids.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Fail when a column of ``expected`` is missing from ``actual`` or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))
