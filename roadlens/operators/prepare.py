"""Typing raw landing lines into passages, with rejected lines split off and a reason each.

Every field of a landing line is text. Empty strings become NULL; times must be
'yyyy-MM-dd HH:mm:ss' with hours 00-23 (a generator writing 24:10 on the
previous day is rejected, not rolled over); speed must be an optional minus
sign and digits; a date, when present, must be 'yyyy-MM-dd'. Ids shorter than
their width are zero-padded and longer ones kept whole. The rules are column
expressions evaluated once per line; typed rows and rejects come from one
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import empty_as_null, pad_id, strict_date, strict_int, strict_timestamp
from roadlens.schema import FACT_FIELDS, ID_WIDTHS

TYPED_COLUMNS = ["log_id", *FACT_FIELDS]


def classify(raw: DataFrame, id_col: str = "log_id") -> DataFrame:
    """Typed columns plus ``reason`` (NULL for an accepted line)."""
    text = {f: empty_as_null(F.col(f)) for f in FACT_FIELDS}
    ts = strict_timestamp(text["action_time"])
    speed = strict_int(text["speed"])
    day = strict_date(text["date"])
    reason = (
        F.when(text["action_time"].isNull(), F.lit("action_time missing"))
        .when(ts.isNull(), F.lit("action_time is not a yyyy-MM-dd HH:mm:ss time"))
        .when(text["speed"].isNotNull() & speed.isNull(), F.lit("speed is not an integer"))
        .when(text["date"].isNotNull() & day.isNull(), F.lit("date is not a yyyy-MM-dd date"))
    )
    cols = {
        "date": day,
        "monitor_id": pad_id(text["monitor_id"], ID_WIDTHS["monitor_id"]),
        "camera_id": pad_id(text["camera_id"], ID_WIDTHS["camera_id"]),
        "car": text["car"],
        "action_time": ts,
        "speed": speed,
        "road_id": text["road_id"],
        "area_id": pad_id(text["area_id"], ID_WIDTHS["area_id"]),
    }
    return raw.select(F.col(id_col), *[c.alias(n) for n, c in cols.items()], reason.alias("reason"))


def normalize(raw: DataFrame, id_col: str = "log_id") -> tuple[DataFrame, DataFrame]:
    """-> (typed lines: log_id + the eight fact columns, rejects: log_id, reason)."""
    c = classify(raw, id_col)
    typed = c.where(F.col("reason").isNull()).select(id_col, *FACT_FIELDS)
    rejects = c.where(F.col("reason").isNotNull()).select(id_col, "reason")
    return typed, rejects
