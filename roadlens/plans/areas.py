"""Area and road reports over a folder of tables: each function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import columns as C
from roadlens.operators import areas as A
from roadlens.operators import monitors as M
from roadlens.operators import packed as PK
from roadlens.operators.common import unique_passages
from roadlens.sources.tables import Tables

SUMMARY_COLUMNS = ["monitor_id", "area_id", "area_name", "camera_count", "car_count"]


def passages_with_area(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.passages_with_area(t.passages, t.areas)


def area_road_flow(spark: SparkSession, root: str) -> DataFrame:
    return A.road_flow(Tables(spark, root).passages)


def area_road_flow_salted(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    t = Tables(spark, root)
    rows = A.road_keys(A.passages_with_area(t.passages, t.areas))
    return A.road_flow_salted(rows, "road_key", salts)


def counted_concat(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).passages
    u = unique_passages(
        p.where(F.col("area_id").isNotNull() & F.col("road_id").isNotNull() & F.col("monitor_id").isNotNull()),
        ["area_id", "road_id", "monitor_id"],
    )
    return PK.counted_concat(u, ["area_id", "road_id"], "monitor_id")


def area_top_roads(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return A.top_roads(A.road_flow(Tables(spark, root).passages), n)


def flow_level(spark: SparkSession, root: str) -> DataFrame:
    flow = A.road_flow(Tables(spark, root).passages)
    return A.with_flow_level(flow).select("area_id", "road_id", "car_count", "flow_level")


def summary_area_inner(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.with_area(M.monitor_summary(t.passages), t.areas, "inner").select(*SUMMARY_COLUMNS)


def summary_area_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.with_area(M.monitor_summary(t.passages), t.areas, "left").select(*SUMMARY_COLUMNS)


def filter_area_name(spark: SparkSession, root: str, area_id: str = "03") -> DataFrame:
    """Summaries in the area whose name is that of ``area_id`` (the name is read as a parameter)."""
    t = Tables(spark, root)
    row = t.areas.where(F.col("area_id") == area_id).select("area_name").first()
    summary = summary_area_inner(spark, root)
    if row is None:
        return summary.limit(0)
    return A.in_area(summary, row["area_name"])


def composite_key(spark: SparkSession, root: str) -> DataFrame:
    u = unique_passages(Tables(spark, root).passages, ["area_id", "road_id"])
    return u.select("passage_id", C.composite_key(F.col("area_id"), F.col("road_id")).alias("area_road"))


def salt_key(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return A.salt_keys(A.road_keys(A.passages_with_area(t.passages, t.areas)), "road_key", salts)


def unsalt_key(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    return A.unsalt_keys(salt_key(spark, root, salts))


def pack_records(spark: SparkSession, root: str) -> DataFrame:
    flow = A.road_flow(Tables(spark, root).passages).select("area_id", "road_id", "monitor_infos")
    return PK.pack(flow, "monitor_infos", "monitor_infos_text")


def unpack_records(spark: SparkSession, root: str) -> DataFrame:
    return PK.unpack(pack_records(spark, root), "monitor_infos_text", ["area_id", "road_id"])


# The same queries in SQL (DuckDB dialect).

_PAD_AREA = "CASE WHEN length({c}) < 2 THEN lpad({c}, 2, '0') ELSE {c} END"

AREAS_VIEW_SQL = f"SELECT {_PAD_AREA.format(c='area_id')} AS area_id, area_name FROM area_info"

PASSAGES_WITH_AREA_SQL = f"""
WITH u AS (SELECT DISTINCT passage_id, area_id, road_id, monitor_id, car FROM passages),
a AS ({AREAS_VIEW_SQL})
SELECT u.passage_id, a.area_id, a.area_name, u.road_id, u.monitor_id, u.car
FROM u JOIN a ON {_PAD_AREA.format(c='u.area_id')} = a.area_id
"""

AREA_ROAD_FLOW_SQL = """
WITH u AS (SELECT DISTINCT passage_id, area_id, road_id, monitor_id FROM passages
           WHERE area_id IS NOT NULL AND road_id IS NOT NULL),
m AS (SELECT area_id, road_id, monitor_id, count(*) AS n FROM u GROUP BY area_id, road_id, monitor_id)
SELECT area_id, road_id, CAST(sum(n) AS BIGINT) AS car_count,
       map_from_entries(list((monitor_id, CAST(n AS BIGINT)))) AS monitor_infos
FROM m GROUP BY area_id, road_id
"""

AREA_ROAD_FLOW_SALTED_SQL = f"""
WITH r AS (SELECT passage_id, coalesce(area_name, 'null') || ':' || coalesce(road_id, 'null') AS road_key, monitor_id
           FROM ({PASSAGES_WITH_AREA_SQL})),
m AS (SELECT road_key, monitor_id, count(*) AS n FROM r GROUP BY road_key, monitor_id)
SELECT road_key, CAST(sum(n) AS BIGINT) AS car_count,
       map_from_entries(list((monitor_id, CAST(n AS BIGINT)))) AS monitor_infos
FROM m GROUP BY road_key
"""

COUNTED_CONCAT_SQL = """
WITH u AS (SELECT DISTINCT passage_id, area_id, road_id, monitor_id FROM passages
           WHERE area_id IS NOT NULL AND road_id IS NOT NULL AND monitor_id IS NOT NULL),
m AS (SELECT area_id, road_id, monitor_id, count(*) AS n FROM u GROUP BY area_id, road_id, monitor_id)
SELECT area_id, road_id, string_agg(monitor_id || '=' || CAST(n AS VARCHAR), '|' ORDER BY monitor_id) AS monitor_infos
FROM m GROUP BY area_id, road_id
"""

AREA_TOP_ROADS_SQL = f"""
WITH f AS ({AREA_ROAD_FLOW_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY car_count DESC, road_id) AS rn FROM f)
SELECT area_id, road_id, car_count, monitor_infos,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM r WHERE rn <= 3
"""

FLOW_LEVEL_SQL = f"""
SELECT area_id, road_id, car_count,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM ({AREA_ROAD_FLOW_SQL})
"""

_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT passage_id, monitor_id, camera_id, area_id, action_time FROM passages)
SELECT monitor_id,
       arg_max(area_id, (action_time, passage_id)) FILTER (WHERE area_id IS NOT NULL) AS area_id,
       CAST(count(DISTINCT camera_id) AS INTEGER) AS camera_count,
       CAST(count(*) AS BIGINT) AS car_count
FROM u GROUP BY monitor_id
"""

SUMMARY_AREA_INNER_SQL = f"""
SELECT s.monitor_id, a.area_id, a.area_name, s.camera_count, s.car_count
FROM ({_SUMMARY_SQL}) s JOIN ({AREAS_VIEW_SQL}) a ON {_PAD_AREA.format(c='s.area_id')} = a.area_id
"""

SUMMARY_AREA_LOOKUP_SQL = f"""
SELECT s.monitor_id, {_PAD_AREA.format(c='s.area_id')} AS area_id, a.area_name, s.camera_count, s.car_count
FROM ({_SUMMARY_SQL}) s LEFT JOIN ({AREAS_VIEW_SQL}) a ON {_PAD_AREA.format(c='s.area_id')} = a.area_id
"""

FILTER_AREA_NAME_SQL = f"""
SELECT * FROM ({SUMMARY_AREA_INNER_SQL})
WHERE area_name = (SELECT area_name FROM ({AREAS_VIEW_SQL}) WHERE area_id = '03')
"""

COMPOSITE_KEY_SQL = """
SELECT DISTINCT passage_id, coalesce(area_id, 'null') || ':' || coalesce(road_id, 'null') AS area_road FROM passages
"""

UNSALT_KEY_SQL = f"""
SELECT passage_id, coalesce(area_name, 'null') || ':' || coalesce(road_id, 'null') AS road_key
FROM ({PASSAGES_WITH_AREA_SQL})
"""

PACK_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT passage_id, area_id, road_id, monitor_id FROM passages
           WHERE area_id IS NOT NULL AND road_id IS NOT NULL),
m AS (SELECT area_id, road_id, monitor_id, count(*) AS n FROM u GROUP BY area_id, road_id, monitor_id)
SELECT area_id, road_id,
       string_agg(monitor_id || '=' || CAST(n AS VARCHAR), '|' ORDER BY monitor_id) AS monitor_infos_text
FROM m GROUP BY area_id, road_id
"""

UNPACK_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT passage_id, area_id, road_id, monitor_id FROM passages
           WHERE area_id IS NOT NULL AND road_id IS NOT NULL),
m AS (SELECT area_id, road_id, monitor_id, count(*) AS n FROM u GROUP BY area_id, road_id, monitor_id)
SELECT area_id, road_id,
       CAST(row_number() OVER (PARTITION BY area_id, road_id ORDER BY monitor_id) AS INTEGER) AS pos,
       monitor_id AS key, CAST(n AS VARCHAR) AS value
FROM m
"""
