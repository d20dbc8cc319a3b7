"""Area and road operators: area names, road flow, salted road flow, busiest roads.

Whether the small area dimension is broadcast is left to the planner; road flow is counted per (area, road, monitor) first, a partial
aggregate that no hot checkpoint can overload, and only then folded into one
map per road.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import composite_key, flow_level, pad_id, salt, salted, unsalted
from roadlens.operators.common import unique_passages


def with_area(df: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``area_name`` on two-digit ``area_id``; ``how='inner'`` drops unknown areas, ``'left'`` keeps them."""
    a = areas.select("area_id", "area_name")
    return df.withColumn("area_id", pad_id(F.col("area_id"), 2)).join(a, "area_id", how)


def passages_with_area(p: DataFrame, areas: DataFrame) -> DataFrame:
    """Each passage once with its area name; NULL or unknown areas drop.

    -> passage_id, area_id, area_name, road_id, monitor_id, car
    """
    u = unique_passages(p, ["area_id", "road_id", "monitor_id", "car"])
    return with_area(u, areas).select("passage_id", "area_id", "area_name", "road_id", "monitor_id", "car")


def counts_to_map(key: str = "monitor_id", count: str = "n"):
    """A map key -> count over a group, entries sorted by key."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col(count)))))


def road_flow(p: DataFrame) -> DataFrame:
    """Per (area, road): passages and passages per monitor; NULL area or road drops.

    -> area_id, road_id, car_count, monitor_infos
    """
    u = unique_passages(p.where(F.col("area_id").isNotNull() & F.col("road_id").isNotNull()),
                        ["area_id", "road_id", "monitor_id"])
    per_monitor = u.groupBy("area_id", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    return per_monitor.groupBy("area_id", "road_id").agg(
        F.sum("n").alias("car_count"), counts_to_map().alias("monitor_infos")
    )


def road_flow_salted(rows: DataFrame, key: str = "road_key", salts: int = 10) -> DataFrame:
    """Road flow keyed on ``key``, computed in salted stages so one hot key is spread over ``salts`` tasks.

    Stage 1 counts per (salted key, monitor); the salt comes from a hash of
    passage_id, so it is stable under task retries. Stage 2 strips the salt and
    merges the partial counts; stage 3 folds them into one map per key. The
    result equals an unsalted grouping for any number of salts.
    -> key, car_count, monitor_infos
    """
    stage1 = (
        rows.withColumn("salted_key", salted(F.col(key), salt(F.col("passage_id"), salts)))
        .groupBy("salted_key", "monitor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stage2 = (
        stage1.withColumn(key, unsalted(F.col("salted_key")))
        .groupBy(key, "monitor_id")
        .agg(F.sum("n").alias("n"))
    )
    return stage2.groupBy(key).agg(F.sum("n").alias("car_count"), counts_to_map().alias("monitor_infos"))


def road_keys(with_names: DataFrame) -> DataFrame:
    """Adds ``road_key = area_name:road_id`` (NULL parts written 'null')."""
    return with_names.withColumn("road_key", composite_key(F.col("area_name"), F.col("road_id")))


def salt_keys(rows: DataFrame, key: str = "road_key", salts: int = 10) -> DataFrame:
    """-> passage_id, salt, salted_key"""
    s = salt(F.col("passage_id"), salts)
    return rows.select("passage_id", s.alias("salt"), salted(F.col(key), s).alias("salted_key"))


def unsalt_keys(rows: DataFrame) -> DataFrame:
    """-> passage_id, road_key"""
    return rows.select("passage_id", unsalted(F.col("salted_key")).alias("road_key"))


def with_flow_level(flow: DataFrame) -> DataFrame:
    return flow.withColumn("flow_level", flow_level(F.col("car_count")))


def top_roads(flow: DataFrame, n: int = 3) -> DataFrame:
    """Per area the ``n`` roads with most passages (ties by road_id as text), graded by flow level.

    ``flow`` is already one row per (area, road), so the window sorts a small table.
    -> area_id, road_id, car_count, monitor_infos, flow_level
    """
    w = Window.partitionBy("area_id").orderBy(F.desc("car_count"), F.asc("road_id"))
    return (
        with_flow_level(flow.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n))
        .select("area_id", "road_id", "car_count", "monitor_infos", "flow_level")
    )


def in_area(summary: DataFrame, name: str) -> DataFrame:
    """Rows whose area_name equals ``name`` exactly (case and white space count)."""
    return summary.where(F.col("area_name") == F.lit(name))
