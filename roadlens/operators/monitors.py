"""Checkpoint (monitor) operators: summaries, camera health, rankings.

Every aggregate here is keyed by monitor, a small and fixed dimension, so the
raw passages are always reduced by a partial (map-side) aggregate before any
shuffle: one hot checkpoint never puts its rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.common import unique_passages


def monitor_summary(p: DataFrame) -> DataFrame:
    """Per monitor: area of its latest passage with an area, distinct cameras seen, passage count.

    The area and the camera set are unchanged by copies of a passage, so they
    are aggregated straight from the rows (partial aggregates, no
    de-duplication); only the count needs passages once, and its
    de-duplication shuffles just (passage_id, monitor_id).
    -> monitor_id, area_id, camera_ids, camera_count, car_count
    """
    latest = F.when(F.col("area_id").isNotNull(), F.struct("action_time", "passage_id"))
    sets = p.groupBy("monitor_id").agg(
        F.max_by("area_id", latest).alias("area_id"),
        F.array_sort(F.collect_set("camera_id")).alias("camera_ids"),
    )
    return sets.join(passage_counts(p), "monitor_id").select(
        "monitor_id",
        "area_id",
        "camera_ids",
        F.size("camera_ids").alias("camera_count"),
        "car_count",
    )


def registry_summary(registry: DataFrame) -> DataFrame:
    """Per registered monitor: its distinct installed cameras, ascending, and their number."""
    return (
        registry.groupBy("monitor_id")
        .agg(F.array_sort(F.collect_set("camera_id")).alias("camera_ids"))
        .select("monitor_id", "camera_ids", F.size("camera_ids").alias("camera_count"))
    )


def seen_cameras(p: DataFrame, keys: Sequence[str] = ("monitor_id",)) -> DataFrame:
    """Distinct non-NULL cameras seen per key. Copies of a passage cannot change a set, so no de-duplication."""
    return p.groupBy(*keys).agg(F.collect_set("camera_id").alias("seen_ids"))


def passage_counts(p: DataFrame, keys: Sequence[str] = ("monitor_id",)) -> DataFrame:
    """Passages per key, a repeated passage_id once."""
    return unique_passages(p, list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("car_count"))


def health_rules(reg: DataFrame, seen: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Apply the camera health rules to registered cameras and seen cameras joined on ``keys``.

    Both inputs are per-monitor aggregates (a fixed, small dimension); AQE turns
    the join into a broadcast from their runtime size. No passages: abnormal, every registered camera abnormal. As many cameras seen
    as registered: normal. Otherwise abnormal, with the registered cameras that
    were not seen listed (possibly none, when extra cameras were seen).
    ``extra`` columns of ``seen`` are carried through.
    """
    j = reg.join(seen, list(keys), "left")
    no_rows = F.col("seen_ids").isNull()
    same_count = F.size("seen_ids") == F.col("camera_count")
    abnormal_ids = (
        F.when(no_rows, F.col("camera_ids"))
        .when(same_count, F.array().cast("array<string>"))
        .otherwise(F.array_sort(F.array_except("camera_ids", "seen_ids")))
    )
    return j.select(*keys, (~no_rows & same_count).alias("is_normal"), "camera_count",
                    abnormal_ids.alias("abnormal_ids"), *extra).select(
        *keys,
        "is_normal",
        (F.col("camera_count") - F.size("abnormal_ids")).alias("normal_cameras"),
        F.size("abnormal_ids").alias("abnormal_cameras"),
        "abnormal_ids",
        *extra,
    )


def monitor_health(p: DataFrame, registry: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per registered monitor: health, camera counts, missing cameras, passages.

    ``counts`` (monitor_id, car_count) may be passed when already computed, for
    example by ``speed.monitor_stats`` in a job that also needs the speed bands.
    -> monitor_id, is_normal, normal_cameras, abnormal_cameras, abnormal_ids, car_count
    Unregistered monitors get no row.
    """
    reg = registry_summary(registry)
    counts = passage_counts(p) if counts is None else counts.select("monitor_id", "car_count")
    seen = seen_cameras(p).join(counts, "monitor_id")
    h = health_rules(reg, seen, ["monitor_id"], extra=["car_count"])
    return h.select(
        "monitor_id",
        "is_normal",
        "normal_cameras",
        "abnormal_cameras",
        "abnormal_ids",
        F.coalesce("car_count", F.lit(0).cast("long")).alias("car_count"),
    )


def totals(health: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Network totals of normal and abnormal monitors and cameras, per ``keys`` (one row without keys).

    -> keys..., normal_monitor_count, normal_camera_count, abnormal_monitor_count,
       abnormal_camera_count, abnormal_monitor_camera_infos
    """
    zero = F.lit(0).cast("long")
    entry = F.when(~F.col("is_normal"), F.struct(F.col("monitor_id"), F.col("abnormal_ids")))
    aggs = [
        F.count_if("is_normal").alias("normal_monitor_count"),
        F.coalesce(F.sum(F.col("normal_cameras").cast("long")), zero).alias("normal_camera_count"),
        F.count_if(~F.col("is_normal")).alias("abnormal_monitor_count"),
        F.coalesce(F.sum(F.col("abnormal_cameras").cast("long")), zero).alias("abnormal_camera_count"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("abnormal_monitor_camera_infos"),
    ]
    grouped = health.groupBy(*keys) if keys else health
    return grouped.agg(*aggs)


def network_health(p: DataFrame, registry: DataFrame) -> DataFrame:
    """One row of network-wide health totals (the seen camera sets need no de-duplication)."""
    return totals(health_rules(registry_summary(registry), seen_cameras(p), ["monitor_id"]))


def health_by(p: DataFrame, registry: DataFrame, grid: DataFrame, key: str) -> DataFrame:
    """Camera health per registered monitor and per value of ``key`` listed in ``grid``.

    ``grid`` holds one row per value of ``key`` (dates, task ids). Each registered
    monitor is paired with every grid value by exploding a bounded array of the
    grid values on the registry rows, so a value without passages still marks
    every monitor abnormal. ``p`` must carry ``key``.
    """
    values = grid.select(F.collect_list(key)).scalar()
    reg = registry_summary(registry).withColumn(key, F.explode(values))
    seen = seen_cameras(p, ["monitor_id", key])
    return health_rules(reg, seen, ["monitor_id", key])


def missing_cameras(p: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered (monitor, camera) pairs with no passage; passages are reduced to distinct pairs first."""
    seen = p.select("monitor_id", "camera_id").where(F.col("camera_id").isNotNull()).distinct()
    return registry.select("monitor_id", "camera_id").distinct().join(seen, ["monitor_id", "camera_id"], "left_anti")


def top_monitors(health: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` registered monitors with most passages (ties by id); monitors without passages are not ranked."""
    return (
        health.where(F.col("car_count") > 0)
        .orderBy(F.desc("car_count"), F.asc("monitor_id"))
        .limit(n)
        .select("monitor_id", "car_count")
    )


def passages_at(p: DataFrame, top: DataFrame) -> DataFrame:
    """Passages at the monitors of a top-n list.

    The list is the output of a ``limit(n)``, so its size is bounded by n and it
    is broadcast: the semi-join filters the fact table without shuffling it.
    """
    return p.join(F.broadcast(top.select("monitor_id")), "monitor_id", "left_semi")
