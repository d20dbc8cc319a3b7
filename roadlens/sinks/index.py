"""Merging new co-presence rows into the stored index by (task, monitor, bucket)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sinks.store import ResultStore

INDEX_TABLE = "monitor_range_time_car"
KEYS = ["task_id", "monitor_id", "range_time"]


def merge_index(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Union of both sides per key; cars = distinct (car, action_time) entries ordered by time then car.

    With stored rows, one shuffle on the key; entries are de-duplicated and
    sorted inside each key's array. Into an empty index, the new rows (already
    one per key) only lose repeated entries, a row-local step with no shuffle.
    """
    if existing is None:
        return _distinct_entries(new.select(*KEYS, "cars"))
    both = existing.select(*KEYS, "cars").unionByName(new.select(*KEYS, "cars"))
    flat = both.select(*KEYS, F.explode("cars").alias("e")).select(
        *KEYS, F.struct(F.col("e.action_time").alias("t"), F.col("e.car").alias("c")).alias("v")
    )
    merged = flat.groupBy(*KEYS).agg(F.array_sort(F.collect_set("v")).alias("v"))
    cars = F.transform("v", lambda x: F.struct(x["c"].alias("car"), x["t"].alias("action_time")))
    return merged.select(*KEYS, cars.alias("cars"))


def _distinct_entries(rows: DataFrame) -> DataFrame:
    keyed = F.transform("cars", lambda e: F.struct(e["action_time"].alias("t"), e["car"].alias("c")))
    ordered = F.array_sort(F.array_distinct(keyed))
    cars = F.transform(ordered, lambda x: F.struct(x["c"].alias("car"), x["t"].alias("action_time")))
    return rows.select(*KEYS, cars.alias("cars"))


def upsert_index(store: ResultStore, new: DataFrame, task_id: int, table: str = INDEX_TABLE) -> DataFrame:
    """Merge ``new`` (one task's rows) into the stored index, which is kept by day, and return the whole index.

    Only the days that ``new`` falls into are read and written again. They go to
    a fresh version and become current together after the write succeeds, so the
    stored index is never overwritten in place and a failure leaves it as it was.
    """
    day = F.substring("range_time", 1, 10).alias("part")
    rows = merge_index(None, new.withColumn("task_id", F.lit(task_id).cast("long"))).select("*", day)
    store.merge_parts(rows, table, task_id, lambda stored, added: merge_index(stored, added).select("*", day))
    return store.read(table, task_id)
