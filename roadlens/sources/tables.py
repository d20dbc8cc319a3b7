"""Readers for the batch tables.

Each reader checks the stored schema once and returns a DataFrame with the
columns in a fixed order; all later work is lazy, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions.columns import pad_id
from roadlens.session import ensure_utc


def _read(spark: SparkSession, path: str, expected, table: str) -> DataFrame:
    df = spark.read.parquet(path)
    S.check_schema(df.schema, expected, table)
    return df.select(*[f.name for f in expected.fields])


def read_passages(spark: SparkSession, path: str) -> DataFrame:
    """The checkpoint fact table, every row as stored (copies included)."""
    ensure_utc(spark)
    return _read(spark, path, S.PASSAGES, "passages")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Installed (monitor_id, camera_id) pairs, each pair once."""
    return _read(spark, path, S.REGISTRY, "monitor_cameras").distinct()


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Area dimension with ids padded to two digits, as passages carry them."""
    df = _read(spark, path, S.AREAS, "area_info")
    return normalize_areas(df)


def normalize_areas(df: DataFrame) -> DataFrame:
    """Pad area ids shorter than two characters; names stay exactly as stored."""
    return df.select(pad_id(F.col("area_id"), 2).alias("area_id"), F.col("area_name"))


def read_watchlist_entries(spark: SparkSession, path: str) -> DataFrame:
    ensure_utc(spark)
    return _read(spark, path, S.WATCHLIST, "watchlist")


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Distinct plates of the watchlist, kept exactly as written; NULL and empty plates dropped.

    A missing list is an error rather than an empty list.
    """
    try:
        entries = read_watchlist_entries(spark, path)
    except Exception as exc:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"watchlist not found: {path}") from exc
        raise
    return watchlist_plates(entries)


def watchlist_plates(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("plate").isNotNull() & (F.col("plate") != "")).select("plate").distinct()


def read_tasks(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.TASKS, "tasks")


def read_passage_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.PASSAGE_LOG, "passage_log")


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The message log as a static table (for replays and comparisons)."""
    ensure_utc(spark)
    return _read(spark, path, S.FEED, "feed_messages")


class Tables:
    """The project's tables in one folder, one Parquet file or folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_utc(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def passages(self) -> DataFrame:
        return read_passages(self.spark, self.path("passages"))

    @property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.path("monitor_cameras"))

    @property
    def areas(self) -> DataFrame:
        return read_areas(self.spark, self.path("area_info"))

    @property
    def watchlist_entries(self) -> DataFrame:
        return read_watchlist_entries(self.spark, self.path("watchlist"))

    @property
    def tasks(self) -> DataFrame:
        return read_tasks(self.spark, self.path("tasks"))

    @property
    def passage_log(self) -> DataFrame:
        return read_passage_log(self.spark, self.path("passage_log"))

    @property
    def feed(self) -> DataFrame:
        return read_feed_table(self.spark, self.path("feed_messages"))

    @property
    def feed_glob(self) -> str:
        """Glob that a file stream source lists to replay the message log."""
        return f"{self.root}/feed_messages*.parquet"
