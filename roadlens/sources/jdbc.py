"""The area dimension from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import normalize_areas


def read_jdbc_areas(spark: SparkSession, url: str, table: str = "area_info", properties: dict[str, str] | None = None) -> DataFrame:
    """Every row of the area table, ids zero-padded to two characters, names exactly as stored.

    The table is a small fixed dimension, read in one partition; callers broadcast it.
    """
    df = spark.read.jdbc(url, table, properties=properties or {})
    return normalize_areas(df.select(F.col("area_id").cast("string").alias("area_id"), "area_name"))
