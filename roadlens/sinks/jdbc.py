"""Relational database output: batch appends through Spark's JDBC writer (errors propagate)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows with batched inserts, one connection per partition."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)
