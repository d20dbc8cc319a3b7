"""Cut a long plan by writing what it has so far to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder, and read back.

    Later steps then survive lost executors without recomputing the rows, and
    several of them can read the same rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
