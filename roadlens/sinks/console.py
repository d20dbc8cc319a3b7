"""Console output for inspection: a small result, or a streaming console sink."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

RULE = "-" * 43


def show(df: DataFrame, n: int = 2**31 - 2, truncate: bool = False) -> DataFrame:
    """Print the rows of a small result, or its first ``n``, and return ``df`` unchanged."""
    df.show(n, truncate=truncate)
    return df


def console_stream(df: DataFrame, checkpoint: str, mode: str = "update", trigger_seconds: int | None = 5,
                   rows: int = 20) -> StreamingQuery:
    """Print the first ``rows`` of each micro-batch of a streaming query (``trigger_seconds=None``: what is available, then stop).

    Spark's own console format fetches whole micro-batches to print a few rows; here only those that are printed leave the executors.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Every partition has to run, or the query's state would miss some.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        count = batch.count()
        print(f"{RULE}\nBatch: {batch_id} ({count} rows)\n{RULE}")
        batch.show(rows, truncate=False)
        batch.unpersist()

    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
