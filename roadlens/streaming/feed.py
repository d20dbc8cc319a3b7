"""The live message feed as a streaming DataFrame, and parsing of its tab-separated values.

In production the feed is a set of Kafka topics; offline, the same messages
land as Parquet files (topic, kafka_partition, msg_offset, arrival_time,
value) that a file stream source replays. Both give the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import empty_as_null, strict_date, strict_int, strict_timestamp
from roadlens.schema import FACT_FIELDS, FEED
from roadlens.session import ensure_utc

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]


@dataclass(frozen=True)
class KafkaFeed:
    """Kafka brokers to subscribe to (needs the Kafka connector on the classpath)."""

    bootstrap_servers: str
    starting_offsets: str = "earliest"


def subscribe(spark: SparkSession, topics: Sequence[str] | str, source: str | KafkaFeed,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per message of the listed topics: topic, kafka_partition, msg_offset, arrival_time, value."""
    ensure_utc(spark)
    names = [t.strip() for t in topics.split(",")] if isinstance(topics, str) else list(topics)
    names = [t for t in names if t]
    if isinstance(source, KafkaFeed):
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(names))
            .option("startingOffsets", source.starting_offsets)
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).where(F.col("topic").isin(names))


def parse(messages: DataFrame) -> DataFrame:
    """Split each value into the eight fact fields; adds ``reason`` (NULL for a valid message).

    Valid: exactly eight fields, action_time 'yyyy-MM-dd HH:mm:ss' with hours
    00-23, speed an optional minus sign and digits. Text fields stay exactly as
    sent (empty ones NULL); a date that is not 'yyyy-MM-dd' becomes NULL.
    """
    parts = F.split(F.col("value"), "\t", -1)
    field = {name: empty_as_null(F.try_element_at(parts, F.lit(i + 1))) for i, name in enumerate(FACT_FIELDS)}
    ts = strict_timestamp(field["action_time"])
    speed = strict_int(field["speed"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty message"))
        .when(F.size(parts) != 8, F.lit("not eight tab-separated fields"))
        .when(ts.isNull(), F.lit("action_time is not a yyyy-MM-dd HH:mm:ss time"))
        .when(speed.isNull(), F.lit("speed is not an integer"))
    )
    return messages.select(
        *MESSAGE_KEY,
        "arrival_time",
        "value",
        strict_date(field["date"]).alias("date"),
        field["monitor_id"].alias("monitor_id"),
        field["camera_id"].alias("camera_id"),
        field["car"].alias("car"),
        ts.alias("action_time"),
        speed.alias("speed"),
        field["road_id"].alias("road_id"),
        field["area_id"].alias("area_id"),
        reason.alias("reason"),
    )


PARSED_COLUMNS = ["msg_offset", "topic", "kafka_partition", *FACT_FIELDS]


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "arrival_time", "value", "reason")
