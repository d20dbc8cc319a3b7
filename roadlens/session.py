"""Session helpers: a local session for development, UTC pinning, shared work folders."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "roadlens") -> SparkSession:
    """A local session configured as the jobs expect: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ROADLENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; date and hour keys are computed in the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. When the session names none (local
    development), a folder under the warehouse directory is used and registered
    as the checkpoint directory, so ``DataFrame.checkpoint()`` works too. A
    cluster session that names none is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # Spark appends a per-application folder to the directory it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/roadlens_work"
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared root for one run of ``label``."""
    return f"{shared_root(spark)}/runs/{label}/{run_id()}"


def run_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
