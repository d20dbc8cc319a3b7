"""Command line: run a job for one task, write a report, or start the live job.

    spark-submit roadlens/cli.py job monitor_report --tables /data/cp --task-id 1 --results /shared/results
    spark-submit roadlens/cli.py report top_monitors --tables /data/cp --out /shared/reports/top_monitors
    spark-submit roadlens/cli.py live --tables /data/cp --run /shared/live --kafka broker:9092

On a cluster the session comes from spark-submit; locally a local session is built.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadlens.plans import areas, jobs, monitors, passages, sampling, streams, tracks
from roadlens.sinks.store import ResultStore
from roadlens.sources.tables import Tables

REPORT_MODULES = (monitors, areas, tracks, sampling, passages)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one task end to end")
    job.add_argument("kind", choices=["monitor_report", "car_sample", "follow_car", "top_roads", "route_funnel"])
    job.add_argument("--tables", required=True)
    job.add_argument("--task-id", type=int, required=True)
    job.add_argument("--results", required=True)
    job.add_argument("--seed", type=int, default=42)

    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)

    live = sub.add_parser("live", help="start the live job on Kafka")
    live.add_argument("--tables", required=True, help="folder holding the watchlist table")
    live.add_argument("--run", required=True, help="folder for outputs and checkpoints")
    live.add_argument("--kafka", required=True, help="bootstrap servers")
    live.add_argument("--topics", default=streams.TOPICS)

    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName("roadlens").getOrCreate()
    tables = Tables(spark, args.tables)

    if args.command == "job":
        store = ResultStore(spark, args.results)
        if args.kind == "monitor_report":
            jobs.monitor_report(tables, args.task_id, store)
        elif args.kind == "car_sample":
            jobs.car_sample(tables, args.task_id, store, args.seed)
        elif args.kind == "follow_car":
            jobs.follow_car_index(tables, args.task_id, store)
        elif args.kind == "top_roads":
            jobs.top_roads(tables, args.task_id, tables.areas)
        else:
            jobs.route_funnel(tables, args.task_id)
    elif args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    else:
        from roadlens.streaming.feed import KafkaFeed, subscribe
        from roadlens.streaming.live import start_live

        messages = subscribe(spark, args.topics, KafkaFeed(args.kafka))
        start_live(messages, tables.path("watchlist"), args.run).await_all()
    return 0


if __name__ == "__main__":
    sys.exit(main())
