"""Row filters over passages. All are column predicates that Catalyst pushes into the Parquet scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.common import in_dates as in_dates
from roadlens.schema import DETAIL_COLUMNS


def for_cars(p: DataFrame, start, end, cars: Sequence[str] | DataFrame) -> DataFrame:
    """Rows in [start, end] (on date) whose car equals a listed plate exactly; NULL never matches.

    A list, such as a task's, is an ``IN`` predicate pushed into the scan; a
    DataFrame of plates (column ``car``) is a left semi-join.
    """
    rows = in_dates(p, start, end)
    if isinstance(cars, DataFrame):
        return rows.join(cars.select("car").distinct(), "car", "left_semi")
    return rows.where(F.col("car").isin(sorted(set(cars))))


def at_monitors(p: DataFrame, start: dt.datetime | str, end: dt.datetime | str, monitors: Sequence[str]) -> DataFrame:
    """Rows with start < action_time < end (both exclusive) at the listed monitors."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return p.where((F.col("action_time") > lo) & (F.col("action_time") < hi) & F.col("monitor_id").isin(list(monitors)))


def details(p: DataFrame, columns: Sequence[str] = tuple(DETAIL_COLUMNS)) -> DataFrame:
    """Project to the stored detail columns (passage_id and area_id dropped by default)."""
    return p.select(*columns)
