"""Helpers shared by the operators: de-duplication, date ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_passages(p: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Passages with each passage_id once, projected to ``columns`` (plus passage_id).

    A re-delivered sighting repeats every column, so a hash ``distinct`` over the
    projected columns equals de-duplication by passage_id. It plans as a hash
    aggregate with a map-side partial step over only the needed columns, where
    ``dropDuplicates(['passage_id'])`` would sort whole rows.
    """
    cols = ["passage_id"] + [c for c in (columns or p.columns) if c != "passage_id"]
    return p.select(*cols).distinct()


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def in_dates(p: DataFrame, start, end) -> DataFrame:
    """Rows whose load date lies in [start, end], both ends inclusive (pushed into the scan)."""
    return p.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))
