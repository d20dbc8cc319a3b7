"""Exact rates, strict parsing of task parameters and fields, one track table for two jobs."""

from pyspark.sql import functions as F

from roadlens.functions.columns import half_up_ratio, strict_date, strict_int
from roadlens.operators.tracks import tracks
from roadlens.operators.common import in_dates
from roadlens.plans import jobs


def test_rates_are_exact_for_large_counts(spark):
    rows = spark.createDataFrame([(5000, 1000001), (29, 200), (5001, 1000001), (1, 0)], "n long, d long")
    assert [r[0] for r in rows.select(half_up_ratio(F.col("n"), F.col("d"))).collect()] == [0.0, 0.15, 0.01, None]


def test_fields_end_where_their_text_ends(spark):
    row = spark.createDataFrame([("87\n", "2024-03-01\n", "87")], "a string, b string, c string")
    assert tuple(row.select(strict_int(F.col("a")), strict_date(F.col("b")), strict_int(F.col("c"))).first()) == (None, None, 87)
