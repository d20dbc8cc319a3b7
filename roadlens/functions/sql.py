"""The key functions as SQL functions, for users who write Spark SQL.

Each is a SQL function with a SQL body, which Catalyst inlines into the plan:
no Python runs per row. ``group_concat_distinct`` is an aggregate and is
available as ``roadlens.operators.packed.counted_concat``. ``random_prefix``
takes the row's own id, so that copies of one key spread over all prefixes and
a retried task gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "concat_string_string": (
        "a STRING, b STRING, sep STRING", "STRING",
        "concat(coalesce(a, 'null'), sep, coalesce(b, 'null'))",
    ),
    "random_prefix": (
        "v STRING, n INT, row_id STRING", "STRING",
        "concat(CAST(pmod(xxhash64(row_id), n) AS STRING), '_', v)",
    ),
    "remove_random_prefix": (
        "v STRING", "STRING",
        "regexp_replace(v, '^[0-9]+_', '')",
    ),
}


def register(spark: SparkSession) -> list[str]:
    """Create the functions as temporary functions of this session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
