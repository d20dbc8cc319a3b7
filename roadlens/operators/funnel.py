"""Route funnel: how often cars pass a route's monitor prefixes consecutively, and step conversion.

For a route m1..mk, a passage starts an occurrence of prefix i when it is at m1
and the car's next i-1 passages are at m2..mi. Occurrences may overlap, and ids
compare whole, so '1' never matches inside '11'.

Each chunk of a track (see ``tracks``) is summed up on its own: the
occurrences it holds, which of them are still open at its end, and its first
k-1 monitors. A car's summaries in order then tell how its open occurrences go on,
so no passage is looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import half_up_ratio
from roadlens.operators.tracks import CHUNK_SECONDS, segments


def _leading(same: Sequence[Column]) -> Column:
    """How many of the conditions hold before the first that doesn't; the later ones are not evaluated."""
    number = F.lit(len(same))
    for i, condition in reversed(list(enumerate(same))):
        number = F.when(condition, number).otherwise(i)
    return number


def _occurrences(p: DataFrame, route: Sequence[str], chunk_seconds: int) -> DataFrame:
    """For each chunk, how many monitors of the route follow from each of its passages at the first one -> car, depths"""
    k = len(route)
    depth = lambda _, i: _leading([F.get("visits", i + j)["monitor_id"] == m for j, m in enumerate(route)])
    parts = segments(p, chunk_seconds).select(
        "car", "chunk", F.size("visits").alias("n"), F.transform("visits", depth).alias("depths"),
        F.slice("visits.monitor_id", 1, max(1, k - 1)).alias("head"),
    )
    # An occurrence is open if it is not complete and reaches the chunk's end; it is kept as a negative number.
    is_open = lambda d, i: (d < k) & (i + d == F.col("n"))
    found = F.filter(F.transform("depths", lambda d, i: F.when(is_open(d, i), -d).otherwise(d)), lambda d: d != 0)
    # Every chunk holds at least one passage, so the heads of the next k-1 suffice.
    later = Window.partitionBy("car").orderBy("chunk").rowsBetween(1, max(1, k - 1))
    parts = parts.select("car", "chunk", "head", found.alias("found")).select("car", "found", F.flatten(F.collect_list("head").over(later)).alias("next"))
    whole = F.array(*[F.lit(m) for m in route])
    goes_on = lambda d: _leading([F.get(whole, j - d) == F.get("next", F.lit(j)) for j in range(k - 1)]) - d
    return parts.select("car", F.transform("found", lambda d: F.when(d < 0, goes_on(d)).otherwise(d)).alias("depths"))


def _sums(route: Sequence[str]) -> list[Column]:
    """Occurrences of each prefix: those of at least its length."""
    return [F.coalesce(F.sum(F.size(F.filter("depths", lambda d: d >= i))), F.lit(0)).alias(f"m_{i}") for i, _ in _steps(route)]


def _steps(route: Sequence[str]) -> list[tuple[int, str]]:
    return [(i + 1, ",".join(route[: i + 1])) for i in range(len(route))]


def _stack(counts: DataFrame, route: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Turn columns m_1..m_k into rows (step, prefix, matches)."""
    entries = F.array(
        *[
            F.struct(F.lit(step).alias("step"), F.lit(prefix).alias("prefix"), F.col(f"m_{step}").alias("matches"))
            for step, prefix in _steps(route)
        ]
    )
    return counts.select(*keys, F.inline(entries))


def route_matches(p: DataFrame, route: Sequence[str], chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per car and step: occurrences of the route prefix in the car's track, zeros included.

    -> car, step, prefix, matches
    """
    route = _check(route)
    counts = _occurrences(p, route, chunk_seconds).groupBy("car").agg(*_sums(route))
    return _stack(counts, route, ["car"]).select("car", F.col("step").cast("int"), "prefix", "matches")


def route_counts(p: DataFrame, route: Sequence[str], chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per step: occurrences summed over all cars (one global partial aggregate, then k rows).

    -> step, prefix, matches
    """
    route = _check(route)
    counts = _occurrences(p, route, chunk_seconds).agg(*_sums(route))
    return _stack(counts, route, []).select(F.col("step").cast("int"), "prefix", "matches")


def sum_matches(matches: DataFrame) -> DataFrame:
    """route_counts from route_matches rows."""
    return matches.groupBy("step", "prefix").agg(F.sum("matches").alias("matches"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds rate = matches(i) / matches(i-1), half-up to two decimals; NULL for step 1 or a zero previous count.

    ``counts`` has one row per step of one route (k rows), so one window partition is fine.
    """
    w = Window.orderBy("step")
    prev = F.lag("matches").over(w)
    return counts.withColumn("rate", half_up_ratio(F.col("matches"), prev))


def conversion(counts: DataFrame) -> DataFrame:
    """Rows with a rate only. -> step, prefix, rate"""
    return with_rates(counts).where(F.col("rate").isNotNull()).select("step", "prefix", "rate")


def _check(route: Sequence[str]) -> list[str]:
    route = [str(m) for m in route]
    if not route:
        raise ValueError("a route needs at least one monitor")
    return route
