"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation on the JVM; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed bands in km/h: each band is [lower edge, next edge); the last band is open-ended.
SPEED_BANDS = (("low", 0), ("normal", 60), ("medium", 90), ("high", 120))

# Flow levels: a count strictly over the cut gets the level, checked from the highest cut down.
FLOW_LEVELS = (("A LEVEL", 170), ("B LEVEL", 160), ("C LEVEL", 150))
FLOW_LEVEL_ELSE = "D LEVEL"

# Text rendering of time keys.
DATE_HOUR_FORMAT = "yyyy-MM-dd_HH"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
DAY_KEY_FORMAT = "yyyyMMdd"
MINUTE_KEY_FORMAT = "yyyyMMddHHmm"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def pad_id(c: Column, width: int) -> Column:
    """Left-pad a text id with zeros to ``width``; longer ids stay whole (``lpad`` would cut them)."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def speed_band(speed: Column, bands: Sequence[tuple[str, int]] = SPEED_BANDS) -> Column:
    """Band name for a speed; NULL for NULL or negative speeds."""
    expr = None
    for name, lower in reversed(bands):
        cond = speed >= F.lit(lower)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def band_count(speed: Column, lower: int, upper: int | None) -> Column:
    """Number of rows whose speed lies in [lower, upper)."""
    cond = speed >= F.lit(lower)
    if upper is not None:
        cond = cond & (speed < F.lit(upper))
    return F.count_if(cond)


def flow_level(count: Column, levels=FLOW_LEVELS, otherwise: str = FLOW_LEVEL_ELSE) -> Column:
    expr = None
    for name, cut in levels:
        cond = count > F.lit(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


def composite_key(a: Column, b: Column, sep: str = ":") -> Column:
    """``a + sep + b`` with NULL parts written as the text 'null' (``concat_ws`` would drop them)."""
    return F.concat(F.coalesce(a, F.lit("null")), F.lit(sep), F.coalesce(b, F.lit("null")))


def salt(stable_key: Sequence[Column] | Column, n: int) -> Column:
    """A salt in [0, n) derived from a hash of the row's own key, so a retried task gives the same salt."""
    cols = [stable_key] if isinstance(stable_key, Column) else list(stable_key)
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


def salted(key: Column, salt_col: Column) -> Column:
    return F.concat(salt_col.cast("string"), F.lit("_"), key)


def unsalted(key: Column) -> Column:
    """Strip a leading run of digits and the '_' after it; the rest of the key stays whole."""
    return F.regexp_replace(key, r"^[0-9]+_", "")


def five_minute_start(ts: Column, minutes: int = 5) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, buckets aligned to the epoch."""
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(step)) * F.lit(step))


def bucket_label(start: Column, minutes: int = 5) -> Column:
    """'yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm' for a half-open bucket; 23:55 ends at next-day 00:00."""
    end = start + F.make_dt_interval(mins=F.lit(minutes))
    return F.concat(F.date_format(start, MINUTE_FORMAT), F.lit("~"), F.date_format(end, MINUTE_FORMAT))


def date_hour(ts: Column) -> Column:
    return F.date_format(ts, DATE_HOUR_FORMAT)


def half_up_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """num/den rounded half-up to ``digits`` decimals, computed exactly in integers.

    Binary doubles would round 29/200 down to 0.14; integer arithmetic gives 0.15.
    NULL when the denominator is 0 or NULL.
    """
    scale = 10**digits
    n = num.cast("decimal(20,0)")
    d = den.cast("decimal(20,0)")
    # (2*scale*n + d) div (2*d) is round-half-up of scale*n/d; a decimal quotient would be rounded itself.
    q = F.call_function("div", F.lit(2 * scale) * n + d, F.lit(2) * d)
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def strict_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (hours 00-23); anything else gives NULL."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def strict_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def strict_int(text: Column) -> Column:
    """An optional minus sign and digits as an int; anything else (or overflow) gives NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)
