"""Packed text columns for flat stores: 'key=value|key=value'.

``pack`` renders a map column as text, ``unpack`` explodes such text into
positioned key/value rows, and ``counted_concat`` is a mergeable histogram:
it counts tokens per group, accepts its own 'k=n' output as input and adds the
counts, so partial results computed on any split of the rows merge exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_SEP = "|"
PAIR_SEP = "="
# A piece is kept when it is exactly one '=' between a non-empty key and a value.
PAIR_PATTERN = r"^[^=]+=[^=]*$"
# A token 'k=n' with n digits counts as n of k.
COUNTED_TOKEN = r"^(.*)=([0-9]+)$"


def map_as_text(m: Column) -> Column:
    """'k=v|k=v' with entries ordered by key, no leading or trailing separator."""
    entries = F.array_sort(F.map_entries(m))
    pieces = F.transform(entries, lambda e: F.concat(e["key"], F.lit(PAIR_SEP), e["value"].cast("string")))
    return F.array_join(pieces, PIECE_SEP)


def pack(df: DataFrame, column: str, as_name: str) -> DataFrame:
    return df.withColumn(as_name, map_as_text(F.col(column))).drop(column)


def unpack(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """One row per well-formed piece: keep..., pos (from 1, malformed pieces keep their number), key, value."""
    pieces = df.select(*keep, F.posexplode(F.split(F.col(column), r"\|", -1)).alias("pos0", "piece"))
    ok = pieces.where(F.col("piece").rlike(PAIR_PATTERN))
    return ok.select(
        *keep,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.split_part(F.col("piece"), F.lit(PAIR_SEP), F.lit(1)).alias("key"),
        F.split_part(F.col("piece"), F.lit(PAIR_SEP), F.lit(2)).alias("value"),
    )


def counted_concat(df: DataFrame, keys: Sequence[str], token: str, as_name: str = "monitor_infos") -> DataFrame:
    """Per group: each distinct token with its count as 'k=count' joined by '|', ordered by k.

    A token 'k=n' (n digits) counts as n of k and a bare token as 1, so the
    function also merges its own partial outputs once they are split at '|'.
    NULL tokens are skipped. Counting is a partial aggregate per (group, token).
    """
    t = F.col(token)
    is_counted = t.rlike(COUNTED_TOKEN)
    weighted = df.where(t.isNotNull()).select(
        *keys,
        F.when(is_counted, F.regexp_extract(t, COUNTED_TOKEN, 1)).otherwise(t).alias("k"),
        F.when(is_counted, F.regexp_extract(t, COUNTED_TOKEN, 2).try_cast("long")).otherwise(F.lit(1)).alias("w"),
    )
    per_token = weighted.groupBy(*keys, "k").agg(F.sum("w").alias("n"))
    entries = F.array_sort(F.collect_list(F.struct("k", "n")))
    text = F.array_join(F.transform(entries, lambda e: F.concat(e["k"], F.lit(PAIR_SEP), e["n"].cast("string"))),
                        PIECE_SEP)
    return per_token.groupBy(*keys).agg(text.alias(as_name))


def split_pieces(df: DataFrame, column: str, keys: Sequence[str], as_name: str = "token") -> DataFrame:
    """Explode packed text back into tokens, ready to be merged by ``counted_concat``."""
    return df.select(*keys, F.explode(F.split(F.col(column), r"\|")).alias(as_name))


def _pieces(text: Column) -> Column:
    return F.split(text, r"\|", -1)


def _well_formed(pieces: Column) -> Column:
    return F.filter(pieces, lambda x: x.rlike(PAIR_PATTERN))


def field_of(text: Column, key: str) -> Column:
    """The value of the first well-formed piece whose key is ``key``; NULL when absent."""
    hits = F.filter(_well_formed(_pieces(text)), lambda x: F.split_part(x, F.lit(PAIR_SEP), F.lit(1)) == F.lit(key))
    return F.split_part(F.try_element_at(hits, F.lit(1)), F.lit(PAIR_SEP), F.lit(2))


def as_map(text: Column) -> Column:
    """All well-formed pieces as a map; a repeated key keeps its last value."""
    pairs = F.transform(
        _well_formed(_pieces(text)),
        lambda x: F.struct(F.split_part(x, F.lit(PAIR_SEP), F.lit(1)).alias("key"),
                           F.split_part(x, F.lit(PAIR_SEP), F.lit(2)).alias("value")),
    )
    keys = F.transform(pairs, lambda e: e["key"])
    last = F.filter(pairs, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.map_from_entries(last)


def replace_field(text: Column, key: str, value: Column | str) -> Column:
    """Replace the value of the first piece with ``key``; text without that key is returned unchanged."""
    pieces = _pieces(text)
    is_key = F.transform(pieces, lambda x: x.rlike(PAIR_PATTERN) & (F.split_part(x, F.lit(PAIR_SEP), F.lit(1)) == F.lit(key)))
    first = F.array_position(is_key, F.lit(True))
    v = value if isinstance(value, Column) else F.lit(value)
    replaced = F.transform(
        pieces, lambda x, i: F.when(i + 1 == first, F.concat(F.lit(key), F.lit(PAIR_SEP), v)).otherwise(x)
    )
    return F.when(first > 0, F.array_join(replaced, PIECE_SEP)).otherwise(text)
