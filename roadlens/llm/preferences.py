"""Format preference pairs: one prompt, and a masked completion for each of the two answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, from rows of (conv_id, turn, role, text).

    Rows that repeat all four count once. Turns with the same number follow
    each other by role and text; those without one come first. Returns
    conv_id, turns.
    """
    rows = conversations.select("conv_id", "turn", "role", "text").distinct()
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def rendered(turns: Column) -> Column:
    """The text of turns: a line with the role, the turn's text, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def answer_spans(turns: Column, role: str) -> Column:
    """Where the turns of ``role``, with their end marks, stand in ``rendered``: (start, length) in code points."""
    parts = F.transform(turns, lambda t: F.struct(F.length(_head(t)).alias("head"), F.length(_body(t)).alias("body"), (t["role"] == role).alias("own")))
    state = "named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,length:int>>))"

    def step(s: Column, p: Column) -> Column:
        start = s["at"] + p["head"]
        span = F.array(F.struct(start.alias("start"), p["body"].alias("length")))
        return F.struct((start + p["body"]).alias("at"), F.when(p["own"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(parts, F.expr(state), step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, role: str = "assistant") -> DataFrame:
    """Prompt and completions of each pair in ``pairs`` (pair_id, chosen, rejected; other columns are ignored).

    ``chosen`` and ``rejected`` are arrays of turns (role, text). The turns
    that both start with are rendered once, as the prompt; what follows is the
    completion of each. Its mask lists the spans that a model learns from, the
    turns of ``role``. A NULL conversation has no turns, a NULL text is empty,
    and two NULL roles or texts are the same. Equal conversations are all
    prompt, with empty completions. Returns one row per input row: pair_id,
    n_common, prompt, chosen, chosen_mask, rejected, rejected_mask.
    """
    empty = F.array().cast(TURNS)
    turns = pairs.select("pair_id", F.coalesce(F.col("chosen").cast(TURNS), empty).alias("c"), F.coalesce(F.col("rejected").cast(TURNS), empty).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differs = F.array_position(same, F.lit(False))
    common = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    parts = turns.withColumn("n_common", common).select(
        "pair_id",
        "n_common",
        F.slice("c", F.lit(1), F.col("n_common")).alias("prompt"),
        *[F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c) - F.col("n_common"), F.lit(0))).alias(c) for c in ("c", "r")],
    )
    return parts.select(
        "pair_id", "n_common", rendered(F.col("prompt")).alias("prompt"),
        rendered(F.col("c")).alias("chosen"), answer_spans(F.col("c"), role).alias("chosen_mask"),
        rendered(F.col("r")).alias("rejected"), answer_spans(F.col("r"), role).alias("rejected_mask"),
    )
