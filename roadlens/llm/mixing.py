"""Mix sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

# Documents whose chances are moved together; each such block leaves at most two undecided.
BLOCK = 4096
# A document with more than this share of its block's words is decided before the others.
LARGE = 0.005
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What each source of ``sizes`` (source, size) gives to the mix.

    Sources in code point order, NULL last, take ``weights`` in turn. Together
    they give ``share`` times all sizes, by weight; none gives more than
    ``most`` times its own size, and what is cut there goes to the others by
    weight. Returns place, source, source_size, n_docs, target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    totals = totals.withColumn("place", F.row_number().over(by_name) - 1)
    totals = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)))
    totals = totals.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of full_at. With those before a source full,
    # the rest share level * weight; the level holds once it fills no other.
    order = Window.orderBy("full_at", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    totals = totals.withColumn(
        "level",
        (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    return totals.withColumn("level", level).select(
        "place", "source", "source_size", "n_docs", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")
    )


def decide_large(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decide the documents that the others could hardly balance, largest first.

    The others' chances take up the difference in words at once, so the expected
    words stay as they are, and on average so does every chance. Where the others
    can't make up for what is drawn, the choice that leaves less open stands.
    """
    p = chance.copy()
    by_size = np.argsort(-size, kind="stable")
    for i in by_size[size[by_size] > LARGE * size.sum()]:
        if not 0 < p[i] < 1:
            continue
        own, p[i] = p[i], 0
        open_ = (p > 0) & (p < 1)
        # Words that the others can still give more, and less.
        more, less = (np.where(open_, room, 0.0) for room in (1 - p, p))
        drawn = float(rng.random() < own)
        short = lambda taken: max(0.0, (own - taken) * size[i] - more @ size, (taken - own) * size[i] - less @ size)
        p[i] = drawn if short(drawn) <= short(1 - drawn) else 1 - drawn
        missing = (own - p[i]) * size[i]
        room = more if missing > 0 else less
        if room @ size:
            p += max(-1.0, min(1.0, missing / (room @ size))) * room
    return p


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 so that their sum and their size-weighted sum stay as they are.

    Three undecided units at a time move along the direction that changes
    neither sum, to one of its two ends, drawn so that each chance is kept on
    average. Fewer than three stay undecided.
    """
    p, x = chance.tolist(), size.tolist()
    draws = rng.random(len(p) + 1).tolist()
    active: list[int] = []
    for i in range(len(p)):
        if not 1e-9 < p[i] < 1 - 1e-9:
            p[i] = round(p[i])
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if u == (0, 0, 0):
            u = (1, -1, 0)
        up = min(((1 - p[k]) / v if v > 0 else -p[k] / v) for k, v in zip(active, u) if v)
        down = min((p[k] / v if v > 0 else (p[k] - 1) / v) for k, v in zip(active, u) if v)
        step = up if draws[i] * (up + down) < down else -down
        for k, v in zip(active, u):
            p[k] += step * v
            if not 1e-9 < p[k] < 1 - 1e-9:
                p[k] = round(p[k])
        active = [k for k in active if 0 < p[k] < 1]
    return np.array(p, dtype=float)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last units: the choice whose size comes nearest to what is expected, then whose count does."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    want, number = (chance[left] * size[left]).sum(), chance[left].sum()
    best = min(
        (tuple((bits >> k) & 1 for k in range(len(left))) for bits in range(1 << len(left))),
        key=lambda s: (abs(np.dot(s, size[left]) - want), abs(sum(s) - number), s),
    )
    out = chance.copy()
    out[left] = best
    return out


def _decide(seed: int, level: int, last: bool):
    def decide(group: pd.DataFrame) -> pd.DataFrame:
        # Units of like size settle each other, so what stays undecided is small.
        group = group.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, level, int(group["place"][0]), int(group["block"][0])])
        size = group["size"].to_numpy(float)
        chance = flight(decide_large(group["chance"].to_numpy(float), size, rng), size, rng)
        return group.assign(chance=land(chance, size) if last else chance)

    return decide


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often a mix takes each document, so that every source gives about its target of words.

    ``docs`` needs doc_id, text and source; other columns are ignored. A
    document's size is its number of words parted by ASCII white space (0 for
    NULL). ``source_targets`` says what each source gives. All its documents
    are taken equally often as far as whole numbers go; the fraction left is
    each one's chance of one more copy. The cube method decides these chances
    while holding the source's words and documents in balance: blocks of
    ``BLOCK`` documents leave two undecided each, which meet in the next round
    of blocks, until one block a source lands the last two. Documents that are
    large for their block are decided first, while the many small ones can still
    make up for their words; they may shift the number of documents a little.

    Returns one row per input row: doc_id, source, size, source_size, target
    (its source's), copies, taken (copies times size). Reruns agree. Repeated
    rows are documents of their own. Sources whose sizes are 0 give nothing.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
        .withColumn("whole", F.floor(rate).cast("long"))
        .withColumn("chance", rate - F.floor(rate))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("blocks", F.ceil(F.col("n_docs") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("draw"), "blocks").cast("long"))
    )
    blocks = targets.agg(F.max(F.ceil(F.col("n_docs") / BLOCK))).first()[0] or 1
    decided, level = None, 0
    while True:
        last = blocks == 1
        done = stored(rows.groupBy("place", "block").applyInPandas(_decide(seed, level, last), rows.schema), "mix-decisions")
        settled = done if last else done.where("chance in (0, 1)")
        decided = settled if decided is None else decided.union(settled)
        if last:
            break
        # Two undecided a block: half of BLOCK blocks meet in one.
        rows = done.where("chance not in (0, 1)").withColumn("block", F.floor(F.col("block") / (BLOCK // 2)).cast("long"))
        blocks, level = -(-blocks // (BLOCK // 2)), level + 1
    copies = F.col("whole") + F.col("chance").cast("long")
    return decided.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with all its columns.

    Rows that share a doc_id are all taken as often as the one taken most.
    """
    copies = mix_sources(docs, **settings).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
