"""Hard negatives: for each anchor and positive, the closest rows of other labels that are clearly less close.

Closeness is the inner product of vectors in whole numbers. Each row keeps its
angles to a few reference directions. The angle between two vectors is at least
the difference of their angles to any direction, and at most the sum; times the
vectors' lengths, this bounds their score. Rows with like angles stand together
in windows, and an anchor is scored only with windows whose bounds reach the
scores it still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

DIRECTIONS = 16
# Rows from whose vectors the directions are chosen, and the most that one task holds.
SAMPLE = 1000
SHARD = 65_536
# Fewer rows than this are not worth a task of their own.
LEAST = 2048
WINDOW = 256
ANCHORS = 256
# Angles and products of doubles are off by far less.
SLACK = 1e-6
# Whole numbers up to here are exact as doubles.
EXACT = 2.0**53
ANY = 1 << 62

ROWS = "vec_id long, label long, anchor boolean, vector array<bigint>, norm double, angles array<double>, nearest int, angle double"


def choose_directions(vectors: np.ndarray, number: int = DIRECTIONS) -> np.ndarray:
    """Unit directions of ``vectors``: the first one, then always the one farthest from those chosen."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(number, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _measurer(directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"]).astype(float)
            norms = np.linalg.norm(vectors, axis=1)
            angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
            nearest = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64())), pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])],
                [*batch.schema.names, "norm", "angles", "nearest", "angle"],
            )

    return measure


def _matrix(column: pa.Array) -> np.ndarray:
    """Equal-length lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Shard:
    """Rows of one task in windows of like angles, and the ranges of each window's labels, lengths and angles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    label_range: tuple[np.ndarray, np.ndarray]
    norm_range: tuple[np.ndarray, np.ndarray]
    angle_range: tuple[np.ndarray, np.ndarray]


def _shard(parts: list[pa.RecordBatch]) -> Shard:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    labels, norms, angles = rows["label"].to_numpy(), rows["norm"].to_numpy(), _matrix(rows["angles"])
    starts = np.arange(0, len(labels), WINDOW)
    ranges = [(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)) for x in (labels, norms, angles)]
    return Shard(rows["vec_id"].to_numpy(), labels, _matrix(rows["vector"]), starts, *ranges)


def score_bounds(shard: Shard, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with a row of each window."""
    near, far = np.zeros((len(norms), len(shard.starts))), np.full((len(norms), len(shard.starts)), np.pi)
    for own, low, high in zip(angles.T[:, :, None], *(x.T for x in shard.angle_range)):
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    highest, lowest = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
    short, long = (norms[:, None] * n for n in shard.norm_range)
    room = SLACK * long + 1
    return np.where(lowest < 0, long, short) * lowest - room, np.where(highest > 0, long, short) * highest + room


def best_rows(shard: Shard, asked: pa.RecordBatch, same_label: bool, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each range of scores it asks for, the ``number`` best rows in it: anchor's place, range, vec_id, score."""
    own, labels, norms = (asked[c].to_numpy() for c in ("vec_id", "label", "norm"))
    vectors, floors, ceilings = (_matrix(asked[c]) for c in ("vector", "floors", "ceilings"))
    ranges = floors.shape[1]
    lowest, highest = score_bounds(shard, norms, _matrix(asked["angles"]))
    as_float = norms.max() * shard.norm_range[1].max() < EXACT
    rows = shard.vectors.astype(float) if as_float else shard.vectors
    vectors = vectors.astype(float) if as_float else vectors
    held = tuple(np.zeros(0, np.int64) for _ in range(3))  # anchor and range in one number, score, vec_id
    for at, start in enumerate(shard.starts.tolist()):
        here = slice(start, start + WINDOW)
        least, most = (x[at] for x in shard.label_range)
        fits = (least <= labels) & (labels <= most) if same_label else (least < most) | (labels != least)
        wanted = fits & ((highest[:, at, None] >= floors) & (lowest[:, at, None] <= ceilings)).any(1)
        some = np.flatnonzero(wanted)
        if not len(some):
            continue
        scores = (vectors[some] @ rows[here].T).astype(np.int64)
        allowed = ((shard.labels[here] == labels[some, None]) == same_label) & (shard.ids[here] != own[some, None])
        found = [held]
        for r in range(ranges):
            i, j = np.nonzero(allowed & (scores >= floors[some, r, None]) & (scores <= ceilings[some, r, None]))
            found.append((some[i] * ranges + r, scores[i, j], shard.ids[here][j]))
        key, score, vec_id = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((vec_id, -score, key))
        key, score, vec_id = key[order], score[order], vec_id[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        held = key, score, vec_id = tuple(x[place < number] for x in (key, score, vec_id))
        # Only scores that can still enter a full range are looked for from now on.
        last = place[place < number] == number - 1
        floors = floors.copy()
        floors[key[last] // ranges, key[last] % ranges] = score[last]
    return held[0] // ranges, held[0] % ranges, held[2], held[1]


def _searcher(same_label: bool, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each shard's rows come before the anchors, which pass by in turn.
        now, held, shard = None, [], None
        for batch in batches:
            place, asking = batch["shard"].to_numpy(), batch["asking"].to_numpy()
            cuts = np.flatnonzero((place[1:] != place[:-1]) | (asking[1:] != asking[:-1])) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if hi == lo:
                    continue
                if place[lo] != now:
                    now, held, shard = place[lo], [], None
                if not asking[lo]:
                    held.append(batch.slice(lo, hi - lo))
                    continue
                if not held and shard is None:
                    continue
                if shard is None:
                    shard, held = _shard(held), []
                for first in range(lo, hi, ANCHORS):
                    asked = batch.slice(first, min(ANCHORS, hi - first))
                    anchor, wanted, vec_id, score = best_rows(shard, asked, same_label, number)
                    yield pa.RecordBatch.from_arrays(
                        [asked["vec_id"].take(pa.array(anchor)), pa.array(wanted, pa.int32()), pa.array(vec_id), pa.array(score)], ["anchor_id", "wanted", "vec_id", "score"])

    return search


def _best(rows: DataFrame, asked: DataFrame, shards: int, same_label: bool, number: int) -> DataFrame:
    """The ``number`` best rows of all shards for each anchor and range of ``asked`` -> anchor_id, wanted, vec_id, score, rank."""
    none = F.lit(None).cast("array<bigint>")
    held = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumns({"asking": F.lit(0), "floors": none, "ceilings": none})
    asking = asked.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "asking": F.lit(1)})
    dealt = held.unionByName(asking).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asking", "label", "nearest", "angle")
    found = dealt.mapInArrow(_searcher(same_label, number), "anchor_id long, wanted int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def mine_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: float = 256.0
) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (vec_id, label, embedding) for which ``anchor`` holds.

    Components count as the whole numbers below ``scale`` times their value, and
    a row's score is its inner product with the anchor. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; for each,
    its negatives are the ``negatives`` highest rows of other labels that score
    from ``least`` to ``most`` percent of the positive. Ties go to the smaller
    vec_id. All rows are searched; each task holds one part of them, and the
    anchors pass by.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Rows without vec_id or label take no part, nor do vectors
    that are NULL, hold NULL, NaN or an infinity, or differ in length from most.
    Of rows with one vec_id, that with the smallest label, then vector counts.
    Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(scale)).cast("long"))
    finite = "vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    usable = vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchor.alias("anchor"), whole.alias("vector"))
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.label", "row.anchor", "row.vector")
    shape = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if shape is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    usable = usable.where(F.size("vector") == shape["n"])
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    directions = choose_directions(np.array([r["vector"] for r in sample], float))
    rows = stored(usable.mapInArrow(_measurer(directions), ROWS), "measured-vectors")
    shards = max(-(-shape["rows"] // SHARD), min(spark.sparkContext.defaultParallelism, shape["rows"] // LEAST), 1)

    anchors = rows.where("anchor")
    ranges = {"floors": F.array(F.lit(-ANY)), "ceilings": F.array(F.lit(ANY))}
    near = _best(rows, anchors.withColumns(ranges), shards, True, positives)
    # A negative score has no range: its larger share is the lower one.
    near = stored(near.where("score >= 0").select("anchor_id", F.col("rank").alias("wanted"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bounds = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("wanted", "positive_score"))).alias("scores"))
    each = F.sequence(F.lit(1), F.lit(positives))
    share = lambda i, percent, extra: F.call_function("div", F.try_element_at("scores", i) * percent + extra, F.lit(100))
    asked = anchors.join(bounds, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns,
        F.transform(each, lambda i: F.coalesce(share(i, least, 99), F.lit(ANY))).alias("floors"),
        F.transform(each, lambda i: F.coalesce(share(i, most, 0), F.lit(-ANY))).alias("ceilings"),
    )
    far = _best(rows, asked, shards, False, negatives).withColumn("wanted", F.col("wanted") + 1)
    return far.join(near, ["anchor_id", "wanted"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
