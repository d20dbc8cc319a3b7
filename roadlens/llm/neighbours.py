"""Nearest neighbours by inner product: a robustly pruned directed graph a shard, searched by beam."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.words import key_runs, key_slices

# Vectors a shard's graph holds.
SHARD = 4096
# The longest vector of a shard is so many times as long as the shortest at most.
LENGTHS = 1.25
# Searches that run at once while a graph grows or is queried.
BATCH = 256


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy searches of a graph for many queries at once.

    Every search keeps the ``beam`` nearest nodes seen and expands the nearest
    one not yet expanded, until none is left. ``links`` has each node's
    neighbours, padded with -1. Returns nodes (-1 where fewer were reached) and
    squared distances, nearest first.
    """
    n = len(queries)
    rows = np.arange(n)
    node = np.full((n, beam), -1, np.int64)
    away = np.full((n, beam), np.inf, np.float32)
    spent = np.ones((n, beam), bool)
    node[:, 0], spent[:, 0] = start, False
    away[:, 0] = ((queries - vectors[start]) ** 2).sum(1)
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, start] = True
    norms = (vectors**2).sum(1)
    own = (queries**2).sum(1)
    while len(rows):
        at = np.where(spent[rows], np.inf, away[rows]).argmin(1)
        open_ = ~spent[rows, at]
        rows, at = rows[open_], at[open_]
        if not len(rows):
            break
        spent[rows, at] = True
        near = links[node[rows, at]]
        fresh = (near >= 0) & ~seen[rows[:, None], near]
        seen[np.broadcast_to(rows[:, None], near.shape)[fresh], near[fresh]] = True
        gap = own[rows, None] + norms[near] - 2 * np.einsum("qd,qrd->qr", queries[rows], vectors[near])
        gap = np.where(fresh, np.maximum(gap, 0), np.inf).astype(np.float32)
        all_away = np.concatenate([away[rows], gap], 1)
        order = np.argsort(all_away, 1, kind="stable")[:, :beam]
        away[rows] = np.take_along_axis(all_away, order, 1)
        node[rows] = np.take_along_axis(np.concatenate([node[rows], np.where(fresh, near, -1)], 1), order, 1)
        spent[rows] = np.take_along_axis(np.concatenate([spent[rows], ~fresh], 1), order, 1)
    return node, away


def robust_prune(vectors: np.ndarray, at: int, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` neighbours of a node, near ones first, without those that a chosen one covers.

    A chosen neighbour covers a candidate that is ``slack`` times nearer to it
    than to the node, so edges lead in different directions.
    """
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != at)])
    points = vectors[candidates]
    away = ((points - vectors[at]) ** 2).sum(1)
    order = np.argsort(away, kind="stable")
    candidates, points, away = candidates[order], points[order], away[order]
    norms = (points**2).sum(1)
    between = norms[:, None] + norms[None, :] - 2 * points @ points.T
    covers = slack * slack * between <= away[None, :]
    alive = np.ones(len(candidates), bool)
    chosen = []
    for i in range(len(candidates)):
        if alive[i]:
            chosen.append(i)
            if len(chosen) == degree:
                break
            alive &= ~covers[i]
    return candidates[chosen]


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, seed: int = 0) -> tuple[np.ndarray, int]:
    """Each node's neighbours (padded with -1) and the node to start from, the one nearest the centre.

    Nodes join in random order, a batch at a time: a greedy search of the graph
    so far proposes neighbours, which ``robust_prune`` thins out. Links back are
    pruned too once a node has too many.
    """
    n = len(vectors)
    links = np.full((n, degree), -1, np.int64)
    count = np.zeros(n, np.int64)
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        # Batches double, so that each one finds a graph at least as large as itself.
        new = order[done : done + min(BATCH, done)]
        found, _ = beam_search(vectors, links, start, vectors[new], beam)
        back: dict[int, list[int]] = {}
        for at, near in zip(new.tolist(), found):
            chosen = robust_prune(vectors, at, np.concatenate([near, new[:64]]), degree, slack)
            links[at, : len(chosen)], count[at] = chosen, len(chosen)
            for other in chosen.tolist():
                back.setdefault(other, []).append(at)
        for at, others in back.items():
            own = np.unique(np.concatenate([links[at, : count[at]], others]))
            if len(own) > degree:
                own = robust_prune(vectors, at, own, degree, slack)
            links[at], count[at] = -1, len(own)
            links[at, : len(own)] = own
        done += len(new)
    return links, start


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Equal-length lists of doubles as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _indexer(degree: int, beam: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, ["shard"]):
            vectors = _vectors(group["vector"])
            # One more coordinate gives all the same length; the nearest then has the largest
            # inner product. It stays small, as a shard's vectors have like lengths.
            length = (vectors**2).sum(1)
            rest = np.sqrt(length.max() - length)
            links, start = build_graph(np.column_stack([vectors, rest]).astype(np.float32), degree, beam)
            row = {
                "shard": group["shard"][0].as_py(), "start": start, "ids": group["ids"].to_pylist(),
                "vectors": vectors.tobytes(), "rest": rest.tobytes(), "links": links.astype(np.int32).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("start", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))),
                ("vectors", pa.binary()), ("rest", pa.binary()), ("links", pa.binary()),
            ]))

    return index


def _searcher(k: int, beam: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard's graph comes first; then all queries pass by.
        for (_, asking), part in key_slices(batches, ["shard", "asking"]):
            if not asking:
                row = part.slice(0, 1).to_pylist()[0]
                ids = row["ids"]
                exact = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                longer = np.column_stack([exact, np.frombuffer(row["rest"])]).astype(np.float32)
                links = np.frombuffer(row["links"], np.int32).reshape(len(ids), -1).astype(np.int64)
                continue
            asked, queries = _vectors(part["vector"]), part["query_id"].to_pylist()
            out: list[tuple[int, int, float]] = []
            for lo in range(0, len(asked), BATCH):
                some = asked[lo : lo + BATCH]
                found, _ = beam_search(longer, links, row["start"], np.column_stack([some, np.zeros(len(some))]).astype(np.float32), beam)
                for i, near in enumerate(found):
                    near, query = near[near >= 0], queries[lo + i]
                    scores = exact[near] @ some[i]
                    best = sorted(((-s, v) for s, at in zip(scores.tolist(), near.tolist()) for v in ids[at] if v != query))[:k]
                    out += [(query, v, -s) for s, v in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.float64())],
                ["query_id", "vec_id", "score"],
            )

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, degree: int = 32, beam: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both need vec_id and embedding; other columns are ignored. A query's own
    vec_id is no candidate. All vectors are dealt into shards of about
    ``SHARD`` vectors of like length, each with a graph of its own. One task
    holds a shard, while all queries pass by, and the best of all shards stand. Rows with equal vectors share one
    node, which keeps the ``k`` + 1 smallest vec_ids, as no more can be among
    the nearest. Scores are computed on the original vectors.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id. Vectors that are NULL, all zero, or that hold NULL, NaN or an
    infinity take no part, nor do rows without vec_id or whose vector differs
    in length from most. A repeated vec_id counts once a distinct vector.
    """
    spark = vectors.sparkSession
    # Which of k + 1 equal rows is kept doesn't matter beyond the smallest ids.
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(vector, x -> x <> 0)"
    )
    usable = clean(vectors)
    shape = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"))
    most = shape.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == most["n"]
    ranked = usable.where(same).distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    nodes = ranked.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    # Shards in the order of lengths; vectors of one length class may fill several.
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    nodes = stored(nodes.withColumn("lengths", F.round(F.log(squares) / (2 * math.log(LENGTHS))).cast("int")), "vector-nodes")
    counts = {r["lengths"]: max(1, round(r["n"] / SHARD)) for r in nodes.groupBy("lengths").agg(F.count("*").alias("n")).orderBy("lengths").collect()}
    first = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist()))
    shards = sum(counts.values())
    places = spark.createDataFrame([(c, first[c], n) for c, n in counts.items()], "lengths int, first int, shards int")
    index = stored(
        nodes.join(F.broadcast(places), "lengths")
        .select((F.col("first") + F.pmod(F.xxhash64("vector"), "shards")).cast("int").alias("shard"), "vector", "ids")
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "vector")
        .mapInArrow(_indexer(degree, beam), "shard int, start int, ids array<array<bigint>>, vectors binary, rest binary, links binary"),
        "vector-graphs",
    )
    asked = clean(queries).where(same).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asking"), F.col("vec_id").alias("query_id"), "vector")
    passing = index.withColumn("asking", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    found = passing.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asking").mapInArrow(_searcher(k, beam), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
