"""Hard negatives against a comparison of all pairs. All vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import negatives


def brute_force(rows, is_anchor, positives=5, number=3):
    usable = {}
    for i, label, v in rows:
        if label is not None and v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v):
            whole = [int(np.floor(256 * x)) for x in v]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    out = []
    for a in filter(is_anchor, usable):
        score = {i: sum(x * y for x, y in zip(usable[a][1], v)) for i, (_, v) in usable.items()}
        order = sorted((i for i in usable if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == usable[a][0]][:positives]:
            fit = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fit[:number])]
    return sorted(out)


@pytest.mark.parametrize("length", [1.0, 3e5])
def test_negatives_equal_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(negatives, "LEAST", 100)
    monkeypatch.setattr(negatives, "WINDOW", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(0, 4)), (length * rng.uniform(0.05, 1) * (centres[i % 6] + 0.4 * rng.normal(size=8))).tolist()) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(60)]  # many rows with one vector
    odd = [(2000, None, rows[1][2]), (2001, 1, None), (2002, 1, [float("nan")] * 8), (2003, 1, [None] + [1.0] * 7), (2004, 1, [1.0]), (2005, 2, [0.0] * 8), (2010, 9, rows[3][2]), rows[5], rows[20]]
    df = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor string")
    got = negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows + odd, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want
    assert negatives.mine_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_tell_windows_apart():
    rng = np.random.default_rng(1)
    centres = 300 * rng.normal(size=(8, 16))
    vectors = np.floor(np.repeat(centres, 64, 0) + 20 * rng.normal(size=(512, 16)))
    norms, directions = np.linalg.norm(vectors, axis=1), negatives.choose_directions(vectors)
    angles = np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1))
    starts = np.arange(0, 512, 64)
    ranges = [(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)) for x in (np.zeros(512, int), norms, angles)]
    shard = negatives.Shard(np.arange(512), np.zeros(512, int), vectors, starts, *ranges)
    low, high = negatives.score_bounds(shard, norms, angles)
    scores = (vectors @ vectors.T).reshape(512, 8, 64)
    assert (low <= scores.min(2)).all() and (scores.max(2) <= high).all()
    # A row's own cluster reaches its best scores; most others are ruled out by their bounds.
    assert (high < 0.8 * scores.max((1, 2))[:, None]).mean() > 0.5
