"""Runs of repeated words, against every stretch tried one by one. All texts are made up for these tests."""

import numpy as np
import pytest

from roadlens.llm.runs import collapse_runs, find_runs


def all_runs(words, shortest, times):
    found = set()
    for period in range(1, len(words) // times + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + period
                if i > start and length >= max(shortest, times * period):
                    smallest = next(q for q in range(1, period + 1) if all(words[k] == words[k + q] for k in range(start, start + length - q)))
                    if smallest == period:
                        found.add((start, length, period))
                start = i + 1
    return sorted(found)


@pytest.mark.parametrize("shortest,times", [(24, 3), (6, 3), (4, 2), (10, 4)])
def test_runs_equal_brute_force(shortest, times):
    rng = np.random.default_rng(7)
    for n in range(200):
        size = int(rng.integers(0, 90))
        words = rng.integers(0, int(rng.integers(1, 5)), size)
        if n % 2 and size > 8:  # a stretch that repeats, and a change or two in it
            at, period = int(rng.integers(0, size // 2)), int(rng.integers(1, 9))
            words = words[np.where(np.arange(size) < at, np.arange(size), at + (np.arange(size) - at) % period)]
            words[rng.integers(0, size, 2)] += 1
        ids = np.unique(words, return_inverse=True)[1].astype(np.int64) if size else np.zeros(0, np.int64)
        assert find_runs(ids, shortest, times) == all_runs(ids.tolist(), shortest, times)


def test_collapsed_texts(spark):
    # A no-break space belongs to its word.
    line = "please read this line again"
    rows = [
        (1, f"first {line}\n" + f"{line}\t" * 5 + " last", "a"), (2, None, "b"), (3, "", "c"), (4, " \n ", "d"), (5, "no word of this stands twice", "e"),
        (6, "x " * 200_000, "f"), (6, "x " * 200_000, "f"), (7, "a\u00a0b " * 23, "g"), (8, "a\u00a0b " * 24, "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(got.collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in got] == [t for _, t, _ in rows]
    assert [[tuple(run) for run in r["runs"]] for r in got] == [[(1, 30, 5)], [], [], [], [], [(0, 200_000, 1)], [(0, 200_000, 1)], [], [(0, 24, 1)]]
    assert [r["collapsed"] for r in got] == [f"first {line} last", "", "", "", rows[4][1], "x", "x", " ".join(["a\u00a0b"] * 23), "a\u00a0b"]
    assert collapse_runs(docs.where("false")).count() == 0
