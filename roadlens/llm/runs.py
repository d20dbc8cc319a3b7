"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words in which the words one smallest period apart are
equal, and which no neighbouring word extends. Its start and the place one
period later begin the same words up to the run's end, and no place between
them does. So the places of a text are put into classes by how many words they
share, longest first, and each pair of places that a union makes neighbours in
its class seeds a run if the words they share overlap.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm import words as W

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeats(ids: np.ndarray, size: int) -> bool:
    """Whether some stretch of ``size`` words may stand twice; a no is certain."""
    hashes, width = W.mixed(ids.astype(np.uint64) + np.uint64(1)), 1
    while 2 * width <= size:
        hashes = W.mixed(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and each suffix's rank, by comparing beginnings of doubled length."""
    n, width = len(ids), 1
    rank = ids.astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        places = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = places
        if places[-1] == n - 1:
            return order, rank
        width *= 2


def shared_words(ids: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in order."""
    n, shared, same = len(ids), [0] * len(ids), 0
    for start in range(n):
        if not rank[start]:
            same = 0
            continue
        other = order[rank[start] - 1]
        end = n - max(start, other)
        while same < end and ids[start + same] == ids[other + same]:
            same += 1
        shared[rank[start]] = same
        same = max(0, same - 1)
    return shared


def find_runs(ids: np.ndarray, shortest: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``shortest`` words and ``times`` periods, in order.

    ``ids`` has a number from 0 to the text's length for each word. Time grows
    with the text's length times its logarithm.
    """
    # A run's start and the place one period later share its length less the period.
    least = -(-shortest * (times - 1) // times)
    if len(ids) < shortest or not _repeats(ids, least):
        return []
    order, rank = sorted_suffixes(ids)
    word, order = ids.tolist(), order.tolist()
    shared = np.array(shared_words(word, order, rank.tolist()))
    unions = np.flatnonzero(shared >= least)
    unions = unions[np.argsort(-shared[unions], kind="stable")]
    home: dict[int, list[int]] = {}
    runs = []

    def seed(first: int, second: int, same: int) -> None:
        period = second - first
        length = period + same
        if length >= max(shortest, times * period) and (not first or word[first - 1] != word[second - 1]):
            runs.append((first, length, period))

    for at, same in zip(unions.tolist(), shared[unions].tolist()):
        few, many = (home.setdefault(order[i], [order[i]]) for i in (at - 1, at))
        if len(few) > len(many):
            few, many = many, few
        last = -1
        for i, place in enumerate(few):
            to = bisect(many, place)
            # Places of one class that stay neighbours were neighbours before.
            if to and to - 1 != last:
                seed(many[to - 1], place, same)
            if to < len(many) and (i + 1 == len(few) or few[i + 1] > many[to]):
                seed(place, many[to], same)
            many.insert(to, place)
            home[place] = many
            last = to
    return sorted((start, length, period) for start, length, period in runs)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run has after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _collapser(shortest: int, times: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(0).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
                numbers: dict[bytes, int] = {}
                ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                runs = find_runs(ids, shortest, times)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(without_repeats(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, _RUNS), pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                [*batch.schema.names, "runs", "collapsed"],
            )

    return collapse


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with the runs of each whole text and the text without their repeats.

    Words are what stands between ASCII white space, numbered from 0; ``runs``
    lists start, length and period in words, by start, then period. ``collapsed``
    joins by one space the words that no run has after its first period. NULL
    and empty texts have no run and collapse to an empty text. Rows are judged
    one by one, so repeated ones all stay. All columns are kept; ``runs`` and
    ``collapsed`` replace columns of these names.
    """
    added = ("runs", "collapsed")
    quoted = lambda c: f"`{c.replace('`', '``')}`"
    rest = [c for c in docs.columns if c not in added]
    rows = docs.select("text", *[quoted(c) for c in rest if c != "text"])
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_collapser(shortest, times), f"{schema}, runs {RUNS}, collapsed string").select(*map(quoted, [*rest, *added]))
