"""Hashes of words and of word shingles for whole batches of texts, as numpy arrays.

A batch of texts is one array of UTF-8 bytes and the texts' bounds in it, as
Arrow stores a string column, so no Python string is made. Words are runs of
bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# White space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and bounds (one more than texts) of a string column; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes each: first text, end, their bytes and bounds."""
    first, n = 0, len(bounds) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a multiply and xor-shift finaliser)."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h ^= h >> np.uint64(32)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        out = []
        for base in (_BASE, inverse):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            out.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(out)
    return _powers


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives a 64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return lambda starts, ends: mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of ``span_hasher`` for one set of spans."""
    return span_hasher(data)(starts, ends)


def word_spans(data: np.ndarray, bounds: np.ndarray, word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the bounds of each text's words among them.

    ``word`` tells which bytes belong to words; without it, all but white space do.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    if word is None:
        word = ~_IS_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = bounds[bounds < len(data)]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's bounds among them.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    end = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        at = place + k
        inside = at < end
        total *= np.uint64(_BASE)
        total += np.where(inside, words[np.minimum(at, n - 1)], np.uint64(0))
    keep = place + width <= end
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mixed(total[keep]), kept[bounds]


def text_shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of the texts' own words."""
    starts, ends, words = word_spans(data, bounds)
    return shingles(span_hashes(data, starts, ends), words, width)


def sequence_hashes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text's words in order; 0 for a text without words."""
    power, inverse = _power_tables(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    count = np.diff(bounds)
    return np.where(count > 0, mixed((total[bounds[1:]] - total[bounds[:-1]]) * inverse[bounds[:-1]] + count.astype(np.uint64)), np.uint64(0))


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, one table a key, from batches sorted by ``keys`` (integers, never NULL)."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = np.concatenate([[0], np.flatnonzero(changed) + 1, [batch.num_rows]])
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            now = tuple(c[lo] for c in columns)
            if held and now != key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            key = now
    if held:
        yield pa.Table.from_batches(held)


def key_slices(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each batch in pieces of one key, without holding any back: a key's rows may come in several pieces."""
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(max(0, batch.num_rows - 1), bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if hi > lo:
                yield tuple(c[lo] for c in columns), batch.slice(lo, hi - lo)
