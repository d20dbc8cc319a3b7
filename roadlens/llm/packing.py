"""Pack tokenized documents into windows of near-equal length by multiway differencing."""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import words as W

TOKENIZER_FILE = "byte_bpe_50k.json"
# Windows that are filled together from the documents' last parts.
GROUP_WINDOWS = 128
# Bytes of text tokenized at once.
TEXT_BYTES = 1 << 20

# How a byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space, as ranges of code points.
WHITE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    for first, last in WHITE:
        table[first : last + 1] = SPACE
    return table


def piece_starts(code: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where ``SPLIT`` starts a piece, for texts given as code points and their bounds."""
    n = len(code)
    kind = _classes()[code]
    first = np.zeros(n + 1, bool)  # of a text
    first[bounds] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other text stands apart; a plain space joins that text.
    at = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n])
    start[at] = True
    start[at[code[at] == 32] + 1] = False
    # An apostrophe that starts a piece takes the ending after it along.
    padded = np.concatenate([code, np.zeros(3, code.dtype)])
    for at in np.flatnonzero((code == 39) & start).tolist():
        ending = "".join(map(chr, padded[at + 1 : at + 3].tolist()))
        size = 1 if ending[0] in "stmd" else 2 if ending in ("re", "ve", "ll") else 0
        if size and not first[at + 1 : at + 1 + size].any():
            start[at + 1] = False
            if at + 1 + size < n:
                start[at + 1 + size] = True
    return np.flatnonzero(start)


class ByteTokens:
    """Token ids of many texts at once, equal to those of the tokenizer file.

    Texts are parted into pieces by array operations and each distinct piece is
    merged once. A text that spells out one of the file's special tokens goes
    through the tokenizer itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.tokenizer = Tokenizer.from_file(path)
        # A vocabulary writes each byte as a character: printable Latin-1 as itself, others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        self.ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.merger = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.spaced = np.zeros(max(self.ranks.values()) + 1, bool)
        self.spaced[[i for t, i in self.ranks.items() if t[:1] == b" "]] = True

    def _merged(self, pieces: pa.LargeBinaryArray, spaced_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all distinct pieces, and where each one's start and how many it has.

        Pieces of one space and letters are merged as one text: a new piece
        starts at each id that begins with a space.
        """
        words = pieces.filter(pa.array(spaced_word))
        edges = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
        joined = bytes(words.buffers()[2][edges[0] : edges[-1]]).decode() if len(words) else ""
        ids = self.merger.encode_to_numpy(joined, disallowed_special=()) if joined else np.zeros(0, np.uint32)
        at = np.flatnonzero(self.spaced[ids])
        rest = [self.merger.encode_ordinary(p.decode()) for p in pieces.filter(pa.array(~spaced_word)).to_pylist()]
        first, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        size[spaced_word] = np.diff(at, append=len(ids))
        size[~spaced_word] = [len(x) for x in rest]
        first[spaced_word] = at
        first[~spaced_word] = len(ids) + np.cumsum(size[~spaced_word]) - size[~spaced_word]
        return np.concatenate([ids, np.array([i for x in rest for i in x], np.uint32)]), first, size

    def encode(self, data: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as UTF-8 bytes and bounds, ``end`` after each, and the texts' bounds in them."""
        whole = data.tobytes()
        if any(s.encode() in whole for s in self.special):
            texts = [whole[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            ids = [[*e.ids, end] for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.concatenate([np.array(x, np.uint32) for x in ids]), np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        n = len(bounds) - 1
        if not whole:
            return np.full(n, end, np.uint32), np.arange(n + 1)
        code = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
        char_at = np.flatnonzero((data & 0xC0) != 0x80)
        at = piece_starts(code, np.searchsorted(char_at, bounds))
        start = char_at[at]
        edges = np.concatenate([start, [len(data)]]).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(whole)]).dictionary_encode()
        distinct = pieces.indices.to_numpy()
        spaced_word = np.zeros(len(pieces.dictionary), bool)
        spaced_word[distinct] = (code[at] == 32) & (_classes()[code[np.minimum(at + 1, len(code) - 1)]] == LETTER) & (np.diff(edges) > 1)
        flat, from_, size = self._merged(pieces.dictionary, spaced_word)
        flat, from_, size = np.append(flat, np.uint32(end)), np.append(from_, len(flat)), np.append(size, 1)
        # After each text's pieces comes the piece that holds the end id.
        of_text = np.searchsorted(start, bounds)
        order = np.insert(distinct.astype(np.int64), of_text[1:], len(size) - 1)
        lengths = size[order]
        ends = np.cumsum(lengths)
        out = flat[np.repeat(from_[order] - (ends - lengths), lengths) + np.arange(ends[-1])]
        return out, np.concatenate([[0], ends[of_text[1:] + np.arange(n)]])


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` so that their sums are nearly equal (Karmarkar-Karp, multiway).

    Every item starts as a partial partition of its own. The two with the
    widest spread merge, the fullest windows of one with the emptiest of the
    other, until one partition is left. Returns the items of each window.
    """
    order = count()
    # (minus spread, tie break, windows as (sum, items) from fullest to emptiest; empty ones are left out)
    heap = [(-s, next(order), [(s, (i,))]) for i, s in enumerate(sizes)]
    if windows == 1 or not heap:
        return [list(range(len(sizes)))] + [[] for _ in range(windows - 1)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = max(0, len(a) + len(b) - windows)
        keep_a, keep_b = len(a) - both, len(b) - both
        merged = a[:keep_a] + b[:keep_b] + [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[keep_a:], reversed(b[keep_b:]))]
        merged.sort(key=lambda w: -w[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, next(order), merged))

    def items(tree) -> list[int]:
        out, todo = [], [tree]
        while todo:
            x = todo.pop()
            out.append(x) if isinstance(x, int) else todo.extend(x)
        return sorted(out)

    found = [items(w[1]) for w in heap[0][2]]
    return found + [[] for _ in range(windows - len(found))]


def fill_windows(sizes: list[int], capacity: int, cut: bool = True) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``capacity`` as lists of (item, start, length); no item is longer than that.

    As many windows as the sum needs are balanced by ``difference``. Where one
    still exceeds the capacity, the excess is cut off and goes where there is
    room; without ``cut``, the number of windows rises until all fit.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        spread = difference(sizes, windows)
        if cut or max(sum(sizes[i] for i in w) for w in spread) <= capacity:
            break
        windows += 1
    out, excess = [], []
    for w in spread:
        room, parts = capacity, []
        for i in w:
            fits = min(room, sizes[i])
            if fits:
                parts.append((i, 0, fits))
            if fits < sizes[i]:
                excess.append((i, fits, sizes[i] - fits))
            room -= fits
        out.append((room, parts))
    for room, parts in out:
        while room and excess:
            i, start, size = excess.pop()
            fits = min(room, size)
            parts.append((i, start, fits))
            if fits < size:
                excess.append((i, start + fits, size - fits))
            room -= fits
    return [parts for _, parts in out if parts]


def _packer(path: str, capacity: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokens(path)
        sequence = count(TaskContext.get().partitionId() << 32)
        rests: list[tuple] = []  # doc_id, start, ids, tokens of the document
        held = 0

        def place(windows, out: list[tuple]) -> None:
            for parts in windows:
                number, offset = next(sequence), 0
                for doc, start, ids, total in parts:
                    out.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, number, offset))
                    offset += len(ids)

        def close(out: list[tuple]) -> None:
            filled = fill_windows([len(r[2]) for r in rests], capacity)
            place(([(rests[i][0], rests[i][1] + a, rests[i][2][a : a + n], rests[i][3]) for i, a, n in w] for w in filled), out)
            rests.clear()

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, bounds = W.text_bytes(batch.column(1))
            for lo, _, part, cuts in W.slices(data, bounds, TEXT_BYTES):
                out: list[tuple] = []
                found, of_text = tokens.encode(part, cuts, end)
                edges = of_text.tolist()
                for i in range(len(edges) - 1):
                    own = found[edges[i] : edges[i + 1]]
                    full = len(own) // capacity * capacity
                    place(([(ids[lo + i], a, own[a : a + capacity], len(own))] for a in range(0, full, capacity)), out)
                    if full < len(own):
                        rests.append((ids[lo + i], full, own[full:].copy(), len(own)))
                        held += len(own) - full
                    if held >= GROUP_WINDOWS * capacity:
                        close(out)
                        held = 0
                if out:
                    yield batch_of(out)
        if rests:
            out = []
            close(out)
            yield batch_of(out)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Pack all documents' token ids into sequences of at most ``capacity`` with little padding.

    ``docs`` needs doc_id and text (NULL: empty); other columns are ignored.
    ``tokenizer`` is a byte-level BPE file, by default ``TOKENIZER_FILE`` in the
    folder that TOKENIZER_DIR names; id ``end`` closes each document. Whole
    windows are cut off long documents. What is left of a group of documents is
    spread over its windows by multiway differencing, and parts that exceed a
    window fill others. Each task packs the documents it reads, so nothing is
    shuffled and memory holds one group.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (its place in the sequence). Repeated rows are packed
    as documents of their own; an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _packer(path, capacity, end),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
