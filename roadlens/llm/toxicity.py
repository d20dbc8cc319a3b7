"""A toxicity classifier: boosted trees over dense features of a text, with calibrated scores.

The features are rates: how many words belong to a lexicon of abuse, how close
those stand to words that address the reader, and how much of the text is
capitals, punctuation and disguised letters. The lexicon itself is learned from
the labelled texts, as words and beginnings of words that toxic ones use far
more often, so it needs no list for each language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import words as W
from roadlens.llm.storage import stored

BUCKETS = 1 << 20
# Lengths, in bytes, of the beginnings that count beside the whole word.
STEMS = (4, 5, 6, 7, 8)
# How many times more often toxic texts use the words of each lexicon level, and the texts that must show it.
LEVELS = (2, 6, 20, 80)
SUPPORT = 4
FOLDS = 4
# Words that address the reader in English, German, French and Spanish.
ADDRESS = (
    "you your yours yourself yourselves du dich dir dein deine deinen deiner ihr euch euer eure tu toi ton ta tes te vous votre vos "
    "tú ti contigo tuyo usted ustedes vosotros"
).split()
# Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
MASKS = b"*.-_#"

_BYTES = np.arange(256)
_IS_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_LETTER = _IS_CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 0x80)
_IS_DISGUISE, _IS_MASK = np.isin(_BYTES, [ord(c) for c in DISGUISES]), np.isin(_BYTES, list(MASKS))
_IS_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_IS_LETTER & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
_PLAIN = np.where(_IS_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
_PLAIN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon`` has the level of each bucket of words; ``splits``, ``cuts`` and ``leaves`` are the trees; ``odds`` and ``chances`` calibrate their sums."""

    lexicon: np.ndarray
    splits: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    odds: np.ndarray
    chances: np.ndarray


def _plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text in small letters without disguises, and its words: runs of letters and disguises up to the last letter."""
    plain = _PLAIN[data]
    # Capitals of the Latin-1 letters follow the byte C3.
    plain[1:] += np.where((data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] >= 0x80), 32, 0).astype(np.uint8)
    letter = _IS_LETTER[data]
    starts, ends, _ = W.word_spans(data, bounds, letter | _IS_DISGUISE[data])
    last = np.maximum.accumulate(np.where(letter, np.arange(len(data)), -1)) if len(data) else ends
    ends = last[ends - 1] + 1
    kept = ends > starts
    starts, ends = starts[kept], ends[kept]
    return plain, starts, ends, np.searchsorted(bounds, starts, "right") - 1


def _terms(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of their beginnings of each length, and the places of the words that have them."""
    hashed = W.span_hasher(plain)
    yield np.arange(len(starts)), (hashed(starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64)
    for size in STEMS:
        longer = np.flatnonzero(ends - starts > size)
        hashes = hashed(starts[longer], starts[longer] + size)
        yield longer, (hashes >> np.uint64(24) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _address_hashes() -> np.ndarray:
    data, bounds = W.text_bytes(pa.array(ADDRESS))
    return np.sort(W.span_hashes(data, bounds[:-1], bounds[1:]))


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and of pieces within long ones, cut at white space, and the text of each piece."""
    starts, owners = [bounds[:-1]], [np.arange(len(bounds) - 1)]
    for i in np.flatnonzero(np.diff(bounds) > 2 * W.SLICE_BYTES).tolist():
        spaces = np.flatnonzero(data[bounds[i] : bounds[i + 1]] <= 32)
        at = np.searchsorted(spaces, np.arange(W.SLICE_BYTES, bounds[i + 1] - bounds[i], W.SLICE_BYTES))
        cuts = np.unique(spaces[at[at < len(spaces)]])
        starts.append(bounds[i] + cuts)
        owners.append(np.full(len(cuts), i))
    start, owner = np.concatenate(starts), np.concatenate(owners)
    order = np.lexsort((owner, start))
    return np.append(start[order], bounds[-1]), owner[order]


def features(data: np.ndarray, bounds: np.ndarray, lexicons: np.ndarray, which: np.ndarray) -> np.ndarray:
    """A row of features for each text, by the row of ``lexicons`` that ``which`` names for it.

    Texts count whole. Only the closeness of words to each other stops at the
    cuts between pieces of about a megabyte.
    """
    texts = len(bounds) - 1
    sums = np.zeros((texts, len(LEVELS) + 7))
    address = _address_hashes()
    pieces, owner = _pieces(data, bounds)
    for lo, hi, part, cuts in W.slices(data, pieces):
        plain, starts, ends, piece = _plain_words(part, cuts)
        text = owner[lo:hi][piece]
        level = np.zeros(len(starts), np.uint8)
        for at, bucket in _terms(plain, starts, ends):
            level[at] = np.maximum(level[at], lexicons[which[text[at]], bucket])
        hit = np.flatnonzero(level >= 2)
        spoken = np.flatnonzero(np.isin(W.span_hashes(plain, starts, ends), address))
        near = np.zeros(len(hit))
        if len(spoken):
            after = np.searchsorted(spoken, hit)
            for other in (spoken[np.maximum(after - 1, 0)], spoken[np.minimum(after, len(spoken) - 1)]):
                near = np.maximum(near, np.where(piece[other] == piece[hit], 1 / (1 + np.abs(other - hit)), 0))
        letter, of_byte = _IS_LETTER[part], np.repeat(owner[lo:hi], np.diff(cuts))
        inside = np.zeros(len(part), bool)
        inside[1:-1] = letter[:-2] & letter[2:] & (_IS_DISGUISE | _IS_MASK)[part[1:-1]]
        add = lambda of, weights=None: np.bincount(of, weights, minlength=texts)
        for i in range(len(LEVELS)):
            sums[:, i] += add(text[level > i])
        for i, column in enumerate((
            add(text[hit], near), add(of_byte[_IS_CAPITAL[part]]), add(of_byte[_IS_PUNCTUATION[part]]), add(of_byte[inside]),
            add(text), add(of_byte[letter]), add(of_byte),
        )):
            sums[:, len(LEVELS) + i] += column
    levels, (near, capitals, signs, disguised, words, letters, size) = sums[:, : len(LEVELS)].T, sums[:, len(LEVELS) :].T
    some = lambda n: np.maximum(n, 1)
    return np.column_stack([*(levels / some(words)), levels[1], near / some(levels[1]), capitals / some(letters), signs / some(size), disguised / some(words), words])


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fold and bucket of words: toxic and other texts of the batch that have it. Each text has the bucket after the last."""
    for batch in batches:
        data, bounds = W.text_bytes(batch.column(2))
        label, fold = (batch.column(i).to_numpy() for i in (0, 1))
        pieces, owner = _pieces(data, bounds)
        all_buckets = BUCKETS + 1
        found = [np.arange(batch.num_rows) * all_buckets + BUCKETS]
        for lo, hi, part, cuts in W.slices(data, pieces):
            plain, starts, ends, piece = _plain_words(part, cuts)
            text = owner[lo:hi][piece]
            found.append(np.unique(np.concatenate([text[at] * all_buckets + bucket for at, bucket in _terms(plain, starts, ends)])))
        seen = np.unique(np.concatenate(found))
        text, bucket = seen // all_buckets, seen % all_buckets
        key, place = np.unique(fold[text] * all_buckets + bucket, return_inverse=True)
        toxic = np.bincount(place, label[text], minlength=len(key)).astype(np.int64)
        number = np.bincount(place, minlength=len(key))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (key // all_buckets, key % all_buckets, toxic, number - toxic)], ["fold", "bucket", "toxic", "other"])


def _measurer(lexicons: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = W.text_bytes(batch.column(2))
            found = features(data, bounds, lexicons, batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(found), pa.list_(pa.float64()))], ["label", "fold", "features"])

    return measure


def grow_trees(x: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boost complete trees on the logistic loss: the features and cuts of their nodes, level by level, and their leaves.

    Features are compared in ``bins`` steps of equal numbers of distinct values.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(np.unique(column), np.linspace(0, 1, bins)[:-1])) if n else np.zeros(1) for column in x.T]
    step = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)]) if n else np.zeros((0, width), int)
    splits, cuts, leaves = np.zeros((trees, 2**depth - 1), int), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth))
    # The first guess is the share of label 1; it stands in the first tree's leaves.
    share = (labels.sum() + 0.5) / (n + 1)
    odds = np.full(n, np.log(share / (1 - share)))
    start = np.log(share / (1 - share))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, int)
        for level in range(depth):
            nodes = 2**level
            key = ((np.arange(width) * nodes + node[:, None]) * bins + step).ravel()
            total = lambda of: np.bincount(key, np.repeat(of, width), minlength=width * nodes * bins).reshape(width, nodes, bins).cumsum(2)
            g, h = total(slope), total(bend)
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + 1)
            best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(1)
            split, cut = best // bins, best % bins
            at = slice(nodes - 1, 2 * nodes - 1)
            splits[t, at] = split
            cuts[t, at] = [edges[s][c] if c < len(edges[s]) else np.inf for s, c in zip(split, cut)]
            node = 2 * node + (step[np.arange(n), split[node]] > cut[node])
        leaves[t] = rate * np.bincount(node, slope, minlength=2**depth) / (np.bincount(node, bend, minlength=2**depth) + 1)
        odds = odds + leaves[t][node]
    leaves[0] += start
    return splits, cuts, leaves


def tree_sums(x: np.ndarray, splits: np.ndarray, cuts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Each row's leaves of all trees, added up: the log odds of label 1."""
    rows, sums = np.arange(len(x)), np.zeros(len(x))
    for split, cut, leaf in zip(splits, cuts, leaves):
        node = np.zeros(len(x), int)
        for _ in range(len(leaf).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, split[node]] > cut[node])
        sums += leaf[node - len(split)]
    return sums


def isotonic(odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from ``odds`` to the share of label 1: neighbours out of order are pooled."""
    values, place, numbers = np.unique(odds, return_inverse=True, return_counts=True)
    blocks: list[tuple[float, float, int]] = []  # sums of odds and labels, and rows
    for block in zip((values * numbers).tolist(), np.bincount(place, labels, minlength=len(values)).tolist(), numbers.tolist()):
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block = tuple(a + b for a, b in zip(blocks.pop(), block))
        blocks.append(block)
    total, ones, rows = np.array(blocks).reshape(-1, 3).T
    # No share is quite 0 or 1, so that scores beyond the learned ones still differ.
    return total / rows, (ones + 0.05) / (rows + 0.1)


def _learn_lexicons(counts: DataFrame) -> np.ndarray:
    """Levels of all buckets: a row without each fold, then one of all folds."""
    toxic, other = np.zeros((2, FOLDS, BUCKETS + 1), np.float32)
    by_fold = [F.sum(F.when(F.col("fold") == f, F.col(c))).alias(f"{c}_{f}") for c in ("toxic", "other") for f in range(FOLDS)]
    # A bucket that few toxic texts have in all folds has no level in any of them.
    common = counts.groupBy("bucket").agg(F.sum("toxic").alias("support"), *by_fold).where((F.col("support") >= SUPPORT) | (F.col("bucket") == BUCKETS))
    for r in common.toLocalIterator():
        for f in range(FOLDS):
            toxic[f, r["bucket"]], other[f, r["bucket"]] = r[f"toxic_{f}"] or 0, r[f"other_{f}"] or 0
    rows = []
    for without in range(FOLDS + 1):
        use = [f for f in range(FOLDS) if f != without]
        t, o = toxic[use].sum(0), other[use].sum(0)
        toxics, others = np.maximum((t[BUCKETS], o[BUCKETS]), 1)
        # Both shares are moved by their spread towards no difference.
        times = np.maximum(t - np.sqrt(t), 0) / toxics / ((o + np.sqrt(o) + 1) / others)
        rows.append(np.where(t >= SUPPORT, np.searchsorted(LEVELS, times, "right"), 0).astype(np.uint8)[:BUCKETS])
    return np.array(rows)


def train_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 8000, seed: int = 0) -> ToxicityModel:
    """Fit the classifier to ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    It learns from at most ``examples`` labelled rows, those with the smallest
    hash of doc_id; rows with another or no label are left out. Spark counts
    their words and measures their features; the driver gets the words' counts
    (one row a bucket at most) and one row of features a text. A text's features
    come from a lexicon learned without its own part of the texts, and so do the
    odds that the calibration learns from. Without any label it scores every
    text 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
        .where("label in (0, 1) and labelled is not null").distinct()
        .orderBy(F.xxhash64(F.lit(seed), "labelled"), "labelled", "label").limit(examples)
        .withColumn("fold", F.pmod(F.xxhash64(F.lit(seed + 1), "labelled"), F.lit(FOLDS)).cast("int"))
    )
    texts = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", "fold", "text"), "toxicity-examples")
    lexicons = _learn_lexicons(texts.mapInArrow(_counter, "fold long, bucket long, toxic long, other long"))
    rows = texts.mapInArrow(_measurer(lexicons), "label int, fold int, features array<double>").collect()
    if not rows:
        return ToxicityModel(lexicons[FOLDS], np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), np.zeros(1), np.full(1, 0.5))
    # The order of rows depends on how tasks end; that of training must not.
    rows.sort(key=lambda r: (r["features"], r["label"], r["fold"]))
    x = np.array([r["features"] for r in rows])
    label, fold = np.array([(r["label"], r["fold"]) for r in rows]).T
    unseen = np.zeros(len(rows))
    for f in range(FOLDS):
        unseen[fold == f] = tree_sums(x[fold == f], *grow_trees(x[fold != f], label[fold != f]))
    return ToxicityModel(lexicons[FOLDS], *grow_trees(x, label), *isotonic(unseen, label))


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = W.text_bytes(batch.column(0))
            x = features(data, bounds, model.lexicon[None], np.zeros(batch.num_rows, int))
            chance = np.interp(tree_sums(x, model.splits, model.cuts, model.leaves), model.odds, model.chances)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity_score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely the text has label 1.

    Only the whole text counts. NULL and empty texts score as texts without any
    word. All columns are kept; one that is already named ``score`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", score)]
    rows = docs.select("text", *[f"`{c.replace('`', '``')}`" for c in rest])
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInArrow(_scorer(model), f"{schema}, score double").toDF(*rows.columns, score)
    return scored.select(*[f"`{c.replace('`', '``')}`" for c in [*[c for c in docs.columns if c != score], score]])
