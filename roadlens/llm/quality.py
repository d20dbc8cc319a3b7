"""A text quality classifier: averaged vectors of hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import words as W

BUCKETS = 1 << 18
# Character n-grams, in bytes.
GRAMS = (3, 4)
# A word that repeats the one before it, whichever word it is.
REPEAT = np.uint64(1)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` has each bucket's share of the log odds of label 1, ``bias`` the rest."""

    weights: np.ndarray
    bias: float


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, word pairs and character n-grams of texts, and the text of each."""
    starts, ends, of_text = W.word_spans(data, bounds)
    words = W.span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(of_text))
    found, owner = [words], [text]
    if len(words) > 1:
        near = text[1:] == text[:-1]
        pairs = np.where(words[1:] == words[:-1], REPEAT, words[1:] * np.uint64(3) + words[:-1])
        found.append(pairs[near])
        owner.append(text[1:][near])
    byte_text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for n in GRAMS:
        if len(data) >= n:
            gram = np.full(len(data) - n + 1, n, np.uint64)
            for k in range(n):
                gram = (gram << np.uint64(8)) | data[k : len(data) - n + 1 + k]
            inside = byte_text[n - 1 :] == byte_text[: len(gram)]
            found.append(gram[inside])
            owner.append(byte_text[: len(gram)][inside])
    return (W.mixed(np.concatenate(found)) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owner)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and their shares."""
    for batch in batches:
        data, bounds = W.text_bytes(batch.column(1))
        for lo, hi, part, cuts in W.slices(data, bounds):
            bucket, text = features(part, cuts)
            distinct, number = np.unique(text * BUCKETS + bucket, return_counts=True)
            ends = np.searchsorted(distinct, np.arange(hi - lo + 1) * BUCKETS)
            rows = [
                ((distinct[a:b] % BUCKETS).astype(np.int32).tobytes(), (number[a:b] / max(1, number[a:b].sum())).astype(np.float32).tobytes())
                for a, b in zip(ends[:-1], ends[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                ["label", "buckets", "shares"],
            )


def fit(labels: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]], size: int = 8, epochs: int = 4, rate: float = 0.3, seed: int = 0) -> QualityModel:
    """Learn bucket vectors and a softmax over two labels by stochastic gradient descent.

    A text's vector is the average of its buckets' vectors. Steps are scaled by
    the text's number of features, so long and short texts learn alike.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    out, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    out[1, : size // 2], out[0, size // 2 :] = 0.5, 0.5
    steps, done = max(1, epochs * len(labels)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            bucket, share = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[bucket]
            odds = out @ mean + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = error @ out
            out -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
            if len(bucket):
                vectors[bucket] -= np.outer(share * (step / float(share @ share)), back)
    return QualityModel((vectors @ (out[1] - out[0])).astype(np.float32), float(bias[1] - bias[0]))


def _trainer(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels: list[int] = []
        examples = []
        for batch in batches:
            labels += batch["label"].to_pylist()
            examples += [
                (np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32)) for b, s in zip(batch["buckets"], batch["shares"])
            ]
        model = fit(np.array(labels, int), examples, seed=seed)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    return train


def train_quality(docs: DataFrame, labels: DataFrame, examples: int = 4000, seed: int = 0) -> QualityModel:
    """Fit the classifier to ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    It learns from at most ``examples`` labelled rows, those with the smallest
    hash of doc_id. One task gathers their features and trains; only the learned
    weights come to the driver. Rows with another or no label are left out. Without any label it scores every text 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
        .where("label in (0, 1) and labelled is not null").distinct()
        .orderBy(F.xxhash64(F.lit(seed), "labelled"), "labelled", "label").limit(examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("label", "text")
    counted = texts.mapInArrow(_counted, "label int, buckets binary, shares binary")
    # The order of rows depends on how tasks end; that of training must not.
    ordered = counted.repartition(1).sortWithinPartitions("label", "buckets", "shares")
    learned = ordered.mapInArrow(_trainer(seed), "weights binary, bias double").first()
    if learned is None:  # no labelled text, so no task
        return fit(np.zeros(0, int), [], seed=seed)
    return QualityModel(np.frombuffer(learned["weights"], np.float32), learned["bias"])


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = W.text_bytes(batch.column(0))
            odds = np.full(batch.num_rows, model.bias)
            for lo, hi, part, cuts in W.slices(data, bounds):
                bucket, text = features(part, cuts)
                number = np.bincount(text, minlength=hi - lo)
                odds[lo:hi] += np.bincount(text, model.weights[bucket], minlength=hi - lo) / np.maximum(1, number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], [*batch.schema.names, "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel, score: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely the text has label 1.

    Only the whole text counts. NULL and empty texts get the score that the
    label shares alone give. All columns are kept; one that is already named
    ``score`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", score)]
    rows = docs.select("text", *rest)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInArrow(_scorer(model), f"{schema}, score double")
    names = [c for c in docs.columns if c != score]
    return scored.toDF(*rows.columns, score).select(*[f"`{c.replace('`', '``')}`" for c in [*names, score]])
