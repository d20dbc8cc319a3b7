"""Documents whose sets of word n-grams are alike: a MinHash-banded Jaccard join."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import words as W
from roadlens.llm.components import components
from roadlens.llm.storage import stored

# Texts compared at once; a larger candidate group is split into blocks of about this many.
BLOCK = 1000


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows a band, so that a pair at ``threshold`` shares a band with probability ``recall``.

    The most rows that ``hashes`` hash functions allow, as more rows bring fewer false candidates.
    """
    found = (hashes, 1)
    for rows in range(1, hashes + 1):
        share = threshold**rows
        bands = 1 if share >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-share))
        if bands * rows > hashes:
            break
        found = (bands, rows)
    return found


def _sketcher(width: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = W.mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            data, bounds = W.text_bytes(batch.column(1))
            for lo, hi, part, cuts in W.slices(data, bounds):
                starts, ends, of_text = W.word_spans(part, cuts)
                words = W.span_hashes(part, starts, ends)
                node = W.sequence_hashes(words, of_text).view(np.int64)
                grams, of_text = W.shingles(words, of_text, width)
                some = np.flatnonzero(np.diff(of_text))
                keys = np.zeros((len(some), bands), np.uint64)
                for b in range(bands):
                    for r in range(rows if len(some) else 0):
                        least = np.minimum.reduceat(grams * factors[b * rows + r], of_text[some])
                        keys[:, b] = W.mixed(keys[:, b] + least + np.uint64(b + 1))
                size = np.zeros(hi - lo, np.int32)
                size[some] = bands
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(lo, hi - lo),
                        pa.array(node),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), keys.view(np.int64).ravel()),
                    ],
                    ["doc_id", "node", "bands"],
                )

    return sketch


def _comparer(width: int, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(group: pa.Table) -> pa.RecordBatch:
        node = group["node"].to_numpy()
        data, bounds = W.text_bytes(group["text"].combine_chunks())
        starts, ends, of_text = W.word_spans(data, bounds)
        words = W.span_hashes(data, starts, ends)
        # A repeated doc_id can bring a text of another node, or the same text twice.
        own = np.flatnonzero(W.sequence_hashes(words, of_text).view(np.int64) == node)
        own = own[np.unique(node[own], return_index=True)[1]]
        grams, of_text = W.shingles(words, of_text, width)
        sets = [np.unique(grams[of_text[t] : of_text[t + 1]]) for t in own]
        node, copies = node[own], group["copies"].to_numpy()[own]
        block, i, j = group["block"].to_numpy()[own], group["i"][0].as_py(), group["j"][0].as_py()
        size = np.array([len(s) for s in sets])
        first = np.concatenate([[0], np.cumsum(size)[:-1]]).astype(np.int64)
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        seen = np.zeros(len(known), np.int64)
        count, root = np.zeros(len(own), np.int64), np.arange(len(own))
        for t in range(len(own)):
            mine = place[first[t] : first[t] + size[t]]
            seen[mine] = 1
            shared = np.add.reduceat(seen[place], first)
            seen[mine] = 0
            like = shared >= threshold * (size + size[t] - shared) - 1e-9
            like[t] = False
            if i != j:
                like &= block != block[t]
            count[t] = copies[like].sum()
            like[t] = True
            old = np.unique(root[like])
            if len(old) > 1:
                root[np.isin(root, old)] = old[0]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(count), pa.array(node[root])], ["node", "links", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in W.key_runs(batches, ["component", "i", "j"]):
            yield links(group)

    return compare


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.9999, hashes: int = 128) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are
    compared as sets of ``width``-word shingles (all words, if they have
    fewer). MinHash bands propose candidates; texts that share a band, directly
    or through others, form a candidate group, and within it every pair is
    verified on the full sets. Texts with the same words count as one text in
    that step, and a large group is compared block by block, so no task holds
    more than two blocks and no pair is ever written out.

    Returns one row per document: doc_id; class_id, the smallest doc_id that it
    is linked to directly or through others (its own, if none); n_links, the
    number of other documents at ``threshold`` or more. Texts without words
    (NULL, empty, white space) and rows without doc_id are linked to nothing.
    Rows that repeat a doc_id count as documents of their own, in one class if
    their texts are alike.
    """
    bands, rows = choose_bands(threshold, recall, hashes)
    text = F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text")
    sketches = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
            _sketcher(width, bands, rows), "doc_id long, node long, bands array<long>"
        ),
        "text-sketches",
    )
    worded = sketches.where("node <> 0")
    nodes = worded.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    keys = worded.dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other")
    candidates = components(keys.join(shared, "band").where("node <> b").select(F.col("node").alias("a"), "b"), "candidate-groups")

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    placed = (
        candidates.join(sizes, "component")
        .join(nodes, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = (
        placed.join(texts, "doc_id")
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "text")
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j")
    )
    linked = stored(pairs.mapInArrow(_comparer(width, threshold), "node long, links long, root long"), "text-links")
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), "linked-groups")

    classes = (
        nodes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    by_node = classes.join(first, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.join(by_node, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of ``similar_documents``, the one with the smallest doc_id.

    All columns stay. Rows without doc_id stay; rows that share a doc_id stay or go together.
    """
    gone = similar_documents(docs, threshold).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
