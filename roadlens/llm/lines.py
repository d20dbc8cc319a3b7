"""Remove lines that nearly repeat an earlier line of the corpus: an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import words as W
from roadlens.llm.columns import let
from roadlens.llm.components import components
from roadlens.llm.storage import stored

# Words are counted by hash in so many cells, a table of fixed size for any corpus.
CELLS = 1 << 20
CHUNK = 1 << 12
# Lines compared at once; a larger candidate group is split into blocks of about this many.
BLOCK = 2000
NEWLINE = 10
# More than any text has lines.
NUMBERS = 1 << 31
# A posting has 32 bits of its word's hash, then the line's size (larger ones count as the
# largest), then the share of the line's words that are rarer, rounded down.
WORD_AT = 32
SHARE_BITS = 12
LARGEST = (1 << (WORD_AT - SHARE_BITS)) - 1
# Lines of up to so many words have a sketch of 64 bits, others one of 128.
SHORT = 64


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all lines of texts, and each text's bounds among the lines. An empty text has one empty line."""
    breaks = np.flatnonzero(data == NEWLINE) + 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks]), kind="stable")
    of_text = np.searchsorted(breaks, bounds[:-1], "right")
    # A break at a text's end starts a last line in that text, not in the next one.
    at = np.concatenate([of_text + np.arange(len(of_text)), [len(starts)]])
    return np.append(starts, len(data)), at


def _grouped(order: np.ndarray, line: np.ndarray) -> np.ndarray:
    """``order`` line by line, otherwise as it is."""
    # Numpy sorts 16-bit integers in linear time.
    small = line.astype(np.uint16) if len(line) and line[-1] < 1 << 16 else line
    return order[np.argsort(small[order], kind="stable")]


def line_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct word hashes in ascending order, one line after the other, and the lines' bounds."""
    starts, ends, of_line = W.word_spans(data, bounds)
    words = W.span_hashes(data, starts, ends)
    line = np.repeat(np.arange(len(bounds) - 1), np.diff(of_line))
    order = _grouped(np.argsort(words), line)
    words, line = words[order], line[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    return words[new], np.searchsorted(line[new], np.arange(len(bounds)))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        data, bounds = W.text_bytes(batch.column(0))
        for _, _, part, cuts in W.slices(data, bounds):
            starts, ends, _ = W.word_spans(part, cuts)
            total += np.bincount(W.span_hashes(part, starts, ends) & np.uint64(CELLS - 1), minlength=CELLS)
    chunks = total.astype(np.int64).reshape(-1, CHUNK)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(chunks))), pa.array([c.tobytes() for c in chunks], pa.binary())], ["chunk", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["chunk", "counts"])


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each cell stand in the whole corpus."""
    counts = np.zeros(CELLS, np.int64)
    parts = texts.select("text").mapInArrow(_cells, "chunk long, counts binary").repartition("chunk").mapInArrow(_summed, "chunk long, counts binary")
    for row in parts.toArrow().to_pylist():
        counts[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], np.int64)
    return counts


def _describer(counts: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's lines: id (a hash of the word set, 0 without words), size, sketch and rarest words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = W.text_bytes(batch.column(1))
            for lo, hi, part, cuts in W.slices(data, bounds):
                edges, of_text = line_bounds(part, cuts)
                words, of_line = line_tokens(part, edges)
                size = np.diff(of_line)
                line = np.repeat(np.arange(len(size)), size)
                ids = W.sequence_hashes(words, of_line)
                # Bit b of a sketch tells whether an odd number of words hash to b: lines
                # differ in at least as many words as their sketches differ in bits.
                bit = np.uint64(1) << (words >> np.uint64(58))
                in_high = (words >> np.uint64(57)) & np.uint64(1) == 1
                sketches = []
                short = size <= SHORT
                for part_of in (in_high, ~in_high):
                    total = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.where(part_of, bit, np.uint64(0)))])
                    sketches.append(total[of_line[1:]] ^ total[of_line[:-1]])
                sketches = [np.where(short, sketches[0] ^ sketches[1], sketches[0]), np.where(short, np.uint64(0), sketches[1])]
                often = counts[(words & np.uint64(CELLS - 1)).astype(np.int64)]
                order = _grouped(np.argsort(often, kind="stable"), line)
                place = np.arange(len(words)) - of_line[line]
                # Of equal lines in this slice, one is enough to find partners.
                first = np.zeros(len(size), bool)
                first[np.unique(ids, return_index=True)[1]] = True
                need = np.ceil(threshold * size - 1e-9).astype(np.int64)
                # A word that stands once in the corpus leads to no other line.
                keep = (place < (size - need + 1)[line]) & first[line] & (often[order] > 1)
                rare = np.bincount(line[keep], minlength=len(size))
                lists = lambda n, values: pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), values)
                fields = pa.StructArray.from_arrays(
                    [pa.array(ids.view(np.int64)), pa.array(size.astype(np.int32)), *(pa.array(s.view(np.int64)) for s in sketches),
                     lists(rare, pa.array((words[order][keep] >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                    ["id", "size", "sketch", "sketch2", "rare"],
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists(np.diff(of_text), fields)], ["doc_id", "lines"])

    return describe


def _proposer(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between lines that share a rare word and may be alike by size and sketch. Postings come sorted."""
    slack = (1 - threshold) / (1 + threshold)

    def may_match(a, b, size, rest, sketch, sketch2):
        # Of a pair's shared words, the rarest has all others after it in both lines.
        both = size[a] + size[b]
        near = np.minimum(rest[a], rest[b]) >= threshold / (1 + threshold) * both - 1e-6
        a, b, both = a[near], b[near], both[near]
        one, other = sketch[a] ^ sketch[b], sketch2[a] ^ sketch2[b]
        # The halves of a long sketch add up to a short one.
        short = np.minimum(size[a], size[b]) <= SHORT
        differ = np.where(short, np.bitwise_count(one ^ other), np.bitwise_count(one) + np.bitwise_count(other))
        near[near] = differ <= slack * both + 1e-9
        return near

    def links(rows: pa.Table) -> pa.RecordBatch:
        posted, line = (rows[c].to_numpy() for c in ("posted", "id"))
        word, size = posted >> WORD_AT, (posted >> SHARE_BITS) & LARGEST
        rest = np.where(size < LARGEST, size * (1 - (posted & ((1 << SHARE_BITS) - 1)) / (1 << SHARE_BITS)), np.inf)
        sketch, sketch2 = (rows[c].to_numpy().view(np.uint64) for c in ("sketch", "sketch2"))
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
        word, line, size, rest, sketch, sketch2 = word[new], line[new], size[new], rest[new], sketch[new], sketch2[new]
        # Rows of a word are compared at distance 1, 2, ... in its list. Two that share a
        # root are linked already, by links that were found; so only new links are kept.
        a, b = [], []
        at, k, root = np.arange(len(word)), 0, np.arange(len(word))
        while len(at):
            k += 1
            at = at[at + k < len(word)]
            # A word's lines come by size: once one is too large, so are all after it.
            at = at[(word[at] == word[at + k]) & (size[at] >= threshold * size[at + k] - 1e-9)]
            for own in (at, at + k):
                root[own] = root[root[own]]
            apart = at[root[at] != root[at + k]]
            alike = apart[may_match(apart, apart + k, size, rest, sketch, sketch2)]
            a.append(alike)
            b.append(alike + k)
            one, other = root[alike], root[alike + k]
            least = np.minimum(one, other)
            np.minimum.at(root, one, least)
            np.minimum.at(root, other, least)
        a, b = np.concatenate([*a, at]), np.concatenate([*b, at])
        pairs = np.unique(np.column_stack([line[a], line[b]])[line[a] != line[b]], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last word of a batch may go on in the next one.
            word = batch.column("posted").to_numpy() >> WORD_AT
            cut = int(np.searchsorted(word, word[-1])) if len(word) else 0
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and len(word) and held[-1]["posted"][-1].as_py() >> WORD_AT != word[0]:
                yield links(pa.Table.from_batches(held))
                held = []
            if batch.num_rows:
                held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return propose


def _comparer(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lines that are alike to an earlier one, verified on their full word sets."""

    def repeats(group: pa.Table) -> pa.RecordBatch:
        data, bounds = W.text_bytes(group["line"].combine_chunks())
        words, of_line = line_tokens(data, bounds)
        line = group["id"].to_numpy()
        own = np.flatnonzero(W.sequence_hashes(words, of_line).view(np.int64) == line)
        own = own[np.unique(line[own], return_index=True)[1]]
        doc, number = group["doc_id"].to_numpy()[own], group["number"].to_numpy()[own]
        own = own[np.lexsort((number, doc))]
        block, i, j = group["block"].to_numpy()[own], group["i"][0].as_py(), group["j"][0].as_py()
        size = np.diff(of_line)[own]
        sets = [words[of_line[t] : of_line[t + 1]] for t in own]
        known, place = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.cumsum(size) - size
        seen = np.zeros(len(known), np.int64)
        later = np.zeros(len(own), bool)
        # Lines that may still turn out to be like an earlier one, and the words of each.
        left, held, start = np.arange(len(own)), place, first
        for t in range(len(own)):
            open_ = (left > t) & ~later[left]
            if open_.sum() < 0.8 * len(left):
                held = held[np.repeat(open_, size[left])]
                left = left[open_]
                start = np.cumsum(size[left]) - size[left]
            if not len(left):
                break
            mine = place[first[t] : first[t] + size[t]]
            seen[mine] = 1
            shared = np.add.reduceat(seen[held], start)
            seen[mine] = 0
            alike = (shared >= threshold * (size[left] + size[t] - shared) - 1e-9) & (left > t)
            later[left[alike & ((block[left] != block[t]) | (i == j))]] = True
        return pa.RecordBatch.from_arrays([pa.array(line[own][later])], ["id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in W.key_runs(batches, ["component", "i", "j"]):
            yield repeats(group)

    return compare


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that are alike to an earlier line, as (doc_id, number from 0).

    Lines are compared as sets of words. Earlier means a smaller doc_id, or an
    earlier line of the same document. Words are ordered by rarity, counted by
    hash over the whole corpus; two lines can reach ``threshold`` only if they
    share one of their rarest words, have like sizes and like sketches. Lines
    linked so form candidate groups, whose pairs are verified on the full sets,
    block by block. No pair is lost and none is written out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    described = stored(
        texts.mapInArrow(_describer(word_counts(texts), threshold), "doc_id long, lines array<struct<id:bigint,size:int,sketch:bigint,sketch2:bigint,rare:array<int>>>"),
        "line-words",
    )
    size = F.shiftleft(F.least("size", F.lit(LARGEST)).cast("long"), SHARE_BITS)
    share = F.floor(F.col("place") * float(1 << SHARE_BITS) / F.col("size"))
    posted = F.shiftleft(F.col("word").cast("long"), WORD_AT).bitwiseOR(size).bitwiseOR(share)
    lines = described.select(F.inline("lines"))
    postings = lines.select("id", "size", "sketch", "sketch2", F.posexplode("rare").alias("place", "word")).select(posted.alias("posted"), "id", "sketch", "sketch2")
    by_word = postings.repartition(F.shiftright("posted", WORD_AT)).sortWithinPartitions("posted", "id")
    links = stored(by_word.mapInArrow(_proposer(threshold), "a long, b long").distinct(), "line-links")
    candidates = components(links, "line-groups")

    every = described.select("doc_id", F.posexplode("lines.id").alias("number", "id")).where("id <> 0")
    # The first place of each line, as one number that orders places: doc_id, then the line's number.
    place = F.col("doc_id").cast("decimal(19,0)") * NUMBERS + F.col("number")
    number = F.pmod("place", NUMBERS)
    firsts = every.groupBy("id").agg(F.min(place.cast("decimal(38,0)")).alias("place")).select(
        "id", ((F.col("place") - number) / NUMBERS).cast("long").alias("doc_id"), number.cast("int").alias("number"))
    firsts = stored(firsts, "first-lines")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    placed = candidates.withColumnRenamed("node", "id").join(sizes, "component").join(firsts, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # A document's candidates are looked up together, so that its text is split once.
    wanted = placed.groupBy("doc_id").agg(F.collect_list(F.struct("component", "blocks", "block", "id", "number")).alias("wanted"))
    found = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(w.alias("of"), F.get(lines, w["number"]).alias("line"))))
    pairs = (
        wanted.join(texts, "doc_id").select("doc_id", F.inline(found)).select("doc_id", "of.*", "line")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "doc_id", "number", "line")
        .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    )
    like_earlier = pairs.mapInArrow(_comparer(threshold), "id long").distinct().withColumn("like_earlier", F.lit(True))
    known = firsts.select("id", F.col("doc_id").alias("first_doc"), F.col("number").alias("first_number")).join(like_earlier, "id", "left")
    return every.join(known, "id").where("like_earlier or doc_id <> first_doc or number <> first_number").select("doc_id", "number")


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the lines that are alike to an earlier one (see ``repeated_lines``).

    All columns stay; text loses the lines, and n_lines and n_removed are added
    (replacing columns so named). Lines without words stay, as do rows without
    doc_id and NULL texts. Rows that share a doc_id lose the same lines.
    """
    removed = repeated_lines(docs, threshold).distinct().groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("number").alias("gone"))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # The row's own columns travel in one struct, so that none can clash with a helper.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row")).join(removed, F.col("row.doc_id") == F.col("of_doc"), "left")
    lines = F.split("row.text", "\n")
    kept = let(lines, lambda all_lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "gone"), lambda i: F.get(all_lines, i)), "\n"))
    text = F.when(F.col("gone").isNull() | F.col("row.text").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in rest],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
