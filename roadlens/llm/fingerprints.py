"""Document fingerprints: one-permutation MinHash with densified bins, in Spark SQL functions only."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.columns import let

# The first bits of a shingle's hash name its bin; the last bits of a bin's smallest hash are kept.
BIN_BITS = 7
BINS = 1 << BIN_BITS
# Bits kept of each bin; unrelated texts agree in one bin of 2**KEPT_BITS by chance.
KEPT_BITS = 8
# Bins that an empty bin tries one by one before all filled ones are ranked for it.
PROBES = 12
# Factor and shift of the t-th try: bin i tries ((i * factor + shift) >> 16) mod BINS.
PROBE_HASHES = [(0x5BD1E9 * (2 * t + 1) % 0x3FFFFF, 0x9E3779B1 * (t + 1) % 0x3FFFFFFF) for t in range(PROBES)]


def _shingle_hashes(text: Column, width: int) -> Column:
    """A hash of each run of ``width`` words, of all words if there are fewer; no word, no hash."""

    def of_words(words: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(words) - width),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]),
        )
        return F.when(F.size(words) >= width, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    def of_text(t: Column) -> Column:
        words = F.transform(F.split(t, r"[\x09-\x0D\x20]+"), lambda w: F.xxhash64(w))
        return F.when(t != "", words).otherwise(F.array().cast("array<bigint>"))

    return let(let(F.btrim(text, F.lit("\t\n\x0b\f\r ")), of_text), of_words)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def _kept(value: Column) -> Column:
    """The last bits of a hash, moved to start at -128 as a signed byte does."""
    return (value.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)) - 128).cast("tinyint")


def _gaps(least: Column) -> Column:
    """All bins in order, from the filled ones' smallest hashes; empty bins are NULL."""
    none = F.lit(None).cast("tinyint")

    def after_gap(v: Column, i: Column) -> Column:
        before = F.when(i > 0, _bin(F.get(least, i - 1)) + 1).otherwise(0)
        return F.concat(F.array_repeat(none, _bin(v) - before), F.array(_kept(v)))

    return F.concat(F.flatten(F.transform(least, after_gap)), F.array_repeat(none, BINS - 1 - _bin(F.element_at(least, -1))))


def _densified(least: Column, bins: Column) -> Column:
    """Give each empty bin the bits of a filled one, tried in an order that only the empty bin sets.

    Texts with the same filled bins thus fill an empty one alike, and each
    empty bin chooses on its own.
    """

    low = (1 << KEPT_BITS) - 1

    def borrowed(i: Column) -> Column:
        probes = [F.get(bins, F.shiftright(i * a + b, 16).bitwiseAND(F.lit(BINS - 1))) for a, b in PROBE_HASHES]
        # The rank of a filled bin for this one, with the bits it would lend at the end.
        ranked = F.array_min(F.transform(least, lambda v: F.xxhash64(i, _bin(v)).bitwiseOR(F.lit(low)) - low + v.bitwiseAND(F.lit(low))))
        return F.coalesce(*probes, _kept(ranked))

    return F.transform(bins, lambda b, i: F.coalesce(b, borrowed(i)))


def minhash_bins(text: Column, width: int = 5) -> Column:
    """The kept bits of every bin of a text's ``width``-word shingles; empty for a text without words."""

    def of_sorted(hashes: Column) -> Column:
        least = F.filter(hashes, lambda v, i: (i == 0) | (F.shiftright(v.bitwiseXOR(F.get(hashes, i - 1)), 64 - BIN_BITS) != 0))
        return F.when(F.size(hashes) > 0, let(least, lambda v: let(_gaps(v), lambda b: _densified(v, b)))).otherwise(F.array().cast("array<tinyint>"))

    return let(F.sort_array(_shingle_hashes(text, width)), of_sorted)


def packed(bins: Column) -> Column:
    """Bins as text, two hexadecimal digits for the bits of each."""
    # 0x100 is added so that small values keep their leading zero.
    digits = F.transform(bins, lambda b: F.substring(F.hex(b.cast("int") + 128 + 256), 2, 2))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    The share of equal bins, less what agrees by chance as only some bits are
    kept. Two texts without words are alike, one is unlike any other.
    """
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 2.0**-KEPT_BITS
    corrected = F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def with_next(rows: DataFrame, order: str, tie: Column, columns: list[str]) -> DataFrame:
    """``rows`` with ``next``, the ``columns`` of the row that follows by ``order``; after the last comes the first.

    Rows are dealt into ranges of ``order`` of about equal numbers, whose first
    values are values of rows. The first row of each range is also given to the
    range before, so every row finds its successor within its own range. Rows
    without a value come first.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = rows.agg(F.min(order), F.percentile_approx(order, F.array(*[F.lit(s) for s in shares]), F.lit(100 * ranges))).first()
    firsts = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    # A range is found in two steps: among every step-th first value, then among those up to the next.
    step = max(1, int(len(firsts) ** 0.5))
    groups = F.array(*[F.array(*[F.lit(v) for v in firsts[i : i + step]]) for i in range(0, len(firsts), step)])
    upto = lambda values: F.greatest(F.size(F.filter(values, lambda v: v <= F.col(order))) - 1, F.lit(0))
    coarse = upto(F.array(*[F.lit(v) for v in firsts[::step]]))
    placed = rows.withColumn("range", let(coarse, lambda c: c * step + upto(F.get(groups, c))))
    is_first = let(F.get(F.flatten(groups), F.col("range")), lambda v: v == F.col(order))
    before = F.pmod(F.col("range") - 1, F.lit(len(firsts)))
    seats = F.when(is_first, F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest"))))
    seats = F.coalesce(seats, F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))))
    window = Window.partitionBy("seat.range").orderBy("seat.guest", F.col(order).asc_nulls_first(), tie)
    return (
        placed.withColumn("seat", F.explode(seats))
        .withColumn("next", F.lead(F.struct(*columns)).over(window))
        .where("not seat.guest").drop("seat", "range")
    )


def edited_text(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by as many code points from the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_documents(docs: DataFrame, width: int = 5) -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, to see how well they tell likeness.

    ``docs`` needs doc_id and text (NULL: empty); other columns are ignored. The
    edited text keeps the first half of its document and goes on with the start
    of the next document by doc_id. Equal texts have equal fingerprints.

    Returns one row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (estimated similarity to the
    edited text and to the next document). A text without words has an empty
    fingerprint. Rows with the same doc_id follow each other by their text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("bins", minhash_bins(F.col("text"), width))
    pairs = with_next(rows, "doc_id", F.xxhash64("text"), ["text", "bins"])
    edited = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "bins", F.coalesce("next.bins", "bins").alias("next_bins"),
        edited_text(F.col("text"), F.coalesce("next.text", "text")).alias("edited"),
    )
    edited = edited.select("doc_id", "n_chars", "bins", "next_bins", F.sha2("edited", 256).alias("edited_sha256"), minhash_bins(F.col("edited"), width).alias("edited_bins"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"), likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
