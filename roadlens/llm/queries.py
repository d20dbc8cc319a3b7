"""Reports over a folder of corpus tables: each is a function ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import fingerprints, html_text, licenses, lines, mixing, neighbours, packing, quality, similar, toxicity

# A document scores as good from here on.
GOOD = 0.7
# One of so many parts of the documents is held out from training.
FOLDS = 4
HELD_OUT = 2
# The same for toxicity, and the score from which on a document counts as toxic.
TOXIC_FOLDS = 5
TOXIC_HELD_OUT = 0
TOXIC = 0.5


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def license_summary(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document, with the surest label's confidence as score."""
    found = licenses.scan_licenses(table(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform("phrases", lambda p: p["label"])
    sure = F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.9).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"), sure.alias("score"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with the similarities they tell."""
    return fingerprints.fingerprint_documents(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies and its number of links."""
    return similar.similar_documents(table(spark, root, "documents"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def fold(doc_id: Column, folds: int = FOLDS) -> Column:
    """The part of the documents that one belongs to."""
    return F.crc32(doc_id.cast("string")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw the held-out part."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(docs, labels.where(fold(F.col("doc_id")) != HELD_OUT))
    return quality.score_quality(docs, model, "score").select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents by a model that never saw the held-out part."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = fold(F.col("doc_id"), TOXIC_FOLDS) == TOXIC_HELD_OUT
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(table(spark, root, "pages"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids, packed into sequences of 2048."""
    return packing.pack_documents(table(spark, root, "documents"))
