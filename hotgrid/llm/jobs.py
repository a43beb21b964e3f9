"""The text operations applied to the tables in a folder; each takes (spark, tables_dir)."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import centroids, credentials, language_model, lines, mixing, pages, pieces, quality, rules, simhash, vectors, warc
from hotgrid.llm.common import fold, written
from hotgrid.sources.tables import read_table


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a classifier that never saw a quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources weighted 1, 2, 3 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def group_documents_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, words=4, distance=4).select("doc_id", "fingerprint", "component_id")


def judge_documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed and learned rules keep it."""
    measured = written(rules.measure(read_table(spark, tables_dir, "documents")), "statistics")
    found = rules.fit_rules(measured, read_table(spark, tables_dir, "labels"))
    return rules.apply_rules(measured, found).select("doc_id", *rules.COUNTS, "base_failed", "kept")


def _digest(spans: str) -> Column:
    """kind:start:end of each span, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def scan_documents_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: those of fixed patterns and those of a learned format."""
    docs = read_table(spark, tables_dir, "documents")
    found = credentials.find_secrets(docs, credentials.fit_secrets(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, credentials.KINDS), F.sha2(_digest("base"), 256).alias("base_sha256"), _digest("spans").alias("spans")
    )


def score_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a model that never saw a seventh of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = pages.extract_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def tokenizer_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece numbers, and the text they give back."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), pieces.Pieces.load(tokenizer_path()))


def drop_repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has, and where those were seen first."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def cluster_document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every vector, and how far all lie from theirs."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    first = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    assigned, found = centroids.cluster_vectors(vectors, first)
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.tolist()]
    return centroids.with_inertia(assigned).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.get(F.array(*map(F.lit, names)).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def archive_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to an archive that keeps equal payloads once, and read back from it."""
    found = warc.read_archive(warc.archive_pages(read_table(spark, tables_dir, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
