"""Corpus queries: each applies one operator, with its production parameters, to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_model, manifest, neighbours, packing, pages, pii, quality, repeats, simhash, token_counts
from tidemark.llm import token_files, whitening
from tidemark.llm.common import ascii_lower, table
from tidemark.llm.tokens import default_tokenizer, word_tokenizer


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(table(spark, root, "documents"), default_tokenizer(), limit=512)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), default_tokenizer(), capacity=2048, end_id=0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), threshold=0.7)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words inside 10-word windows of benchmark items, with a digest of those items."""
    found = decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"), length=10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def personal_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the personal identifiers in every document."""
    found = pii.find_identifiers(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(pii.listing(F.col("known")), 256).alias("base_sha256"),
        pii.listing(F.concat("known", "learned")).alias("spans"),
    )


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a bigram model of the others."""
    return language_model.score_texts(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), every=100, k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(table(spark, root, "pages"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere too."""
    return repeats.remove_repeats(table(spark, root, "documents"), length=400).withColumnRenamed("kept", "text")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along its table's four directions of largest variance, scaled to unit variance."""
    found = whitening.whiten(table(spark, root, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def documents_as_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among the ids written to token files, with a checksum of what was read back."""
    found = token_files.through_token_files(table(spark, root, "documents"), word_tokenizer(), end_id=1)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds once every fifth text has lost its capitals."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, ascii_lower("text")).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    found = manifest.merkle_proofs(table(spark, root, "documents"), [*columns, "text"], [*columns, changed])
    parts = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(parts, 256).alias("proof_sha256"), "folded_root", "verified")
