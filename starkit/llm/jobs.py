"""The corpus operators as jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.contamination import find_contamination, items_digest
from starkit.llm.languages import identify_languages
from starkit.llm.licences import recognised_licences
from starkit.llm.mixing import mixing_rates
from starkit.llm.near_duplicates import near_duplicate_groups
from starkit.llm.quality import quality_verdicts
from starkit.llm.repeats import without_repeats
from starkit.llm.sharding import balanced_shards
from starkit.llm.simhash_duplicates import similar_fingerprint_groups
from starkit.llm.tables import read_corpus_table
from starkit.llm.toxicity import toxicity_scores
from starkit.llm.training import fold


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"), width=4, min_pct=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  The model never sees the documents of
    fold 0, which are marked ``held_out``."""
    docs = read_corpus_table(spark, folder, "documents")
    return (identify_languages(docs, docs.where(fold() != 0))
            .select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What part of every document stands in benchmark items, and in how many."""
    found = find_contamination(read_corpus_table(spark, folder, "documents"),
                               read_corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        items_digest().alias("items_sha256"), "contaminated", "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that keep equal texts together.  Shards
    dealt by rows do not grow one by one, so ``grown_shard`` is null."""
    return (balanced_shards(read_corpus_table(spark, folder, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return recognised_licences(read_corpus_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document.  The labels of fold 0 are never
    learned from; its documents are marked ``held_out``."""
    docs, labels = (read_corpus_table(spark, folder, t) for t in ("documents", "labels"))
    return (toxicity_scores(docs, labels.where(fold() != 0))
            .select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes or more
    that occur elsewhere, as a digest, and whether it had any."""
    return (without_repeats(read_corpus_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                    (F.col("n_removed") > 0).alias("has_repeats")))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to see every document for rare languages to gain weight."""
    docs = read_corpus_table(spark, folder, "documents")
    return mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain"))).drop("_row")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal digits, and the
    group of documents with similar ones."""
    groups = similar_fingerprint_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
