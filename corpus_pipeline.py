"""Turns raw documents into a training corpus dealt into shards.

Each stage takes what the one before it kept.  All but the last return rows of
``documents`` unchanged; the last says where each row goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.contamination import find_contamination
from starkit.llm.mixing import further_copies, mixed_documents, mixing_rates
from starkit.llm.near_duplicates import near_duplicate_groups
from starkit.llm.quality import quality_verdicts
from starkit.llm.sharding import balanced_shards, equal_text_groups, shared_passage_groups
from starkit.llm.tables import first_rows, keyed_by_row, read_corpus_table, stored, without_rows


def sound_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without_rows(docs, quality_verdicts(keyed_by_row(docs)).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return first_rows(docs, near_duplicate_groups(keyed_by_row(docs)))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return without_rows(docs, find_contamination(keyed_by_row(docs), benchmark).where("contaminated"))


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rare languages gain weight: their documents may come more than once."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    rates = stored(mixing_rates(docs, labelled), "mixing")
    return mixed_documents(docs, rates).unionByName(further_copies(docs, rates))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document that is left.  Copies and documents
    that share a long passage go to the same shard where it has room."""
    return balanced_shards(docs, groups=equal_text_groups(docs).unionByName(shared_passage_groups(docs)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", sound_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("language mix", mixed_languages),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing each result."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
