"""Fitting small text models on a bounded sample of labelled documents, and the
hashed terms they look at."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
TERM_BITS = 20
PREFIX_LETTERS = 4


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document, by its id alone; a null id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, drawn by a hash of doc_id, with
    the ``weight`` that makes up for the draw.  Rows without a label are left
    out; labels with fewer rows give them all."""
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return labelled.withColumn("weight", F.lit(1.0))
    pairs = [F.lit(x) for value, n in counts.items() for x in (value, max(1.0, n / per_label))]
    weight = F.element_at(F.create_map(*pairs), F.col(label))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.withColumn("weight", weight).where(draw * F.col("weight") < 1)


def fit_on_sample(sample: DataFrame, fit: Callable[[pd.DataFrame], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit`` over the whole of a bounded sample in one task and return the
    arrays it gives, which make up the model."""
    columns = sample.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [batch for batch in batches if len(batch)]
        buffer = io.BytesIO()
        np.savez(buffer, **fit(pd.concat(frames, ignore_index=True) if frames
                               else pd.DataFrame(columns=columns)))
        yield pd.DataFrame({"model": [buffer.getvalue()]})
    row = sample.repartition(1).mapInPandas(run, "model binary").first()
    if row is None:  # Spark runs no task for a table it knows to be empty
        return fit(pd.DataFrame(columns=columns))
    with np.load(io.BytesIO(bytes(row["model"]))) as arrays:
        return dict(arrays)


def _term_ids(terms: list[str]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, terms), np.int64, len(terms))
    return hashes & (2**TERM_BITS - 1)


def word_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ids of every word of a text, lower-cased, and of its first letters."""
    words = WORDS.findall((text or "").lower())
    return _term_ids(words), _term_ids([f"{w[:PREFIX_LETTERS]}~" for w in words])


def distinct_terms(text: str | None) -> np.ndarray:
    """Hashed ids of the distinct words and word beginnings of a text."""
    words = set(WORDS.findall((text or "").lower()))
    return np.unique(_term_ids([*words, *{f"{w[:PREFIX_LETTERS]}~" for w in words}]))
