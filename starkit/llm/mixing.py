"""Mixes documents so that domains reach target shares of the tokens.

A classifier, trained on a table of labelled texts, gives every document a soft
membership in the domains.  Projected gradient descent then fits a rate for
every document, not negative, such that the expected tokens of each domain
match the target.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import map_documents, row_key, stored
from starkit.llm.training import TERM_BITS, fit_on_sample, labelled_sample, word_terms

# Words that are classified together; a text in two languages belongs to both.
PASSAGE_WORDS = 50


def fit_domains(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    """Log-odds of hashed words and word beginnings for each domain of
    ``sample`` (text, domain), smoothed and equal on average."""
    domains = sorted(sample["domain"].unique())
    odds = np.zeros((2**TERM_BITS, len(domains)), np.float32)
    for k, domain in enumerate(domains):
        for text in sample["text"][sample["domain"] == domain]:
            for terms in word_terms(text):
                np.add.at(odds[:, k], terms, 1)
    seen = odds.sum(axis=1) > 0
    odds = np.log((odds + 0.1) / (odds.sum(axis=0) + 0.1 * max(1, seen.sum())))
    odds -= odds.mean(axis=1, keepdims=True)
    odds[~seen] = 0
    return {"domains": np.array(domains, dtype=str), "ids": np.flatnonzero(seen), "odds": odds[seen].astype(np.float16)}


def soft_memberships(docs: DataFrame, labelled: DataFrame, per_domain: int = 2_000) -> tuple[DataFrame, list[str]]:
    """``(doc_id, _row, n_tokens, membership)`` for every row of ``docs``, and the names
    of the domains that the memberships, which add up to 1, refer to.

    The classifier learns from about ``per_domain`` texts of each domain of
    ``labelled`` (doc_id, text, domain)."""
    model = fit_on_sample(labelled_sample(labelled, "domain", per_domain).select("text", "domain"), fit_domains)
    names = [str(d) for d in model["domains"]]
    row_of = np.zeros(2**TERM_BITS, np.int32)
    row_of[model["ids"]] = np.arange(1, len(model["ids"]) + 1)
    shipped = docs.sparkSession.sparkContext.broadcast(
        (row_of, np.concatenate([np.zeros((1, len(names)), np.float16), model["odds"]])))

    def rows_of(doc_id, row, text):
        rows, odds = shipped.value
        words, beginnings = word_terms(text)
        if not len(words):
            yield doc_id, row, 0, [1 / len(names)] * len(names)
            return
        evidence = odds[rows[words]].astype(np.float64) + odds[rows[beginnings]]
        starts = np.arange(0, len(words), PASSAGE_WORDS)
        passages = np.add.reduceat(evidence, starts)
        likely = np.exp(passages - passages.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        lengths = np.diff(np.append(starts, len(words)))
        yield doc_id, row, len(words), (lengths @ likely / len(words)).tolist()
    keyed = docs.select("doc_id", row_key().alias("_row"), "text")
    return map_documents(keyed, ["doc_id", "_row", "text"],
                         "doc_id long, _row long, n_tokens long, membership array<double>", rows_of), names


def _dot(membership: Column, values: list[float]) -> Column:
    return sum((membership[k] * float(v) for k, v in enumerate(values)), F.lit(0.0))


def fit_rates(members: DataFrame, wanted: list[float], steps: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """``members`` with a ``rate`` for every row, such that the sum of rate x
    n_tokens x membership comes to ``wanted`` tokens in each domain.

    Least squares by projected gradient descent from a rate of 1.  Errors count
    relative to a domain's tokens and steps relative to a document's, which
    makes a step of length 1 safe.  A step moves only one total per domain
    through the driver.
    """
    k = len(wanted)
    totals = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("membership")[i]) for i in range(k)]
    rated = members.withColumn("rate", F.lit(1.0))
    present = np.array([x or 0.0 for x in rated.agg(*totals).first()])
    scale = np.maximum(present, 1.0)
    reached = present
    for step in range(1, steps + 1):
        error = (reached - np.array(wanted)) / scale
        if np.abs(error).max() < tolerance:
            break
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - _dot(F.col("membership"), list(error))))
        if step % 10 == 0:
            rated = rated.checkpoint()
        reached = np.array([x or 0.0 for x in rated.agg(*totals).first()])
    return rated


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] | None = None,
                 flatten: float = 0.7, per_domain: int = 2_000) -> DataFrame:
    """Per row of ``docs``: ``n_tokens`` (words), ``memberships`` by domain, and
    ``rate``, how often the document should be seen for the domains' tokens to
    stand in the proportion of ``weights`` at an unchanged total.

    ``docs`` needs doc_id and text, ``labelled`` doc_id, text and domain; other
    columns are ignored.  Without ``weights`` a domain weighs its present share
    to the power ``flatten``, which lifts rare domains.  A domain left out of
    ``weights`` weighs nothing.  Texts without words belong to all domains
    alike; without any labelled text every rate is 1.
    """
    if labelled.where("domain is not null").isEmpty():
        return docs.select("doc_id", row_key().alias("_row"), F.lit(0).cast("long").alias("n_tokens"),
                           F.create_map().cast("map<string,double>").alias("memberships"), F.lit(1.0).alias("rate"))
    members, names = soft_memberships(docs, labelled, per_domain)
    members = stored(members, "mixing")
    tokens = F.col("n_tokens") * 1.0
    present = np.array([x or 0.0 for x in members.agg(
        *[F.sum(tokens * F.col("membership")[k]) for k in range(len(names))]).first()])
    weight = np.array([weights.get(n, 0.0) for n in names]) if weights else (present / max(1.0, present.sum()))**flatten
    wanted = present.sum() * weight / max(weight.sum(), 1e-12)
    return fit_rates(members, wanted.tolist()).select(
        "doc_id", "_row", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "membership").alias("memberships"), "rate")


def _draw() -> Column:
    """A fraction that depends on the row alone."""
    return F.pmod(F.xxhash64("_row", F.lit("draw")), F.lit(1_000_000)) / 1_000_000


def mixed_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs``, each kept with its rate as probability, and always
    from a rate of 1.  No domain's rate has a say in what is kept of another.
    What rates ask for above 1 is given by ``further_copies``."""
    dropped = rates.where(_draw() >= F.col("rate")).select("_row").distinct()
    return docs.withColumn("_row", row_key()).join(dropped, "_row", "left_anti").select(*docs.columns)


def further_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs`` to see more than once, as often as their rates
    exceed 1: a rate of 3.2 gives two copies, and a third with probability 0.2.
    Together with ``mixed_documents`` every domain gets its target tokens."""
    copies = (rates.where("rate > 1").groupBy("_row").agg(F.max("rate").alias("rate"))
              .select("_row", F.floor(F.col("rate") - 1 + _draw()).cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.withColumn("_row", row_key()).join(copies, "_row")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).select(*docs.columns))
