"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model holds a short vector per term; the products
of these vectors stand for pairs of terms, such as an insult next to the name of
a group, that say more together than each alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import map_documents
from starkit.llm.training import TERM_BITS, distinct_terms, fit_on_sample, labelled_sample

FACTORS = 8
# Terms that the machine keeps for what they say by themselves, and for what
# they say beside others.
SINGLE_TERMS, PAIR_TERMS = 2048, 32
# Terms in fewer sampled documents than this say nothing about other documents.
LEAST_DOCUMENTS = 3


def _telling_terms(counts: np.ndarray, toxic_counts: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """The terms whose presence says most about the label, by the chi-squared
    statistic with half a document added to every cell."""
    positive, negative = toxic_counts + 0.5, counts - toxic_counts + 0.5
    n_positive, n_negative = n_toxic + 1, n - n_toxic + 1
    seen, total = positive + negative, n_positive + n_negative
    gap = positive * n_negative - negative * n_positive
    chi = gap**2 * total / (n_positive * n_negative * seen * (total - seen + 1))
    return np.argpartition(-chi, SINGLE_TERMS)[:SINGLE_TERMS]


def _places(terms: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``terms`` of those in ``document``, and one past
    the last, which stands in every document so that none is empty."""
    place = np.searchsorted(terms, document)
    return np.append(place[np.append(terms, -1)[place] == document], len(terms))


def _margins(linear: np.ndarray, vectors: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence for the label in each document, and the sum of its terms' vectors.
    ``linear`` and ``vectors`` belong to the terms of all documents in turn."""
    sums = np.add.reduceat(vectors, starts)
    pairs = 0.5 * (sums**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1)
    return np.add.reduceat(linear, starts) + pairs, sums


def _fit(documents: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, terms: np.ndarray, bias: np.ndarray,
         epochs: int, decay: float, rate: float = 0.05, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Weights and vectors of the sorted ``terms`` by AdaGrad on the weighted
    logistic loss.  Documents are lists of terms, so the work follows the length
    of the texts and not the number of terms."""
    random = np.random.default_rng(6)
    documents = [_places(terms, d) for d in documents]
    linear, factors = np.zeros(len(terms) + 1), random.normal(0, 0.01, (len(terms) + 1, FACTORS))
    factors[-1] = 0
    squares = np.full((len(terms) + 1, FACTORS + 1), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for rows in np.array_split(order, 1 + len(order) // batch):
            lengths = np.array([len(documents[k]) for k in rows])
            starts = np.cumsum(lengths) - lengths
            own, place = np.unique(np.concatenate([documents[k] for k in rows]), return_inverse=True)
            vectors = factors[own][place]
            margin, sums = _margins(linear[own][place], vectors, starts)
            slope = weight[rows] * (1 / (1 + np.exp(-np.clip(margin + bias, -30, 30))) - toxic[rows]) / len(rows)
            slopes = np.repeat(slope, lengths)
            pulls = np.column_stack([slopes, slopes[:, None] * (np.repeat(sums, lengths, axis=0) - vectors)])
            gradient = np.column_stack([np.bincount(place, pull, len(own)) for pull in pulls.T])
            gradient += decay * np.column_stack([linear[own], factors[own]])
            gradient[-1, 1:] = 0
            squares[own] += gradient**2
            step = rate * gradient / np.sqrt(squares[own])
            linear[own] -= step[:, 0]
            factors[own] -= step[:, 1:]
    return linear, factors


def fit_machine(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    """Fit the machine to ``sample`` (text, toxic, weight).

    A first machine over all terms shows which of them matter in pairs, however
    little they say alone: those whose vectors differ most between documents.
    The final one keeps them beside the most telling single terms, without the
    many rare terms that a sample of this size would only learn by heart.  A
    sample without toxic or without harmless texts gives a model that returns the
    share of toxic ones everywhere.
    """
    toxic = sample["toxic"].to_numpy(np.int64)
    weight = sample["weight"].to_numpy(np.float64)
    share = (weight @ toxic + 0.5) / (weight.sum() + 1)
    bias = np.array([np.log(share / (1 - share))])
    if not 0 < toxic.sum() < len(toxic):
        return {"terms": np.empty(0, np.int64), "bias": bias, "linear": np.zeros(1), "factors": np.zeros((1, FACTORS))}
    documents, weight = [distinct_terms(t) for t in sample["text"]], weight / weight.mean()
    counts, toxic_counts = (np.bincount(np.concatenate([d for d, t in zip(documents, toxic) if t >= least]),
                                        minlength=2**TERM_BITS) for least in (0, 1))
    every = np.flatnonzero(counts >= LEAST_DOCUMENTS)
    _, factors = _fit(documents, toxic, weight, every, bias, epochs=8, decay=1e-3)
    frequency = counts[every] / len(documents)
    spread = frequency * (1 - frequency) * (factors[:-1]**2).sum(axis=1)
    terms = np.union1d(_telling_terms(counts, toxic_counts, len(toxic), toxic.sum()),
                       every[np.argsort(-spread)[:PAIR_TERMS]])
    linear, factors = _fit(documents, toxic, weight, terms, bias, epochs=15, decay=1e-4)
    return {"terms": terms, "bias": bias, "linear": linear, "factors": factors}


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = 8_000) -> DataFrame:
    """Per document ``score`` (0 to 1, higher is likelier toxic) and
    ``predicted`` (1 from a score of 0.5).

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0, 1 or null);
    other columns are ignored.  The machine learns from about ``per_label``
    documents of either label.  Null texts are scored like empty ones, and
    without labels every document scores 0.5.
    """
    # Two labels of at most per_label rows each: a bounded table.
    chosen = labelled_sample(labels.select("doc_id", "toxic"), "toxic", per_label)
    model = fit_on_sample(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                          .select("text", "toxic", "weight"), fit_machine)

    def rows_of(doc_id, text):
        present = _places(model["terms"], distinct_terms(text))
        margin, _ = _margins(model["linear"][present], model["factors"][present], np.zeros(1, np.int64))
        score = float(1 / (1 + np.exp(-np.clip(margin[0] + model["bias"][0], -30, 30))))
        yield doc_id, score, int(score >= 0.5)
    return map_documents(docs, ["doc_id", "text"], "doc_id long, score double, predicted int", rows_of)
