"""Finds stretches of a text in which a sequence of words repeats itself.

A run of period q matches itself q words further on, for as many words as it is
longer than q.  This overlap has a minimum, so one of a few evenly spaced short
word sequences (seeds) must lie in it.  All seeds of a length are indexed, the
pairs of equal ones at a distance that fits are extended along their diagonal
(the distance, or lag) to both sides, and a table of how far each diagonal is
covered keeps a run from being extended again from its next seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import map_documents

DEFAULT_LENGTH = 12


def _ranked(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _sequence_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words: a number per start that only equal sequences of
    that many words share, up to the length of which no sequence occurs twice."""
    ranks, size = [words], 1
    while len(ranks[-1]) > size and ranks[-1].max() + 1 < len(ranks[-1]):
        last = ranks[-1].astype(np.int64)
        ranks.append(_ranked(last[:-size] * len(words) + last[size:]))
        size *= 2
    return ranks


def _diagonal(ranks: list[np.ndarray], start: int, lag: int) -> tuple[int, int]:
    """First and one past the last word around ``start`` up to which every word
    equals the one ``lag`` words further on."""
    first = last = start
    for level in range(len(ranks) - 1, -1, -1):
        size, rank = 1 << level, ranks[level]
        while last + lag < len(rank) and rank[last] == rank[last + lag]:
            last += size
        while first >= size and rank[first - size] == rank[first - size + lag]:
            first -= size
    return first, last


def _seed_pairs(rank: np.ndarray, size: int, lags: tuple[int, int], covered: np.ndarray) -> Iterator[tuple[int, int]]:
    """(lag, start) of every seed that occurs again at a distance within
    ``lags``, in this order.  ``covered`` tells how far runs with a period of up
    to ``size`` words reach that hold a word; a pair inside one of them could
    only lead to a multiple of its period and is left out."""
    spacing = len(rank) + lags[1] + 1
    places = rank.astype(np.int64) * spacing + np.arange(len(rank))
    index = np.sort(places)
    seeds = np.arange(0, len(rank), size)
    low = np.searchsorted(index, places[seeds] + lags[0])
    count = np.searchsorted(index, places[seeds] + lags[1], "right") - low
    start = np.repeat(seeds, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    lag = index[np.repeat(low, count) + nth] - places[start]
    new = covered[start] < start + lag + size
    start, lag = start[new], lag[new]
    order = np.lexsort((start, lag))
    return zip(lag[order].tolist(), start[order].tolist())


def find_runs(words: list[bytes], min_length: int = DEFAULT_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch of at least ``min_length`` words and two periods that no
    neighbouring word extends; its period is the smallest one that it has.
    """
    if len(words) < max(min_length, 2):
        return []
    ranks = _sequence_ranks(pd.factorize(np.array(words, dtype=object))[0])
    periods: dict[tuple[int, int], int] = {}
    covered = np.zeros(len(words), np.int64)
    longest_lag = 0
    for size, rank in ((1 << level, rank) for level, rank in enumerate(ranks)):
        # Among 2 * size - 1 words there is a whole seed.  Every run overlaps
        # itself by half of min_length words, and by its period.
        if 4 * size - 1 <= (min_length + 1) // 2:
            continue
        lags = longest_lag + 1, 4 * size - 2
        longest_lag = lags[1]
        reached: dict[int, int] = {}
        for lag, start in _seed_pairs(rank, size, lags, covered):
            if start < reached.get(lag, 0):
                continue
            first, last = _diagonal(ranks, start, lag)
            reached[lag] = last
            if last - first >= max(lag, min_length - lag):
                periods.setdefault((first, last + lag), lag)
        for (first, end), period in periods.items():
            if period <= 2 * size:
                covered[first] = max(covered[first], end)
        covered = np.maximum.accumulate(covered)
    return sorted((first, end - first, period) for (first, end), period in periods.items())


def periodic_runs(docs: DataFrame, min_length: int = DEFAULT_LENGTH) -> DataFrame:
    """Per document its ``runs`` (start, length and period in words, by start and
    period) and its ``collapsed`` text: the words left, joined by blanks, when
    of every run only the first period stays.

    ``docs`` needs doc_id and text; other columns are ignored.  Null texts are
    empty, and each row gives one row, repeated ones too.
    """
    def rows_of(doc_id, text):
        words = (text or "").encode().split()
        runs = find_runs(words, min_length)
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        yield (doc_id, [{"start": s, "length": n, "period": q} for s, n, q in runs],
               b" ".join([words[k] for k in kept]).decode())
    return map_documents(docs, ["doc_id", "text"],
                         "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string", rows_of)


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`periodic_runs` found, in short: the number of runs, the
    longest one (the first of equally long ones) and how often its period fits,
    and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.floor(F.lit(-1000) * F.col("longest.length") / F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
