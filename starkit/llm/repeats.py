"""Removes long passages that occur more than once anywhere in a corpus.

Matching passages must meet before suffixes can be sorted, so texts are cut at
places that their content alone decides: for every possible start of a repeated
string, the smallest hash among the half-length strings inside it.  Starts that
share this hash form a stretch, and equal strings always fall in stretches of
equal hash.

Stretches that are equal as a whole are repeated throughout, which settles most
copies by counting.  Only stretches that share a hash but differ somewhere are
gathered in shards, whose suffix arrays tell which of their starts are repeated.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.suffix_arrays import repeated_starts
from starkit.llm.tables import map_documents, stored

DEFAULT_LENGTH = 400
# Bytes that one suffix array takes on average.
SHARD_BYTES = 4_000_000
# Different stretches of one hash that may share a shard; the starts of more
# are matched by their own hashes.
SHARD_STRETCHES = 10_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(90).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=64)
def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(0x5851F42D4C957F2D, exponent, 2**64))


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """A hash for each string of ``width`` bytes in ``data``, joined from those
    of half its length."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    part, size = _BYTES[np.frombuffer(data, np.uint8)], 1
    whole, done = None, 0
    while True:
        if width & size:
            whole = part if whole is None else (
                whole[:len(data) - done - size + 1] * _power(size) + part[done:][:len(data) - done - size + 1])
            done += size
        if 2 * size > width:
            break
        part = part[:-size] * _power(size) + part[size:]
        size *= 2
    whole = whole * _MIX
    whole ^= whole >> np.uint64(32)
    return whole * _MIX


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size:][:n])


def _stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start, hash, and whether the hash occurs in it twice, of
    each stretch of starts in ``data``."""
    half = length // 2
    hashes = window_hashes(data, half)
    lowest = _smallest(hashes, length - half + 1)
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    last = np.append(first[1:], len(lowest)) - 1
    # Within a stretch no smaller hash occurs, so equal ones are easy to count.
    spread = np.zeros(len(first), bool)
    wide = np.flatnonzero(last > first)
    for k in wide:
        inside = hashes[first[k]:last[k] + length - half + 1]
        spread[k] = np.count_nonzero(inside == lowest[first[k]]) > 1
    return first, last, lowest[first].view(np.int64), spread


def _found_in_shard(segments: pd.DataFrame, length: int) -> list[list[int]]:
    """Runs (first, last) of repeated starts in every segment of a shard."""
    # Segments end with symbol 1 and the shard with 0, which no byte becomes.
    text = np.frombuffer(b"".join(segments["data"]), np.uint8).astype(np.uint16) + np.uint16(2)
    sizes = segments["data"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    text = np.append(np.insert(text, ends, 1), np.uint16(0))
    begins = ends - sizes + np.arange(len(sizes))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = repeated_starts(text, begins[owner] + offset, length)
    return [_runs(part) for part in np.split(repeated, np.cumsum(counts)[:-1])]


def _runs(flags: np.ndarray) -> list[int]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    edges[1::2] -= 1
    return edges.tolist()


def repeated_spans(docs: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """``(doc_id, _row, spans)``: for each row of ``docs`` that has any, the
    bytes (first, one past the last, flat and possibly overlapping) covered by
    strings of ``length`` bytes that start more than once in the corpus."""
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"), "text").where(
        F.octet_length("text") >= length)

    def stretches_of(doc_id, row, text):
        data = text.encode()
        first, last, mark, twice = _stretches(data, length)
        for a, b, m, t in zip(first.tolist(), last.tolist(), mark.tolist(), twice.tolist()):
            yield doc_id, row, a, b, m, xxhash.xxh64_intdigest(data[a:b + length]) - 2**63, t
    stretches = stored(map_documents(keyed, ["doc_id", "_row", "text"],
                                     "doc_id long, _row long, first int, last int, mark long, content long, "
                                     "twice boolean", stretches_of), "repeats")
    contents = (stretches.groupBy("mark", "content")
                .agg(F.count("*").alias("copies"), F.max("twice").alias("twice"),
                     F.min(F.struct("_row", "doc_id", "first", "last")).alias("sample")))
    marks = (contents.groupBy("mark").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places"), F.max("twice").alias("again"))
             .where("places > 1 or again").select("mark", "kinds"))
    shared = stored(contents.join(marks, "mark"), "repeats")
    whole = shared.where("copies > 1").select(
        "mark", "content", F.array(F.lit(0), F.col("sample.last") - F.col("sample.first")).alias("starts"))
    # What differs somewhere is compared in full, with one sample of each kind.
    differing = (shared.where("kinds > 1 or twice")
                 .select("mark", "content", "copies", "kinds", "sample.*").withColumnRenamed("doc_id", "_doc"))
    segments = (keyed.join(differing, "_row").where(F.col("doc_id").eqNullSafe(F.col("_doc")))
                .select("mark", "content", "copies", "kinds",
                        F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)
                        .alias("data")))
    segments = stored(segments, "repeats")
    size = segments.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        return shard[["mark", "content"]].assign(starts=_found_in_shard(shard, length))
    sorted_out = (segments.where(F.col("kinds") <= SHARD_STRETCHES).select("mark", "content", "data")
                  .groupBy(F.pmod(F.xxhash64("mark"), F.lit(shards)).alias("shard"))
                  .applyInPandas(search, "mark long, content long, starts array<int>"))
    found = sorted_out.where(F.size("starts") > 0).unionByName(
        _matched_by_hash(segments.where(F.col("kinds") > SHARD_STRETCHES), length))
    # Where a stretch is repeated as a whole, its other findings add nothing.
    found = whole.unionByName(found.join(whole.select("mark", "content"), ["mark", "content"], "left_anti"))
    runs = stretches.join(found, ["mark", "content"]).select(
        "doc_id", "_row", F.transform("starts", lambda start, k: F.col("first") + start + F.when(k % 2 == 1, length)
                                      .otherwise(0)).alias("span"))
    return runs.groupBy("doc_id", "_row").agg(F.flatten(F.collect_list("span")).alias("spans"))


def _matched_by_hash(segments: DataFrame, length: int) -> DataFrame:
    """Repeated starts of stretches too many for one shard: every start is
    counted by the hash of its string, wherever Spark deals it."""
    def starts_of(mark, content, data):
        for start, value in enumerate(window_hashes(bytes(data), length).view(np.int64).tolist()):
            yield mark, content, start, value
    starts = map_documents(segments, ["mark", "content", "data"],
                           "mark long, content long, start int, string long", starts_of)
    repeated = starts.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return (starts.join(repeated, "string").groupBy("mark", "content")
            .agg(F.flatten(F.collect_list(F.array("start", "start"))).alias("starts")))


def without_repeats(docs: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """Per row of ``docs`` what is left of its text: ``kept`` (UTF-8 bytes, which
    may begin or end inside a character), with ``n_bytes`` before, ``n_removed``
    and ``n_spans``, the number of pieces taken out.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same document or another; all copies go.  ``docs``
    needs doc_id and text; other columns are ignored.  Null texts are empty, and
    each row gives one row, repeated ones too.
    """
    spans = repeated_spans(docs, length).withColumnRenamed("doc_id", "_doc")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_own"), "text")
    joined = keyed.join(spans, (keyed["_own"] == spans["_row"]) & keyed["doc_id"].eqNullSafe(spans["_doc"]), "left")

    def rows_of(doc_id, text, spans):
        data = (text or "").encode()
        if spans is None:
            yield doc_id, len(data), 0, 0, data
            return
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, spans[::2], 1)
        np.add.at(edges, spans[1::2], -1)
        gone = np.cumsum(edges[:-1]) > 0
        yield (doc_id, len(data), int(gone.sum()), len(_runs(gone)) // 2,
               np.frombuffer(data, np.uint8)[~gone].tobytes())
    return map_documents(joined, ["doc_id", "text", "spans"],
                         "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rows_of)
