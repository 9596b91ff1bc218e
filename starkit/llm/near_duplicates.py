"""Near-duplicate groups by HyperMinHash.

A document's word shingles are sketched into registers that hold the leading
zeros of a minimum hash and the bits after them.  Bands of registers propose
similar documents, the sketches estimate their Jaccard similarity, corrected
for accidental register matches, and the full shingle sets decide.

The work follows distinct shingle sets: copies are folded first.  Proposed
documents form families, and the members of a family are compared inside the
tasks, block by block, so that no table of pairs is ever written out: a family
of near copies yields at most one link per document and block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.components import connected_components
from starkit.llm.tables import map_documents, stored

# 20 bands of 3 registers miss a pair of similarity 0.8 once in two million times.
BANDS, BAND_REGISTERS = 20, 3
MANTISSA_BITS = 10
# Estimated similarity that ties a proposed pair into one family.  It lies far
# below any useful threshold: two similar documents are both tied to a third
# that resembles them only in part.
FAMILY_SIMILARITY = 0.3
# Documents compared with each other at once.
BLOCK_ROWS = 512

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, (BANDS * BAND_REGISTERS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, (BANDS * BAND_REGISTERS, 1), np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, ASCII
    letters lower-cased; a shorter text is one shingle, one without words none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(words) - width + 1 + k]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a shingle set: per register, the position of the first set
    bit of the smallest permuted hash and the ``MANTISSA_BITS`` bits after it."""
    lowest = np.full((len(_FACTORS), 1), np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(shingles, 1 + len(shingles) // 1000):
        lowest = np.minimum(lowest, (part * _FACTORS + _OFFSETS).min(axis=1, keepdims=True))
    mantissa, exponent = np.frexp(lowest[:, 0].astype(np.float64))
    return (exponent.astype(np.int32) << MANTISSA_BITS) + ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.int32)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def rows_of(doc_id, text):
        shingles = shingle_set(text, width)
        if not len(shingles):
            yield doc_id, 0, None, None, None
            return
        sketch = registers(shingles)
        bands = [xxhash.xxh64_intdigest(band.tobytes(), k) - 2**63
                 for k, band in enumerate(sketch.reshape(BANDS, BAND_REGISTERS))]
        yield doc_id, len(shingles), xxhash.xxh128_digest(shingles.tobytes()), sketch, bands
    return map_documents(docs, ["doc_id", "text"],
                         "doc_id long, n_shingles long, fingerprint binary, sketch array<int>, "
                         "bands array<long>", rows_of)


def estimated_similarity(sketch_a: str, sketch_b: str, size_a: str, size_b: str) -> Column:
    """Jaccard estimate from two sketches: the share of equal registers, less
    those expected to match by accident for sets of these sizes."""
    equal = F.size(F.filter(F.arrays_zip(F.col(sketch_a).alias("x"), F.col(sketch_b).alias("y")),
                            lambda pair: pair["x"] == pair["y"])) / (BANDS * BAND_REGISTERS)
    a, b = F.col(size_a).cast("double"), F.col(size_b).cast("double")
    accidental = a * b / ((a + b) * (a + b)) / (2 * np.log(2) * 2**MANTISSA_BITS)
    return (equal - accidental) / (1 - accidental)


def _proposed(classes: DataFrame) -> DataFrame:
    """Edges between a document and the first one that shares a band with it,
    where the sketches do not rule a resemblance out."""
    banded = classes.select("rep", F.explode("bands").alias("band"))
    first = (banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    pairs = banded.join(first, "band").where("rep != hub").select("hub", "rep").distinct()
    sketch = classes.select("rep", "sketch", "n_shingles")
    hubs = sketch.toDF("hub", "hub_sketch", "hub_shingles")
    similar = estimated_similarity("hub_sketch", "sketch", "hub_shingles", "n_shingles")
    return (pairs.join(hubs, "hub").join(sketch, "rep").where(similar >= FAMILY_SIMILARITY)
            .select(F.col("hub").alias("a"), F.col("rep").alias("b")))


def linked_within(sets: list[np.ndarray], other: np.ndarray, min_pct: int) -> np.ndarray:
    """For each set the first member of its group of linked sets.  Sets are
    linked if 100 x intersection >= ``min_pct`` x union; ``other`` tells the two
    halves of a block pair apart, whose own halves are compared elsewhere.

    Intersections come from a product of 0/1 matrices over the shingles that
    occur more than once, a slice of shingles at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), sizes)
    rows, column = rows[count[column] > 1], column[count[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((n, n), np.float64)
    step = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        slab = np.zeros((n, step), np.float32)
        slab[rows[low:high], column[low:high] - start] = 1
        common += slab @ slab.T
    linked = 100 * common >= min_pct * (sizes[:, None] + sizes[None, :] - common)
    if other.any():
        linked &= other[:, None] != other[None, :]
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _verified(docs: DataFrame, families: DataFrame, width: int, min_pct: int) -> DataFrame:
    """Links between documents of one family, confirmed on full shingle sets."""
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    placed = (families.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
              .select(F.col("node").alias("doc_id"), "component", "blocks", "own"))
    texts = docs.join(placed, "doc_id").select(
        F.struct("doc_id", "component", "blocks", "own").alias("place"), "text")

    def rows_of(place, text):
        yield (place["doc_id"], place["component"], place["blocks"], place["own"],
               shingle_set(text, width).tobytes())
    sets = map_documents(texts, ["place", "text"],
                         "doc_id long, component long, blocks int, own int, shingles binary", rows_of)
    # A member meets every block of its family; small families share a group.
    groups = max(1, families.count() // BLOCK_ROWS)
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "own").alias("low"), F.greatest(k, "own").alias("high")))
    placed_sets = sets.select("*", F.explode(meets).alias("pair")).withColumn(
        "share", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
        .otherwise(F.xxhash64("component", "pair")))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), family in group.groupby(["component", group["pair"].str["low"], group["pair"].str["high"]]):
            ids = family["doc_id"].to_numpy()
            first = linked_within([np.frombuffer(s, np.uint64) for s in family["shingles"]],
                                  (family["own"] == high).to_numpy() & (low != high), min_pct)
            found.append(pd.DataFrame({"a": ids, "b": ids[first]}))
        links = pd.concat(found)
        return links[links["a"] != links["b"]]
    return (placed_sets.groupBy("share", F.when(F.col("blocks") > 1, F.col("pair")).alias("of"))
            .applyInPandas(links, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, min_pct: int = 80) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest doc_id that
    links of at least ``min_pct`` per cent similarity lead to, its own included)
    and ``kept`` (it is that document).

    ``docs`` needs doc_id and text; other columns are ignored.  Texts without
    words, nulls included, are linked with nothing.  Rows that share a doc_id
    are linked as one document; a row without one joins the group of an equal
    text, and is kept where there is none.
    """
    sketches = stored(_sketches(docs, width), "near_duplicates")
    classes = (sketches.where("fingerprint is not null").groupBy("fingerprint")
               .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                    F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    classes = stored(classes, "near_duplicates")
    families = connected_components(_proposed(classes.where("rep is not null"))).checkpoint()
    groups = connected_components(_verified(docs, families, width, min_pct))
    named = (classes.select("fingerprint", "rep").join(groups, F.col("rep") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "rep").alias("found")))
    component = F.coalesce("found", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "fingerprint").join(named, "fingerprint", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))
