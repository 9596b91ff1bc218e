"""Near-duplicate groups by SimHash fingerprints, compared around anchors.

Fingerprints that differ in one or two bits both lie within one bit of some
word of 64 bits between them.  The words of a perfect Hamming code over the
first 63 bits cover all others at a distance of one, so they serve as anchors:
a fingerprint is placed at the anchor of itself and of each of its neighbours,
33 at most, and two fingerprints with a link always share one.

No anchor can hold more than the 2,081 fingerprints that lie within two bits of
it, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.components import connected_components
from starkit.llm.tables import map_documents, stored

BITS = 64
MAX_DISTANCE = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once.
_SLICE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word shingles, repeated ones included: a bit is
    set where it is set in more than half of their hashes.  ASCII letters are
    lower-cased; a text of fewer words is one shingle, one without words gives
    0.  The 64 bits are returned as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, _SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[k:k + width]), HASH_SEED)
                           for k in range(start, min(n, start + _SLICE))], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))


def anchors(word: Column) -> Column:
    """The anchors of a fingerprint and of all words that differ from it in one bit.

    Bits 0 to 62 carry the numbers 1 to 63, and the numbers of an anchor's set
    bits cancel out under exclusive or.  What they leave in any other word is
    the number of the one bit that leads to its anchor.  Bit 63 is free.
    """
    numbered = [sum(1 << (number - 1) for number in range(1, BITS) if number >> k & 1) for k in range(6)]
    left_over = sum((F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(numbered)), F.lit(0))
    own = F.when(left_over == 0, word).otherwise(word.bitwiseXOR(_bit(left_over - 1)))
    # Any other bit leads to an anchor together with one that cancels it out.
    def partner(number: Column) -> Column:
        return number.bitwiseXOR(left_over)
    others = F.transform(F.filter(F.sequence(F.lit(1), F.lit(BITS - 1)), lambda number: number < partner(number)),
                         lambda number: word.bitwiseXOR(_bit(number - 1)).bitwiseXOR(_bit(partner(number) - 1)))
    others = F.when(left_over == 0, F.array().cast("array<long>")).otherwise(others)
    return F.concat(F.array(own, own.bitwiseXOR(F.lit(-2**63))), others)


def linked_members(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the fingerprints at one anchor into the same groups as all
    links between them would: one link fewer than a group has members."""
    links, left = [], members
    while len(left):
        group, left = left[:1], left[1:]
        while len(group) and len(left):
            near = np.bitwise_count(group[:, None] ^ left[None, :]) <= MAX_DISTANCE
            found = near.any(axis=0)
            links += zip(group[near[:, found].argmax(axis=0)].tolist(), left[found].tolist())
            group, left = left[found], left[~found]
    return links


def similar_fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per document its ``fingerprint`` (a signed integer of 64 bits) and
    ``component_id``: the smallest doc_id that links between fingerprints of at
    most two different bits lead to, its own included.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts without
    words, nulls included, have fingerprint 0 and are linked like any other.  A
    row without a doc_id joins the group of its fingerprint.  Only distinct
    fingerprints are compared, so copies cost nothing more.
    """
    prints = stored(map_documents(docs, ["doc_id", "text"], "doc_id long, fingerprint long",
                                  lambda doc_id, text: [(doc_id, fingerprint(text))]), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    placed = distinct.select("fingerprint", F.explode(anchors(F.col("fingerprint"))).alias("anchor"))
    met = placed.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = map_documents(met, ["members"], "a long, b long",
                          lambda members: linked_members(np.array(members, np.int64)))
    groups = connected_components(links)
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "group").select("fingerprint", "component_id"), "simhash")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
