"""Deals documents into shards of equal row counts that keep linked documents
together, by balanced label propagation.

Documents are linked through groups they belong to.  In every round a linked
document looks at the shards of its groups' members and asks to move to the
most common one; a shard takes no more than fits its quota.  Groups that no shard
can hold then fill up one shard after another, and documents without links the
places left, so counts differ by one row at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starkit.llm.tables import map_documents, stored

# Rows that are put in order together; more rows make more such parts.
ORDERED_ROWS = 20_000


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, group)`` for documents whose text occurs more than once."""
    keyed = docs.where("text is not null and doc_id is not null").select("doc_id", F.xxhash64("text").alias("group"))
    repeated = keyed.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(repeated, "group").select("doc_id", "group")


def passage_marks(text: str | None, words: int) -> np.ndarray:
    """Hashes that mark the passages of a text: of every ``words`` words in a row,
    the lowest hash among the runs of half as many words within them.  Texts that
    share such a passage share a mark, wherever it stands."""
    found = (text or "").encode().split()
    if len(found) < words:
        return np.empty(0, np.int64)
    run = max(1, words // 2)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    runs = np.zeros(len(found) - run + 1, np.uint64)
    for k in range(run):
        runs = (runs ^ hashes[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(np.lib.stride_tricks.sliding_window_view(runs, words - run + 1).min(axis=1)).view(np.int64)


def shared_passage_groups(docs: DataFrame, words: int = 50) -> DataFrame:
    """``(doc_id, group)`` for documents that share a passage of at least ``words``
    words.  Passages found in the same documents make one group.  Shorter and
    null texts and rows without a doc_id have none."""
    marks = stored(map_documents(docs.where("doc_id is not null"), ["doc_id", "text"], "doc_id long, group long",
                                 lambda doc_id, text: ((doc_id, mark) for mark in passage_marks(text, words).tolist())),
                   "sharding")
    owners = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("owners"), F.min("doc_id").alias("first")]
    shared = (marks.groupBy("group").agg(*owners).where("n > 1")
              .groupBy("n", "owners", "first").agg(F.min("group").alias("group")))
    return marks.join(shared.select("group"), "group", "left_semi").select("doc_id", "group")


def _pick(shard: Column, values: list) -> Column:
    """The value of ``values`` at position ``shard``."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard.cast("int") + 1)


def sized_groups(groups: DataFrame) -> DataFrame:
    """Distinct links of ``groups`` with the ``rows`` each stands for and the
    ``group_rows`` of its group."""
    links = stored(groups.groupBy("doc_id", "group").agg(F.count("*").alias("rows")), "sharding")
    sizes = links.groupBy("group").agg(F.sum("rows").alias("group_rows"))
    return stored(links.join(stored(sizes, "sharding"), "group"), "sharding")


def propagate_labels(links: DataFrame, shards: int, quota: int, rounds: int = 10) -> DataFrame:
    """``(doc_id, lead, group_rows, shard)`` of the documents in ``links``, a
    result of ``sized_groups``, after at most ``rounds`` rounds; it ends early
    once no document moves.  ``lead`` is one of a document's groups."""
    members = links.select("doc_id", "group")
    placed = (links.groupBy("doc_id").agg(F.min("group").alias("lead"), F.max("rows").alias("rows"),
                                          F.max("group_rows").alias("group_rows"))
              .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).checkpoint())
    names = [f"votes_{k}" for k in range(shards)]
    for step in range(rounds):
        # Votes of a group per shard.  A fraction that depends on the group
        # settles ties, so that all members settle them alike.  The table is
        # stored so that Spark can split the join of a very large group.
        votes = (members.join(placed, "doc_id").groupBy("group")
                 .agg(*[F.sum((F.col("shard") == k).cast("long")).alias(n) for k, n in enumerate(names)])
                 .select("group", *[(F.col(n) + F.pmod(F.xxhash64("group", F.lit(k)), F.lit(1000)) / 1001).alias(n)
                                    for k, n in enumerate(names)]))
        wishes = (members.join(stored(votes, "sharding"), "group").groupBy("doc_id").agg(*[F.sum(n).alias(n) for n in names])
                  .withColumn("wish", F.array_position(F.array(*names), F.greatest(*names)).cast("int") - 1))
        asked = placed.join(wishes.select("doc_id", "wish"), "doc_id").checkpoint()
        demand = {(r["shard"], r["wish"]): r["n"]
                  for r in asked.groupBy("shard", "wish").agg(F.sum("rows").alias("n")).collect()}
        load = [sum(n for (shard, _), n in demand.items() if shard == k) for k in range(shards)]
        wanted = [sum(n for (shard, wish), n in demand.items() if wish == k != shard) for k in range(shards)]
        if not any(wanted):
            break
        # Whole groups are let in or turned away by a hash drawn for the round.
        share = [min(1_000_000, 1_000_000 * max(0, quota - load[k]) // max(1, wanted[k])) for k in range(shards)]
        draw = F.pmod(F.xxhash64("lead", F.lit(step)), F.lit(1_000_000))
        placed = asked.select("doc_id", "lead", "rows", "group_rows", F.when(draw < _pick(F.col("wish"), share), F.col("wish"))
                              .otherwise(F.col("shard")).alias("shard"))
    return placed.select("doc_id", "lead", "group_rows", "shard")


def _ranked(rows: DataFrame, kind: str, total: int) -> DataFrame:
    """Number the rows of each ``kind`` from 0 as ``rank``, without gaps and
    without bringing all of them to one task.  Small groups come first, and the
    rows of a group follow each other."""
    parts = max(32, total // ORDERED_ROWS)
    own = F.xxhash64("doc_id", "size", "text_crc32")
    together = F.when(F.col("group_rows") <= ORDERED_ROWS, F.xxhash64("lead")).otherwise(own)
    size_class = F.coalesce(F.floor(F.log2("group_rows")), F.lit(0))
    dealt = rows.withColumn("part", size_class * parts + F.pmod(F.coalesce(together, own), F.lit(parts)))
    counts = dealt.groupBy(kind, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(kind).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(kind, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(kind, "part").orderBy("lead", "doc_id", "text_crc32", "size")
    return (dealt.withColumn("place", F.row_number().over(within)).join(starts, [kind, "part"])
            .withColumn("rank", F.col("start") + F.col("place") - 1).drop("part", "place", "start"))


def balanced_shards(docs: DataFrame, shards: int = 8, groups: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs`` its ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``, its position in the shard.

    ``docs`` needs doc_id and text; other columns are ignored.  ``groups``
    ``(doc_id, group)`` links documents, by default those of equal text.  Null
    texts are empty texts without links; rows that share a doc_id travel
    together as long as the quota allows; rows without one have no links.  An
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    total = docs.count()
    quota = -(-total // shards)
    links = sized_groups(equal_text_groups(docs) if groups is None else groups)
    linked = propagate_labels(links.where(F.col("group_rows") <= quota), shards, quota)
    # Groups that no shard can hold get the wishes -2, -3 and so on.
    large = links.where(F.col("group_rows") > quota)
    names = [r["group"] for r in large.select("group").distinct().orderBy("group").collect()]
    if names:
        number = F.array_position(F.array(*map(F.lit, names)), F.col("group")).cast("int")
        large = large.groupBy("doc_id").agg(F.max(-1 - number).alias("shard"))
        linked = linked.unionByName(large.join(linked, "doc_id", "left_anti"), allowMissingColumns=True)
    found = stored(rows.join(linked, "doc_id", "left")
                   .withColumn("wish", F.coalesce("shard", F.lit(-1))).drop("shard"), "sharding")
    counts = {r["wish"]: r["n"] for r in found.groupBy("wish").agg(F.count("*").alias("n")).collect()}
    room = [total // shards + (k < total % shards) for k in range(shards)]
    taken = [min(room[k], counts.get(k, 0)) for k in range(shards)]
    over = [counts.get(k, 0) - taken[k] for k in range(shards)]
    # Rows beyond a shard's room, then large groups, then rows without links
    # queue for free slots.
    start, starts = sum(over), {k: sum(over[:k]) - taken[k] for k in range(shards)}
    for kind in [*range(-2, -2 - len(names), -1), -1]:
        starts[kind] = start
        start += counts.get(kind, 0)
    queue = F.col("rank") + _pick(F.col("wish") + len(names) + 1, [starts[k] for k in sorted(starts)])
    stays = (F.col("wish") >= 0) & (F.col("rank") < _pick(F.greatest("wish", F.lit(0)), taken))
    free = [sum(room[:k]) - sum(taken[:k]) for k in range(shards)]
    target = reduce(lambda found, k: F.when(F.col("queue") >= free[k], k).otherwise(found), range(shards), F.lit(0))
    return (_ranked(found, "wish", total).withColumn("queue", F.when(~stays, queue))
            .withColumn("shard", F.when(stays, F.col("wish")).otherwise(target).cast("int"))
            .withColumn("slot", F.when(stays, F.col("rank"))
                        .otherwise(F.col("queue") + _pick(F.col("shard"), [taken[k] - free[k] for k in range(shards)])))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
