"""Finds passages of benchmark questions and answers inside documents.

Texts are normalised to lower-case words of letters and digits.  A document word
is hit if it stands in a run of 13 words that an item has too (or in the whole
item, if that is shorter).  Items are cut into tiles of 7 words, of which every
such run holds a whole one.  One Aho-Corasick automaton over the numbered words
of all tiles reads each document once, and the words around a matching tile tell
whether it is part of a run.  An item's word thus takes one place in the
automaton, not one for each run that it belongs to.  Hits are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import stored

WINDOW_WORDS = 13
# Text of benchmark items that one automaton takes.  Each Python worker needs about
# 25 times that in memory.
AUTOMATON_BYTES = 16_000_000

# Words are numbered, and each number becomes two characters, as automata are slow
# where very many characters may follow each other.
_PAGE, _SECOND = 512, 0x10000

_WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
_NORMAL = bytes(ord(chr(b).lower()) if b < 0x80 and b in _WORD_BYTES else b if b in _WORD_BYTES else 32
                for b in range(256))

FOUND = ("doc_id string, n_words long, hit_runs array<long>, items array<string>, "
         "spans array<struct<start:long,end:long>>")


def _spelt(number: int) -> str:
    return chr(number // _PAGE) + chr(_SECOND + number % _PAGE)


def _word(spelt: str, k: int) -> str:
    return spelt[2 * k:2 * k + 2]


class Passages:
    """The tiles of benchmark items, ready to be found in documents."""

    def __init__(self, items: Iterable[tuple[str, str]], width: int):
        import ahocorasick

        self.width, self.tile = width, (width + 1) // 2
        self.spelling: dict[bytes, str] = {}
        self.items: list[tuple[str, str]] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = text.encode().translate(_NORMAL).split()
            own = "".join([self.spelling.setdefault(w, _spelt(len(self.spelling) + 1)) for w in words])
            length = self.tile if len(words) >= width else len(words)
            for first in range(0, len(words) - length + 1, length) if words else ():
                places.setdefault(own[2 * first:2 * (first + length)], []).append((len(self.items), first))
            self.items.append((item_id, own))
        self.automaton = ahocorasick.Automaton()
        for tile, found in places.items():
            self.automaton.add_word(tile, (len(tile) // 2, found))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """(first, one past the last, item_id) of stretches of ``words`` that an
        item has too; together they cover all hit words."""
        if not words or not len(self.automaton):
            return
        text = "".join(map(self.spelling.get, words, repeat(_spelt(0))))
        around = self.width - self.tile
        for last, (length, places) in self.automaton.iter(text):
            end = (last + 1) // 2
            first = end - length
            for item, place in places:
                item_id, own = self.items[item]
                n_own = len(own) // 2
                if n_own < self.width:
                    if length == n_own:
                        yield first, end, item_id
                    continue
                left, most = 0, min(around, place, first)
                while left < most and _word(own, place - left - 1) == _word(text, first - left - 1):
                    left += 1
                right, most = 0, min(around, n_own - place - length, len(words) - end)
                while right < most and _word(own, place + length + right) == _word(text, end + right):
                    right += 1
                if left + length + right >= self.width:
                    yield first - left, end + right, item_id


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str, str], ...], width: int) -> Passages:
    return Passages(items, width)


def _runs(covered: np.ndarray) -> np.ndarray:
    """Boundaries (first, one past the last) of the runs of True, flat."""
    return np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))


def scan_text(text: str | None, passages: Passages, hit_runs: Iterable[int] = (),
              items: Iterable[str] = ()) -> tuple[int, list[int], list[str], list[tuple[int, int]]]:
    """Word count, runs of hit words, ids of the items found and character
    spans of the runs; ``hit_runs`` and ``items`` are earlier findings."""
    data = (text or "").encode()
    normal = data.translate(_NORMAL)
    words = normal.split()
    found = set(items)
    covered_change = np.zeros(len(words) + 1, np.int64)
    runs = np.asarray(list(hit_runs), np.int64)
    np.add.at(covered_change, runs[::2], 1)
    np.add.at(covered_change, runs[1::2], -1)
    for first, end, item_id in passages.find(words):
        covered_change[first] += 1
        covered_change[end] -= 1
        found.add(item_id)
    runs = _runs(np.cumsum(covered_change)[:-1] > 0)
    spans: list[tuple[int, int]] = []
    if len(runs):
        word_edges = _runs(np.frombuffer(normal, np.uint8) != 32)
        characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        starts, ends = word_edges[2 * runs[::2]], word_edges[2 * runs[1::2] - 1]
        spans = list(zip((characters[starts] - 1).tolist(), characters[ends - 1].tolist()))
    return len(words), runs.tolist(), sorted(found), spans


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any window of an
    item), ``items`` (ids of the items found, sorted as text), ``spans`` of the
    hits in the original text, and ``contaminated``: at least a twentieth of the
    words are hit.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Null texts have no words, an item without an id is
    known by the empty string, and items that share an id count as one.  An
    empty benchmark finds nothing.  Items beyond ``automaton_bytes`` of text are
    dealt over several automata, which read the documents one after another;
    workers with more memory can take larger benchmarks in one pass.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // automaton_bytes
    # As text, long ids stay exact beside nulls in the batches of Python.
    found = docs.select(F.col("doc_id").cast("string"), "text", F.array().cast("array<long>").alias("hit_runs"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        patterns = tuple(sorted((r["item"], r["text"]) for r in part.collect()))
        last = block == blocks - 1
        if block:
            found = stored(found, "contamination")
        found = _scan(found, patterns, width, keep_text=not last)
    # The alternating sum of the boundaries is the total length of the runs.
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return (found.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .select(F.col("doc_id").cast("long"), "n_words", "n_hit", "items", "spans", "contaminated"))


def _scan(docs: DataFrame, items: tuple, width: int, keep_text: bool) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = _passages(items, width)
        for batch in batches:
            rows = [scan_text(*row) for row in zip(batch["text"], [passages] * len(batch),
                                                   batch["hit_runs"], batch["items"])]
            out = pd.DataFrame(rows, columns=["n_words", "hit_runs", "items", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].values)
            if keep_text:
                out["text"] = batch["text"].values
            yield out
    return docs.mapInPandas(run, FOUND + ", text string" * keep_text)


def items_digest(items: str = "items"):
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.array_join(items, ","), 256)
