"""Language identification that follows a text when its language changes.

Every word is scored for each language by its letter sequences.  The script of
its letters narrows the candidates first.  The Viterbi algorithm then finds the
most likely languages of all words, where every switch between two words costs a
penalty, so that single odd words do not break a passage up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.training import fit_on_sample, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
GRAM_BITS = 16
GRAM_LETTERS = (1, 2, 3, 4)
SWITCH_PENALTY = 25.0
# Words scored, and documents followed, at the same time.
BATCH_WORDS, BATCH_DOCUMENTS = 500_000, 2_000

# First code points of script ranges; 0 marks letters of no listed script.
SCRIPT_STARTS = np.array([
    0x0041, 0x0250,          # Latin
    0x0370, 0x0400,          # Greek, Cyrillic
    0x0530, 0x0590,          # Armenian, Hebrew
    0x0600, 0x0780,          # Arabic
    0x0900, 0x0980,          # Devanagari, Bengali
    0x0E00, 0x0E80,          # Thai
    0x10A0, 0x1100,          # Georgian, Hangul letters
    0x1E00, 0x1F00, 0x2000,  # Latin additions, Greek additions
    0x3040, 0x3400, 0xA000,  # Kana, Han
    0xAC00, 0xD7B0,          # Hangul syllables
])
SCRIPTS = ("", "latin", "", "greek", "cyrillic", "armenian", "hebrew", "arabic", "", "devanagari",
           "bengali", "thai", "", "georgian", "hangul", "latin", "greek", "", "kana", "han", "",
           "hangul", "")
_SCRIPT_IDS = np.array([sorted(set(SCRIPTS)).index(s) for s in SCRIPTS])


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter sequences of ``words`` with their word numbers, and the
    script of each word's first letter."""
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
    space = letters == 32
    word = np.cumsum(space) - 1
    hashes, owners = [], []
    code = letters.astype(np.uint64) + np.uint64(1)
    mixed = np.zeros(len(letters), np.uint64)
    inner = np.zeros(len(letters), bool)  # a space lies inside the sequence
    for n in range(1, max(GRAM_LETTERS) + 1):
        size = len(letters) - n + 1
        if n > 2:
            inner = inner[:size] | space[n - 2:n - 2 + size]
        mixed = (mixed[:size] * np.uint64(0x100000001B3)) ^ code[n - 1:]
        if n in GRAM_LETTERS:
            valid = np.flatnonzero(~inner[:size] if n > 1 else ~space)
            hashes.append((mixed[valid] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)).astype(np.int64))
            owners.append(word[valid])
    first = letters[np.flatnonzero(space)[:-1] + 1]
    return np.concatenate(hashes), np.concatenate(owners), _SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, first, "right")]


def fit_languages(sample: pd.DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of letter sequences for every language of ``sample``
    (text, lang), and the scripts each is written in."""
    languages = sorted(sample["lang"].unique())
    counts = np.zeros((len(languages), 2**GRAM_BITS))
    written = np.zeros((len(set(SCRIPTS)), len(languages)), bool)
    for k, language in enumerate(languages):
        seen = np.zeros(len(set(SCRIPTS)))
        for text in sample["text"][sample["lang"] == language]:
            if words := WORD.findall((text or "").lower()):
                grams, _, scripts = _grams(words)
                counts[k] += np.bincount(grams, minlength=2**GRAM_BITS)
                seen += np.bincount(scripts, minlength=len(seen))
        written[:, k] = seen > 0.01 * seen.sum()
    rates = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * 2**GRAM_BITS))
    return {"languages": np.array(languages, dtype=str), "rates": rates.T.astype(np.float32), "written": written}


def word_scores(words: list[str], model: dict[str, np.ndarray]) -> np.ndarray:
    """Log-likelihood of every word in every language.  Languages that are not
    written in the word's script are ruled out, unless all are."""
    scores = np.zeros((len(words), len(model["languages"])))
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    grams, owner, scripts = _grams(list(number))
    distinct = np.empty((len(number), scores.shape[1]))
    for k in range(scores.shape[1]):
        distinct[:, k] = np.bincount(owner, model["rates"][grams, k], len(number))
    candidates = model["written"][scripts]
    distinct[~candidates & candidates.any(axis=1, keepdims=True)] -= 1000
    return distinct[ids]


def follow_languages(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most likely language of every word of several texts, whose words
    stand one text after another in ``scores``; all texts advance together."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest_first = lengths[order]
    active = np.searchsorted(-longest_first, -np.arange(1, (longest_first[0] if len(order) else 0) + 1), "right")
    languages = np.arange(scores.shape[1])
    came_from = np.empty(scores.shape, np.int16)
    best = np.zeros((len(order), scores.shape[1]))
    for step, n in enumerate(active):
        at, now = starts[:n] + step, best[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - penalty
        stays = now >= switched
        came_from[at] = np.where(stays, languages, leader[:, None])
        best[:n] = np.where(stays, now, switched) + scores[at]
    path = np.empty(len(scores), np.int16)
    current = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = starts[:active[step]] + step
        path[at] = current[:active[step]]
        current[:active[step]] = came_from[at, current[:active[step]]]
    return path


def _spans(text: str, path: np.ndarray, names: list[str]) -> list[tuple[int, int, str]]:
    """Stretches of one language: from a word's start to the next stretch."""
    changes = np.flatnonzero(np.diff(path)) + 1
    if not len(changes):
        return [(0, len(text), names[path[0]])]
    starts = [m.start() for m in WORD.finditer(text)]
    edges = [0, *(starts[c] for c in changes), len(text)]
    return [(a, b, names[path[c]]) for a, b, c in zip(edges, edges[1:], [0, *changes])]


def _label(texts: list[str | None], model: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Language, score and spans of each text."""
    names = [str(n) for n in model["languages"]]
    # Words are cut in the text as it stands, so that spans fit it.
    words = [[w.lower() for w in WORD.findall(t or "")] for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    flat = [w for text in words for w in text]
    if not flat or not names:
        yield from (("und", 0.0, []) for _ in texts)
        return
    scores = np.concatenate([word_scores(flat[i:i + BATCH_WORDS], model) for i in range(0, len(flat), BATCH_WORDS)])
    path = follow_languages(scores, lengths)
    letters = np.fromiter(map(len, flat), np.float64, len(flat))
    start = 0
    for text, n in zip(texts, lengths):
        if not n:
            yield "und", 0.0, []
            continue
        own, part, weight = path[start:start + n], scores[start:start + n], letters[start:start + n]
        share = np.bincount(own, weight, len(names)) / weight.sum()
        best = int(share.argmax())
        evidence = part[own == best].sum(axis=0)
        certain = 1 / np.exp(np.clip(evidence - evidence[best], -50, 50)).sum()
        yield names[best], float(share[best] * min(1.0, certain)), _spans(text, own, names)
        start += n


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 2_000) -> DataFrame:
    """Per document ``lang_pred`` (the language of most of its letters),
    ``score`` (their share, times how clearly their words speak for it) and
    ``spans`` of one language each, in characters of the text.

    ``docs`` needs doc_id and text, ``labelled`` doc_id, text and lang; other
    columns are ignored.  The model learns from about ``per_language`` texts of
    every language.  Texts without letters, nulls included, are ``und`` with
    score 0, and so is everything if there are no labelled texts.
    """
    model = fit_on_sample(labelled_sample(labelled.select("doc_id", "text", "lang"), "lang", per_language)
                          .select("text", "lang"), fit_languages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_DOCUMENTS):
                part = batch.iloc[first:first + BATCH_DOCUMENTS]
                found = pd.DataFrame(list(_label(list(part["text"]), model)), columns=["lang_pred", "score", "spans"])
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found
    # As text, long ids stay exact beside nulls.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
