"""Conversation repair, periodic runs and SimHash groups against brute force.
All texts and turns here are made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pytest

from starkit.llm.contamination import find_contamination
from starkit.llm.conversation_repair import cheapest_edits, edited, repaired_conversations, turn_faults
from starkit.llm.languages import identify_languages
from starkit.llm.near_duplicates import near_duplicate_groups
from starkit.llm.periodic_runs import find_runs, periodic_runs, run_digests
from starkit.llm.quality import quality_verdicts
from starkit.llm.repeats import without_repeats
from starkit.llm.simhash_duplicates import anchors, fingerprint, linked_members, similar_fingerprint_groups
from starkit.llm.toxicity import toxicity_scores

LONG_ID = 2**60 + 1


# ------------------------------------------------------------------ conversations
def brute_edits(letters, faults):
    """The cheapest of all edits with at most one inserted turn before each turn
    and at the end; the alphabetically first of equally cheap ones."""
    roles = {"u": "user", "a": "assistant"}
    gaps = [("", ""), ("I", "u"), ("I", "a")]
    choices = []
    for letter, fault in zip(letters, faults):
        extra = 5 if fault == "t" else 0
        turn = [(2, "D", "")]
        if fault not in "bd":
            turn += [(extra, "K", letter)] + [(1 + extra, "R", r) for r in roles]
        choices += [[(5 if g else 0, g, r) for g, r in gaps], turn]
    choices.append([(5 if g else 0, g, r) for g, r in gaps])
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in product(*choices)
               if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in way)))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(11)
    for _ in range(300):
        n = rng.randrange(5)
        letters = "".join(rng.choice("suau?") for _ in range(n))
        faults = "".join(rng.choice("   tbd") for _ in range(n))
        assert cheapest_edits(letters, faults) == brute_edits(letters, faults), (letters, faults)


def test_a_long_conversation_takes_linear_work():
    cost, edits = cheapest_edits("ua" * 20_000 + "u", " " * 40_001)
    assert (cost, edits) == (2, "K" * 40_000 + "D")


def test_first_fault_of_a_turn():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", "so"), ("user", " \n")]
    assert turn_faults(turns) == ["", "duplicate", "", "blank", "truncated", "blank"]


def test_repaired_conversations(spark):
    rows = [(LONG_ID, 0, "user", "Why?"), (LONG_ID, 2, "user", "It is."), (LONG_ID, None, "system", "Be kind."),
            (LONG_ID, 2, "user", "It is."), (None, 0, None, None), (7, None, "assistant", "")]
    schema = "conv_id long, turn long, role string, text string"
    given = spark.createDataFrame(rows, schema).selectExpr("*", "text AS cost", "role AS turns")
    found = {r["conv_id"]: r for r in repaired_conversations(given, spark.createDataFrame([(7,), (8,), (8,)], "conv_id long"))
             .collect()}
    assert set(found) == {LONG_ID, None, 7, 8}
    long = found[LONG_ID]
    assert [tuple(t) for t in long["turns"]] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "It is.")]
    assert (long["cost"], long["audit"], long["gaps"], long["duplicate"], long["illegal"]) == (3, "KKRD", 1, 1, 2)
    assert [found[c]["audit"] for c in (None, 7, 8)] == ["D", "D", ""]
    assert tuple(found[8])[1:7] == (0, 0, 0, 0, 0, 0)
    assert repaired_conversations(spark.createDataFrame([], schema)).count() == 0


def test_edits_name_their_turns():
    assert edited([("tool", "x."), ("user", "y.")], "RIKI") == [("user", "x."), ("assistant", ""), ("user", "y."), ("assistant", "")]


# ------------------------------------------------------------------ periodic runs
def brute_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k - start + period >= max(min_length, 2 * period):
                    found.setdefault((start, k - start + period), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length", [2, 5, 12, 20])
def test_runs_are_those_of_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(400):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            if len(words) > 4:
                start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2)
                words = [w if k < start else words[(start + (k - start) % period) % len(words)] for k, w in enumerate(words)]
        assert find_runs(words, min_length) == brute_runs(words, min_length), words


def test_very_long_repetitive_texts():
    assert find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    blocks = [b"x"] * 300 + [b"y"]
    assert (0, 301 * 60, 301) in find_runs(blocks * 60)


def test_periodic_runs_of_documents(spark):
    chorus = "la " * 13
    rows = [(LONG_ID, f"so {chorus}end"), (None, chorus), (1, None), (2, ""), (2, ""), (3, "É x " * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS runs", "text AS collapsed")
    found = periodic_runs(docs)
    texts = sorted((str(r["doc_id"]), r["collapsed"], len(r["runs"])) for r in found.collect())
    assert texts == sorted([(str(LONG_ID), "so la end", 1), ("None", "la", 1), ("1", "", 0), ("2", "", 0), ("2", "", 0),
                            ("3", "É x", 1)])
    digest = {r["doc_id"]: r for r in run_digests(found).collect()}
    assert tuple(digest[3])[1:6] == (1, 0, 16, 2, 8000)
    assert tuple(digest[1])[1:6] == (0, None, None, None, None)


# ------------------------------------------------------------------ SimHash
def signed(word):
    return (word + 2**63) % 2**64 - 2**63


def test_close_fingerprints_share_an_anchor(spark):
    rng = random.Random(13)
    words = [0, 2**64 - 1, 2**63] + [rng.getrandbits(64) for _ in range(300)]
    close = [w ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2]))) for w in words]
    pairs = spark.createDataFrame([(signed(a), signed(b)) for a, b in zip(words, close)], "a long, b long")
    for a, b in pairs.select(anchors(pairs["a"]), anchors(pairs["b"])).collect():
        assert set(a) & set(b)
        assert len(a) == len(set(a)) <= 33


def components(words):
    """Groups of words linked by at most two different bits, by brute force."""
    group = {w: {w} for w in words}
    for a in words:
        for b in words:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group.update(dict.fromkeys(merged, merged))
    return group


def test_links_at_an_anchor_keep_groups_whole():
    rng = random.Random(3)
    words = list({sum(1 << b for b in rng.sample(range(24), rng.randrange(5))) for _ in range(200)})
    links = linked_members(np.array(words, np.int64))
    group = {w: {w} for w in words}
    for a, b in links:
        assert (a ^ b).bit_count() <= 2
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    wanted = components(words)
    assert all(group[w] == wanted[w] for w in words)
    assert len(links) == len(words) - len({min(g) for g in wanted.values()})


def test_similar_fingerprint_groups(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(400)]
    texts = [None, "", " \n", "One", "ONE"]
    for k in range(60):
        words = list(base)
        for _ in range(k % 6):
            words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(30)) for _ in range(40)]
    rows = [(LONG_ID + k, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "one")], "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS anchor")
    found = {r["doc_id"]: r for r in similar_fingerprint_groups(docs).collect()}
    prints = {i: fingerprint(t) % 2**64 for i, t in rows}
    groups = components(set(prints.values()))
    for i, word in prints.items():
        assert found[i]["fingerprint"] == signed(word)
        assert found[i]["component_id"] == min(j for j, other in prints.items() if other in groups[word])
    assert found[None]["component_id"] == LONG_ID + 3
    assert similar_fingerprint_groups(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(5000))
    whole = fingerprint(text)
    monkeypatch.setattr("starkit.llm.simhash_duplicates._SLICE", 100)
    assert fingerprint(text) == whole


# ------------------------------------------------------------------ ids
@pytest.mark.parametrize("operator", [
    lambda d, _: near_duplicate_groups(d), lambda d, _: identify_languages(d, d), lambda d, _: without_repeats(d),
    lambda d, _: find_contamination(d, d.select(d["lang"].alias("item_id"), "text")),
    lambda d, _: toxicity_scores(d, d.selectExpr("doc_id", "1 AS toxic")), lambda d, path: quality_verdicts(d, path),
    lambda d, _: periodic_runs(d), lambda d, _: similar_fingerprint_groups(d)])
def test_long_ids_stay_exact_beside_a_null(spark, tokenizer, operator):
    docs = spark.createDataFrame([(LONG_ID, "One text.", "en"), (None, "Another text.", "en")],
                                 "doc_id long, text string, lang string").coalesce(1)
    assert {r["doc_id"] for r in operator(docs, tokenizer).collect()} == {LONG_ID, None}
