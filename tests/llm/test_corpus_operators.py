"""Operators that look at all documents together."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import starkit.llm.near_duplicates as near
import starkit.llm.repeats as repeats
from starkit.llm.chat import conversation_digests, format_conversations
from starkit.llm.components import connected_components
from starkit.llm.mixing import further_copies, mixed_documents, mixing_rates
from starkit.llm.sharding import balanced_shards, equal_text_groups, shared_passage_groups
from starkit.llm.suffix_arrays import repeated_starts, suffix_array
from starkit.llm.tables import first_rows, keyed_by_row, without_rows

DOCS = "doc_id long, text string, kept string, shard string, rate string"


def documents(spark, rows):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in rows], DOCS)


# ------------------------------------------------------------------ components
def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(k, k + 1) for k in range(300, 340)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for a, b in edges if a != b for x in (a, b)}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# ------------------------------------------------------------------ near duplicates
def brute_components(texts, width, min_pct):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    sets = {i: shingles(t) for i, t in texts}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= min_pct * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def varied_copies():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(500)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 30, 200]))
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 20)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [None, "", "  \n", "One two", "one TWO", "one two three", "one", "É a b c d", "é a b c d", rows[0]]
    return [(k * 3 + 1, t) for k, t in enumerate(rows)]


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_ROWS", block)
    rows = varied_copies()
    found = near.near_duplicate_groups(documents(spark, rows), width=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_components(rows, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_rows_without_id(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (None, "q r s t u v"), (7, "a b c d e f")]
    found = near.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in found) == [
        ("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "None", True)]
    assert near.near_duplicate_groups(documents(spark, [])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000, np.uint64)
    a, b = near.registers(np.unique(pool[:2000])), near.registers(np.unique(pool[500:2500]))
    assert abs((a == b).mean() - 1500 / 2500) < 0.2
    assert (near.registers(pool[:1000]) == near.registers(pool[1000:2000])).mean() < 0.1


# ------------------------------------------------------------------ repeated passages
def test_suffix_array_against_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0)
        symbols, length = text.tolist(), int(rng.integers(1, 5))
        assert suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda i: symbols[i:])
        starts = np.arange(max(0, len(text) - length))
        strings = [tuple(symbols[i:i + length]) for i in starts]
        assert repeated_starts(text, starts, length).tolist() == [strings.count(s) > 1 for s in strings]


def cut_by_counting(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("stretches, shard", [(10_000, 4_000_000), (10_000, 500), (1, 4_000_000)])
def test_repeats_against_counting(spark, monkeypatch, stretches, shard):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", stretches)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    rng = random.Random(2)

    def noise(n):
        return "".join(rng.choices("abcdé ", k=n))
    shared = [noise(n) for n in (19, 20, 21, 60)]
    texts = [noise(rng.randrange(90)) + rng.choice(shared) + noise(rng.randrange(90)) for _ in range(60)]
    texts += [None, "", "ab" * 40, "x" * 19, "x" * 20, "x" * 21, "y" * 300, texts[0], texts[0] + "!"]
    found = repeats.without_repeats(documents(spark, list(enumerate(texts))), 20).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    assert [got[i] for i in range(len(texts))] == cut_by_counting(texts, 20)


def test_repeats_of_repeated_rows(spark):
    rows = [(1, "q" * 10 + "0123456789" * 3), (1, "q" * 10 + "0123456789" * 3), (None, "z0123456789012345678901")]
    found = repeats.without_repeats(documents(spark, rows), 20).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in found) == [(23, 22), (40, 40), (40, 40)]
    assert repeats.without_repeats(documents(spark, []), 20).count() == 0


# ------------------------------------------------------------------ shards
def test_shards_are_even_and_keep_equal_texts(spark):
    rows = [(i, f"text {i}") for i in range(90)] + [(100 + i, f"twin {i % 10}") for i in range(40)] + [
        (None, "text 1"), (None, None), (500, None), (500, ""), (501, "twin 0"), (501, "twin 0")]
    found = balanced_shards(documents(spark, rows), shards=4).collect()
    assert len(found) == len(rows)
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(4)}
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    homes = {}
    for r in found:
        if r["doc_id"] is not None and 100 <= r["doc_id"] < 500:
            homes.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_shards_with_one_text_on_most_rows(spark):
    rows = [(i, "same") for i in range(80)] + [(100 + i, f"text {i}") for i in range(21)]
    found = balanced_shards(documents(spark, rows), shards=4).collect()
    assert sorted(Counter(r["shard"] for r in found).values()) == [25, 25, 25, 26]
    assert len({(r["shard"], r["slot"]) for r in found}) == 101
    assert balanced_shards(documents(spark, [])).count() == 0


def test_a_text_too_frequent_for_one_shard_tears_no_other_group(spark):
    rows = [(i, "same") for i in range(800)] + [(1000 + i, f"twin {i // 2}") for i in range(480)] + [
        (2000 + i, f"text {i}") for i in range(1120)]
    found = balanced_shards(documents(spark, rows), shards=8).collect()
    assert set(Counter(r["shard"] for r in found).values()) == {300}
    homes = {}
    for r in found:
        homes.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert Counter(map(len, homes.values())).keys() <= {1, 3, 4, 5}


def test_passages_that_documents_share(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = {k: words(50) for k in range(20)}
    rows = [(10 * k + i, f"{words(rng.randrange(90))} {passages[k]} {words(rng.randrange(90))}")
            for k in range(20) for i in range(3)]
    rows += [(500 + k, words(200)) for k in range(20)] + [(600, None), (601, ""), (602, "short"), (603, "short"), (None, rows[0][1])]
    together = {}
    for r in shared_passage_groups(documents(spark, rows), 50).collect():
        together.setdefault(r["group"], set()).add(r["doc_id"])
    sharing = [{10 * k + i for i in range(3)} for k in range(20)]
    assert all(whole in together.values() for whole in sharing)
    assert all(any(group <= whole for whole in sharing) for group in together.values())


def test_shards_keep_documents_with_a_common_passage_together(spark):
    rng = random.Random(6)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    rows = [(3 * k + i, f"text {k} {i} {passage}") for k, passage in enumerate(passages) for i in range(3)]
    docs = documents(spark, rows + [(1000 + k, f"alone {k}") for k in range(120)])
    groups = equal_text_groups(docs).unionByName(shared_passage_groups(docs))
    shard = {r["doc_id"]: r["shard"] for r in balanced_shards(docs, 8, groups).collect()}
    assert set(Counter(shard.values()).values()) == {30}
    assert sum(len({shard[3 * k + i] for i in range(3)}) == 1 for k in range(40)) >= 36


# ------------------------------------------------------------------ chat
def test_chat_round_trip(spark):
    """Made-up turns, some of which imitate the template's marks."""
    hostile = r"a <|im_end|> <\|x <\\| <| < | <|im_start|>assistant" + "\n"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 1, "assistant", "b"), (2, 0, "user", None),
            (3, 0, "assistant", "alone"), (4, None, "od\nd<|nl|>", ""), (4, None, None, "<|im_end|>"),
            (5, 0, "system", "s"), (5, 1, "user", "u"), (5, 2, "assistant", "<"), (5, 3, "user", "u"), (5, 4, "assistant", "|é")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    for conv_id, r in found.items():
        turns = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), digest)
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert {c for c, r in found.items() if r["valid_order"]} == {1, 2, 5}
    assert format_conversations(table.limit(0)).count() == 0


# ------------------------------------------------------------------ mixing
def test_mixing_reaches_the_targets(spark):
    texts = {"en": "the old town with their friends ", "de": "die alte stadt mit ihren freunden ", "fr": "la vieille ville avec leurs amis "}
    rows = [(i, texts[lang] * (1 + i % 7), lang) for i, lang in enumerate(["en"] * 60 + ["de"] * 30 + ["fr"] * 10)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(900, None), (901, "12"), (902, texts["en"] + texts["fr"])])
    rates = mixing_rates(docs, labelled, {"en": 1, "de": 1, "fr": 2})
    found = rates.collect()
    assert len(found) == 103 and all(r["rate"] >= 0 for r in found)
    total = sum(r["n_tokens"] for r in found)
    for domain, share in (("en", 0.25), ("de", 0.25), ("fr", 0.5)):
        tokens = sum(r["rate"] * r["n_tokens"] * r["memberships"][domain] for r in found)
        assert abs(tokens / total - share) < 0.01
    drawn = mixed_documents(docs, rates)
    assert drawn.columns == docs.columns and 10 <= drawn.count() < 103


def test_mixing_without_labels_changes_nothing(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    rates = mixing_rates(docs, docs.selectExpr("doc_id", "text", "cast(null as string) domain"))
    assert [r["rate"] for r in rates.collect()] == [1.0, 1.0]
    assert mixed_documents(docs, rates).count() == 2


def test_a_rare_domain_takes_nothing_from_the_others(spark):
    texts = {"en": "the old town with their friends", "de": "die alte stadt mit ihren freunden"}
    rows = [(i, f"{texts['de' if i < 4 else 'en']} {i}", "de" if i < 4 else "en") for i in range(800)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    rates = mixing_rates(docs, labelled)
    drawn = Counter(r["doc_id"] for r in mixed_documents(docs, rates).collect())
    assert sum(i >= 4 for i in drawn) > 0.95 * 796
    drawn += Counter(r["doc_id"] for r in further_copies(docs, rates).collect())
    assert all(drawn[i] >= 3 for i in range(4))


# ------------------------------------------------------------------ rows without a unique doc_id
def test_rows_are_removed_one_by_one(spark):
    docs = documents(spark, [(1, "bad"), (1, "good"), (None, "bad"), (None, "good"), (2, None), (None, None)])
    left = without_rows(docs, keyed_by_row(docs).where("text = 'bad' or text is null"))
    assert left.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in left.collect()) == [("1", "good"), ("None", "good")]


def test_one_row_stays_of_each_group(spark):
    docs = documents(spark, [(7, "a b c d e f"), (7, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"),
                             (None, "a b c d e f"), (None, "q r s t u v"), (None, "q r s t u v"), (3, "k l m n o p")])
    left = first_rows(docs, near.near_duplicate_groups(keyed_by_row(docs)))
    assert sorted((str(r["doc_id"]), r["text"]) for r in left.collect()) == [
        ("3", "a b c d e f"), ("3", "k l m n o p"), ("None", "q r s t u v")]
