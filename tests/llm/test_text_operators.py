"""Operators that judge each text on its own or against a benchmark."""

import random
import re
from collections import Counter

from starkit.llm.contamination import Passages, find_contamination, scan_text
from starkit.llm.languages import identify_languages
from starkit.llm.licences import LICENCE_NAMES, LICENCE_RULES, LICENCE_SENTENCES, recognised_licences
from starkit.llm.quality import quality_verdicts, repeated_trigram_words, text_statistics
from starkit.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, lang string, n_words string, kept string, score string"


def documents(spark, rows):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, lang, "x", "x", "x") for i, t, lang in rows], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# ------------------------------------------------------------------ quality
def prose(k):
    """Made-up prose: words of random syllables."""
    rng = random.Random(k)
    syllables = "ri ver sto ne win dow gar den let ter sil mor ning tra vel peo ple sim er ta lo mi".split()
    return " ".join("".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3]))) for _ in range(150)) + "."


def test_quality_separates_noise_from_prose(spark, tokenizer):
    rows = [(k, prose(k), "en") for k in range(60)]
    rows += [(100, " ".join("%%%$$$ ###" for _ in range(60)), "en"), (101, None, None), (102, "", "en"),
             (103, " | ".join(w.upper() + "!!" for w in prose(3).split()), "en"), (104, "one word " * 40_000, "en"),
             (0, prose(0), "en")]
    found = quality_verdicts(documents(spark, rows), tokenizer).collect()
    assert len(found) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[k] for k in range(60))
    assert not any(kept[k] for k in range(100, 105))


def test_quality_judges_a_rare_language_by_its_script(spark, tokenizer):
    """Made-up Polish, Greek, Hindi and Korean texts of shuffled everyday words."""
    words = {"pl": "wczoraj poszliśmy nad rzekę gdzie dzieci bawiły się z psem a potem wróciliśmy do domu na ciepłą kolację",
             "el": "χθες πήγαμε στο ποτάμι όπου τα παιδιά έπαιζαν με τον σκύλο και μετά γυρίσαμε σπίτι για φαγητό",
             "hi": "कल हम नदी के किनारे गए जहाँ बच्चे कुत्ते के साथ खेल रहे थे और फिर शाम को घर लौट आए",
             "ko": "어제 우리는 강가에 갔는데 아이들이 개와 함께 놀고 있었고 저녁에 집으로 돌아와 따뜻한 밥을 먹었다"}
    rows = [(k, prose(k), "en") for k in range(60)]
    for k, (lang, text) in enumerate(words.items()):
        shuffled = [w for seed in range(6) for w in random.Random(seed).sample(text.split(), len(text.split()))]
        rows.append((100 + k, " ".join(shuffled), lang))
    noise = random.Random(1)
    rows.append((200, " ".join("".join(noise.choices("#%$&|<>*~^=", k=3)) for _ in range(90)), "pl"))
    kept = {i: r["kept"] for i, r in by_id(quality_verdicts(documents(spark, rows), tokenizer)).items()}
    assert all(kept[100 + k] for k in range(len(words)))
    assert not kept[200]


def test_quality_of_an_empty_table(spark, tokenizer):
    assert quality_verdicts(documents(spark, []), tokenizer).count() == 0


def test_repeated_trigrams_against_counting():
    for text in ("a b c a b c", "a a a a", "a b c d", "x y z q x y z x y z", "", "a b"):
        words = text.encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        hit = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        assert repeated_trigram_words(words) == len(hit), text


def test_base_statistics_by_hand(tokenizer):
    text = "a b\n\na b\n \nc# $é\n"
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = text_statistics(text, tokenizer)[:5]
    assert (n_words, word_chars, n_symbols, n_dup_lines, n_repeat) == (7, 9, 2, 1, 0)


# ------------------------------------------------------------------ contamination
def hits_by_search(text, items, width=13):
    """Word positions of ``text`` inside windows of ``items``, by comparison."""
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        parts = cut(item)
        n = min(width, len(parts))
        for i in range(len(parts) - n + 1 if parts else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == parts[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_contamination_against_search(spark):
    question = " ".join(f"Word{i}" for i in range(20))
    items = [(1, question), (2, "Où est l'été?"), (3, None), (3, "short one"), (10, question.upper() + " more"), (5, "...")]
    texts = [question, "before, " + question.lower().replace(" ", "; ") + " after", " ".join(question.split()[:12]),
             "où est l été", "OÙ est l'été", None, "", "a short one and a short one", "shortone", question * 2,
             "é" * 5000 + " " + question]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(find_contamination(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), benchmark))
    for i, text in enumerate(texts):
        expected = hits_by_search(text, items)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == expected, text
    start, end = found[1]["spans"][0]
    assert texts[1][start:end] == question.lower().replace(" ", "; ")


def test_random_passages_against_search():
    """Made-up items and texts of few different words, so that tiles match at many places."""
    rng = random.Random(8)
    for width in (1, 2, 5, 13):
        items = [(str(i), " ".join(rng.choices("ab", k=rng.randrange(3 * width + 2)))) for i in range(4)]
        passages = Passages(items, width)
        for _ in range(40):
            text = " ".join(rng.choices("aabbc", k=rng.randrange(60)))
            if rng.random() < 0.5:
                text += " " + rng.choice(items)[1] + " c"
            n_words, runs, found, _ = scan_text(text, passages)
            n_hit = sum(runs[1::2]) - sum(runs[::2])
            assert (n_words, n_hit, found) == hits_by_search(text, items, width), (text, items)


def test_contamination_in_several_blocks(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(15))) for i in range(6)]
    docs = documents(spark, [(i, f"x {t} y", None) for i, t in items] + [(9, items[0][1] + " " + items[5][1], None)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, find_contamination(docs, benchmark).collect()))
    assert sorted(map(tuple, find_contamination(docs, benchmark, automaton_bytes=200).collect())) == whole
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


# ------------------------------------------------------------------ languages
SENTENCES = {"en": "the weather was nice and they walked through the old town with their friends",
             "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt",
             "el": "ο καιρός ήταν καλός και περπάτησαν στην παλιά πόλη με τους φίλους τους"}


def test_languages_of_whole_and_mixed_texts(spark):
    labelled = [(i, SENTENCES[lang], lang) for i, lang in enumerate(list(SENTENCES) * 3)] + [(99, "x", None)]
    mixed = f"{SENTENCES['en']}. {SENTENCES['de']} {SENTENCES['de']}"
    rows = [(0, "They walked through the town", None), (1, "Sie gingen durch die Stadt", None), (2, "φίλους", None),
            (3, None, None), (4, "12 + 3 = ?!", None), (5, mixed, None), (6, "", None), (6, "the old town", None)]
    found = identify_languages(documents(spark, rows), documents(spark, labelled)).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == [
        (0, "en"), (1, "de"), (2, "el"), (3, "und"), (4, "und"), (5, "de"), (6, "en"), (6, "und")]
    spans = next(r["spans"] for r in found if r["doc_id"] == 5)
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert mixed[spans[1]["start"]:].startswith("das")
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_without_labels(spark):
    docs = documents(spark, [(1, "some text", None)])
    assert [r["lang_pred"] for r in identify_languages(docs, docs).collect()] == ["und"]


# ------------------------------------------------------------------ licences
def test_licences_by_sentence_rules(spark):
    bsd = "\n".join(LICENCE_SENTENCES[k] for k in ("grant-bsd", "source-bsd", "binary-bsd", "name-bsd"))
    mit = ("Copyright (c) 2001 Somebody\n\n" + LICENCE_SENTENCES["grant-mit"].replace("restriction, ", "restriction,\n")
           + "\n\n" + LICENCE_SENTENCES["notice-mit"])
    cases = {1: (mit, ["MIT"]), 2: (bsd, ["BSD-3-Clause"]),
             3: (bsd.replace(LICENCE_SENTENCES["name-bsd"], ""), ["BSD-2-Clause"]),
             4: ("no stop\nReleased under the MIT License\nmore", ["MIT"]), 5: ("I like the MIT License.", []),
             6: ("Text. Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
             7: (None, []), 8: ("", []), 9: (LICENCE_SENTENCES["notice-mit"], [])}
    found = by_id(recognised_licences(documents(spark, [(i, t, None) for i, (t, _) in cases.items()])))
    assert {i: r["licences"] for i, r in found.items()} == {i: want for i, (_, want) in cases.items()}
    assert found[5]["n_unknown"] == 1


def test_every_licence_is_found_in_its_own_text(spark):
    cases = [(" ".join(LICENCE_SENTENCES[part] for part in parts), licence)
             for licence, parts in LICENCE_RULES if parts[0] in LICENCE_SENTENCES]
    cases += [(f"Licensed under the {name}.", licence) for name, licence in LICENCE_NAMES.items()]
    assert {licence for _, licence in cases} == {licence for licence, _ in LICENCE_RULES}
    cases += [("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
               "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
               "or\n# (at your option) any later version.", "GPL-3.0-or-later"),
              ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of "
               "the MPL was not distributed with this\n * file, You can obtain one. */", "MPL-2.0")]
    found = by_id(recognised_licences(documents(spark, [(i, t, None) for i, (t, _) in enumerate(cases)])))
    assert [(t, found[i]["licences"]) for i, (t, _) in enumerate(cases)] == [(t, [licence]) for t, licence in cases]


def test_licences_with_names_filled_in(spark):
    """Organisations and programs in these notices are made up."""
    bsd = [LICENCE_SENTENCES[k] for k in ("grant-bsd", "source-bsd", "binary-bsd")]
    use = "may be used to endorse or promote products derived from this software without specific prior written permission."
    free = "you can redistribute it and/or modify it under the terms of the GNU"
    cases = [
        (" ".join([*bsd, f"Neither the name of Example Org. nor the names of its contributors {use}"]), "BSD-3-Clause"),
        ("\n * ".join([*bsd, f"3. Neither the name of the Example, Inc. nor the names of any contributors {use}"]), "BSD-3-Clause"),
        (" ".join([*bsd, f"The name of the author {use.replace('may', 'may not')}"]), "BSD-3-Clause"),
        (f"This library is free software; {free} Lesser General\nPublic License as published by the Free Software "
         "Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", "LGPL-2.1-or-later"),
        (f"Samplecalc is free software: {free} General Public License as published by the Free Software Foundation, either "
         "version 3 of the License, or (at your option) any later version.", "GPL-3.0-or-later"),
        (f"This program is free software: {free} Affero General Public License as published by the Free Software Foundation, "
         "either version 3 of the License, or (at your option) any later version.", "AGPL-3.0-or-later")]
    found = by_id(recognised_licences(documents(spark, [(i, t, None) for i, (t, _) in enumerate(cases)])))
    assert [found[i]["licences"] for i in range(len(cases))] == [[licence] for _, licence in cases]


# ------------------------------------------------------------------ toxicity
def test_toxicity_learns_a_pair_of_words(spark):
    """Made-up labels: only "grumble" next to "zorp" is toxic, neither alone."""
    filler = ["river", "stone", "garden", "letter", "winter"]
    texts = [f"{filler[i % 5]} {filler[i // 5 % 5]} " + ("grumble " if i & 1 else "") + ("zorp" if i & 2 else "")
             for i in range(400)]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)] + [(900, None, None), (901, "", None)])
    labels = spark.createDataFrame([(i, int(i & 3 == 3)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    found = by_id(toxicity_scores(docs, labels))
    assert len(found) == 402
    assert all(found[i]["predicted"] == int(i & 3 == 3) for i in range(300, 400))
    assert found[900]["score"] == found[901]["score"] < 0.5


def test_toxicity_finds_a_pair_among_many_words(spark):
    """Made-up labels over a large vocabulary: a text is toxic if it has both or
    neither of two words, so that neither word tells anything by itself."""
    rng = random.Random(6)
    texts, toxic = [], []
    for _ in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join([*(f"{rng.randrange(20_000):05d}" for _ in range(15)), *["zorp"] * a, *["grumble"] * b]))
        toxic.append(int(a == b))
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(2400)], "doc_id long, toxic int")
    found = by_id(toxicity_scores(docs, labels))
    assert sum(found[i]["predicted"] == toxic[i] for i in range(2400, 3000)) > 0.8 * 600


def test_toxicity_without_labels(spark):
    docs = documents(spark, [(1, "text", None)])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity_scores(docs, labels).collect()] == [0.5]
