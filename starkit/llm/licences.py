"""Recognises licences by their sentences, not by similarity of whole texts.

Sentences are normalised and looked up among known licence sentences.  The
sequence of identifiers found in a document is then matched against ordered
rules: a rule names the sentences that a licence consists of, in their order,
and takes them away before later, more general rules are tried.  Everything is
built from Spark's own expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that a licence notice may give, with their SPDX identifiers.
LICENCE_NAMES = {
    "MIT License": "MIT",
    "MIT Licence": "MIT",
    "MIT": "MIT",
    "ISC License": "ISC",
    "Apache License, Version 2.0": "Apache-2.0",
    "Apache License 2.0": "Apache-2.0",
    "Apache 2.0 License": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Mozilla Public License, version 2.0": "MPL-2.0",
    "Mozilla Public License 2.0": "MPL-2.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU General Public License v2.0": "GPL-2.0",
    "GNU General Public License v3.0": "GPL-3.0",
    "GPLv2": "GPL-2.0",
    "GPLv3": "GPL-3.0",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "GNU Affero General Public License, version 3": "AGPL-3.0",
    "GNU Free Documentation License, Version 1.3": "GFDL-1.3",
}
# Creative Commons licences come in every combination of these.
_CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _terms, _name in _CC_TERMS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        for _form in (f"CC {_terms} {_version}", f"CC {_terms} {_version} License",
                      f"Creative Commons {_name} {_version} License",
                      f"Creative Commons {_name} {_version} International License",
                      f"Creative Commons {_name} {_version} Unported License"):
            LICENCE_NAMES[_form] = f"CC-{_terms}-{_version}"

# Words before the name in a notice.
_NOTICE = (r"^(this \w+ is |it is |all \w+ is )?(dual )?(licensed|licenced|released|distributed|published|"
           r"available|made available|free software released) under (the terms of )?(the |an |a )?")

# Sentences of licence texts and headers, by identifier.  Each is one piece
# between two sentence ends.
LICENCE_SENTENCES = {
    "reserved": "All rights reserved.",
    "grant-mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "notice-mit": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "grant-isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "grant-bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "source-bsd": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "binary-bsd": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "name-bsd": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission.",
    "grant-apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                    "except in compliance with the License.",
    "grant-gpl2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the "
                  "License, or (at your option) any later version.",
    "free-gpl3": "This program is free software:",
    "grant-gpl3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version.",
    "grant-lgpl21": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                    "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                    "the License, or (at your option) any later version.",
    "grant-lgpl3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version.",
    "grant-agpl3": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version.",
    "grant-boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                   "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                   "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                   "following:",
    "grant-zlib": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "grant-mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "grant-unlicense": "This is free and unencumbered software released into the public domain.",
}

# Places where licence sentences are filled in or worded freely, as patterns over
# normalised sentences, and the wording that stands for all of them.
VARIABLE_PARTS = (
    (r"^neither the names? of .{1,200}? (?:n?or) the names? of (?:(?:its|their|any|the|other) )*contributors may",
     "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^(?:the names? of .{1,200}?) may not be used to endorse or promote products derived from this software "
     r"without (?:specific )?prior written permission$",
     "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission"),
    (r"^(?:this|the) (?:program|library|software|package|file)|^\w{1,40}(?= is free software)", "this program"),
    (r"(?<=published by )the free software foundation inc", "the free software foundation"),
)

# Licences and the sentences they consist of, the more demanding rules first.
LICENCE_RULES = (
    ("BSD-3-Clause", ("grant-bsd", "source-bsd", "binary-bsd", "name-bsd")),
    ("BSD-2-Clause", ("grant-bsd", "source-bsd", "binary-bsd")),
    ("MIT", ("grant-mit", "notice-mit")),
    ("ISC", ("grant-isc",)),
    ("Apache-2.0", ("grant-apache",)),
    ("GPL-2.0-or-later", ("grant-gpl2",)),
    ("GPL-3.0-or-later", ("free-gpl3", "grant-gpl3")),
    ("LGPL-2.1-or-later", ("grant-lgpl21",)),
    ("LGPL-3.0-or-later", ("free-gpl3", "grant-lgpl3")),
    ("AGPL-3.0-or-later", ("free-gpl3", "grant-agpl3")),
    ("BSL-1.0", ("grant-boost",)),
    ("Zlib", ("grant-zlib",)),
    ("MPL-2.0", ("grant-mpl",)),
    ("Unlicense", ("grant-unlicense",)),
    *((licence, (licence,)) for licence in dict.fromkeys(LICENCE_NAMES.values())),
    ("all-rights-reserved", ("reserved",)),
)

# Only sentences with one of these are looked at more closely.  The first letter
# may be a capital, or all of them.
CUES = ("licens", "licenc", "rights reserved", "permission", "redistribut", "copyright notice",
        "public domain", "free software", "source code form")
# The stops in "v. 2.0" and "Example Inc. nor" end no sentence.
_SENTENCE_END = (r"(?<=[.:!?])(?!(?<=\b[vV]\.)\s+\d|(?<=\b(?:Inc|Ltd|Co|Corp|Org|Univ|Dept)\.)\s+[a-z])\s+"
                 r"|\n\s*\n")


def _has_cue(text: Column) -> Column:
    forms = [form for cue in CUES for form in (cue[1:], cue.upper())]
    return reduce(or_, [text.contains(form) for form in forms])


def _plain(text: str) -> str:
    plain = re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()
    return reduce(lambda t, part: re.sub(*part, t), VARIABLE_PARTS, plain)


def _normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces and the usual wording of
    variable parts; list numbers go."""
    plain = F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " ")), r"^(\d|[a-c]) ", "")
    return reduce(lambda text, part: F.regexp_replace(text, *part), VARIABLE_PARTS, plain)


def _known() -> Column:
    """Identifiers by normalised sentence, or by the name in a notice."""
    table = {_plain(name): licence for name, licence in LICENCE_NAMES.items()}
    table |= {_plain(sentence): identifier for identifier, sentence in LICENCE_SENTENCES.items()}
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])


def recognised_licences(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``licences`` (sorted SPDX identifiers, or
    all-rights-reserved), ``sentences`` (identifiers of the licence sentences,
    in order) and ``n_unknown``, how many other sentences speak of a licence.

    A licence named in a notice counts only if the sentence is a notice.  A
    sentence may be wrapped over lines, or stand on a line of its own in text
    without full stops.  ``docs`` needs doc_id and text; other columns are
    ignored.  Null and empty texts have no licences.
    """
    known, names = F.col("known"), [*dict.fromkeys(LICENCE_NAMES.values())]

    def identifier(sentence: Column) -> Column:
        plain = _normalised(sentence)
        named = F.try_element_at(known, F.regexp_replace(plain, _NOTICE, ""))
        return F.coalesce(F.try_element_at(known, F.when(~plain.isin(*map(_plain, LICENCE_NAMES)), plain)),
                          F.when(plain.rlike(_NOTICE) & named.isin(*names), named), F.lit("?"))

    def cued(parts: Column) -> Column:
        return F.filter(parts, _has_cue)

    def identifiers(sentence: Column) -> Column:
        whole = identifier(sentence)
        return F.when((whole != "?") | ~sentence.contains("\n"), F.array(whole)).otherwise(
            F.transform(cued(F.split(sentence, "\n")), identifier))
    found = (docs.select("doc_id", F.when(_has_cue(F.col("text")), cued(F.split("text", _SENTENCE_END))).alias("cued"),
                         _known().alias("known"))
             .select("doc_id", F.coalesce(F.flatten(F.transform("cued", identifiers)), F.array().cast("array<string>"))
                     .alias("all")))
    sentences = F.filter("all", lambda s: s != "?")
    # <a><b> with anything between them; a match is taken out of the sequence.
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"),
                               F.lit("(?:<[^>]*>)*?".join(f"<{s}>" for s in parts)).alias("pattern"))
                      for licence, parts in LICENCE_RULES])
    start = F.struct(F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">")).alias("left"),
                     F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        return F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit("")).alias("left"),
            F.when(F.regexp_like(state["left"], rule["pattern"]), F.array_append(state["licences"], rule["licence"]))
            .otherwise(state["licences"]).alias("licences"))
    return (found.select("doc_id", sentences.alias("sentences"),
                         (F.size("all") - F.size(sentences)).cast("long").alias("n_unknown"))
            .select("doc_id", F.when(F.size("sentences") == 0, F.array().cast("array<string>"))
                    .otherwise(F.array_sort(F.aggregate(rules, start, apply)["licences"])).alias("licences"),
                    "sentences", "n_unknown"))
