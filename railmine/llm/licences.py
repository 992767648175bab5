"""Recognise licences in documents by the sentences they are made of.

A text is cut into sentences, without case and punctuation, and the known licence sentences are looked for among
them. A known sentence starts and ends where sentences of the text do, but may itself be cut, since notices have
colons and are wrapped in many ways. What remains is a short sequence of sentence identifiers. Rules name a licence for a
sequence; they are tried in order, longest first, and the sentences that one rule has used are not used again.
Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as they are written; case, punctuation and spacing don't matter.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        ' files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,'
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "apache-name": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");'],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3."],
    "gpl-redistribute": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        # The same after the name of any other program and a colon.
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "cc-by-nc4-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by4-name": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:"
    ],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorse": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.",
        "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense-notice": ["This is free and unencumbered software released into the public domain."],
    "cc0-notice": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software"
        " to the public domain worldwide."
    ],
    "boost-name": ["Distributed under the Boost Software License, Version 1.0."],
}
#: Licences and the sentences that make them up, in the order in which the rules are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-name", "apache-comply"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-name"]),
    ("CC-BY-4.0", ["cc-by4-name"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("Unlicense", ["unlicense-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("BSL-1.0", ["boost-name"]),
]
#: Other licences of the GNU family: name, kind and version. Their notices differ in these alone.
GNU = [
    ("GPL-2.0", "General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
for _name, _kind, _version in GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_kind} Public License as published by the Free Software Foundation"
    SENTENCES[f"{_name}-later"] = [f"{_terms}, either version {_version} of the License, or (at your option) any later version."]
    SENTENCES[f"{_name}-only"] = [f"{_terms}, version {_version}.", f"{_terms}, version {_version} of the License."]
    RULES += [(f"{_name}-or-later", [f"{_name}-later"]), (f"{_name}-only", [f"{_name}-only"])]
#: Creative Commons licences by the words of their full names.
for _name, _words in [("CC-BY-4.0", ""), ("CC-BY-NC-4.0", "-NonCommercial"), ("CC-BY-SA-4.0", "-ShareAlike"), ("CC-BY-NC-SA-4.0", "-NonCommercial-ShareAlike")]:
    SENTENCES[f"{_name}-full"] = [f"This work is licensed under a Creative Commons Attribution{_words} 4.0 International License."]
    RULES.append((_name, [f"{_name}-full"]))
#: Every licence can also be named by its identifier alone.
for _name in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"{_name}-spdx"] = [f"SPDX-License-Identifier: {_name}"]
    RULES.append((_name, [f"{_name}-spdx"]))
#: Names that differ from text to text: what stands around them, and the name that the known sentences have.
NAMES = [("neither the name of", "nor the names of its contributors", "the copyright holder"), ("neither the name of", "nor the names of any contributors", "the copyright holder")]
#: Only texts with one of these words, in lower case, are cut into sentences; every known sentence has one.
MARKS = "licen|permi|copyright|redistribut|unencumbered"
#: Sentences end with a line, or with a mark before white space. Lines are wrapped text if the next goes on in lower case.
#: White space has become single spaces and line feeds by then, which keeps the search linear.
_ENDS = r"(?<=[.;:!?])[ \n]|\n(?![a-z])"
#: Characters of a name at most.
_NAME = 200


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _plain_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def _lines(text: Column) -> Column:
    """``text`` with a single space or line feed for each run of white space."""
    return F.regexp_replace(F.regexp_replace(text, r"[^\S\n]++", " "), r" ?\n[ \n]*+", "\n")


def find_licences(
    docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: Sequence[tuple[str, list[str]]] = RULES, marks: str = MARKS
) -> DataFrame:
    """(doc_id, licences, sentences) for each row of ``docs(doc_id, text)``.

    ``sentences`` has the identifiers of the licence sentences in the order of the text, ``licences`` the names of
    the rules that match, sorted and without repeats. Null and empty texts have neither. Other columns are ignored.
    Callers can pass their own known ``sentences`` and ``rules``; ``marks`` is an expression that each sentence must hold.
    """
    known = {_plain_text(text): name for name, texts in sentences.items() for text in texts}
    names = F.create_map(*map(F.lit, chain.from_iterable(known.items())))
    # The longest first, so that a sentence isn't taken for another one that it starts with.
    form = "|".join(text.replace(" ", "[ |]") for text in sorted(known, key=len, reverse=True))
    pieces = F.filter(F.transform(F.split(_lines(F.col("text")), _ENDS), _plain), lambda s: s != "")
    joined = F.concat(F.lit("|"), F.array_join(pieces, "|"), F.lit("|"))
    for before, after, name in NAMES:
        around = [part.replace(" ", "[ |]") for part in (before, after)]
        joined = F.regexp_replace(joined, rf"{around[0]}[ |][^\n]{{1,{_NAME}}}?[ |]{around[1]}", f"{before} {name} nor the names of its contributors")
    found = F.when(F.lower("text").rlike(marks), F.regexp_extract_all(joined, F.lit(rf"(?<=\|)(?:{form})(?=\|)"), F.lit(0)))
    found = F.transform(found, lambda s: F.element_at(names, F.translate(s, "|", " ")))
    found = docs.select("doc_id", F.coalesce(found, F.expr("cast(array() as array<string>)")).alias("sentences"))
    # Each rule marks the sentences that it uses, so that later ones pass over them.
    steps = F.array(*[F.struct(F.lit("|" + "||".join(sequence) + "|").alias("form"), F.lit(name).alias("name")) for name, sequence in rules])
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("left"), F.slice("sentences", 1, 0).alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        left = F.replace(state["left"], rule["form"], F.lit("/"))
        return F.when(F.contains(state["left"], rule["form"]), F.struct(left.alias("left"), F.array_append(state["licences"], rule["name"]).alias("licences"))).otherwise(state)

    named = F.aggregate(steps, start, apply, lambda state: F.array_sort(F.array_distinct(state["licences"])))
    return found.select("doc_id", F.when(F.size("sentences") > 0, named).otherwise(F.col("sentences")).alias("licences"), "sentences")
