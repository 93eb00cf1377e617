"""Licences in texts, recognised sentence by sentence.

Sentences are normalised, so that comment signs, line breaks, punctuation and
ways to say "licensed under" make no difference, and looked up among known
licence sentences.  The identifiers found in a document, in order, are then
matched against rules: a licence is a sequence of certain sentences, and the
longest rule that fits wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifier of each known sentence, as published with the licences.
SENTENCES = {
    "mit-name": ["under the MIT License"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
        'to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "bsd-name-3": ["under the BSD 3-Clause License", "under the 3-Clause BSD License"],
    "bsd-name-2": ["under the BSD 2-Clause License", "under the 2-Clause BSD License"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."],
    "apache-name-2.0": ["under the Apache License, Version 2.0", "under the Apache License 2.0",
                        'under the Apache License, Version 2.0 (the "License")'],
    "apache-compliance": ["you may not use this file except in compliance with the License."],
    "mpl-name-2.0": ["under the Mozilla Public License, v. 2.0", "under the Mozilla Public License, version 2.0",
                     "under the Mozilla Public License 2.0",
                     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{f"{short}-name-{version}{later}": [
        f"under the {name} {infix}{version}{number}{ending}" for infix in ("", "version ", "v") for number in ("", ".0")]
       for short, name, versions in (("gpl", "GNU General Public License", "123"),
                                     ("lgpl", "GNU Lesser General Public License", "3"),
                                     ("agpl", "GNU Affero General Public License", "3"))
       for version in versions
       for later, ending in (("", ""), ("+", " or later"), ("+", " or any later version"))},
    "gpl-free": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "gpl-free-2": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."],
    **{f"cc-{parts}-{version}": [f"under CC {parts} {version}", f"under the CC {parts} {version} License",
                                 f"under a Creative Commons {spelt} {version} International License",
                                 f"under Creative Commons {spelt} {version}"]
       for parts, spelt in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                            ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
       for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "cc0-name": ["under CC0 1.0", "under CC0"],
}

# The sentences of a licence in their order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-name-3"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-name-2"]),
    ("Apache-2.0", ["apache-name-2.0", "apache-compliance"]),
    ("Apache-2.0", ["apache-name-2.0"]),
    ("MPL-2.0", ["mpl-name-2.0"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-free-2"]),
    *[(f"{short.upper()}-{version}.0-{suffix}", [f"{short}-name-{version}{later}"])
      for short, versions in (("gpl", "123"), ("lgpl", "3"), ("agpl", "3")) for version in versions
      for later, suffix in (("", "only"), ("+", "or-later"))],
    *[(name.upper(), [name]) for name in SENTENCES if name.startswith("cc-")],
    ("CC0-1.0", ["cc0-name"]),
]

# Every known sentence holds one of these, each within a word, so that line breaks cannot hide it.
HINTS = ("licen", "permission", "redistribut", "cc0", "commons")
SHORT_HINT = re.compile(r"cc(?![^\W_])")
FRAGMENT = re.compile(r"(?:[^.!?:;\n]|[.!?:;](?!\s|$))+")
# Ways to name a licence that all mean "under".
OPENING = re.compile(r"^(?:(?:this|the) \w+(?: \w+)? (?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|available|"
                     r"made available|provided) under ")
NOT_WORD = re.compile(r"[\W_]+")
# The clause on names holds that of an organisation, of up to 30 words; until the clause goes on, all may belong to it.
NAMED = re.compile(r"^neither the name of (?:\w+ ){1,30}?nor the names of\b")
NAME_OPEN = re.compile(r"neither the name of(?: \w+){0,33}")


def normalise(sentence: str) -> str:
    """Words in lower case with single spaces, common openings reduced to "under", any organisation's name to one."""
    words = OPENING.sub("under ", NOT_WORD.sub(" ", sentence.lower()).strip())
    return NAMED.sub("neither the name of the copyright holder nor the names of", words)


KNOWN = {normalise(text): name for name, texts in SENTENCES.items() for text in texts}
IN_ORDER = sorted(KNOWN)
LONGEST_FIRST = sorted(RULES, key=lambda rule: -len(rule[1]))


def goes_on(start: str) -> bool:
    """Whether a known sentence starts with these words and is longer."""
    if NAME_OPEN.fullmatch(start) and " nor the names of" not in start:
        return True
    at = bisect_left(IN_ORDER, start + " ")
    return at < len(IN_ORDER) and IN_ORDER[at].startswith(start + " ")


def known_sentences(text: str) -> Iterator[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences, in order.

    Sentences end at punctuation or line ends, but go on while a known one does.
    """
    fragments = [(m.start(), m.end()) for m in FRAGMENT.finditer(text)]
    at = 0
    while at < len(fragments):
        start, found, upto = fragments[at][0], None, at
        for end in range(at, len(fragments)):
            words = normalise(text[start:fragments[end][1]])
            if words in KNOWN:
                found, upto = (KNOWN[words], start, fragments[end][1]), end
            if not words or not goes_on(words) and not goes_on(OPENING.sub("under ", words + " ").strip()):
                break
        if found:
            yield found
        at = upto + 1


def find_licenses(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) in code points, in order."""
    lowered = text.lower()
    if not any(hint in lowered for hint in HINTS) and not SHORT_HINT.search(lowered):
        return []
    sentences, found, at = list(known_sentences(text)), [], 0
    names = [name for name, _, _ in sentences]
    while at < len(names):
        for licence, rule in LONGEST_FIRST:
            if names[at:at + len(rule)] == rule:
                found.append((licence, sentences[at][1], sentences[at + len(rule) - 1][2]))
                at += len(rule)
                break
        else:
            at += 1  # a sentence that makes no licence on its own
    return found


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, licenses) per document, with an array of (license, start, end).

    NULL and empty texts have no licences.  Repeated rows are scanned each on its
    own.  An empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("license", "start", "end"), item)) for item in find_licenses(text.as_py())]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "licenses"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind_of_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind_of_id}, licenses array<struct<license: string, start: int, end: int>>")
