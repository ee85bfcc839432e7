"""Finds license notices in texts by ordered signature rules.

A text is read as its lower-case words, so line breaks, comment signs and punctuation
inside a notice do not matter.  Each rule is a regular expression over the words, and is
tried only on texts that hold its keywords.  Rules have priorities: a finding that lies
inside another of higher or equal priority is dropped, so "gnu lesser general public
license" is not also reported as the general one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from keelson.llm.batches import WORD, add_columns

#: Phrases that are always looked for, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label: the license's name as a pattern over words, its SPDX identifier in words, and the
#: keywords of which a text with that name has one.
LICENSES = {
    "0bsd": ("(?:zero clause bsd|bsd zero clause)", "0bsd", "zero"),
    "afl": ("academic free license", r"afl \d \d", "academic"),
    "agpl": ("(?:gnu )?affero (?:general public license|gpl)", r"agpl \d \d(?: only| or later)?", "affero"),
    "apache": ("apache (?:software )?license", r"apache \d \d", "apache"),
    "apsl": ("apple public source license", r"apsl \d \d", "apple"),
    "artistic": ("(?:perl )?artistic license", r"artistic \d \d", "artistic"),
    "beerware": ("beer ?ware license", "beerware", "beer beerware"),
    "bsd": ("(?:[234] clause |new |modified |simplified |revised |original )?bsd(?: [234] clause)?(?: style)? license", r"bsd [1234] clause", "bsd"),
    "bsl": ("boost software license", "bsl 1 0", "boost"),
    "busl": ("business source license", "busl 1 1", "business"),
    "cc-by": ("creative commons attribution(?: \\d \\d)?(?: international| unported)?", r"cc by \d \d", "attribution"),
    "cc-by-nc": ("creative commons attribution non ?commercial", r"cc by nc \d \d", "attribution"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(?:ative)?s", r"cc by nc nd \d \d", "attribution"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike", r"cc by nc sa \d \d", "attribution"),
    "cc-by-nd": ("creative commons attribution no ?deriv(?:ative)?s", r"cc by nd \d \d", "attribution"),
    "cc-by-sa": ("creative commons attribution share ?alike", r"cc by sa \d \d", "attribution"),
    "cc0": ("(?:creative commons zero|cc0(?: 1 0)? universal|creative commons public domain dedication)", "cc0 1 0", "creative cc0"),
    "cddl": ("common development and distribution license", r"cddl \d \d", "development"),
    "cecill": ("cecill (?:free software )?license", r"cecill (?:\d \d|b|c)", "cecill"),
    "cpal": ("common public attribution license", "cpal 1 0", "attribution"),
    "cpl": ("common public license", "cpl 1 0", "common"),
    "ecl": ("educational community license", r"ecl \d \d", "educational"),
    "efl": ("eiffel forum license", r"efl \d \d", "eiffel"),
    "epl": ("eclipse public license", r"epl \d \d", "eclipse"),
    "eupl": ("european union public licen[cs]e", r"eupl \d \d", "european"),
    "gfdl": ("(?:gnu )?free documentation license", r"gfdl \d \d(?: only| or later)?", "documentation"),
    "gpl": ("(?:gnu )?(?:general public license|gpl)", r"gpl \d \d(?: only| or later)?", "general gpl"),
    "hpnd": ("historical permission notice and disclaimer", "hpnd", "historical"),
    "ijg": ("independent jpeg group license", "ijg", "jpeg"),
    "ipl": ("ibm public license", "ipl 1 0", "ibm"),
    "isc": ("isc license", "isc", "isc"),
    "lgpl": ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", r"lgpl \d \d(?: only| or later)?", "lesser library lgpl"),
    "lppl": ("latex project public license", r"lppl \d \d[a-c]?", "latex"),
    "mit": ("(?:mit|expat|x11)(?: style)? license", "mit", "mit expat x11"),
    "mpl": ("mozilla public license", r"mpl \d \d", "mozilla"),
    "ms-pl": ("microsoft public license", "ms pl", "microsoft"),
    "ms-rl": ("microsoft reciprocal license", "ms rl", "reciprocal"),
    "ncsa": ("(?:university of illinois ncsa|ncsa) open source license", "ncsa", "ncsa"),
    "npl": ("netscape public license", r"npl \d \d", "netscape"),
    "odbl": ("open (?:data commons open )?database license", "odbl 1 0", "database"),
    "ofl": ("(?:sil )?open font license", r"ofl \d \d", "font"),
    "openssl": ("openssl license", "openssl", "openssl"),
    "osl": ("open software license", r"osl \d \d", "open"),
    "php": ("php license", r"php \d \d+", "php"),
    "postgresql": ("postgresql licen[cs]e", "postgresql", "postgresql"),
    "psf": ("(?:python software foundation|psf) license", r"(?:psf|python) \d \d", "python psf"),
    "qpl": ("q public license", "qpl 1 0", "q"),
    "ruby": ("ruby license", "ruby", "ruby"),
    "sspl": ("server side public license", "sspl 1 0", "server"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "upl": ("universal permissive license", "upl 1 0", "permissive"),
    "vim": ("vim license", "vim", "vim"),
    "w3c": ("w3c software(?: notice and)? license", "w3c", "w3c"),
    "wtfpl": ("do what the fuck you want to public license", "wtfpl", "fuck"),
    "zlib": ("(?:zlib(?: libpng)?|libpng) license", "zlib", "zlib libpng"),
    "zpl": ("zope public license", r"zpl \d \d", "zope"),
}

_VERSION = r"(?: v(?:ersion)? ?\d+(?: \d+)*| \d \d)?"

#: How a notice may name a license: its own keywords, pattern around {name} or {id}, priority, score.
FORMS = [
    ("spdx", r"spdx license identifier {id}", 5, 1.0),
    ("licensed relicensed", r"(?:dual |re ?)?licensed under (?:the )?(?:terms of (?:the )?)?{name}" + _VERSION, 4, 0.95),
    ("distributed redistributed", r"(?:re)?distributed under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{name}" + _VERSION, 4, 0.95),
    ("released", r"released under (?:the )?(?:terms of (?:the )?)?{name}" + _VERSION, 4, 0.95),
    ("terms", r"under the terms of (?:the |version \d(?: \d)? of the )?{name}" + _VERSION, 3, 0.9),
    ("", r"{name}" + _VERSION, 2, 0.7),
]

#: Sentences of the licenses themselves: label, keyword, pattern, priority, score.
SENTENCES = [
    # Who may do what.
    ("afl", "academic", r"licensed under the academic free license version \d \d", 6, 1.0),
    ("apache", "apache", r"you may not use this file except in compliance with the license .{0,80}apache org licenses", 6, 1.0),
    ("apache", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", 6, 1.0),
    ("artistic", "artistic", r"the intent of this document is to state the conditions under which a package may be copied", 6, 1.0),
    ("beerware", "beer", r"you can buy me a beer in return", 6, 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted", 6, 1.0),
    ("bsl", "boost", r"boost software license version 1 0 august 17th 2003", 6, 1.0),
    ("bsl", "obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 6, 1.0),
    ("cc0", "waived", r"has waived all copyright and related or neighboring rights", 6, 0.95),
    ("gpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu general public license", 6, 1.0),
    ("agpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu affero general public license", 6, 1.0),
    ("lgpl", "gnu", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", 6, 1.0),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 6, 1.0),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software", 6, 1.0),
    ("mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public license", 6, 1.0),
    ("ofl", "font", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", 6, 1.0),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 6, 1.0),
    ("unlicense", "anyone", r"anyone is free to copy modify publish use compile sell or distribute this software", 6, 1.0),
    ("wtfpl", "want", r"you just do what the fuck you want to", 6, 1.0),
    ("zlib", "altered", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it", 6, 1.0),
    # On which conditions.
    ("apache", "recipients", r"you must give any other recipients of the work or derivative works a copy of this license", 5, 0.95),
    ("apache", "notices", r"you must cause any modified files to carry prominent notices stating that you changed the files", 5, 0.95),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", 5, 0.95),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer", 5, 0.95),
    ("bsd", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission", 5, 0.95),
    ("bsd", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 5, 0.95),
    ("gpl", "gnu", r"you should have received a copy of the gnu general public license along with", 5, 0.95),
    ("agpl", "gnu", r"you should have received a copy of the gnu affero general public license along with", 5, 0.95),
    ("lgpl", "gnu", r"you should have received a copy of the gnu (?:lesser|library) general public license along with", 5, 0.95),
    ("isc", "appear", r"provided that the above copyright notice and this permission notice appear in all copies", 5, 0.9),
    ("mit", "substantial", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 5, 0.95),
    ("mpl", "mpl", r"if a copy of the mpl was not distributed with this file you can obtain one at", 5, 0.95),
    ("ofl", "font", r"neither the font software nor any of its individual components in original or modified versions may be sold by itself", 5, 0.95),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented", 6, 1.0),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software", 5, 0.95),
    # Without which warranty.
    ("apache", "basis", r"distributed under the license is distributed on an as is basis without warranties or conditions of any kind", 4, 0.9),
    ("bsd", "holders", r"this software is provided by the copyright holders and contributors as is and any express or implied warranties", 4, 0.9),
    ("gpl", "hope", r"in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license", 4, 0.9),
    ("isc", "disclaims", r"the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness", 4, 0.9),
    ("mit", "noninfringement", r"the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement", 4, 0.9),
    ("zlib", "held", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", 4, 0.9),
    # Without a license of its own.
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)", 1, 0.6),
    ("proprietary", "unauthorized", r"unauthorized copying of this file via any medium is strictly prohibited", 3, 0.9),
    ("proprietary", "reserved", r"all rights reserved", 0, 0.3),
    ("public-domain", "domain", r"(?:released into|dedicated to|placed in|is in) the public domain", 3, 0.9),
]


class Rule(NamedTuple):
    label: str
    keywords: tuple[frozenset[bytes], ...]  # a text needs one of each set
    pattern: re.Pattern
    priority: int
    score: float


def signature_rules() -> list[Rule]:
    """All rules: every form of notice for every license, and the licenses' own sentences."""
    rules = list(SENTENCES)
    for label, (name, spdx, known_by) in LICENSES.items():
        for own, form, priority, score in FORMS:
            keywords = own if "{id}" in form else f"{own},{known_by}"
            rules.append((label, keywords, form.format(name=f"(?:{name})", id=spdx), priority, score))
    return [
        Rule(
            label,
            tuple(frozenset(k.encode().split()) for k in keywords.split(",") if k),
            re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()),
            priority,
            score,
        )
        for label, keywords, pattern, priority, score in rules
    ]


class Finding(NamedTuple):
    start: int  # in words, the end exclusive
    stop: int
    label: str
    priority: int
    score: float


def suppress(findings: list[Finding]) -> list[Finding]:
    """Drops each finding inside another that has a higher priority, or the same one and
    more words; of equal ones the first label in order stays."""
    kept: list[Finding] = []
    # In this order, whatever covers a finding comes before it.
    reached: dict[int, int] = {}  # by priority, the furthest end so far
    for f in sorted(findings, key=lambda f: (f.start, -f.stop, -f.priority, f.label)):
        if not any(p >= f.priority and stop >= f.stop for p, stop in reached.items()):
            kept.append(f)
        reached[f.priority] = max(f.stop, reached.get(f.priority, 0))
    return sorted(kept)


def scan(words: list[bytes], rules: list[Rule], keywords: frozenset[bytes]) -> list[Finding]:
    """The findings of the rules in a text's words; ``keywords`` are those of all rules."""
    held = keywords.intersection(words)
    present = [r for r in rules if not any(map(held.isdisjoint, r.keywords))] if held else []
    if not present:
        return []
    text, found = b" ".join(words), []
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    for rule in present:
        places = np.array([m.span() for m in rule.pattern.finditer(text)], np.int64).reshape(-1, 2)
        for start, last in np.searchsorted(spaces, places).tolist():
            found.append(Finding(start, last + 1, rule.label, rule.priority, rule.score))
    return suppress(found)


def places_of_phrases(words: list[bytes], phrases: dict[bytes, list[tuple[list[bytes], str]]]) -> list[tuple[int, str]]:
    """Where a phrase's words stand one after another; phrases are grouped by last word."""
    found = []
    for last, ending_so in phrases.items():
        at = -1
        for _ in range(words.count(last)):
            at = words.index(last, at + 1)
            for phrase, label in ending_so:
                start = at - len(phrase) + 1
                if start >= 0 and words[start : at + 1] == phrase:
                    found.append((start, label))
    return sorted(found)


def add_licenses(docs: DataFrame, text_col: str = "text", keep=None) -> DataFrame:
    """``docs`` with what its texts say of their license:

    ``n_words``; ``phrases`` (array of ``word, label``: every place of the plain
    ``PHRASES``, words from 0); ``notices`` (array of ``start, stop, label, score``: the
    findings of the rules that no other covers).  Null reads as a text without words.
    """

    def start():
        rules = signature_rules()
        keywords = frozenset().union(*(k for r in rules for k in r.keywords))
        phrases: dict[bytes, list] = {}
        for phrase, label in PHRASES.items():
            words = phrase.encode().split()
            phrases.setdefault(words[-1], []).append((words, label))
        words_of = re.compile(WORD).findall

        def compute(texts: list[bytes]) -> list:
            n_words, places, notices = [], [], []
            for text in texts:
                words = words_of(text.lower())
                n_words.append(len(words))
                places.append([{"word": at, "label": x} for at, x in places_of_phrases(words, phrases)])
                notices.append(
                    [{"start": f.start, "stop": f.stop, "label": f.label, "score": f.score} for f in scan(words, rules, keywords)]
                )
            return [n_words, places, notices]

        return compute

    fields = (
        "n_words long, phrases array<struct<word:long,label:string>>, "
        "notices array<struct<start:long,stop:long,label:string,score:double>>"
    )
    return add_columns(docs, text_col, fields, start, keep)
