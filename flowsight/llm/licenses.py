"""License scans with ordered signature rules behind a keyword prefilter.

Every license has a name pattern, and sentence patterns around the names give signatures; sentences of the notices
themselves give further ones. A text is only searched near words that some signature needs. A find that lies within
another one of higher priority, or within a longer one of the same, is dropped. White space, also with the comment
marks of source code after a line break, counts as one space.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsight.llm import words as W
from flowsight.llm.storage import arrow_column, shared

#: Phrases whose words, standing one after another, always give a label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_V = r",?[ ]?(?:v|version )?"
#: Label, keyword that must begin a word nearby ("gpl" begins "gplv3"), and pattern of the name. Names are matched
#: in lower case.
LICENSES = [
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"mit-0|mit no attribution"),
    ("apache-1", "apache", rf"apache(?: software)?(?: license)?{_V}1(?:\.[01])?"),
    ("apache-2", "apache", rf"apache(?: software)?(?: license)?{_V}2(?:\.0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd[- ]2[- ]clause|2[- ]clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:bsd[- ]3[- ]clause|3[- ]clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd[- ]4[- ]clause|4[- ]clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("gpl-1", "gnu", rf"gnu (?:general public license|gpl){_V}1(?:\.0)?"),
    ("gpl-2", "gnu", rf"gnu (?:general public license|gpl){_V}2(?:\.0)?"),
    ("gpl-3", "gnu", rf"gnu (?:general public license|gpl){_V}3(?:\.0)?"),
    ("gpl", "gnu", r"gnu (?:general public license|gpl)"),
    ("gpl-2", "gpl", r"gpl[- ]?v?2(?:\.0)?"),
    ("gpl-3", "gpl", r"gpl[- ]?v?3(?:\.0)?"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public license{_V}2\.1"),
    ("lgpl-3", "lesser", rf"gnu lesser general public license{_V}3(?:\.0)?"),
    ("lgpl", "lesser", r"gnu lesser general public license"),
    ("lgpl", "lgpl", r"lgpl(?:[- ]?v?[23](?:\.[01])?)?"),
    ("agpl-3", "affero", rf"gnu affero general public license(?:{_V}3(?:\.0)?)?"),
    ("agpl-3", "agpl", r"agpl(?:[- ]?v?3(?:\.0)?)?"),
    ("gfdl", "gnu", r"gnu free documentation license"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V}1\.1"),
    ("mpl-2", "mozilla", rf"mozilla public license(?:{_V}2(?:\.0)?)?"),
    ("mpl-2", "mpl", r"mpl[- ]?v?2(?:\.0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{_V}1(?:\.0)?"),
    ("epl-2", "eclipse", rf"eclipse public license(?:{_V}2(?:\.0)?)?"),
    ("cddl", "cddl", r"cddl(?:[- ]?1\.[01])?"),
    ("cddl", "distribution", r"common development and distribution license"),
    ("eupl", "eupl", r"eupl(?:[- ]?v?1\.[12])?"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("artistic-2", "artistic", rf"artistic license(?:{_V}2(?:\.0)?)?"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib"),
    ("boost", "boost", r"boost software license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "sil", r"sil open font license"),
    ("odbl", "database", r"open database license"),
    ("psf", "python", r"python software foundation license"),
    ("cc0", "cc0", r"cc0(?: 1\.0)?"),
    ("cc-by-nc-nd", "cc", r"cc[- ]by-nc-nd(?:[- ][1-4]\.0)?"),
    ("cc-by-nc-sa", "cc", r"cc[- ]by-nc-sa(?:[- ][1-4]\.0)?"),
    ("cc-by-nc", "cc", r"cc[- ]by-nc(?:[- ][1-4]\.0)?"),
    ("cc-by-nd", "cc", r"cc[- ]by-nd(?:[- ][1-4]\.0)?"),
    ("cc-by-sa", "cc", r"cc[- ]by-sa(?:[- ][1-4]\.0)?"),
    ("cc-by", "cc", r"cc[- ]by(?:[- ][1-4]\.0)?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution[- ]non-?commercial[- ]share-?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution[- ]non-?commercial"),
    ("cc-by-sa", "creative", r"creative commons attribution[- ]share-?alike"),
    ("cc-by", "creative", r"creative commons attribution"),
]
_GAP = r"(?:the |a |an )?(?:terms of )?(?:the )?"
#: Sentences around a name, with priority and confidence; higher priorities win over overlapping finds.
SENTENCES = [
    (r"spdx-license-identifier: ?{name}", 50, 1.0),
    (rf"(?:licensed|released|distributed|published|available|provided) under {_GAP}{{name}}(?: licen[cs]e)?", 40, 0.95),
    (rf"under {_GAP}{{name}}(?: licen[cs]e)?", 32, 0.8),
    (rf"licen[cs]e: ?{_GAP}{{name}}(?: licen[cs]e)?", 35, 0.9),
    (rf"(?:subject to|governed by|covered by) {_GAP}{{name}}(?: licen[cs]e)?", 30, 0.85),
    (r"{name} licen[cs]e(?:d)?", 20, 0.7),
]
_GNU = r"under the terms of the gnu {0} as published by the free software foundation.{{0,60}}?version {1}"
#: Sentences of notices: label, keyword, pattern, priority, confidence.
NOTICES = [
    ("gpl-2", "gnu", _GNU.format("general public license", r"2(?!\.?[0-9])"), 50, 1.0),
    ("gpl-3", "gnu", _GNU.format("general public license", r"3(?!\.?[0-9])"), 50, 1.0),
    ("lgpl-2", "gnu", _GNU.format("library general public license", "2"), 50, 1.0),
    ("lgpl-2.1", "gnu", _GNU.format("lesser general public license", r"2\.1"), 50, 1.0),
    ("lgpl-3", "gnu", _GNU.format("lesser general public license", r"3(?!\.?[0-9])"), 50, 1.0),
    ("agpl-3", "gnu", _GNU.format("affero general public license", r"3(?!\.?[0-9])"), 50, 1.0),
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license\. you may obtain a copy of the "
                               r"license at:? <?https?://www\.apache\.org/licenses/license-2\.0", 50, 1.0),
    ("apache-2", "apache", r"apache\.org/licenses/license-2\.0", 45, 0.9),
    ("mit", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy", 45, 0.95),
    ("mit", "substantial", r"shall be included in all copies or substantial portions of the software", 45, 0.9),
    ("mit", "opensource", r"opensource\.org/licenses?/mit(?![a-z0-9-])", 45, 0.9),
    ("x11", "advertising", r"except as contained in this notice, the names? of .{1,120}? shall not be used in advertising", 45, 0.9),
    ("isc", "permission", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 45, 0.95),
    ("0bsd", "permission", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee "
                           r"is hereby granted\.", 46, 0.95),
    ("bsd-3-clause", "redistribution", r"redistribution and use in source and binary forms[^.]{0,80}permitted", 30, 0.8),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice", 45, 0.85),
    ("bsd-3-clause", "endorse", r"names? of .{1,160}? may (?:not )?be used to endorse or promote products derived from this software", 45, 0.95),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display", 45, 0.95),
    ("mpl-2", "mozilla", r"subject to the terms of the mozilla public license, v\. 2\.0", 50, 1.0),
    ("mpl-1.1", "mozilla", r"contents of this file are subject to the mozilla public license version 1\.1", 50, 1.0),
    ("epl-1", "eclipse", r"made available under the terms of the eclipse public license v?1\.0", 50, 1.0),
    ("epl-2", "eclipse", r"made available under the terms of the eclipse public license v?(?:\. )?2\.0", 50, 1.0),
    ("cddl", "distribution", r"subject to the terms of the common development and distribution license", 50, 1.0),
    ("gfdl", "documentation", r"modify this document under the terms of the gnu free documentation license", 50, 1.0),
    ("zlib", "altered", r"altered source versions must be plainly marked as such", 45, 0.95),
    ("boost", "boost", r"distributed under the boost software license, version 1\.0", 50, 1.0),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 50, 1.0),
    ("wtfpl", "want", r"do what the fuck you want to(?: public license)?", 45, 0.95),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff", 45, 0.95),
    ("ofl", "font", r"this font software is licensed under the sil open font license", 50, 1.0),
    ("openssl", "openssl", r"this product includes software developed by the openssl project", 45, 0.9),
    ("ms-pl", "microsoft", r"microsoft public license", 40, 0.9),
    ("cc0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0", 50, 1.0),
    ("cc-by", "creativecommons", r"creativecommons\.org/licenses/by/[1-4]\.[05]", 50, 1.0),
    ("cc-by-sa", "creativecommons", r"creativecommons\.org/licenses/by-sa/[1-4]\.[05]", 50, 1.0),
    ("cc-by-nd", "creativecommons", r"creativecommons\.org/licenses/by-nd/[1-4]\.[05]", 50, 1.0),
    ("cc-by-nc", "creativecommons", r"creativecommons\.org/licenses/by-nc/[1-4]\.[05]", 50, 1.0),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons\.org/licenses/by-nc-sa/[1-4]\.[05]", 50, 1.0),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons\.org/licenses/by-nc-nd/[1-4]\.[05]", 50, 1.0),
    ("all-rights-reserved", "reserved", r"all rights reserved", 10, 0.8),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", 10, 0.7),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary", 15, 0.8),
    ("proprietary", "unauthorized", r"unauthorized copying of this file, via any medium,? is strictly prohibited", 45, 0.95),
]
#: Bytes searched on each side of a keyword. No signature is longer.
AROUND_NAMES, AROUND_NOTICES = 160, 320
#: White space that is not a single space, with comment marks at the beginning of a line.
_GAPS = re.compile(rb"[ ]*[\t-\r][\t-\r ]*(?:(?:/?\*+|//+|#+|;+|--)[ \t]+)?[\t-\r ]*|  +")

RESULT = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
          "labels:string,score:double>")


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    confidence: float
    around: int = AROUND_NAMES


def signatures() -> list[Signature]:
    """All rules, highest priority first; more specific names stand before general ones."""
    rules = [Signature(label, keyword, re.compile(r"(?<![a-z0-9])" + sentence.format(name=f"(?:{name})") + r"(?![a-z0-9])"),
                       priority, confidence)
             for sentence, priority, confidence in SENTENCES for label, keyword, name in LICENSES]
    rules += [Signature(label, keyword, re.compile(pattern), priority, confidence, AROUND_NOTICES)
              for label, keyword, pattern, priority, confidence in NOTICES]
    return sorted(rules, key=lambda r: -r.priority)


def resolve(finds: list[tuple[int, int, int, Signature]]) -> list[Signature]:
    """Drop finds (start, end, order, rule) that lie within one of higher priority, or a longer one of the same."""
    kept: list[tuple[int, int, Signature]] = []
    for start, end, _, rule in sorted(finds, key=lambda f: (-f[3].priority, f[0] - f[1], f[0], f[2])):
        if not any(s <= start and end <= e for s, e, _ in kept):
            kept.append((start, end, rule))
    return [rule for _, _, rule in kept]


class Scanner:
    """Searches columns of texts for phrases and signatures."""

    def __init__(self, phrases: dict[str, str]):
        self.phrases = [(W.word_hashes([phrase], W.ALPHANUMERIC), label) for phrase, label in phrases.items()]
        self.rules: dict[str, list[tuple[int, Signature]]] = {}
        for order, rule in enumerate(signatures()):
            self.rules.setdefault(rule.keyword, []).append((order, rule))
        # Of keywords that begin alike, the longest stands first.
        names = "|".join(sorted(self.rules, key=len, reverse=True))
        self.keywords = re.compile(rf"(?<![a-z0-9])(?:{names})".encode(), re.IGNORECASE)

    def _places(self, text: W.Words) -> list[tuple[int, int, str]]:
        """Every (document, first word, label) at which a phrase's words stand consecutively."""
        found = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(text.hashes == phrase[0])
            at = at[at + len(phrase) <= len(text.hashes)]
            for i, word in enumerate(phrase[1:], 1):
                at = at[text.hashes[at + i] == word]
            owner = np.searchsorted(text.firsts, at, "right") - 1
            inside = at + len(phrase) <= text.firsts[owner + 1]
            found += [(int(d), int(p), label) for d, p in zip(owner[inside], at[inside] - text.firsts[owner[inside]])]
        return found

    def _signed(self, text: W.Words, offsets: np.ndarray) -> dict[int, list[Signature]]:
        """Signatures that stay, by document; only the surroundings of keywords are searched."""
        finds: dict[int, dict[tuple, tuple]] = {}
        data = memoryview(text.data)
        for doc, (begin, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if not self.keywords.search(data[begin:stop]):
                continue
            spaced = _GAPS.sub(b" ", data[begin:stop])
            # One character per byte keeps places comparable.
            lower = spaced.decode("latin-1").lower()
            for keyword in self.keywords.finditer(spaced):
                for order, rule in self.rules[keyword[0].decode().lower()]:
                    # The stretch ends with a whole word, so that no name is found in a part of one.
                    end = lower.find(" ", keyword.end() + rule.around)
                    for m in rule.pattern.finditer(lower, max(0, keyword.start() - rule.around), end if end >= 0 else len(lower)):
                        finds.setdefault(doc, {})[m.start(), m.end(), order] = (m.start(), m.end(), order, rule)
        return {doc: resolve(list(found.values())) for doc, found in finds.items()}

    def scan(self, column: pa.Array) -> pa.Array:
        rows = []
        for part in W.slices(column):
            text = W.split_words(part, W.ALPHANUMERIC)
            places: dict[int, list[tuple[int, str]]] = {}
            for doc, word, label in self._places(text):
                places.setdefault(doc, []).append((word, label))
            signed = self._signed(text, W.text_bytes(part)[1])
            for doc, n_words in enumerate(np.diff(text.firsts).tolist()):
                own, rules = places.get(doc, []), signed.get(doc, [])
                base = {label for _, label in own}
                rows.append({
                    "n_words": n_words, "n_base": len(own),
                    "first_word": min((w for w, _ in own), default=None),
                    "last_word": max((w for w, _ in own), default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {r.label for r in rules})),
                    "score": max([1.0 if own else 0.0, *(r.confidence for r in rules)])})
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                          ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                          ("score", pa.float64())])
        return pa.array(rows, kind)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Find license notices in every document.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as lower-case. Base labels come
    from ``phrases`` at every place where a phrase's words stand one after another; signatures add further
    labels. Null and empty texts have no words, no labels and a score of 0.

    Returns ``doc_id``, ``n_words``, ``n_base`` (all places of phrases), ``first_word`` and ``last_word`` (the
    smallest and largest word at which one starts, from 0), ``base_labels``, ``labels`` (both sorted and joined
    by commas) and ``score``, the confidence of the surest find.
    """
    scanner = shared(docs, Scanner(PHRASES if phrases is None else phrases))
    found = arrow_column(lambda column: scanner().scan(column), RESULT)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
