"""Licence statements in texts, by ordered signature rules.

Every licence in ``LICENCES`` gives up to four rules: its SPDX tag, its web address, a
grant ("licensed under the ...") and its bare name, in this order of priority.
``BODIES`` adds sentences that stand in the licences themselves and in their notices,
so that a text is recognised that never names its licence.  A
rule's pattern is tried only on texts that hold its keyword.  Where detections
overlap, one that lies inside another of equal or higher priority is dropped, so
"GNU Lesser General Public License" isn't reported as the plain GPL as well.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Column

from marketlens.llm.common import read_corpus, text_function

#: label | keyword | name, with a blank for any run of signs between words | SPDX identifier | web address
LICENCES = r"""
gpl-3.0 | general public | gnu general public licen[cs]e,? (?:as published by the free software foundation,? )?(?:either )?(?:version |v)3 | gpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/gpl-3
gpl-2.0 | general public | gnu general public licen[cs]e,? (?:as published by the free software foundation,? )?(?:either )?(?:version |v)2 | gpl-2\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2
gpl | general public | (?:gnu )?general public licen[cs]e | gpl(?:-1\.0)? | gnu\.org/(?:licenses|copyleft)/gpl
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e,? (?:version |v)3 | lgpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/lgpl-3
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e,? (?:version |v)2 1 | lgpl-2\.1(?:-only|-or-later|\+)? | gnu\.org/licenses/(?:old-licenses/)?lgpl-2
lgpl | general public | (?:gnu )?(?:lesser|library) general public licen[cs]e | lgpl | gnu\.org/(?:licenses|copyleft)/lesser
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e | agpl-3\.0(?:-only|-or-later|\+)? | gnu\.org/licenses/agpl
gfdl | free documentation | gnu free documentation licen[cs]e | gfdl-1\.[123](?:-only|-or-later)? | gnu\.org/(?:licenses|copyleft)/fdl
apache-2.0 | apache | apache (?:software )?licen[cs]e,? (?:version |v)?2(?: 0)? | apache-2\.0 | apache\.org/licenses/license-2
apache-1.1 | apache | apache software licen[cs]e,? (?:version |v)?1 1 | apache-1\.1 | apache\.org/licenses/license-1
apache | apache | apache (?:software )?licen[cs]e | apache | apache\.org/licenses
mit | mit | (?:the )?mit (?:x11 )?licen[cs]e | mit | opensource\.org/licenses?/mit
mit-0 | attribution | mit no attribution(?: licen[cs]e)? | mit-0 | opensource\.org/licenses?/mit-0
x11 | x11 | x11 licen[cs]e | x11 | xfree86\.org/3\.3\.6/copyright
bsd-2-clause | bsd | (?:simplified|2 clause|two clause|freebsd) bsd licen[cs]e | bsd-2-clause | opensource\.org/licenses?/bsd-2-clause
bsd-3-clause | bsd | (?:new|revised|modified|3 clause|three clause) bsd licen[cs]e | bsd-3-clause | opensource\.org/licenses?/bsd-3-clause
bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd licen[cs]e | bsd-4-clause | spdx\.org/licenses/bsd-4-clause
bsd | bsd | bsd(?: style)? licen[cs]e | bsd | opensource\.org/licenses?/bsd-license
0bsd | bsd | (?:zero clause|0 clause) bsd(?: licen[cs]e)? | 0bsd | opensource\.org/licenses?/0bsd
isc | isc | (?:the )?isc licen[cs]e | isc | opensource\.org/licenses?/isc
mpl-2.0 | mozilla | mozilla public licen[cs]e,? (?:version |v)?2(?: 0)? | mpl-2\.0 | mozilla\.org/(?:en-us/)?mpl/2
mpl-1.1 | mozilla | mozilla public licen[cs]e,? (?:version |v)?1 1 | mpl-1\.1 | mozilla\.org/mpl/mpl-1
mpl | mozilla | mozilla public licen[cs]e | mpl | mozilla\.org/mpl
epl-2.0 | eclipse | eclipse public licen[cs]e,? (?:version |v )?2(?: 0)? | epl-2\.0 | eclipse\.org/legal/epl-2
epl-1.0 | eclipse | eclipse public licen[cs]e | epl-1\.0 | eclipse\.org/legal/epl-v10
eupl | european union | european union public licen[cs]e | eupl-1\.[012] | (?:joinup\.ec\.europa|eupl)\.eu
cddl | development and distribution | common development and distribution licen[cs]e | cddl-1\.[01] | opensource\.org/licenses?/cddl
cpl | common public | common public licen[cs]e | cpl-1\.0 | opensource\.org/licenses?/cpl
artistic-2.0 | artistic | artistic licen[cs]e,? (?:version )?2(?: 0)? | artistic-2\.0 | perlfoundation\.org/artistic
artistic | artistic | artistic licen[cs]e | artistic-1\.0(?:-perl|-cl8)? | opensource\.org/licenses?/artistic
boost | boost | boost software licen[cs]e | bsl-1\.0 | boost\.org/license_1_0
zlib | zlib | zlib(?: libpng)? licen[cs]e | zlib | zlib\.net/zlib_license
unlicense | unlicense | (?:the )?unlicense | unlicense | unlicense\.org
wtfpl | what the | do what the f\S* you want to public licen[cs]e | wtfpl | wtfpl\.net
psf | python | python software foundation licen[cs]e | (?:psf|python)-2\.0 | python\.org/(?:psf/license|download/releases/\S+/license)
php | php | (?:the )?php licen[cs]e | php-3\.01? | php\.net/license
ofl | open font | (?:sil )?open font licen[cs]e | ofl-1\.[01] | scripts\.sil\.org/ofl
odbl | open database | (?:odc |open data commons )?open database licen[cs]e | odbl-1\.0 | opendatacommons\.org/licenses/odbl
odc-by | open data commons | open data commons attribution licen[cs]e | odc-by-1\.0 | opendatacommons\.org/licenses/by
ogl | open government | open government licen[cs]e | ogl-uk-[123]\.0 | nationalarchives\.gov\.uk/doc/open-government-licence
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)? | cc0-1\.0 | creativecommons\.org/publicdomain/zero
cc-by-nc-nd | nc | cc by nc nd | cc-by-nc-nd-[1234]\.0 | creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa | nc | cc by nc sa | cc-by-nc-sa-[1234]\.0 | creativecommons\.org/licenses/by-nc-sa
cc-by-nc | nc | cc by nc | cc-by-nc-[1234]\.0 | creativecommons\.org/licenses/by-nc
cc-by-nd | nd | cc by nd | cc-by-nd-[1234]\.0 | creativecommons\.org/licenses/by-nd
cc-by-sa | commons | (?:creative commons attribution share ?alike)(?: [1234] 0)?(?: international)?(?: licen[cs]e)? | cc-by-sa-[1234]\.0 | creativecommons\.org/licenses/by-sa
cc-by | commons | creative commons attribution(?: [1234] 0)?(?: international)?(?: licen[cs]e)? | cc-by-[1234]\.0 | creativecommons\.org/licenses/by/
public-domain | public domain | (?:dedicated to|released into|placed in|in) the public domain | pddl-1\.0 | creativecommons\.org/publicdomain/mark
all-rights-reserved | rights | all rights (?:are )?reserved | licenseref-proprietary | -
"""
#: label | keyword | sentence of the licence or its notice, with a blank for any run of signs between words
BODIES = r"""
mit | person obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
x11 | promote the sale | shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
isc | purpose with or without fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
postgresql | without a written agreement | without fee and without a written agreement is hereby granted
bsd | source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause | official policies | should not be interpreted as representing official policies either expressed or implied
bsd-3-clause | endorse or promote | neither the names? of (?:\S+ ){1,20}nor the names of (?:its|the|any) (?:\S+ )?contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | january 2004 | apache license version 2 0 january 2004
apache-2.0 | patent license | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide
apache-2.0 | compliance with the license | you may not use this file except in compliance with the license
apache-1.1 | developed by the apache | this product includes software developed by the apache software foundation
gpl | copyleft license | the gnu general public license is a free copyleft license for software and other kinds of works
gpl | free software | this (?:program|file|library|software) is free software:? you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0 | freedom to share | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | practical works | the licenses for most software and other practical works are designed to take away your freedom to share and change the works
lgpl | free software | is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl-2.1 | first released version | this is the first released version of the lesser gpl
lgpl-3.0 | incorporates the terms | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
agpl-3.0 | network server | specifically designed to ensure cooperation with the community in the case of network server software
gfdl | functional and useful | the purpose of this license is to make a manual textbook or other functional and useful document free
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | contents of this file | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | accompanying program | the accompanying program is provided under the terms of this eclipse public license
epl-2.0 | accompanying materials | made available under the terms of the eclipse public license 2 0
cpl | accompanying program | the accompanying program is provided under the terms of this common public license
cddl | contents of this file | the contents of this file are subject to the terms of the common development and distribution license
eupl | european union public | this european union public licence the eupl applies to the work
artistic | artistic control | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2.0 | given free software package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
boost | person or organization obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software
zlib | plainly marked | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | you just do | you just do what the f\S* you want to
psf | individual or organization | python software foundation psf and the individual or organization licensee
ofl | collaborative font | the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
odbl | produced works | you are free to share to create and to adapt as long as you attribute any public use of the database
cc0 | associated a work | the person who associated a work with this deed has dedicated the work to the public domain
cc0 | quasi | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright
cc-by-sa | share alike | if you remix transform or build upon the material you must distribute your contributions under the same license
beerware | this stuff | as long as you retain this notice you can do whatever you want with this stuff
"""
#: Phrases that are always counted, wherever their words stand in a row: words | label.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))
#: Confidence in each kind of rule, by priority from the highest.
KINDS = (("tag", 1.0), ("address", 0.95), ("body", 0.95), ("grant", 0.9), ("name", 0.7))

_WORD, _SIGNS = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Rule(NamedTuple):
    """One signature; a lower ``rank`` has priority."""

    rank: int
    label: str
    keyword: bytes
    pattern: re.Pattern


class Detection(NamedTuple):
    """A licence statement at characters ``start`` to ``end``."""

    label: str
    kind: str
    start: int
    end: int


def build_rules() -> list[Rule]:
    """All rules in order of priority; earlier licences go first within a kind."""
    rules = []
    for line in LICENCES.strip().splitlines():
        label, keyword, name, tag, address = (part.strip().encode() for part in line.split(" | "))
        name = name.replace(b" ", _SIGNS + b"+")
        inside = rb"(?<!" + _WORD + rb")(?:%s)(?!" + _WORD + rb")"
        grant = (rb"(?:licen[cs]ed|released|distributed|available|published|provided|redistributed?)" + _SIGNS
                 + rb"+(?:only" + _SIGNS + rb"+)?under" + _SIGNS + rb"+(?:the" + _SIGNS + rb"+)?(?:terms" + _SIGNS
                 + rb"+of" + _SIGNS + rb"+)?(?:the" + _SIGNS + rb"+|a" + _SIGNS + rb"+)?(?:" + name + rb")")
        # a tag can hold an expression: any of its identifiers may be the one
        host = re.match(rb"(?:\w|\\\.)*", address)[0].replace(b"\\", b"") or b".eu"
        sources = ((b"spdx", rb"spdx-license-identifier:[ \t(]*(?:[\w.+:-]+[ \t)]+(?:or|and|with)[ \t(]+(?P<later>))*?(?P<id>"
                    + tag + rb")(?![\w.+-]*\w)"),
                   (host, rb"(?:%s)[\w./-]*" % address), (keyword, inside % grant), (keyword, inside % name))
        rules += [Rule(rank, label.decode(), key, re.compile(source)) for rank, (key, source) in zip((0, 1, 3, 4), sources)
                  if rank != 1 or address != b"-"]
    for line in BODIES.strip().splitlines():
        label, keyword, sentence = (part.strip().encode() for part in line.split(" | "))
        source = rb"(?<!" + _WORD + rb")(?:%s)(?!" % sentence.replace(b" ", _SIGNS + b"+") + _WORD + rb")"
        rules.append(Rule(2, label.decode(), keyword, re.compile(source)))
    return sorted(rules, key=lambda r: r.rank)


RULES = build_rules()
_PHRASE_PATTERNS = [(label, phrase.split()[0].encode(), re.compile(
    rb"(?<!" + _WORD + rb")" + (_SIGNS + rb"+").join(w.encode() for w in phrase.split()) + rb"(?!" + _WORD + rb")"))
    for phrase, label in PHRASES]


def word_starts(data: bytes) -> np.ndarray:
    """Positions of the words' first bytes in lower-cased UTF-8."""
    inside = _IS_WORD[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))


def suppress(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop (rank, start, end, label) inside one of the same or a higher priority; the earlier of equals stays."""
    kept: list[tuple[int, int, int, str]] = []
    # by start, longest first: what can contain a detection comes before it, and the widest end per rank is enough
    reach = [-1] * len(KINDS)
    for item in sorted(found, key=lambda f: (f[1], -f[2], f[0])):
        rank, _, end, _ = item
        if max(reach[:rank + 1]) < end:
            kept.append(item)
            reach[rank] = max(reach[rank], end)
    return kept


def scan(text: str | None, rules: list[Rule] = RULES) -> tuple[int, list[tuple[str, int]], list[Detection]]:
    """Number of words, (label, word index) of each counted phrase, and the rules' detections.

    A-Z are lower-cased; words are runs of digits, letters and anything beyond ASCII.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    starts = word_starts(data)
    phrases = [(label, int(np.searchsorted(starts, m.start()))) for label, first, pattern in _PHRASE_PATTERNS
               if first in data for m in pattern.finditer(data)]
    keys: dict[bytes, bool] = {}
    found = []
    for rule in rules:
        there = keys.get(rule.keyword)
        if there is None:
            # a name's words may be parted by any signs, so its keyword is sought word by word
            there = keys[rule.keyword] = all(part in data for part in rule.keyword.split())
        if there:
            # a later identifier of a tag stands for itself, the first with the tag's name
            found += [(rule.rank, m.start("id" if m.groupdict().get("later") is not None else 0), m.end(), rule.label)
                      for m in rule.pattern.finditer(data)]
    if not found:
        return len(starts), phrases, []
    # characters before each byte: all but those that go on with one
    before = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    return len(starts), phrases, [Detection(label, KINDS[rank][0], int(before[a]), int(before[b]))
                                  for rank, a, b, label in suppress(found)]


def _row(text: str | None) -> tuple:
    words, phrases, detections = scan(text)
    sure = dict(KINDS)
    return (words, [p[0] for p in phrases], [p[1] for p in phrases], detections,
            max([sure[d.kind] for d in detections] + [0.7] * bool(phrases), default=0.0))


SCAN = ("struct<words: bigint, phrases: array<string>, places: array<bigint>, "
        "detections: array<struct<label: string, kind: string, start: int, end: int>>, score: double>")


def scan_licences(text: Column) -> Column:
    """Licence statements of a text column; null and empty texts have none and no words."""
    return text_function(SCAN, lambda texts: [_row(t) for t in texts])(text)


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document and where the counted phrases stand."""
    found = read_corpus(spark, data_dir, "documents").select("doc_id", scan_licences(F.col("text")).alias("s"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", F.col("s.words").alias("n_words"), F.size("s.phrases").cast("bigint").alias("n_base"),
        F.array_min("s.places").alias("first_word"), F.array_max("s.places").alias("last_word"),
        listed(F.col("s.phrases")).alias("base_labels"),
        listed(F.concat("s.phrases", "s.detections.label")).alias("labels"), "s.score", "s.detections")
