"""License statements in texts, found by ordered signature rules.

A rule is a regular expression over a text's words in lower case, with a label and a priority. Only
texts with a word that some license statement needs are looked at, and only the rules whose own
keyword occurs are tried. Where detections overlap, one that lies within another of the same or a
higher priority is dropped, so "GPL version 3 or later" isn't reported as plain "GPL" as well.

All of it is SQL, so nothing leaves Spark's own engine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A signature: `keyword` is what each match contains, words that a version may follow without a space; a lower `priority` goes first."""

    label: str
    priority: int
    keyword: str
    pattern: str


#: Phrases that are counted by themselves, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

NOTICE, NAME, HINT = 1, 2, 3
VERSION = "(?: version| ?v| ver)?"

#: Label, keyword and pattern of whole notices, which settle the license.
NOTICES = [
    ("mit", "sublicense", "permission is hereby granted free of charge to any person obtaining a copy .{0,400}?sublicense"),
    ("mit", "merchantability", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of .{0,120}? may be used to endorse or promote products"),
    ("apache-2.0", "apache", "licensed under the apache license version 2 0"),
    ("apache-2.0", "apache", "www apache org licenses license 2 0"),
    ("boost", "boost", "distributed under the boost software license version 1 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "confidential and proprietary"),
    ("proprietary", "prohibited", "unauthorized (?:copying|use|reproduction) .{0,120}?prohibited"),
]

#: Label, keyword and the name's pattern of licenses with versions, and the versions that exist.
VERSIONED = [
    ("gpl", "gpl", "gpl", ["1", "2", "3"]),
    ("gpl", "gnu", "gnu general public license", ["1", "2", "3"]),
    ("lgpl", "lgpl", "lgpl", ["2", "2.1", "3"]),
    ("lgpl", "lesser", "gnu lesser general public license", ["2.1", "3"]),
    ("lgpl", "library", "gnu library general public license", ["2"]),
    ("agpl", "agpl", "agpl", ["1", "3"]),
    ("agpl", "affero", "gnu affero general public license", ["3"]),
    ("gfdl", "documentation", "gnu free documentation license", ["1.1", "1.2", "1.3"]),
    ("apache", "apache", "apache(?: software)? license", ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", "mozilla public license", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", "mpl", ["1.1", "2.0"]),
    ("epl", "eclipse", "eclipse public license", ["1.0", "2.0"]),
    ("cddl", "cddl", "cddl", ["1.0", "1.1"]),
    ("cddl", "distribution", "common development and distribution license", ["1.0", "1.1"]),
    ("eupl", "eupl", "eupl", ["1.0", "1.1", "1.2"]),
    ("artistic", "artistic", "artistic license", ["1.0", "2.0"]),
    ("ofl", "ofl", "(?:sil )?ofl", ["1.0", "1.1"]),
    ("ofl", "open font", "(?:sil )?open font license", ["1.0", "1.1"]),
    ("python", "python", "python software foundation license", ["2"]),
    ("php", "php", "php license", ["3.0", "3.01"]),
    ("zpl", "zope", "zope public license", ["2.0", "2.1"]),
    ("afl", "academic", "academic free license", ["2.1", "3.0"]),
    ("osl", "osl", "osl", ["2.1", "3.0"]),
    ("osl", "open software", "open software license", ["2.1", "3.0"]),
]

#: SPDX identifiers without a version of their own, and how they read as words.
IDENTIFIERS = {
    "mit": "mit", "mit-0": "mit 0", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "wtfpl": "wtfpl", "boost": "bsl 1 0", "0bsd": "0bsd", "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause", "bsd-4-clause": "bsd 4 clause", "cc0": "cc0 1 0", "x11": "x11", "ncsa": "ncsa", "postgresql": "postgresql", "openssl": "openssl", "curl": "curl", "beerware": "beerware",
}

#: Label, keyword and pattern of names without versions.
NAMES = [
    ("mit", "mit", "(?:the )?mit license"),
    ("mit", "mit", "(?:released|licensed|available) under (?:the )?mit"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd)"),
    ("isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib license"),
    ("boost", "boost", "boost software license"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}"),
    ("licensed", "licensed", "licensed under the(?: terms of the)? [a-z0-9]+"),
]

#: Conditions of Creative Commons licenses, short and spelled out.
CONDITIONS = {"by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial", "by nd": "attribution no ?deriv(?:ative)?s?", "by nc sa": "attribution non ?commercial share ?alike", "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def signature_rules() -> list[Rule]:
    """All rules: notices first, then names with a version, then plain names."""
    rules = [Rule(label, NOTICE, keyword, pattern) for label, keyword, pattern in NOTICES]
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            number = version.replace(".", " ").removesuffix(" 0")
            exact = f"{name}{VERSION} ?{number}(?: 0)?"
            rules.append(Rule(f"{label}-{version}-or-later", NOTICE, keyword, f"{exact}(?: of the license)? (?:or (?:at your option )?(?:any )?later|or newer)"))
            rules.append(Rule(f"{label}-{version}", NAME, keyword, exact))
            rules.append(Rule(f"{label}-{version}", NOTICE, "spdx", f"spdx license identifier {label} {number}(?: 0)?(?: only)?(?! 0| or later)"))
        rules.append(Rule(label, HINT, keyword, name))
    rules += [Rule(label, NOTICE, "spdx", f"spdx license identifier {name}") for label, name in IDENTIFIERS.items()]
    for short, spelled in CONDITIONS.items():
        label = "cc-" + short.replace(" ", "-")
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            rules.append(Rule(f"{label}-{version}", NAME, "cc", f"cc {short} {number}"))
            rules.append(Rule(f"{label}-{version}", NAME, "commons", f"creative commons {spelled} {number}"))
            rules.append(Rule(f"{label}-{version}", NOTICE, "creativecommons", f"creativecommons org licenses {short} {number}"))
        rules.append(Rule(label, HINT, "cc", f"cc {short}"))
        rules.append(Rule(label, HINT, "commons", f"creative commons {spelled}"))
    return rules + [Rule(label, NAME, keyword, pattern) for label, keyword, pattern in NAMES]


#: A word: ASCII letters and digits and all characters beyond ASCII.
WORD = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def phrase_places(phrase: str) -> str:
    """SQL for where the words of `phrase` stand one behind the other in `words`, counted from 0."""
    parts = phrase.split()
    here = " and ".join(f"words[i + {k}] = '{word}'" for k, word in enumerate(parts))
    return f"if(size(words) < {len(parts)}, array(), filter(sequence(0, greatest(0, size(words) - {len(parts)})), i -> {here}))"


def detections(rules: list[Rule]) -> str:
    """SQL for all matches in `joined` of rules with one keyword.

    The text between matches tells where each begins.
    """
    each = []
    for rule in rules:
        pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        between, found = f"split(joined, '{pattern}', -1)", f"regexp_extract_all(joined, '{pattern}', 0)"
        start = "aggregate(slice(b, 1, i + 1), 0, (n, x) -> n + length(x)) + aggregate(slice(m, 1, i), 0, (n, x) -> n + length(x))"
        spans = f"transform(m, (x, i) -> struct('{rule.label}' as label, {rule.priority} as priority, {start} as start, {start} + length(x) as end))"
        each.append(f"if(joined rlike '{pattern}', element_at(transform(array(struct({between} as b, {found} as m)), z -> {spans.replace('(b,', '(z.b,').replace('(m,', '(z.m,')}), 1), array())")
    return f"flatten(array({', '.join(each)}))"


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License statements in every row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, `places` (label and place of each of the PHRASES) and `found`, the
    detections that the rules leave (label, priority, start, end, in characters of the words joined by
    single spaces). A null or empty text has no words and no detections; repeated rows stay.
    """
    rules = signature_rules() if rules is None else rules
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    keywords = sorted(x.replace(" ", "[^a-z0-9]+") for x in by_keyword.keys() | {x.split()[0] for x in PHRASES})
    some = f"(?i)(?<![a-z0-9])(?:{'|'.join(keywords)})(?=v?[0-9]|[^a-z0-9]|$)"
    text = docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(cast(text as string), '') as text")
    # Nothing is split or tried in texts without any keyword.
    words = f"if(text rlike '{some}', regexp_extract_all(translate(text, '{CAPITALS}', '{SMALL}'), '({WORD})', 1), cast(array() as array<string>))"
    split = text.selectExpr("doc_id", f"cast(regexp_count(text, '{WORD}') as bigint) as n_words", f"{words} as words")
    places = ", ".join(f"transform({phrase_places(phrase)}, i -> struct('{label}' as label, i as place))" for phrase, label in PHRASES.items())
    placed = split.selectExpr("doc_id", "n_words", f"flatten(array({places})) as places", "array_join(words, ' ') as joined")
    tried = ", ".join(f"if(contains(joined, '{keyword}'), {detections(same)}, array())" for keyword, same in by_keyword.items())
    found = placed.selectExpr("doc_id", "n_words", "places", f"if(joined = '', array(), flatten(array({tried}))) as found")
    inner = "exists(found, y -> y.start <= x.start and y.end >= x.end and y.priority <= x.priority and (y.end - y.start > x.end - x.start or y.priority < x.priority))"
    return found.withColumn("found", F.expr(f"filter(found, x -> not {inner})"))
