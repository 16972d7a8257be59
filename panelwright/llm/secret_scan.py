"""Secrets left in texts: assigned passwords and tokens, access keys, long hexadecimal strings.

An Aho-Corasick automaton looks for the words and prefixes that secrets come with. Regular
expressions are tried at those places alone. Tokens that carry a checksum of their own are only
reported when it holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import product
from zlib import crc32

from pyspark.sql import DataFrame

from panelwright.llm.scanning import Keywords, Span, scan, stretches

#: The order in which kinds are listed where two begin at one place.
KINDS = ["assign", "access", "hex", "checked_token", "private_key"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")
HEX = frozenset("0123456789abcdef")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

WORDS = dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign")
PREFIXES = {"akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked", "npm_": "checked", "-----begin ": "private"}
#: Every long hexadecimal string holds such a group of four.
GROUPS = dict.fromkeys(map("".join, product(sorted(HEX), repeat=4)), "hex")
ANCHORS = GROUPS | WORDS | PREFIXES


def lowered(text: str) -> str:
    """The text in lower case, with every character in its old place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(x.lower() if len(x.lower()) == 1 else x for x in text)


def valid_checksum(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before them, in base 62."""
    value, digits = crc32(match[1].encode()), ""
    while value:
        value, k = divmod(value, 62)
        digits = BASE62[k] + digits
    return digits.rjust(6, "0") == match[2]


#: Of each kind that begins at its anchor: anchor group, pattern and check.
PATTERNS: list[tuple[str, str, re.Pattern, Callable[[re.Match], bool]]] = [
    ("assign", "assign", ASSIGN, lambda m: len(m[2]) >= 6),
    ("access", "access", ACCESS, lambda m: len(m[0]) >= 20),
    ("checked_token", "checked", CHECKED, valid_checksum),
    ("private_key", "private", PRIVATE, lambda m: True),
]


def finder(shortest_hex: int = 24) -> Callable[[str], list[Span]]:
    """The function that lists the secrets of a text, by place and then by kind."""
    keywords = Keywords(ANCHORS)

    def find(text: str) -> list[Span]:
        anchors = defaultdict(list)
        for last, word in keywords(lowered(text)):
            anchors[ANCHORS[word]].append(last - len(word) + 1)
        found = []
        for kind, group, pattern, valid in PATTERNS:
            end = 0
            for start in anchors[group]:
                if start >= end and (m := pattern.match(text, start)):
                    end = m.end()
                    if valid(m):
                        found.append(Span(kind, *m.span()))
        for start, end in stretches(text, (x for x in anchors["hex"] if text[x] in HEX), HEX):
            if end - start >= shortest_hex:
                found.append(Span("hex", start, end))
        return sorted(found, key=lambda x: (x.start, KINDS.index(x.kind)))

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans` (kind, start, end in code points) of every row of `docs` (doc_id, text).

    Spans are ordered by start, then by kind as in KINDS; those of one kind don't overlap. A null or
    empty text has none. Repeated rows stay; other columns are ignored.
    """
    return scan(docs, finder)
