"""Personal data in texts: mail addresses, network addresses, card and phone numbers, accounts.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits, address
schemes and words that announce an account. Small parsers then look only at the stretch around an
anchor, settle where the item begins and ends, and check what can be checked: number ranges, digit
counts and check digits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.scanning import Keywords, Span, luhn, scan, stretches
from panelwright.llm.storage import map_batches

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The order in which kinds are listed.
KINDS = ["email", "ip", "card", "phone", "account", "profile"]
LOCAL = frozenset(LETTERS + DIGITS + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: An address begins where its first number does, so no run of digits is read more than once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:IBAN|[Aa]ccount(?: [Nn]o\.?| [Nn]umber)?)[ :#]{1,3}(?:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})|[0-9](?:[ -]?[0-9]){7,16}(?![A-Za-z0-9]))")
PROFILE = re.compile(r"https?://(?:[^\s/@]+@[A-Za-z0-9.-]+|[A-Za-z0-9.-]+/(?:~|@|users?/)[A-Za-z0-9._-]+)")


def valid_ip(text: str) -> bool:
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in text.split(".")))


def valid_card(text: str) -> bool:
    digits = re.sub("[ -]", "", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def valid_phone(text: str) -> bool:
    return 8 <= sum(x in DIGITS for x in text) <= 15


def mail_addresses(text: str, ats: list[int]) -> list[Span]:
    """Mail addresses around the at-signs, each as long as it can be without touching the one before."""
    found, last = [], 0
    for at in ats:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            last = domain.end()
            found.append(Span("email", start, last))
    return found


def account_end(text: str, start: int) -> int | None:
    """Where the account number announced at `start` ends; None without a valid one.

    An international number leaves 1 when divided by 97. Capitals may follow it, so it is the longest
    row of whole words that does. For other numbers the length is all there is.
    """
    m = ACCOUNT.match(text, start)
    if not m or not m[1]:
        return m and m.end()
    ends = [k for k in range(m.end(), m.start(1) + 14, -1) if not text[k : k + 1].isalnum() and text[k - 1] != " "]
    for end in ends:
        number = text[m.start(1) : end].replace(" ", "")
        if len(number) >= 15 and int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1:
            return end
    return None


def profile_end(text: str, start: int) -> int | None:
    m = PROFILE.match(text, start)
    return m and m.end()


#: Of each kind found in a run of characters: anchor group, the characters, pattern and check.
RUNS: list[tuple[str, str, frozenset[str], re.Pattern, Callable[[str], bool]]] = [
    ("ip", "digit", frozenset(DIGITS + "."), IP, valid_ip),
    ("card", "digit", frozenset(DIGITS + " -"), CARD, valid_card),
    ("phone", "+", frozenset(DIGITS + " ().-+"), PHONE, valid_phone),
]
#: Of each kind that follows a cue: anchor group and the function that finds its end.
CUES: list[tuple[str, str, Callable[[str, int], int | None]]] = [("account", "account", account_end), ("profile", "scheme", profile_end)]
ANCHORS = {"@": "@", "+": "+", "IBAN": "account", "account": "account", "Account": "account", "http://": "scheme", "https://": "scheme"} | dict.fromkeys(DIGITS, "digit")


def finder() -> Callable[[str], list[Span]]:
    """The function that lists the personal data of a text, by kind and then by place."""
    keywords = Keywords(ANCHORS)

    def find(text: str) -> list[Span]:
        anchors = defaultdict(list)
        for last, word in keywords(text):
            anchors[ANCHORS[word]].append(last - len(word) + 1)
        found = []
        if not anchors:
            return found
        found += mail_addresses(text, anchors["@"])
        for kind, group, allowed, pattern, valid in RUNS:
            for start, end in stretches(text, anchors[group], allowed):
                found += [Span(kind, *m.span()) for m in pattern.finditer(text, start, end) if valid(m[0])]
        for kind, group, end_of in CUES:
            found += [Span(kind, start, end) for start in anchors[group] if (end := end_of(text, start))]
        return found

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and `spans` (kind, start, end in code points) of every row of `docs` (doc_id, text).

    Spans are ordered by kind as in KINDS, then by start; those of one kind don't overlap. A null or
    empty text has none. Repeated rows stay; other columns are ignored.
    """
    return scan(docs, finder)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with each personal item in `text` replaced by its kind in angle brackets, as in <email>.

    Of overlapping items the one that begins first counts, and the mask covers all of them. Null texts
    stay null, other columns stay as they are.
    """
    state: dict[str, Callable[[str], list[Span]]] = {}
    names = docs.columns

    def masked(text: str | None) -> str | None:
        spans = state["find"](text) if text else []
        if not spans:
            return text
        parts, end = [], 0
        for kind, start, stop in sorted(spans, key=lambda x: (x.start, -x.end)):
            if start >= end:
                parts += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join(parts) + text[end:]

    def run(batch):
        if "find" not in state:
            state["find"] = finder()
        return {x: batch.column(x) if x != "text" else [masked(t.as_py()) for t in batch.column(x)] for x in names}

    return map_batches(docs.withColumn("text", F.col("text").cast("string")), run, docs.withColumn("text", F.col("text").cast("string")).schema)
