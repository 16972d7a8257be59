"""Finding marked spans in whole texts: helpers shared by the scans for personal data and secrets."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches

SPANS = "array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    """A found stretch of text in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


class Keywords:
    """An Aho-Corasick automaton that tells where any of its words ends in a text."""

    def __init__(self, words: Iterable[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(word, word)
        self.automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, str]]:
        """The place of each hit's last character, with the word."""
        return list(self.automaton.iter(text))


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def stretches(text: str, anchors: Iterable[int], allowed: frozenset[str]) -> Iterable[tuple[int, int]]:
    """The longest runs of `allowed` characters around the anchors, which ascend; each run once."""
    end = 0
    for anchor in anchors:
        if anchor < end:
            continue
        start, end = anchor, anchor + 1
        while start and text[start - 1] in allowed:
            start -= 1
        while end < len(text) and text[end] in allowed:
            end += 1
        yield start, end


def scan(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]]) -> DataFrame:
    """doc_id and `spans` of every document; `finder` makes the function of a text, once in each task."""
    state: dict[str, Callable[[str], list[Span]]] = {}

    def run(batch):
        if "find" not in state:
            state["find"] = finder()
        find = state["find"]
        spans = [[x._asdict() for x in find(text.as_py() or "")] for text in batch.column(1)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return {"doc_id": batch.column(0), "spans": pa.array(spans, kind)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, f"doc_id long, spans {SPANS}")


def span_text(spans: str) -> F.Column:
    """Spans as text, kind:start:end, joined by commas in their order."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

