"""Exact join of documents whose sets of word shingles overlap enough.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their summed
sizes. So the universe of shingles is cut by hash into more segments than two sets of a size band
can differ in: at least one segment then holds the same shingles in both, and documents that share
the contents of a segment are the only candidates. Nothing is estimated, so no link is lost.

How much of the index a document needs depends on its set and on the corpus:

- Where too many segments of a set are empty, its segments are also indexed in a coarser cut with all
  contents that lack one shingle, so that a segment counts for two differences.
- Segments whose contents no other document has can't be the equal one. A document with as many of
  them as it may have differences is alike to none; any other looks only into as many further segments
  as the bound needs, the rarest first. Passages that many documents share are hardly ever among them.

Candidates are confirmed on their full sets.
"""

from __future__ import annotations

from functools import cache
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.near_duplicates import UPPER, blake, bridges, confirmed, connected, mixed, shingle_sets, with_centre
from panelwright.llm.storage import map_batches, stored
from panelwright.session import ship_package

#: How segments are indexed: by their contents; also by contents lacking one shingle; empty ones too.
PLAIN, LACKING_ONE, WITH_EMPTY = range(3)


class Words(dict):
    """Random 64-bit values of words, made when a word is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(blake(word), "little")
        return value


class Sets:
    """Sorted distinct 64-bit fingerprints of the word shingles of whole texts; none for a text without words.

    Words stand between ASCII blanks, with A-Z in lower case. At most about `remembered` words are kept.
    """

    def __init__(self, size: int, remembered: int = 500_000):
        self.factors = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in range(size)]
        self.words, self.remembered = Words(), remembered

    def __call__(self, text: pa.BinaryScalar) -> np.ndarray:
        words = text.as_buffer().to_pybytes().translate(UPPER).split() if text.is_valid else []
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.words) > self.remembered:
            self.words.clear()
        values = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = max(len(words) - len(self.factors) + 1, 1)
        shingles = np.zeros(n, np.uint64)
        for k, factor in enumerate(self.factors[: len(words)]):
            shingles += factor * values[k : k + n]
        shingles = np.sort(mixed(shingles))
        return shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


class Band(NamedTuple):
    """Sizes of sets that share one cut of the universe; `segments` by the way they are indexed."""

    number: int
    low: int
    high: int
    segments: tuple[int, int, int]


def differences(a: int, b: int, threshold: int) -> int:
    """How many shingles sets of the sizes `a` and `b` at most have alone if they are alike."""
    return (100 - threshold) * (a + b) // (100 + threshold)


@cache
def band(number: int, threshold: int) -> Band:
    """The bands grow by half; each takes as many segments as its largest sets need, few of them empty."""
    low = band(number - 1, threshold).high + 1 if number else 1
    high = low * 3 // 2
    needed = differences(high, high, threshold) + 1
    for segments in range(needed, 4 * needed + 4):
        empty = exp(-high / segments)
        if segments * (1 - empty) - 3 * sqrt(segments * empty * (1 - empty)) >= needed:
            break
    return Band(number, low, high, (segments, needed * 5 // 9 + 1, needed))


@cache
def bands_of(size: int, threshold: int) -> tuple[Band, ...]:
    """The bands in which a set of `size` can meet one that is alike and at least as large, or smaller."""
    number = 0
    while band(number, threshold).high < size:
        number += 1
    found = [band(number, threshold)]
    while (further := band(found[-1].number + 1, threshold)).low <= 100 * size // threshold:
        found.append(further)
    return tuple(found)


def segment_keys(shingles: np.ndarray, threshold: int) -> list[tuple[np.ndarray, int, int]]:
    """Index keys of a set of sorted 64-bit shingles, as (keys, place, spare) for each cut; none for an empty set.

    `place` tells the band and the way of indexing. `spare` is how many of the keys may be left out
    without losing a document that is alike; it is -1 where the cut alone doesn't find them all, and
    the next way of indexing follows.
    """
    found = []
    for at in bands_of(len(shingles), threshold) if len(shingles) else ():
        needed = differences(len(shingles), min(100 * len(shingles) // threshold, at.high), threshold) + 1
        for way, segments in enumerate(at.segments):
            place = 3 * at.number + way
            # Sorted shingles lie in ascending segments, so each segment is one run of them.
            segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            contents = np.add.reduceat(shingles, starts)
            counts = np.diff(np.r_[starts, len(shingles)])
            points = len(starts)
            if way == LACKING_ONE:
                points = int(np.minimum(counts, 2).sum())
                lacking = (np.repeat(contents, counts) - shingles)[np.repeat(counts, counts) > 1]
                contents = np.concatenate([contents, lacking])
            elif way == WITH_EMPTY:
                points = segments
                contents = np.concatenate([contents, np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)])
            spare = points - needed if way == PLAIN else 0
            found.append((mixed(mixed(contents) + np.uint64(place + 1)), place, spare if points >= needed else -1))
            if points >= needed:
                break
    return found


def measured(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Of each document: doc_id, n_shingles and `same`, which is equal for equal sets."""
    state: dict[str, Sets] = {}

    def run(batch):
        from hashlib import blake2b

        sets = [*map(state.setdefault("sets", Sets(shingle_size)), batch.column(1))]
        return {"doc_id": batch.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()), "same": pa.array([blake2b(x, digest_size=16).digest() for x in sets], pa.binary())}

    return map_batches(docs.select("doc_id", F.col("text").cast("binary")), run, "doc_id long, n_shingles long, same binary")


def indexed(docs: DataFrame, shingle_size: int, threshold: int, at_once: int = 500_000) -> DataFrame:
    """A row of key, doc_id, place and spare for each index key of each document, about `at_once` rows a batch."""
    ship_package(docs.sparkSession)

    def table(parts):
        ids, keys, places, spares = zip(*parts, strict=True)
        lengths = [len(x) for x in keys]
        columns = [np.concatenate(keys).view(np.int64), *(np.repeat(np.array(x, kind), lengths) for x, kind in ((ids, np.int64), (places, np.int32), (spares, np.int32)))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "doc_id", "place", "spare"])

    def run(batches):
        sets, parts, rows = Sets(shingle_size), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = segment_keys(sets(text), threshold)
                parts += [(doc_id, *x) for x in found]
                rows += sum(len(x) for x, _, _ in found)
                if rows >= at_once:
                    yield table(parts)
                    parts, rows = [], 0
        if parts:
            yield table(parts)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "key long, doc_id long, place int, spare int")


def candidates(index: DataFrame) -> DataFrame:
    """Buckets (`band`, `b`, bucket size `n`) of documents that may be alike, from rows of doc_id, key, place and spare."""
    shared = index.withColumn("n", F.count("doc_id").over(Window.partitionBy("key"))).where("n > 1")
    of_document = Window.partitionBy("doc_id", "place")
    counted = shared.withColumn("held", F.count("key").over(of_document)).withColumn("rank", F.row_number().over(of_document.orderBy("n", "key")))
    looking = counted.where("held > spare").select("key", "doc_id", F.expr("spare >= 0 and rank <= held - spare").alias("looks"))
    looking = stored(looking, "shared-segments")
    buckets = looking.groupBy("key").agg(F.count("doc_id").alias("n"), F.max("looks").alias("looks")).where("n > 1 and looks")
    return looking.join(buckets.select("key", "n"), "key").select(F.col("key").alias("band"), F.col("doc_id").alias("b"), "n")


def similarity_join(docs: DataFrame, shingle_size: int = 5, threshold: int = 80) -> DataFrame:
    """Groups of documents in `docs` (doc_id, text; other columns are ignored) that links connect.

    Two documents are linked when their shingle sets have 100 * common >= `threshold` * united.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links. A text of
    fewer words than a shingle is one shingle. A null text, or one without words, is linked with
    nothing; repeated rows with one doc_id each get that id's component; an empty table gives no rows.

    Documents with equal sets are compared once. Each bucket's documents first meet its most central
    one; only those that this leaves apart are compared with all others near them, in blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(measured(docs, shingle_size), "measured")
    classes = stored(sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id")), "classes")

    def of(texts: DataFrame, ids: DataFrame) -> DataFrame:
        # Joined the same way at every size; the ids may be as many as the documents.
        return texts.join(ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi")

    buckets = candidates(indexed(of(docs, classes.select("doc_id")), shingle_size, threshold))
    sizes = sets.select(F.col("doc_id").alias("b"), "n_shingles").distinct()
    near = stored(with_centre(buckets.join(sizes, "b")), "near")
    texts = stored(of(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id"))), "near-texts")
    links = stored(confirmed(near.where("a <> b").select("a", "b"), texts, shingle_size, threshold), "links")
    joined = connected(links)
    of_a, of_b = (joined.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in ("a", "b"))
    here = near.join(of_a, "a", "left").join(of_b, "b", "left").select("a", "b", "n_shingles", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    here = stored(here, "near-components")
    # Two documents alone at a centre were compared already.
    apart = here.groupBy("a").agg(F.count("b").alias("n"), F.count_if(F.col("of_a") != F.col("of_b")).alias("apart")).where("apart > 0 and n > 2")
    here = stored(here.join(apart.select("a"), "a", "left_semi"), "open")
    # With nothing to miss, no signature rules a pair out, so all are compared on their full sets.
    full = shingle_sets(of(texts, here.select(F.col("b").alias("doc_id"))), shingle_size).withColumn("signature", F.lit(bytes(2)))
    groups = connected(links.unionByName(bridges(here, stored(full, "sets"), threshold, missed=0.0)))
    of_class = classes.join(groups, classes.doc_id == groups.node, "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(of_class, "same", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
