"""Groups of near-duplicate documents by the similarity of their word shingles.

Documents with equal shingle sets form one class, and only one document of a class is compared.
MinHash bands propose pairs of classes. A proposed pair is checked in steps: after each batch of
signature values, the posterior probability that the pair is similar enough decides whether it is
dropped; what is left is confirmed on the full shingle sets.

Large groups never need all their pairs. First each class meets only the most central class of each
of its buckets. Links found that way join most of a group, and a second pass compares just those
classes that are not yet joined to a central class with all others near it, block by block. Groups are
connected by repeatedly linking every class to the smallest class near it.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored

#: Odd multipliers and the mixing constants of a 64-bit finaliser.
MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; equal values stay equal."""
    a, b, shift = MIX
    x = (x ^ (x >> shift)) * a
    x = (x ^ (x >> shift)) * b
    return x ^ (x >> shift)


class Shingles:
    """Sorted distinct 64-bit fingerprints of the word shingles of a text.

    Words stand between ASCII blanks, with A-Z in lower case. A text of fewer words than a shingle is
    one shingle; one without words has none.
    """

    def __init__(self, size: int, remembered: int = 500_000):
        self.size, self.remembered = size, remembered
        self.words: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.translate(UPPER).split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.words
        if len(known) > self.remembered:
            known.clear()
        for word in {*words}.difference(known):
            known[word] = int.from_bytes(blake(word), "little")
        ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        shingles = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            shingles = mixed(shingles + ids[k : len(ids) - size + 1 + k])
        return np.unique(shingles)


def blake(word: bytes) -> bytes:
    from hashlib import blake2b

    return blake2b(word, digest_size=8).digest()


def shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """doc_id and the fingerprints of its shingles, as sorted little-endian 64-bit integers."""
    state: dict[str, Shingles] = {}

    def run(batch):
        shingles = state.setdefault("shingles", Shingles(size))
        return {"doc_id": batch.column(0), "shingles": pa.array([shingles(x.as_buffer().to_pybytes()).tobytes() for x in batch.column(1)], pa.binary())}

    return map_batches(texts.select("doc_id", F.col("text").cast("binary")), run, "doc_id long, shingles binary")


def sketch(docs: DataFrame, shingle_size: int, bands: int, rows: int, values: int) -> DataFrame:
    """Of each document: doc_id, n_shingles, `same` (equal for equal sets), band keys and signature."""
    seeds = mixed(np.arange(1, values + 1, dtype=np.uint64))
    low, high = (seeds & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1), (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    places = np.arange(bands, dtype=np.uint64)
    state: dict[str, Shingles] = {}

    def run(batch):
        from hashlib import blake2b

        shingles = state.setdefault("shingles", Shingles(shingle_size))
        sizes, same, keys, signatures = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_buffer().to_pybytes() if text.is_valid else b"")
            sizes.append(len(found))
            same.append(blake2b(found, digest_size=16).digest())
            if not len(found):
                keys.append([])
                signatures.append(b"")
                continue
            least = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
            short = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32)
            for a in range(0, len(short), 256):
                value = low[:, None] * short[a : a + 256]
                value ^= value >> np.uint32(15)
                value *= high[:, None]
                np.minimum(least, value.min(axis=1), out=least)
            band = mixed(places + np.uint64(1))
            for column in least[: bands * rows].reshape(bands, rows).T:
                band = mixed(band + column)
            keys.append(band.view(np.int64))
            signatures.append((least >> np.uint32(16)).astype("<u2").tobytes())
        return {"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "same": pa.array(same, pa.binary()), "bands": pa.array(keys, pa.list_(pa.int64())), "signature": pa.array(signatures, pa.binary())}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")), run, "doc_id long, n_shingles long, same binary, bands array<long>, signature binary")


@cache
def least_matches(compared: int, threshold: float, missed: float) -> int:
    """The fewest equal values among `compared` with which a pair may still reach `threshold`.

    With a uniform prior, the posterior of the similarity after m equal values is a beta
    distribution, whose upper tail is a binomial sum.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= missed:
            return m
    return compared


def not_ruled_out(left: np.ndarray, right: np.ndarray, threshold: float, missed: float, batch_size: int = 32) -> np.ndarray:
    """Numbers of the rows whose signatures in `left` and `right` may belong to similar sets."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for start in range(0, left.shape[1], batch_size):
        end = min(left.shape[1], start + batch_size)
        matches = matches + (left[alive, start:end] == right[alive, start:end]).sum(axis=1)
        kept = matches >= least_matches(end, threshold, missed)
        alive, matches = alive[kept], matches[kept]
    return alive


def likely(pairs: DataFrame, threshold: float, missed: float) -> DataFrame:
    """Of pairs `a`, `b` with their signatures, those not ruled out; the signatures go."""

    def run(batch):
        n = len(batch.column(2)[0].as_buffer()) // 2
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, n) for k in (2, 3))
        alive = pa.array(not_ruled_out(left, right, threshold, missed))
        return {"a": batch.column(0).take(alive), "b": batch.column(1).take(alive)}

    return map_batches(pairs.select("a", "b", "signature_a", "signature_b"), run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_size: int, threshold: int) -> DataFrame:
    """Of pairs `a`, `b`, those whose full shingle sets have 100 * common >= threshold * united."""
    state: dict[str, object] = {}

    def run(batch):
        shingles = state.setdefault("shingles", Shingles(shingle_size))
        kept, last, first = [], None, np.zeros(0, np.uint64)
        for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
            if a != last:
                last, first = a, shingles(text_a.as_buffer().to_pybytes())
            second = shingles(text_b.as_buffer().to_pybytes())
            common = len(np.intersect1d(first, second, assume_unique=True))
            kept.append(100 * common >= threshold * (len(first) + len(second) - common))
        keep = pa.array(kept, pa.bool_())
        return {"a": batch.column(0).filter(keep), "b": batch.column(1).filter(keep)}

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(with_both.select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary")), run, "a long, b long")


def bridges(near: DataFrame, sets: DataFrame, threshold: int, missed: float, block: int = 500_000) -> DataFrame:
    """Links `a`, `b` between components that meet at a centre but are not joined yet.

    `near` has each centre `a` with a class `b` near it, their components `of_a` and `of_b`, and
    n_shingles of `b`; `sets` has doc_id, signature and shingles. Classes outside the centre's
    component are compared with all classes near it, in blocks of about `block` shingles, so a task
    holds two blocks at a time and no pair becomes a row unless it joins two components.
    """
    apart = "of_a <> of_b"
    sizes = near.groupBy("a").agg(F.expr(f"1 + sum(n_shingles) filter (where {apart}) div {block}").alias("rows"), F.expr(f"1 + sum(n_shingles) div {block}").alias("columns"))
    placed = near.join(sizes.where("rows is not null"), "a")
    asking = placed.where(apart).selectExpr("a", "b", "of_b", "true as asks", "pmod(xxhash64(b), rows) as i", "explode(sequence(0L, columns - 1)) as j")
    asked = placed.selectExpr("a", "b", "of_b", "false as asks", "explode(sequence(0L, rows - 1)) as i", "pmod(xxhash64(b), columns) as j")

    def run(table: pa.Table) -> pa.Table:
        asks, ids, component = (table.column(x).to_numpy().copy() for x in ("asks", "b", "of_b"))
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(len(ids), -1)
        shingles = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        size = np.array([len(x) for x in shingles])
        found = []
        for x in np.flatnonzero(asks):
            others = np.flatnonzero(~asks & (component != component[x]))
            others = others[not_ruled_out(np.broadcast_to(signatures[x], (len(others), signatures.shape[1])), signatures[others], threshold / 100, missed)]
            if not len(others):
                continue
            values = np.concatenate([shingles[y] for y in others])
            shared = shingles[x][np.minimum(np.searchsorted(shingles[x], values), size[x] - 1)] == values
            common = np.add.reduceat(shared, np.cumsum(size[others]) - size[others], dtype=np.int64)
            for y in others[100 * common >= threshold * (size[x] + size[others] - common)]:
                if component[y] != component[x]:
                    found.append((ids[x], ids[y]))
                    component[component == component[y]] = component[x]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    rows = asking.unionByName(asked).join(sets.withColumnRenamed("doc_id", "b"), "b")
    return rows.groupBy("a", "i", "j").applyInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """For each node of the links `a`, `b`, the smallest node that it is connected with.

    Each round links the larger neighbours of a node, then the smaller ones, to the smallest; the
    number of links never grows, and a chain shortens to a star in few rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        after = stored(small.where("a <> b").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after


def with_centre(members: DataFrame) -> DataFrame:
    """Each class `b` of the buckets (`band`, `b`, n_shingles, bucket size `n`) with `a`, the most central class of a bucket it is in.

    Of a group of edited copies, the one nearest to all others shares the most and the largest buckets.
    """
    company = members.groupBy("b").agg(F.sum("n").alias("company"))
    centres = members.join(company, "b").groupBy("band").agg(F.min_by("b", F.struct(-F.col("company"), F.col("b"))).alias("a"))
    return members.join(centres, "band").select("a", "b", "n_shingles").distinct()


def near_duplicates(docs: DataFrame, shingle_size: int = 5, threshold: int = 80, bands: int = 24, rows: int = 4, values: int = 192, missed: float = 1e-5) -> DataFrame:
    """Component of near duplicates of every document in `docs` (doc_id, text; other columns are ignored).

    Two documents are linked when their shingle sets have 100 * common >= `threshold` * united.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id). A null text, or one without words, is linked with nothing; repeated
    rows with one doc_id each get that id's component; an empty table gives no rows.

    With 24 bands of 4 values, a pair at a similarity of 0.8 shares no bucket with a probability of
    3e-6. Signatures have `values` values, of which the bands use the first; `missed` bounds the probability that the posterior rules such a pair out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(sketch(docs, shingle_size, bands, rows, values), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    single = filled.join(classes, ["same", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    single = stored(single.select("doc_id", "n_shingles", "bands", "signature"), "classes")
    signatures = single.select("doc_id", "signature")
    members = single.select(F.col("doc_id").alias("b"), "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("b").alias("n")).where("n > 1")
    near = stored(with_centre(members.join(shared, "band")), "near")

    def texts_of(ids: DataFrame) -> DataFrame:
        # Joined the same way at every size; the ids may be as many as the documents.
        return docs.join(ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    pairs = near.where("a <> b").select("a", "b")
    pairs = pairs.join(signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("signature_a")), "a")
    pairs = pairs.join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("signature_b")), "b")
    found = stored(likely(pairs, threshold / 100, missed), "pairs")
    links = stored(confirmed(found, texts_of(found.select(F.explode(F.array("a", "b")).alias("doc_id"))), shingle_size, threshold), "links")

    joined = connected(links)
    of_a, of_b = (joined.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in ("a", "b"))
    here = near.join(of_a, "a", "left").join(of_b, "b", "left").select("a", "b", "n_shingles", F.coalesce("of_a", "a").alias("of_a"), F.coalesce("of_b", "b").alias("of_b"))
    here = stored(here, "near-components")
    # Two classes alone at a centre are a pair that was compared already.
    open_centres = here.groupBy("a").agg(F.count("b").alias("n"), F.count_if(F.col("of_a") != F.col("of_b")).alias("apart")).where("apart > 0 and n > 2")
    here = stored(here.join(open_centres.select("a"), "a", "left_semi"), "open")
    sets = shingle_sets(texts_of(here.select(F.col("b").alias("doc_id"))), shingle_size).join(signatures, "doc_id")
    groups = connected(links.unionByName(bridges(here, stored(sets, "sets"), threshold, missed)))
    of_class = classes.join(groups, classes.doc_id == groups.node, "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    result = sketches.join(of_class, "same", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return result.withColumn("kept", F.expr("doc_id = component_id"))
