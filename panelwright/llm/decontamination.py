"""Documents that contain items of a benchmark, exactly or nearly.

A document is compared with an item through windows of the item's own length in words. Windows are
laid wherever the document has a shingle of some item; all others have nothing in common with any.
Each window gets a SimHash fingerprint. Two fingerprints that differ in few bits agree, but for one
bit at most, in at least one of their blocks, so a join on the blocks finds all items within the
radius. The similarity of the weighted shingles, counted exactly, decides. Items too short for a
shingle are looked for word by word.

All of it is SQL, so nothing leaves Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import stored

BITS = 64
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(text: str) -> str:
    """SQL for the words of a text column, in lower case."""
    return f"filter(split(lower({text}), '{BETWEEN_WORDS}'), x -> x <> '')"


def shingles(words: str, size: int) -> str:
    """SQL for the hashes of all runs of `size` words, in their order; none if there are fewer."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return f"if(size({words}) < {size}, array(), transform(sequence(0, greatest(0, size({words}) - {size})), i -> xxhash64({run})))"


def weighted(shingles: str) -> str:
    """SQL for a set in which a shingle that occurs n times has n members."""
    return f"transform({shingles}, (h, i) -> xxhash64(h, size(filter(slice({shingles}, 1, i), x -> x = h))))"


def fingerprint(shingles: str) -> str:
    """SQL for the SimHash: each bit is the majority over the shingles, repeated ones counting anew."""
    votes = f"aggregate({shingles}, 0, (n, h) -> n + if((shiftright(h, k) & 1) = 1, 1, -1))"
    return f"aggregate(sequence(0, {BITS - 1}), 0L, (f, k) -> f | if({votes} > 0, shiftleft(1L, k), 0L))"


def block_keys(blocks: int, near: bool) -> str:
    """SQL for the blocks of `fingerprint` with their places; with `near`, also each with one bit turned."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keys = []
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        value = f"(shiftrightunsigned(fingerprint, {a}) & {(1 << (b - a)) - 1}L)"
        keys += [f"{value} * {blocks} + {k}", *(f"({value} ^ {1 << bit}L) * {blocks} + {k}" for bit in range(b - a) if near)]
    return f"array({', '.join(keys)})"


def contaminated(docs: DataFrame, items: DataFrame, shingle_size: int = 5, threshold: float = 0.8, blocks: int = 10) -> DataFrame:
    """The items of `items` (item_id, text) that documents of `docs` (doc_id, text) contain.

    Returns doc_id, item_id, similarity (shared over united weight of the shingles, `threshold` at
    least), first_word and n_words of the most similar window; one row for each document and item.
    Items under `shingle_size` words count only where all their words stand in order, with similarity 1.
    Texts without words contain nothing and are contained in nothing.
    Repeated rows and other columns change nothing; empty tables give no rows.

    Fingerprints are searched within 2 * `blocks` - 1 bits. At a similarity of 0.8 two of them differ
    in about 10 of 64 bits, and in 20 or more once in a thousand times.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item = items.select("item_id", F.expr(words("text")).alias("w")).select("item_id", F.size("w").alias("n_words"), F.expr(shingles("w", shingle_size)).alias("s"))
    item = stored(item.where("size(s) > 0").dropDuplicates(["item_id", "s"]), "benchmark-items")
    marks = item.selectExpr("n_words", "posexplode(s) as (at, h)").distinct()
    found = docs.selectExpr("doc_id", f"{words('text')} as w").selectExpr("doc_id", "size(w) as n", f"posexplode({shingles('w', shingle_size)}) as (place, h)")
    windows = found.join(marks, "h").selectExpr("doc_id", "n_words", "greatest(0, least(place - at, n - n_words)) as first_word").distinct()
    windows = stored(windows, "windows").groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows"))

    cut = docs.join(windows, "doc_id").selectExpr("doc_id", "windows", f"{words('text')} as w")
    cut = cut.selectExpr("doc_id", f"{shingles('w', shingle_size)} as all", "explode(windows) as window")
    cut = cut.selectExpr("doc_id", "window.first_word", "window.n_words", f"slice(all, window.first_word + 1, window.n_words - {shingle_size - 1}) as s")
    cut = cut.selectExpr("*", f"{fingerprint('s')} as fingerprint")
    keyed = stored(cut.selectExpr("doc_id", "first_word", "n_words", "fingerprint", f"{weighted('s')} as s"), "fingerprints")
    sought = item.selectExpr("item_id", "s", f"{fingerprint('s')} as fingerprint")
    sought = sought.selectExpr("item_id", f"{weighted('s')} as item_s", "fingerprint as item_fingerprint", f"explode({block_keys(blocks, near=True)}) as key")
    near = keyed.selectExpr("*", f"explode({block_keys(blocks, near=False)}) as key").join(sought, "key").where(f"bit_count(fingerprint ^ item_fingerprint) < {2 * blocks}")
    alike = near.selectExpr("doc_id", "item_id", "first_word", "n_words", "size(array_intersect(s, item_s)) / size(array_union(s, item_s)) as similarity")
    short = items.select("item_id", F.expr(words("text")).alias("w")).where(f"size(w) between 1 and {shingle_size - 1}")
    for (n,) in short.select(F.size("w")).distinct().collect():
        whole = short.where(F.size("w") == n).selectExpr("item_id", f"explode({shingles('w', n)}) as h")
        runs = docs.selectExpr("doc_id", f"{words('text')} as w").selectExpr("doc_id", f"posexplode({shingles('w', n)}) as (first_word, h)")
        alike = alike.unionByName(runs.join(whole, "h").selectExpr("doc_id", "item_id", "first_word", f"{n} as n_words", "1D as similarity"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return alike.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(best).selectExpr("doc_id", "item_id", "best.similarity", "-best.before as first_word", "best.n_words")


def without_contaminated(docs: DataFrame, items: DataFrame, **options: object) -> DataFrame:
    """`docs` without the documents that contain an item, found as by `contaminated`."""
    return docs.join(contaminated(docs, items, **options).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
