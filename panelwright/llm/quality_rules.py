"""Document quality from rule statistics, judged by an isolation forest.

Each text is measured by simple rules: lengths, symbols, repeated lines and repeated word windows.
Fixed limits reject the plainly bad ones. The rest is judged together: a forest of random splits
isolates unusual documents after few splits, and labelled documents tell how short a path is a
reason to reject one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored

SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(x for x in range(256) if x not in SYMBOLS)
NOT_UPPER = bytes(x for x in range(256) if not 65 <= x <= 90)
NOT_MARKS = bytes(x for x in range(256) if chr(x) not in "!?")
CONTINUED = bytes(range(0x80, 0xC0))
BLANKS = b"\t\n\v\f\r "
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
#: What the forest sees.
FEATURES = ["symbols", "capitals", "marks"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that is found twice or more."""
    ids: dict[bytes, int] = {}
    values = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(words) <= window or len(ids) == len(words):
        return 0
    group = values
    for size in range(1, window):
        group = group[:-1] * len(ids) + values[size:]
        if size < window - 1:
            _, group = np.unique(group, return_inverse=True)
    _, first, counts = np.unique(group, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[first] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts in COUNTS for a text in UTF-8."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text.translate(None, BLANKS + CONTINUED)),
        len(text.translate(None, NOT_SYMBOLS)),
        len(lines) - len({*lines}),
        repeated_words(words),
        len(text.translate(None, NOT_UPPER)),
        len(text.translate(None, NOT_MARKS)),
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of each document; a null text has no words."""

    def run(batch):
        rows = np.array([measure(x.as_buffer().to_pybytes()) if x.is_valid else (0,) * len(COUNTS) for x in batch.column(1)], np.int64)
        return {"doc_id": batch.column(0)} | {name: rows[:, k] for k, name in enumerate(COUNTS)}

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return map_batches(columns, run, "doc_id long, " + ", ".join(f"{x} long" for x in COUNTS))


def features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of rows of COUNTS, damped for texts of few words.

    Each is near 0 for ordinary prose: capitals count beyond one a word. Repeats are left to the fixed
    limits, since ordinary documents share openings and footers in all degrees.
    """
    words, chars, symbols, _, _, upper, marks = np.maximum(counts, 0).astype(float).T
    some = words + 20
    return np.column_stack([symbols / some, np.maximum(upper - words, 0) / (chars + 100), marks / some])


class Tree(NamedTuple):
    """One tree as arrays by node. Rows at or below the split go on to the next node, others to `child`.

    A leaf has feature -1, and `depth` is its expected path length.
    """

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray


def expected_path(n: int) -> float:
    """The mean path length of an unsuccessful search among n values, for what a leaf leaves unsplit."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_tree(rows: np.ndarray, random: np.random.Generator, depth_limit: int) -> Tree:
    """Split `rows` at random features and values until each stands alone or the limit is reached."""
    nodes: list[list[float]] = []

    def grow(part: np.ndarray, depth: int) -> None:
        at = len(nodes)
        varied = np.flatnonzero(part.max(axis=0) > part.min(axis=0)) if len(part) > 1 and depth < depth_limit else []
        if not len(varied):
            nodes.append([-1, 0.0, -1, depth + expected_path(len(part))])
            return
        k = int(random.choice(varied))
        split = random.uniform(part[:, k].min(), part[:, k].max())
        nodes.append([k, split, -1, 0.0])
        below = part[:, k] <= split
        grow(part[below], depth + 1)
        nodes[at][2] = len(nodes)
        grow(part[~below], depth + 1)

    grow(rows, 0)
    feature, split, child, depth = (np.array(x) for x in zip(*nodes, strict=True))
    return Tree(feature.astype(np.int64), split, child.astype(np.int64), depth)


def path_lengths(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The mean length of the path that isolates each row."""
    total = np.zeros(len(rows))
    for tree in trees:
        at = np.zeros(len(rows), np.int64)
        inner = tree.feature[at] >= 0
        while inner.any():
            here = at[inner]
            below = rows[inner, tree.feature[here]] <= tree.split[here]
            at[inner] = np.where(below, here + 1, tree.child[here])
            inner = tree.feature[at] >= 0
        total += tree.depth[at]
    return total / len(trees)


def fit_forest(statistics: DataFrame, trees: int, tree_rows: int, seed: int) -> list[Tree]:
    """A forest grown on `trees` x `tree_rows` rows at most, drawn by a hash of their ids."""
    drawn = statistics.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(trees * tree_rows).select(*COUNTS).toPandas()
    rows, random = features(drawn.to_numpy(np.int64).reshape(-1, len(COUNTS))), np.random.default_rng(seed)
    size = min(len(rows), tree_rows)
    limit = 2 * int(np.ceil(np.log2(max(2, size))))
    return [grow_tree(rows[random.choice(len(rows), size, replace=False)], random, limit) for _ in range(trees)] if size else []


def with_path_length(statistics: DataFrame, trees: list[Tree]) -> DataFrame:
    """The statistics with `path_length`; without trees all paths are endless."""
    names = statistics.columns

    def run(batch):
        counts = np.column_stack([batch.column(x).to_numpy() for x in COUNTS])
        lengths = path_lengths(trees, features(counts)) if trees else np.full(len(counts), np.inf)
        return {x: batch.column(x) for x in names} | {"path_length": lengths}

    return map_batches(statistics, run, ", ".join(f"{x} {t}" for x, t in statistics.dtypes) + ", path_length double")


def shortest_good_path(scored: DataFrame, labels: DataFrame, lost: float) -> float:
    """The path length below which a document is rejected.

    Of all cuts, counted over every labelled document in steps of a hundredth, this is the one that
    rejects the most bad documents beyond the good ones it costs, while it rejects at most the share
    `lost` of the good ones. Without good and bad labels nothing is rejected.
    """
    marked = scored.join(labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")), "doc_id")
    steps = marked.groupBy(F.floor(F.col("path_length") * 100).alias("step")).agg(F.sum(F.expr("int(quality = 1)")).alias("good"), F.sum(F.expr("int(quality = 0)")).alias("bad"))
    counts = np.array(sorted(map(tuple, steps.where("step < 1000000").collect())), np.int64).reshape(-1, 3)
    good, bad = np.cumsum(counts[:, 1]), np.cumsum(counts[:, 2])
    if not len(counts) or not good[-1] or not bad[-1]:
        return 0.0
    gain = np.where(good <= lost * good[-1], bad - good, 0)
    return float(counts[gain.argmax(), 0] + 1) / 100 if gain.max() > 0 else 0.0


def judge_quality(docs: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 256, lost: float = 0.01, seed: int = 7) -> DataFrame:
    """Rule statistics and verdict of every document in `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, the COUNTS, base_failed (under 10 words, or over a fifth of them in repeated
    windows), path_length and kept. A null or empty text has no words, so it fails. Equal rows get
    equal results, and an empty table gives no rows. `labels` has doc_id and quality (1 good, 0 bad).

    The forest learns from the documents that pass the fixed limits, `trees` x `tree_rows` of them at
    most; statistics, path lengths and the labelled cut cover all documents.
    """
    limits = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    statistics = stored(rule_statistics(docs).withColumn("base_failed", limits), "rule-statistics")
    forest = fit_forest(statistics.where("not base_failed"), trees, tree_rows, seed)
    scored = with_path_length(statistics, forest)
    cut = shortest_good_path(scored.where("not base_failed"), labels, lost)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= cut))
