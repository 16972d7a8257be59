"""A text quality classifier on learned vectors of words and character n-grams.

Words and character n-grams are hashed into buckets. Each bucket has a learned vector; a document is
the mean of its vectors, and a softmax layer turns that into a probability. Training is stochastic
gradient descent in numpy on a bounded sample of labelled documents. As everything behind the
buckets is linear, scoring needs one number a bucket, so whole texts are scored at the speed of a
table lookup.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches

BASE = np.uint64(0x9E3779B97F4A7C15)


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Features:
    """Buckets of the words and character n-grams of a text, and of word pairs that it repeats."""

    def __init__(self, bits: int, sizes: tuple[int, ...]):
        self.shift, self.sizes = np.uint64(64 - bits), sizes
        self.up = self.down = np.ones(1, np.uint64)

    def bucket(self, values: np.ndarray, kind: int) -> np.ndarray:
        values = (values + np.uint64(kind)) * BASE
        return ((values ^ (values >> np.uint64(29))) * BASE) >> self.shift

    def words(self, codes: np.ndarray) -> np.ndarray:
        """A number for each word: its characters weighted by powers that begin anew with the word."""
        blank = codes <= 32
        starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(self.up) < len(codes):
            self.up, self.down = (np.cumprod(np.full(2 * len(codes), x, np.uint64)) for x in (BASE, INVERSE))
        return np.add.reduceat(np.where(blank, np.uint64(0), codes) * self.up[: len(codes)], starts) * self.down[starts]

    def __call__(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        if not len(codes):
            return np.zeros(0, np.int64)
        words = self.words(codes)
        pairs = words[:-1] * BASE + words[1:]
        again = len(pairs) - len(np.unique(pairs))
        found = [self.bucket(words, 1), np.repeat(self.bucket(np.zeros(1, np.uint64), 0), 4 * again)]
        grams = codes
        for size in range(2, max(self.sizes) + 1):
            grams = grams[: max(0, len(codes) - size + 1)] * BASE + codes[size - 1 :]
            if size in self.sizes:
                found.append(self.bucket(grams, size))
        return np.concatenate(found).astype(np.int64)


def train(texts: list[str], good: np.ndarray, features: Features, buckets: int, dimensions: int, passes: int, rate: float, seed: int) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log-odds of a good text, and the log-odds of an empty one."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (buckets, dimensions)).astype(np.float32) / dimensions
    layer = np.zeros((2, dimensions), np.float32)
    share = (np.bincount(good, minlength=2) + 1) / (len(good) + 2)
    bias = np.log(share)
    for step in range(passes):
        pace = rate * (1 - step / passes)
        for k in random.permutation(len(texts)):
            found, counts = np.unique(features(texts[k]), return_counts=True)
            if not len(found):
                continue
            weights = (counts / counts.sum()).astype(np.float32)
            mean = weights @ vectors[found]
            odds = np.exp(layer @ mean + bias)
            error = ((np.arange(2) == good[k]) - odds / odds.sum()).astype(np.float32)
            back = error @ layer
            layer += pace * np.outer(error, mean)
            vectors[found] += pace * 20 * np.outer(weights, back)
            if not layer.any():
                layer += random.normal(0, 0.1, layer.shape).astype(np.float32)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, bits: int = 18, sizes: tuple[int, ...] = (3, 4), dimensions: int = 8, passes: int = 3, rate: float = 0.5, threshold: float = 0.3, seed: int = 3) -> DataFrame:
    """Probability that a text is good, for every row of `docs` (doc_id, text; other columns are ignored).

    `labels` has doc_id and quality (1 good, 0 bad). Documents whose id has a CRC-32 divisible by 5 are
    held out: their labels are never seen. Of the others, `sample` labelled ones at most are drawn by
    a hash of their ids to train on. Returns doc_id, held_out, score and predicted (1 from `threshold`
    on). A null or empty text gets the score of the training sample's mean; without labels it is a half.
    """
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0")
    marked = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")).where(~held_out)
    drawn = marked.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    features = Features(bits, sizes)
    table, base = train([x.text or "" for x in rows], np.array([int(x.quality == 1) for x in rows], np.int64), features, 1 << bits, dimensions, passes, rate, seed)
    table = docs.sparkSession.sparkContext.broadcast(table)

    def run(batch):
        odds = [table.value[found].mean() if len(found := features(x.as_py() or "")) else 0.0 for x in batch.column(1)]
        return {"doc_id": batch.column(0), "score": 1 / (1 + np.exp(-np.clip(np.array(odds, float) + base, -30, 30)))}

    scored = map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
