"""The trie of shared beginnings of conversations, with what sharing them would save.

A node stands for a distinct sequence of first turns, and every conversation that starts with it is
its member. Turns are hashed so that the hash of a beginning is a running sum. Sums are taken within
sorted partitions first and then carried over their borders, so a conversation may be as long as it
likes and no group of conversations meets in one task.

Conversations are grouped by blocks of a few turns at first: copies fall together, and one of them
stands for all in the later steps. Only where several different blocks follow the same beginning are
the turns inside them compared one by one; elsewhere they simply take over the members of their block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored
from panelwright.session import ship_package

#: An odd multiplier; its powers tell the places in a conversation apart.
STEP = 0x9E3779B97F4A7C15
LIMIT = 2**64
ROOT = bytes(16)
WORDS = r"[^\\x20\\x09-\\x0D]+"


class Beginning(NamedTuple):
    """The last known place in a conversation that goes on in the next partition."""

    conv_id: int
    depth: int
    sums: tuple[int, int]
    words: int

    def followed_by(self, depth: int, sums: tuple[int, int], words: int) -> Beginning:
        scale = pow(STEP, self.depth, LIMIT)
        return Beginning(self.conv_id, self.depth + depth, tuple((a + scale * b) % LIMIT for a, b in zip(self.sums, sums, strict=True)), self.words + words)


def running_sums(turns: DataFrame) -> DataFrame:
    """Depth, hash sums and words up to every turn, counted from the start of its partition at the earliest."""
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("first"), F.xxhash64(F.lit(2), role, text).alias("second"), F.regexp_count(text, F.expr(f"'{WORDS}'")).cast("long").alias("words")
    )
    order = ["conv_id", "turn", "first", "second"]

    def run(batches):
        part, conv_id, depth, carried, scale = TaskContext.get().partitionId(), None, 0, np.zeros(3, np.uint64), np.ones(1, np.uint64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            lengths = np.diff(np.r_[starts, len(ids)])
            if ids[0] != conv_id:
                depth, carried, scale = 0, np.zeros(3, np.uint64), np.ones(1, np.uint64)
            place = np.arange(len(ids)) - np.repeat(starts, lengths)
            power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(lengths.max(), STEP, np.uint64)])[place]
            power[: lengths[0]] *= scale
            place[: lengths[0]] += depth
            values = np.stack([batch.column(k).to_numpy().view(np.uint64) for k in (2, 3, 4)])
            values[:2] *= power
            totals = np.cumsum(values, axis=1, dtype=np.uint64)
            before = totals[:, starts] - values[:, starts]
            before[:, 0] -= carried
            totals -= np.repeat(before, lengths, axis=1)
            conv_id, depth, carried, scale = ids[-1], place[-1] + 1, totals[:, -1], power[-1:] * np.uint64(STEP)
            above, signed = totals - values, np.int64
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(ids), part, np.int32), "conv_id": ids, "depth": place + 1, "first": totals[0].view(signed), "second": totals[1].view(signed),
                "first_above": above[0].view(signed), "second_above": above[1].view(signed), "words": values[2].view(signed), "total": totals[2].view(signed),
            })

    kinds = "part int, conv_id long, depth long, first long, second long, first_above long, second_above long, words long, total long"
    return hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, kinds)


def beginnings(sums: DataFrame) -> dict[int, Beginning]:
    """By partition, what its first conversation had before it; one row for each partition reaches the driver."""
    ends = sums.groupBy("part").agg(F.min("conv_id").alias("opens"), F.max_by(F.struct("conv_id", "depth", "first", "second", "total"), F.struct("conv_id", "depth")).alias("last"))
    found, open_ = {}, None
    for part, opens, last in sorted(ends.collect()):
        own = (last.depth, (last.first % LIMIT, last.second % LIMIT), last.total)
        if open_ and open_.conv_id == opens:
            found[part] = open_
        open_ = open_.followed_by(*own) if part in found and last.conv_id == opens else Beginning(last.conv_id, *own)
    return found


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, `node` (equal for equal beginnings), the node `above`, words of the turn and `total` up to it."""
    sums = stored(running_sums(turns), "running-sums")
    ahead = beginnings(sums)

    def run(batch):
        part, ids, depth, *hashes, words, total = (x.to_numpy() for x in batch.columns)
        hashes, depth, total = np.stack(hashes).view(np.uint64), depth.copy(), total.copy()
        for k in {*part.tolist()} & ahead.keys():
            start, rows = ahead[k], (part == k) & (ids == ahead[k].conv_id)
            hashes[:, rows] = hashes[:, rows] * np.uint64(pow(STEP, start.depth, LIMIT)) + np.array([*start.sums, *start.sums], np.uint64)[:, None]
            depth[rows] += start.depth
            total[rows] += start.words
        node, above = (pa.array([x.tobytes() for x in pair.T.copy()], pa.binary()) for pair in (hashes[:2], hashes[2:]))
        return {"conv_id": ids, "depth": depth, "node": node, "above": above, "words": words, "total": total}

    return map_batches(sums, run, "conv_id long, depth long, node binary, above binary, words long, total long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of `turns` (conv_id, turn, role, text; other columns are ignored), and where conversations end.

    Turns follow each other by `turn`, null first; equal ones stand in a fixed order. Null roles and
    texts count as empty, and turns without a conv_id are left out. `conversations` may name further
    conv_ids, which have no turns; without any conversation there are no rows.

    A node has `node` (its key), depth, conv_id (its smallest member, whose first `depth` turns it
    stands for), parent_conv_id (null for the root, which has no turns), n_convs, n_children, n_leaves
    (nodes without children among it and all below it) and saved_tokens: the words that need not be
    read again if each turn at or below the node is read once for all members. The second table
    has the `node` at which each conv_id ends. `block` is the number of turns compared at once.
    """
    rows = stored(prefixes(turns), "prefixes")
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("node", "total"), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        ends = named.join(ends, "conv_id", "full").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"), F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    ends = stored(ends, "ends")
    copies = stored(ends.groupBy("node", "total").agg(F.count("conv_id").alias("n"), F.min("conv_id").alias("conv_id")), "copies")

    # One row for each block of each distinct conversation, then one for each distinct block behind the same beginning.
    number = F.expr(f"(depth - 1) div {block}").alias("number")
    own = rows.join(copies.select("conv_id"), "conv_id", "left_semi")
    blocks = own.groupBy("conv_id", number).agg(F.min_by("above", "depth").alias("start"), F.max_by("node", "depth").alias("end"))
    blocks = stored(blocks, "blocks")
    distinct = blocks.join(copies.select("conv_id", "n"), "conv_id").groupBy("start", "end").agg(F.sum("n").alias("n"), F.min(F.struct("conv_id", "number")).alias("of")).select("start", "end", "n", "of.*")
    distinct = stored(distinct, "distinct-blocks")
    apart = distinct.groupBy("start").agg((F.count("end") > 1).alias("apart"))
    steps = distinct.join(apart, "start").join(rows.select("*", number), ["conv_id", "number"])
    steps = stored(steps.select("start", "end", "apart", "n", "conv_id", "depth", "node", "above", "words", "total"), "steps")
    columns = ["node", "above", "depth", "words", "total", "n_convs", "conv_id"]
    alike = steps.where("not apart").withColumnRenamed("n", "n_convs").select(columns)
    compared = steps.where("apart").groupBy("node", "above", "depth", "words", "total").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(columns)
    root = copies.agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("conv_id is not null")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), *[F.lit(0).cast("long").alias(x) for x in ("depth", "words", "total")], "n_convs", "conv_id")
    nodes = stored(alike.unionByName(compared).unionByName(root), "nodes")

    # What a node has below it is a sum over its members: each conversation counts all its words as often as it has
    # copies, less the words of the nodes that it is the smallest member of.
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("depth").alias("n_children"))
    first = nodes.groupBy("conv_id").agg(F.sum("words").alias("words"))
    members = copies.join(first, "conv_id", "left").join(children, "node", "left").select(
        "conv_id", F.expr("n * total - coalesce(words, 0)").alias("repeated"), F.expr("total - coalesce(words, 0)").alias("of_others"), F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf")
    )
    members = stored(members, "members")
    sums = [F.sum("repeated").alias("repeated"), F.sum("leaf").alias("n_leaves")]
    by_block = blocks.join(members, "conv_id").groupBy("start", "end").agg(*sums)
    below = steps.select("start", "end", "node").join(by_block.withColumnRenamed("n_leaves", "leaf"), ["start", "end"]).groupBy("node").agg(*sums)
    below = below.unionByName(members.agg(*sums).select(F.lit(ROOT).alias("node"), "repeated", "n_leaves"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(below, "node").join(members.select("conv_id", "of_others"), "conv_id").join(children, "node", "left").join(parents, "above", "left")
    return trie.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        F.expr("repeated - (n_convs - 1) * (total - words) - of_others").alias("saved_tokens"),
    ), ends.select("node", "conv_id")
