"""Hard negatives of labelled vectors: rows of another label that score nearly as high as the true matches.

Vectors are laid along a Hilbert curve within each label and written as Parquet rows in numbered
blocks, so that a block covers a small box of the space. A zone map keeps the least and the greatest
value of each dimension for every block. An anchor's positives decide between which scores its
negatives must lie; interval arithmetic on the zone maps tells which blocks can hold such scores, and
only those are read again.

Anchors meet the rows in tiles: a group of anchors and a run of neighbouring blocks, both of bounded
size. Each tile keeps the best few rows of an anchor, so what is ranked at the end is small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored
from panelwright.session import ship_package

#: Rows of a block and of a tile, anchors of a group and zone maps that are looked through at once.
BLOCK, TILE, GROUP, ZONES = 1024, 16384, 32768, 4096
#: Components are whole numbers up to this size, so that any score fits into 64 bits.
LARGEST = 2**27
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def matrix(cells: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of 32-bit integers from their bytes, one a row."""
    rows = cells.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, in the fastest arithmetic that rounds none of them."""
    size = np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if size < 2**24 else np.float64 if size < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id, label and `cells`: floor(scale * component) as 32-bit integers, one row for each vec_id.

    Rows with a null id or label, or with a null or non-finite component, are left out.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    usable = usable.where("vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = usable.withColumn("embedding", F.expr(f"concat(embedding, array_repeat(0D, {width} - size(embedding)))"))

    def run(batch):
        values = batch.column(2).flatten().to_numpy().reshape(-1, width) if width else np.zeros((batch.num_rows, 0))
        cells = np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype("<i4")
        return {"vec_id": batch.column(0), "label": batch.column(1), "cells": pa.array([x.tobytes() for x in cells], pa.binary())}

    cells = map_batches(padded, run, "vec_id long, label long, cells binary")
    return cells.groupBy("vec_id").agg(F.min(F.struct("label", "cells")).alias("row")).select("vec_id", "row.*")


def curve_places(cells: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int = 2) -> np.ndarray:
    """Places on a Hilbert curve through the box from `low` to `high`, as rows of bytes in ascending order.

    Each dimension is cut into 2 ** bits parts. Going from the coarsest cut to the finest, axes are
    exchanged or turned over so that neighbouring parts follow each other, then written in Gray code.
    """
    x = ((cells - low) * 2**bits // (high - low + 1)).astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = 2**bit - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turns = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        turns ^= np.where((x[-1] >> bit) & 1 == 1, 2**bit - 1, 0)
    x ^= turns
    return np.packbits(np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).T.astype(np.uint8), axis=1)


def blocks_on_curve(rows: DataFrame) -> DataFrame:
    """`rows` in the order of label and Hilbert curve, with the numbers of their `block` and `tile`."""

    def extremes(batches):
        low = high = None
        for batch in batches:
            if batch.num_rows:
                cells = matrix(batch.column(0))
                low = np.minimum(cells.min(axis=0), cells[0] if low is None else low)
                high = np.maximum(cells.max(axis=0), cells[0] if high is None else high)
        if low is not None:
            yield pa.RecordBatch.from_pydict({"axis": np.arange(len(low)), "low": low.astype(np.int64), "high": high.astype(np.int64)})

    ship_package(rows.sparkSession)
    ends = rows.select("cells").mapInArrow(extremes, "axis long, low long, high long").groupBy("axis").agg(F.min("low"), F.max("high"))
    _, low, high = np.array(sorted(ends.collect()), np.int64).reshape(-1, 3).T

    def place(batch):
        places = curve_places(matrix(batch.column("cells")), low, high) if len(low) else np.zeros((batch.num_rows, 0), np.uint8)
        return {x: batch.column(x) for x in ("vec_id", "label", "cells")} | {"place": pa.array([x.tobytes() for x in places], pa.binary())}

    def number(batches):
        first, part = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            k = np.arange(first, first + batch.num_rows)
            first += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(part + k // BLOCK), pa.array(part + k // TILE), *batch.columns], names=["block", "tile", "vec_id", "label", "cells"])

    order = ["label", "place", "vec_id"]
    along = map_batches(rows, place, "vec_id long, label long, cells binary, place binary").repartitionByRange(*order).sortWithinPartitions(*order)
    return along.select("vec_id", "label", "cells").mapInArrow(number, "block long, tile long, vec_id long, label long, cells binary")


def zone_maps(rows: DataFrame) -> DataFrame:
    """The box of each block: `low` and `high` of every dimension, and its least and greatest label.

    A block that two Arrow batches share has two boxes.
    """

    def run(batch):
        block, label, cells = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        low, high = (pa.array([x.tobytes() for x in end.reduceat(cells, starts)], pa.binary()) for end in (np.minimum, np.maximum))
        return {"block": block[starts], "least": np.minimum.reduceat(label, starts), "greatest": np.maximum.reduceat(label, starts), "low": low, "high": high}

    return map_batches(rows.select("block", "label", "cells"), run, "block long, least long, greatest long, low binary, high binary")


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the `k` highest scores, highest first and earlier ones first among equals."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return kept[np.argsort(-scores[kept], kind="stable")[:k]]


def in_tiles(anchors: DataFrame, rows: DataFrame, keys: list[str], k: int, windows: tuple[int, int] | None = None) -> DataFrame:
    """For each anchor, and each of its `positives` if there are `windows`, the best `k` rows of every tile."""

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids, labels, cells = right["vec_id"].to_numpy(), right["label"].to_numpy(), matrix(right["cells"])
        found = []
        for start in range(0, left.num_rows if len(ids) else 0, 256):
            part = left.slice(start, 256)
            scores = exact_products(matrix(part["cells"]), cells)
            for own, anchor, label, wanted in zip(scores, part["vec_id"].to_pylist(), part["label"].to_pylist(), part["positives"].to_pylist(), strict=True):
                if windows is None:
                    fitting = np.flatnonzero((labels == label) & (ids != anchor))
                    found += [(anchor, None, None, int(ids[j]), int(own[j])) for j in fitting[best(own[fitting], k)]]
                    continue
                others = np.flatnonzero(labels != label)
                values = own[others]
                for positive in wanted:
                    least, most = (x * positive["score"] for x in windows)
                    fitting = np.flatnonzero((100 * values >= least) & (100 * values <= most))
                    found += [(anchor, positive["id"], positive["score"], int(ids[others[j]]), int(values[j])) for j in fitting[best(values[fitting], k)]]
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    # New names for the columns, as both sides may stem from one table.
    rows = rows.select(*[F.col(x).alias(x) for x in (*keys, "vec_id", "label", "cells")])
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, FOUND)


def blocks_to_read(anchors: DataFrame, zones: DataFrame, groups: int, windows: tuple[int, int]) -> DataFrame:
    """Each anchor group with the blocks that may hold a row of another label within a window of one of its anchors."""

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        low, high = matrix(right["low"]), matrix(right["high"])
        least, greatest = right["least"].to_numpy(), right["greatest"].to_numpy()
        needed = np.zeros(right.num_rows, bool)
        for start in range(0, left.num_rows if right.num_rows else 0, 256):
            part = left.slice(start, 256)
            cells, label = matrix(part["cells"]), part["label"].to_numpy()[:, None]
            up, down = np.maximum(cells, 0), np.minimum(cells, 0)
            scores = [[x["score"] for x in wanted] for wanted in part["positives"].to_pylist()]
            lowest, highest = np.array([(windows[0] * min(x), windows[1] * max(x)) for x in scores], np.int64).T[:, :, None]
            reached = 100 * (exact_products(up, high) + exact_products(down, low)) >= lowest
            reached &= 100 * (exact_products(up, low) + exact_products(down, high)) <= highest
            needed |= (reached & ~((least == label) & (greatest == label))).any(axis=0)
        return pa.table({"group": pa.array([key[0].as_py()] * int(needed.sum()), pa.int64()), "block": right["block"].filter(pa.array(needed))})

    lanes = zones.count() // ZONES + 1
    looking = anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    looked = zones.withColumn("lane", F.expr(f"cast(pmod(xxhash64(block), {lanes}) as int)")).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    return looking.groupBy("group", "lane").cogroup(looked.groupBy("group", "lane")).applyInArrow(run, "group long, block long").distinct()


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, windows: tuple[int, int] = (30, 90), scale: float = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    `vectors` has vec_id, embedding and an integer label; other columns are ignored, but `anchor`, a
    condition that picks the anchors, may use vec_id and label. Components become floor(scale *
    component), and scores are inner products of these. An anchor's positives are the `positives` best
    other rows of its label; a positive's negatives are the `negatives` best rows of other labels whose
    score lies between the two percentages `windows` of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null label or vector, or a null or non-finite component, take no part; a short vector
    counts as filled up with zeros; of rows with one vec_id, the one with the smallest label counts;
    components beyond 2 ** 27 in size count as that. Anchors without a positive, or without a row in a window,
    have no rows; nor has an empty table.
    """
    rows = stored(blocks_on_curve(stored(whole_numbers(vectors, scale), "vectors")), "blocks")
    zones = stored(zone_maps(rows), "zones")
    chosen = stored(rows.where(anchor).select("vec_id", "label", "cells"), "anchors")
    groups = chosen.count() // GROUP + 1
    chosen = chosen.withColumn("group", F.expr(f"pmod(xxhash64(vec_id), {groups})"))

    # Positives: anchors visit the tiles that hold their label.
    tiles = stored(rows.select("tile", "label").distinct(), "tiles")
    here = chosen.join(tiles, "label").withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    spread = rows.join(chosen.select("label", "group").distinct(), "label")
    ranked = in_tiles(here, spread, ["tile", "group"], positives)
    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id"))
    matches = ranked.withColumn("rank", order).where(F.col("rank") <= positives)
    matches = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    chosen = stored(chosen.join(matches, "vec_id"), "windows")

    # Negatives: groups of anchors visit the blocks that their windows reach.
    needed = stored(blocks_to_read(chosen, zones, groups, windows), "needed")
    read = rows.join(needed, "block")
    visits = chosen.join(read.select("group", "tile").distinct(), "group")
    ranked = in_tiles(visits, read, ["tile", "group"], negatives, windows)
    order = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return ranked.withColumn("rank", order).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
