"""Packing of documents into sequences of one length, with as few sequences as possible.

How to fill a sequence is decided on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, however many documents there are. The least number of sequences
is a linear program over configurations (how many pieces of each length share a sequence).
Multiplicative weights give each length a price, lowered as its pieces find room; a knapsack over
the prices finds the configuration to use next. The fractional counts are rounded down, and what
is left is placed best-fit, all pieces of a length at once. Where sequences have to keep gaps, as with
many pieces of one length, the linear program is solved by exchanging configurations until its dual
proves the number. Pieces then take their places by their number among the pieces of equal length,
which needs no group of pieces in one task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored
from panelwright.llm.tokens import ID_BYTES, read_vocabulary, shared_encoder
from panelwright.session import ship_package

KEPT = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, end id included, cut into pieces of at most `capacity` ids.

    Only longer documents are cut: all their pieces are full but for the first. A null or empty text
    is the end id alone. Returns doc_id, piece, start, length and ids_crc32.
    """
    ship_package(docs.sparkSession)
    text = read_vocabulary(vocabulary)

    def run(batches):
        encoder, end = shared_encoder(text), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                ids += end
                n = len(ids) // ID_BYTES
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a * ID_BYTES : b * ID_BYTES])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(prices: np.ndarray) -> np.ndarray:
    """The pieces of the highest total price that fit into one sequence, as counts by length.

    `prices` is indexed by length, from 0 to the capacity.
    """
    capacity = len(prices) - 1
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1] + prices[1 : room + 1]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], last[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        counts[last[room]] += 1
        room -= int(last[room]) or 1
    counts[0] = 0
    return counts


def fractional_packing(demand: np.ndarray, passes: int, rate: float = 0.5, sharpness: float = 2.0) -> list[tuple[np.ndarray, float]]:
    """Configurations of full sequences with how often to use each, never more than `demand` in all.

    `demand` counts the pieces of each length. Where sequences can be filled, a piece's optimal price
    is its share of a sequence. So prices start there, and weights raise them by up to one part in
    `capacity`: enough to choose among full sequences, too little to prefer one with a gap. Long
    pieces begin with the highest weights, as they are the hardest to place; what a pass covers
    loses weight. Each pass uses the best filling until one of its lengths has gained the share
    `rate` of its demand, and the passes end when no sequence can be filled any more.
    """
    capacity = len(demand) - 1
    share = np.arange(capacity + 1) / capacity
    weight = np.where(demand > 0, share**4, 0.0)
    lacking = demand.astype(float)
    found: dict[bytes, list] = {}
    for _ in range(passes):
        counts = best_filling(np.where(lacking > 0, share * (1 + weight / weight.max() / capacity), 0.0))
        if counts @ np.arange(capacity + 1) < capacity:
            break
        used = counts > 0
        times = float((np.minimum(lacking, np.maximum(rate * demand, 1))[used] / counts[used]).min())
        found.setdefault(counts.tobytes(), [counts, 0.0])[1] += times
        lacking[used] -= counts[used] * times
        lacking[lacking < 1e-6] = 0
        weight[used] *= np.exp(-sharpness * counts[used] * times / demand[used])
    return [(counts, times) for counts, times in found.values()]


def best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Longest pieces first, each into the fullest sequence with room for it, for all equal ones at once."""
    capacity = len(left) - 1
    alike: list[list[tuple[np.ndarray, int]]] = [[] for _ in range(capacity + 1)]
    alike[capacity].append((np.zeros(capacity + 1, np.int64), int(left.sum())))
    for length in np.flatnonzero(left)[::-1].tolist():
        n, room = int(left[length]), length
        while n:
            while not alike[room]:
                room += 1
            counts, times = alike[room].pop()
            each = min(n, room // length)
            put = min(n // each, times)
            if times > put:
                alike[room].append((counts, times - put))
            counts = counts.copy()
            counts[length] += each
            alike[room - each * length].append((counts, put))
            n -= each * put
    return [(counts, times) for group in alike for counts, times in group if counts.any()]


def least_packing(demand: np.ndarray, known: list[np.ndarray], precision: float = 1e-3, patience: int = 300) -> list[tuple[np.ndarray, float]]:
    """The linear program's configurations with how often to use each, gaps allowed.

    A simplex method that starts from sequences of one length each and takes in the `known`
    configurations, then the best filling at the current prices. Prices at which no filling is worth
    more than a sequence prove a least number; the exchanges end within one half or the share
    `precision` of it, or after `patience` exchanges that bring it no nearer: rounding may keep equal
    steps from ever ending. Searching near the prices of the best proof so far keeps the exchanges few.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    # Uneven traces on the demand keep equal steps apart, so that no exchange is repeated.
    wanted = demand[lengths] + np.random.default_rng(0).uniform(0, 1e-5, len(lengths))
    pool = np.array(known)[:, lengths].astype(float)
    basis = np.diag(capacity // lengths).astype(float)
    proof = lengths / capacity
    exchanges, narrowest, since = 0, np.inf, 0
    while since < patience:
        if exchanges % 200 == 0:
            inverse = np.linalg.inv(basis)
            times = np.maximum(inverse @ wanted, 0)
        prices = inverse.sum(axis=0)
        worth = pool @ prices
        entering = pool[worth.argmax()]
        if worth.max() <= 1 + 1e-7:
            gap = times.sum() - wanted @ proof
            if gap < max(0.5, precision * times.sum()):
                break
            if gap < 0.99 * narrowest:
                narrowest, since = gap, 0
            for nearness in (0.8, 0.0):
                tried = np.zeros(capacity + 1)
                tried[lengths] = np.maximum(nearness * proof + (1 - nearness) * prices, 0)
                entering = best_filling(tried)[lengths].astype(float)
                value = entering @ tried[lengths]
                if wanted @ tried[lengths] / value > wanted @ proof:
                    proof = tried[lengths] / value
                if entering @ prices > 1 + 1e-7:
                    break
            else:
                break
            pool = np.vstack([pool, entering])
        change = inverse @ entering
        steps = np.full(len(lengths), np.inf)
        np.divide(times, change, out=steps, where=change > 1e-9)
        leaving = int(steps.argmin())
        step = steps[leaving]
        times = np.maximum(times - step * change, 0)
        times[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        basis[:, leaving] = entering
        exchanges += 1
        since += 1
    found = np.zeros((len(lengths), capacity + 1), np.int64)
    found[:, lengths] = np.rint(basis.T)
    return list(zip(found, times.tolist(), strict=True))


def rounded(demand: np.ndarray, fractional: list[tuple[np.ndarray, float]], least: int) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of configurations that hold exactly the pieces counted in `demand`.

    Configurations that the linear program uses less than `least` times would lose much of their
    share by rounding; their pieces are left to the best-fit step.
    """
    left, plan = demand.copy(), []
    for counts, times in fractional:
        used = counts > 0
        whole = min(int(times + 1e-3), int((left[used] // counts[used]).min()))
        if whole >= least:
            plan.append((counts, whole))
            left -= counts * whole
    return plan + best_fit(left)


def plan_sequences(demand: np.ndarray, passes: int = 2000, least: int = 4) -> list[tuple[np.ndarray, int]]:
    """The configurations to use and how often, for all pieces counted in `demand`.

    Full sequences are tried first. The last ones that the program finds use up short pieces which
    would fill gaps elsewhere, so the largest part of its configurations is kept with which the rest
    packs best. Unless they come within three sequences or one in a thousand of what the ids need
    without any gap, the linear program with gaps is solved too, and the smallest plan is taken.
    """
    if not demand.any():
        return []

    def size(plan):
        return sum(times for _, times in plan)

    full = fractional_packing(demand, passes)
    parts = [full[: len(full) * k // 20] for k in range(20, -1, -1)]
    plans = [rounded(demand, part, times) for part in parts for times in (1, least)]
    best = min(plans, key=size)
    without_gaps = np.ceil(demand @ np.arange(len(demand)) / (len(demand) - 1))
    if size(best) > without_gaps + max(3, 0.001 * without_gaps):
        fractional = least_packing(demand, [counts for plan in (best, plans[-1]) for counts, _ in plan])
        best = min([best, rounded(demand, fractional, least), rounded(demand, fractional, 1)], key=size)
    return best


def places(plan: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Where pieces go by their number: rows of length, first number, pieces a sequence, first sequence, offset."""
    rows, sequence = [], 0
    number = np.zeros(len(plan[0][0]) if plan else 0, np.int64)
    for counts, times in plan:
        offset = 0
        for length in np.flatnonzero(counts).tolist():
            each = int(counts[length])
            rows.append((length, number[length], each, sequence, offset))
            number[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, buckets: int = 64) -> DataFrame:
    """Pack every document of `docs` (doc_id, text; other columns are ignored) into sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, a row for each piece.
    Repeated rows are packed as often as they occur; an empty table gives no rows. Only counts by
    length and bucket, at most `capacity` x `buckets` of them, reach Spark's driver.
    """
    cut = stored(pieces(docs, vocabulary, capacity, end_id), "pieces").withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id), {buckets})").cast("int"))
    short = cut.where(F.col("length") < capacity)
    counted = np.zeros((capacity + 1, buckets), np.int64)
    for length, bucket, n in short.groupBy("length", "bucket").count().collect():
        counted[length, bucket] = n
    before = np.cumsum(counted, axis=1) - counted
    plan = plan_sequences(counted.sum(axis=1))
    place = places(plan)
    keys = place[:, 0] << 48 | place[:, 1]

    def put(batch):
        length, bucket, number = (batch.column(x).to_numpy() for x in ("length", "bucket", "number"))
        number = number - 1 + before[length, bucket]
        _, first, each, sequence, offset = place[np.searchsorted(keys, length << 48 | number, "right") - 1].T
        row, column = np.divmod(number - first, each)
        return {x: batch.column(x) for x in KEPT} | {"sequence_id": sequence + row, "offset": offset + column * length}

    number = F.expr("row_number() over (partition by length, bucket order by doc_id, piece)")
    mixed = map_batches(short.withColumn("number", number.cast("long")), put, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    full = cut.where(F.col("length") == capacity).select(*KEPT, (F.monotonically_increasing_id() + sum(times for _, times in plan)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return mixed.unionByName(full)
