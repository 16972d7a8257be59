"""Token ids of whole documents as compact binary columns, in the order of their document ids.

Ids are replaced by their rank of frequency over the corpus, so that common ones are small, and
each rank takes as few whole bytes as it needs. The byte counts stand apart in control bytes, two
bits for each of four ranks, so a reader looks four lengths up at once and never scans for ends.

A written folder holds `data`, one row per document (`shard`, `doc_id`, `offset` among the ids of
its shard, `n_tokens`, `control`, `payload`), and `ranks`, the token id of each rank. Shards are
numbered in ascending order of document ids. Spark's writer commits both, so a lost task is
simply run again, and the folder can lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored
from panelwright.llm.tokens import ID_BYTES, read_vocabulary, shared_encoder
from panelwright.session import ship_package

#: Bytes of each of the four values that a control byte describes.
WIDTHS = 1 + ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64)
#: The bits that count in a value of so many bytes.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and payload of unsigned 32-bit values."""
    values = values.astype("<u4")
    widths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = widths - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    payload = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < widths[:, None]]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), payload.tobytes()


def unpack_values(control: bytes, payload: bytes, n: int) -> np.ndarray:
    """The `n` values that `pack_values` packed."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(widths) - widths
    four = np.frombuffer(payload + b"\0\0\0", np.uint8).astype(np.uint32)
    values = four[starts]
    for k in (1, 2, 3):
        wide = widths > k
        if wide.any():
            values[wide] |= four[starts[wide] + k] << np.uint32(8 * k)
    return values & MASKS[widths]


def _encoded(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id and its ids with the end id, packed as they are."""
    ship_package(docs.sparkSession)

    def run(batches):
        encoder, end = shared_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            packed, counts = [], []
            for ids in encoder.encode_all(batch.column(1)):
                ids += end
                counts.append(len(ids) // ID_BYTES)
                packed.append(pack_values(np.frombuffer(ids, "<u4")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "control": pa.array([c for c, _ in packed], pa.binary()), "payload": pa.array([p for _, p in packed], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long, control binary, payload binary")


def token_counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs, over all rows of packed ids."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, control, payload in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                found = np.bincount(unpack_values(control, payload, n))
                if len(found) > len(total):
                    total, found = found, total
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token_id": used, "n": total[used]})

    return encoded.select("n_tokens", "control", "payload").mapInArrow(run, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode `docs` (doc_id, text; other columns are ignored) and write them to the new folder `path`.

    A null or empty text gives the end id alone; rows with equal ids are all written; an empty table
    gives a folder without rows. The rank table has an entry for each id of the vocabulary at most,
    so it is small however long the corpus is.
    """
    encoded = stored(_encoded(docs, read_vocabulary(vocabulary), end_id), "token-ids")
    ranks = np.array([r.token_id for r in token_counts(encoded).orderBy(F.desc("n"), "token_id").collect()], np.uint32)
    rank_of = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
    rank_of[ranks] = np.arange(len(ranks), dtype=np.uint32)

    def recode(batches):
        offset, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            counts = batch.column(1).to_numpy()
            packed = [pack_values(rank_of[unpack_values(c, p, n)]) for n, c, p in zip(counts, batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            offsets = offset + np.cumsum(counts) - counts
            offset += int(counts.sum())
            yield pa.RecordBatch.from_pydict({"shard": np.full(len(counts), shard, np.int32), "doc_id": batch.column(0), "offset": offsets, "n_tokens": counts, "control": pa.array([c for c, _ in packed], pa.binary()), "payload": pa.array([p for _, p in packed], pa.binary())})

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(recode, "shard int, doc_id long, offset long, n_tokens long, control binary, payload binary")
    shards.write.option("compression", "zstd").parquet(f"{path}/data")
    spark = docs.sparkSession
    spark.createDataFrame(enumerate(ranks.tolist()), "rank long, token_id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written folder: doc_id, `start` among all ids, n_tokens and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, the end id last.
    """
    data = spark.read.parquet(f"{path}/data")
    ranks = np.array([r.token_id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    sizes = dict(data.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts, total = {}, 0
    for shard in sorted(sizes):
        starts[shard], total = total, total + sizes[shard]

    def decode(batch):
        shard, doc_id, offset, n, control, payload = (batch.column(x) for x in ("shard", "doc_id", "offset", "n_tokens", "control", "payload"))
        return {
            "doc_id": doc_id,
            "start": offset.to_numpy() + np.array([starts[x] for x in shard.to_pylist()], np.int64),
            "n_tokens": n,
            "ids": pa.array([ranks[unpack_values(c, p, k)].tobytes() for k, c, p in zip(n.to_pylist(), control.to_pylist(), payload.to_pylist(), strict=True)], pa.binary()),
        }

    return map_batches(data, decode, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """For each document of `read_token_files`, the checksum of its ids instead of the ids."""
    return map_batches(tokens, lambda b: {"doc_id": b.column("doc_id"), "start": b.column("start"), "n_tokens": b.column("n_tokens"), "ids_crc32": pa.array([zlib.crc32(x.as_buffer()) for x in b.column("ids")], pa.int64())}, "doc_id long, start long, n_tokens long, ids_crc32 long")
