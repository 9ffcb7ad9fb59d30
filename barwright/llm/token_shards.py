"""Token shards in training order, for sequential reads that can be taken up anywhere.

Texts are cut into sequences of equal length. A keyed hash deals the sequences to shards, and a keyed
Feistel permutation gives each one its place in its shard. Shards follow one another, so that every
sequence has a global slot, from 0 on and without gaps. All sequences take the same number of bytes: a
reader finds any slot from the first slot of each shard and a multiplication. The order depends on the
documents and the key alone, not on how Spark cuts the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.blocks import mix
from barwright.llm.tokens import TextEncoder, read_tokenizer
from barwright.session import job_dir
from barwright.sources.tables import read_table

SEQUENCE = 1024
END_ID = 2
ORDER_KEY = 20_240_229
ROUNDS = 4
DOCUMENTS_PER_SHARD = 1 << 14

_PLACES = "shard int, position long, n_tokens int, doc_ids array<long>, ids_crc32 long"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``range(size)``, the same for the same key.

    The network works on the next even number of bits; what falls outside of the range goes through it
    again until it lands inside (cycle walking)."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for turn in range(ROUNDS):
            secret = mix(np.array([key + turn], np.uint64))[0]
            left, right = right, left ^ (mix(right + secret) & low)
        out[outside] = left << half | right
        outside = out >= np.uint64(size)
    return out.astype(np.int64)


def token_parts(documents: DataFrame, tokenizer: str, shards: int, length: int = SEQUENCE, end_id: int = END_ID,
                key: int = ORDER_KEY) -> DataFrame:
    """``shard``, ``doc_id``, ``part`` (from 0) and ``ids`` (little-endian) of every part of a document.

    A document is its text's ids and ``end_id``; a null text is empty. Each part but the last has ``length`` ids.
    The shard depends on the document's id, the part and its ids, so that long documents and rows without an id
    are spread over all shards."""
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        kind = "<u2" if len(encoder.opens) <= 1 << 16 else "<u4"
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                owners, parts, ids = [], [], []
                texts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                    text = np.append(text, end_id).astype(kind)
                    for part, first in enumerate(range(0, len(text), length)):
                        owners.append(doc_id)
                        parts.append(part)
                        ids.append(text[first:first + length].tobytes())
                sums = np.array([zlib.crc32(x) for x in ids], np.uint64)
                owned = np.array([0 if d is None else d for d in owners], np.int64).view(np.uint64)
                dealt = mix(mix(owned + np.uint64(key)) ^ (np.array(parts, np.uint64) << np.uint64(32) | sums)) % np.uint64(shards)
                yield pa.record_batch([pa.array(dealt.astype(np.int32)), pa.array(owners, pa.int64()), pa.array(parts, pa.int32()),
                                       pa.array(ids, pa.binary())], ["shard", "doc_id", "part", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, "shard int, doc_id long, part int, ids binary")


def join_parts(owners: list[int | None], parts: list[bytes], length: int, end_id: int,
               kind: str) -> tuple[np.ndarray, list[int], list[list[int | None]]]:
    """Sequences of ``length`` ids, one per row, the number of ids in each before filling, and whose they are.

    Full parts are sequences of their own; the shorter ones are joined, and the last sequence is filled up with ``end_id``."""
    stride = length * np.dtype(kind).itemsize
    full = [i for i, part in enumerate(parts) if len(part) == stride]
    rest = [i for i, part in enumerate(parts) if len(part) < stride]
    joined = np.frombuffer(b"".join(parts[i] for i in (*full, *rest)), kind)
    count = -(-len(joined) // length)
    used = np.minimum(len(joined) - np.arange(count) * length, length)
    rows = np.concatenate([joined, np.full(count * length - len(joined), end_id, kind)]).reshape(count, length)
    ends = np.cumsum([len(parts[i]) for i in rest], dtype=np.int64) // np.dtype(kind).itemsize
    starts = np.arange(count - len(full)) * length
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, starts + used[len(full):] - 1, side="right") + 1
    docs = [[owners[i]] for i in full] + [[owners[r] for r in rest[i:j]] for i, j in zip(first, last, strict=True)]
    return rows, used.tolist(), docs


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def write_shards(documents: DataFrame, tokenizer: str, folder: str, shards: int, length: int = SEQUENCE,
                 end_id: int = END_ID, key: int = ORDER_KEY) -> DataFrame:
    """Write all documents as token shards below ``folder`` and return where each sequence is.

    The result has ``slot`` (from 0, without gaps), ``shard``, ``position`` (from 0), ``n_tokens`` (without what
    fills up the last sequence of a shard), ``doc_ids`` and ``ids_crc32``. A shard is the file ``<shard>.bin``, held in
    memory by the task that writes it. It is written under another name and moved into place when complete, so a repeated
    task replaces it by the same bytes. ``starts.bin`` holds the first slot of every shard and, last, the number
    of slots. ``folder`` must be new and may be on any store that Arrow and Spark can write to."""
    spark = documents.sparkSession
    parts = token_parts(documents, tokenizer, shards, length, end_id, key)
    kind = sequence_kind(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        at, owners, held = None, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            rows, used, docs = join_parts(owners, held, length, end_id, kind)
            order = np.argsort(permute(np.arange(len(rows)), len(rows), key + at))
            name = f"{root}/{at}.part-{TaskContext.get().taskAttemptId()}"
            sums = []
            with store.open_output_stream(name) as file:
                for i in order:
                    data = rows[i].tobytes()
                    file.write(data)
                    sums.append(zlib.crc32(data))
            store.move(name, f"{root}/{at}.bin")
            yield pa.record_batch([
                pa.array(np.full(len(rows), at, np.int32)), pa.array(np.arange(len(rows))), pa.array([used[i] for i in order], pa.int32()),
                pa.array([docs[i] for i in order], pa.list_(pa.int64())), pa.array(sums, pa.int64()),
            ], ["shard", "position", "n_tokens", "doc_ids", "ids_crc32"])

        for batch in batches:
            for shard, owner, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "ids")), strict=True):
                if shard != at:
                    yield from finish()
                    at, owners, held = shard, [], []
                owners.append(owner)
                held.append(ids)
        yield from finish()

    dealt = parts.repartition("shard").sortWithinPartitions("shard", "doc_id", "part", "ids")
    dealt.mapInArrow(write, _PLACES).write.parquet(f"{folder}/places")
    places = spark.read.schema(_PLACES).parquet(f"{folder}/places")
    sizes = np.zeros(shards + 1, np.int64)
    for shard, count in places.groupBy("shard").count().collect():
        sizes[shard + 1] = count
    starts = np.cumsum(sizes)
    store, root = _store(folder)
    with store.open_output_stream(f"{root}/starts.bin") as file:
        file.write(starts.astype("<i8").tobytes())
    first = spark.createDataFrame([(i, int(s)) for i, s in enumerate(starts[:-1])], "shard int, first long")
    return places.join(F.broadcast(first), "shard").select(
        (F.col("first") + F.col("position")).alias("slot"), "shard", "position", "n_tokens", "doc_ids", "ids_crc32")


def sequence_kind(tokenizer: str) -> str:
    """The type of the ids in a shard: two bytes each if all ids of the tokenizer fit."""
    return "<u2" if len(TextEncoder(tokenizer).opens) <= 1 << 16 else "<u4"


def read_slots(folder: str, first: int = 0, count: int | None = None, length: int = SEQUENCE, kind: str = "<u2") -> np.ndarray:
    """``count`` sequences (all, if None) from slot ``first`` on, one per row; reads no more than it returns."""
    store, root = _store(folder)
    with store.open_input_stream(f"{root}/starts.bin") as file:
        starts = np.frombuffer(file.read(), "<i8")
    end = int(starts[-1]) if count is None else min(first + count, int(starts[-1]))
    stride, found = length * np.dtype(kind).itemsize, [np.empty((0, length), kind)]
    while first < end:
        shard = int(np.searchsorted(starts, first, side="right")) - 1
        until = min(end, int(starts[shard + 1]))
        with store.open_input_file(f"{root}/{shard}.bin") as file:
            file.seek((first - int(starts[shard])) * stride)
            found.append(np.frombuffer(file.read((until - first) * stride), kind).reshape(-1, length))
        first = until
    return np.concatenate(found)


def token_shard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and list every sequence with its place."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return write_shards(documents, read_tokenizer(), job_dir(spark, "token-shards"), 1 + documents.count() // DOCUMENTS_PER_SHARD)
