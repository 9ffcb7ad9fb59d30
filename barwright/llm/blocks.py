"""Shuffling numpy columns between tasks.

Operators that compare hundreds of numbers per document (fingerprint variants, text anchors, word
counts) would pay more for one Spark row per number than for the work itself. They hand Spark one
row per bucket and map batch instead: ``(bucket, block)``, where ``block`` holds a structured numpy
array. Spark partitions, spills and retries these rows like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_SCHEMA = "bucket int, block binary"
BUCKETS_PER_PARTITION = 2


def pack(rows: np.ndarray) -> bytes:
    """A structured array in bytes: first the first byte of every row, then the second, and so on.

    Most high bytes of ids and positions are equal, so that they take next to no room in a compressed shuffle."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def unpack(blocks: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """The rows of all ``blocks`` in one array."""
    parts = [np.frombuffer(b.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T for b in blocks]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel() if parts else np.empty(0, dtype)


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal numbers into: a few per shuffle partition, so that partitions come out even."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def scatter(rows: np.ndarray, keys: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of a structured array as one block per bucket, dealt by ``keys`` (already well mixed)."""
    if len(rows):
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(rows)]
        step = 64
        for i in range(0, len(starts), step):
            part = range(i, min(i + step, len(starts)))
            yield pa.record_batch({
                "bucket": pa.array([int(bucket[starts[k]]) for k in part], pa.int32()),
                "block": pa.array([pack(rows[starts[k]:ends[k]]) for k in part], pa.binary()),
            })


def per_bucket(blocks: DataFrame, work: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
               dtype: np.dtype, schema: str, together: int = 32 << 20, partitions: int | None = None) -> DataFrame:
    """Run ``work(rows)`` over all buckets, each whole and in one call.

    Buckets of a partition share a call up to ``together`` bytes, so that small ones do not end in many
    small blocks. Work that is long for its bytes needs a number of ``partitions``, or Spark joins small ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, size = None, [], 0
        for batch in batches:
            for bucket, block in zip(batch.column("bucket").to_pylist(), batch.column("block"), strict=True):
                if bucket != at and size >= together:
                    yield from work(unpack(held, dtype))
                    held, size = [], 0
                at = bucket
                held.append(block)
                size += len(block.as_buffer())
        if held:
            yield from work(unpack(held, dtype))

    dealt = blocks.repartition(partitions, "bucket") if partitions else blocks.repartition("bucket")
    return dealt.sortWithinPartitions("bucket").mapInArrow(run, schema)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_groups(batches: Iterator[pa.RecordBatch], limit: int = 16 << 20) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """``doc_id`` and UTF-8 text of the input, in groups of about ``limit`` bytes; a null text is empty.

    Expects the columns ``doc_id`` and ``text`` with the text cast to binary."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text or b"")
            size += len(texts[-1])
            if size >= limit:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts
