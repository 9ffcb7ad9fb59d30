"""Packing documents into as few fixed-length training sequences as possible.

Minimum bin slack: a sequence starts with the longest piece left, and a subset-sum search over the
lengths still available finds the fullest combination beside it, which is then taken away. Only the
number of pieces of each length matters for that, so the plan is made from a histogram with one entry
per length, and a combination is used as often as the pieces last. Spark then numbers the pieces of
each length, and their numbers lead them to their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tokens import TextEncoder, read_tokenizer
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
RANKED_TOGETHER = 50_000


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit) of every piece.

    A document is its text's ids and ``end_id``; a null text is empty. Only longer documents than
    ``capacity`` are cut, so that all pieces but the first are full."""
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc, k, i, j - i, ids[i:j].tobytes())
                             for k, (i, j) in enumerate(zip(edges, edges[1:], strict=False))]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)],
                                      schema=_PIECE)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary())])


def fullest_combination(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as ``counts`` has it, that fill as much of ``room`` as possible.

    The reachable sums are the bits of one integer; longer pieces are tried first, and the search ends
    as soon as the room can be filled."""
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, batch = min(counts[length], room // length), 1
        while left:
            batch = min(batch, left)
            steps.append((length, batch, sums))
            sums |= sums << (length * batch) & mask
            left, batch = left - batch, batch * 2
        if sums >> room:
            break
    chosen, at = [], sums.bit_length() - 1
    for length, batch, before in reversed(steps):
        if not before >> at & 1:
            chosen += [length] * batch
            at -= length * batch
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where pieces go by length and number: ``length``, ``first`` (number), ``sequence``, ``each`` and ``offset``.

    From number ``first`` on, every sequence from ``sequence`` on takes ``each`` pieces, the first of
    them at ``offset``."""
    left, used = dict(histogram), dict.fromkeys(histogram, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = [longest, *fullest_combination(rest, capacity - longest)]
        each = {n: chosen.count(n) for n in chosen}
        times = min(left[n] // k for n, k in each.items())
        offset = 0
        for n, k in each.items():
            rows.append((n, used[n], sequence, k, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length``, others) with ``sequence_id`` and ``offset``.

    No sequence holds more than ``capacity``; its pieces lie end to end from 0. ``(doc_id, piece)`` must
    be unique. The histogram that reaches the driver has at most ``capacity`` entries. Pieces of one
    length are numbered in groups, so that a common length does not end up in one task."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, capacity)
    groups = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("_inside", inside).join(sizes, ["length", "_group"])
    length, first, sequence, each, offset = (plan[c].to_numpy(np.int64) for c in plan)
    keys = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (size.to_numpy(np.int64) << 48) + number.to_numpy(np.int64), side="right") - 1
        further = number.to_numpy(np.int64) - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + further // each[at],
                             "offset": offset[at] + further % each[at] * length[at]})

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_inside")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of whole sequences, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> a || p.ids)").alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place and checksum (``ids_crc32``) of every piece of the documents; see ``token_pieces`` and ``pack_pieces``."""
    pieces = token_pieces(documents, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, capacity)


def packed_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
