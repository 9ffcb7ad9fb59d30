"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at most ``d`` bits apart have a value half-way between them, at most ``d / 2`` bits
from each. So every fingerprint emits all values within half the distance, and those that meet on
one value are candidates. Over all 64 bits and a distance of 4 that is 2,081 values each; we leave out
one third of the bits at a time instead. At least one such choice leaves no more than two differing
bits, so about 45 values for each of the three choices find every pair, and the whole fingerprints
of those that meet are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.blocks import BLOCK_SCHEMA, bucket_count, mix, per_bucket, scatter
from barwright.llm.components import connected_components, local_components
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PARTS = 3
HASH_SEED = 42
DENSE_GROUP = 2048

_VARIANT = np.dtype([("key", "<u8"), ("print", "<u8"), ("node", "<i8")])


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles of a text: bit by bit the majority of their XXH64 values.

    A text with fewer words counts as one shingle; one without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), (starts[len(words) - n + 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(first, last, strict=True)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column as a long; a null text counts as empty."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def ball(bits: range | list[int], radius: int) -> np.ndarray:
    """Masks that flip at most ``radius`` of ``bits``."""
    return np.array([sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(bits, r)], np.uint64)


def _left_out(parts: int) -> list[list[int]]:
    """The bits that each of the choices leaves out."""
    return [list(range(64 * p // parts, 64 * (p + 1) // parts)) for p in range(parts)]


def _close_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs at most ``distance`` bits apart would."""
    if len(prints) <= DENSE_GROUP:
        starts, ends = [], []
        step = 1 + 250_000 // len(prints)
        for at in range(0, len(prints), step):
            i, j = np.nonzero(np.bitwise_count(prints[at:at + step, None] ^ prints) <= distance)
            nodes, low = local_components(i + at, j)
            starts.append(nodes)
            ends.append(low)
        return np.concatenate(starts), np.concatenate(ends)
    # Too many to compare each with each: all that meet on a value half-way are close to one another.
    masks, starts, ends = ball(range(64), distance // 2), [], []
    slices = -(-len(prints) * len(masks) // 4_000_000)
    for s in range(slices):
        keys, owners = [], []
        for at in range(0, len(prints), 1024):
            values = (prints[at:at + 1024, None] ^ masks).ravel()
            own = np.flatnonzero(mix(values) % np.uint64(slices) == s)
            keys.append(values[own])
            owners.append(own // len(masks) + at)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        same = np.flatnonzero(key[1:] == key[:-1])
        link = np.unique(np.stack([owner[same], owner[same + 1]]), axis=1)
        starts.append(link[0])
        ends.append(link[1])
    return np.concatenate(starts), np.concatenate(ends)


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of ``prints`` (``node``, ``print``: long, each print once).

    The links join exactly the nodes that all pairs at most ``distance`` bits apart would join; of a
    large group of close fingerprints only a few links per member are returned.
    """
    buckets = bucket_count(prints.sparkSession)
    choices = _left_out(parts)
    # Differing bits that remain when the part with most of them is left out; half of them, rounded up.
    remain = distance - -(-distance // parts) if parts > 1 else distance
    radius = -(-remain // 2)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (np.asarray(batch.column(c)) for c in ("node", "print"))
            for at in range(0, len(node), 8192):
                own, own_node = value[at:at + 8192].view(np.uint64), node[at:at + 8192]
                for p, out in enumerate(choices):
                    inside = [b for b in range(64) if parts == 1 or b not in out]
                    masks = ball(inside, radius)
                    rows = np.empty((len(own), len(masks)), _VARIANT)
                    # The bits left out hold the number of the choice, so that choices do not meet.
                    kept = own & np.uint64(sum(1 << b for b in inside))
                    rows["key"] = (kept | np.uint64(p << out[0] if parts > 1 else 0))[:, None] ^ masks
                    rows["print"], rows["node"] = own[:, None], own_node[:, None]
                    rows = rows.ravel()
                    yield from scatter(rows, mix(rows["key"]), buckets)

    def link(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.argsort(rows["key"], kind="stable")]
        key, value, node = rows["key"], rows["print"], rows["node"]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        a, b = [], []
        small = np.repeat(np.where(sizes <= 32, sizes, 0), sizes)
        left = np.repeat(starts + sizes, sizes) - np.arange(len(key))
        for step in range(1, int(small.max(initial=1))):
            i = np.flatnonzero((small > step) & (left > step))
            i = i[np.bitwise_count(value[i] ^ value[i + step]) <= distance]
            a.append(node[i])
            b.append(node[i + step])
        for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
            i, j = _close_pairs(value[start:start + size], distance)
            nodes, low = local_components(node[start + i], node[start + j])
            a.append(nodes)
            b.append(low)
        if a and sum(map(len, a)):
            nodes, low = local_components(np.concatenate(a), np.concatenate(b))
            far = nodes != low
            yield pa.record_batch({"a": nodes[far], "b": low[far]})

    return per_bucket(prints.select("node", "print").mapInArrow(emit, BLOCK_SCHEMA), link, _VARIANT, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` (long) and ``component_id``: the smallest ``doc_id`` reachable over links.

    Documents link if their fingerprints differ in at most ``distance`` bits. Copies share one
    fingerprint, which takes part once. An empty input gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", fingerprint("text", shingle_words).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    groups = connected_components(close_fingerprints(nodes, distance))
    places = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(places, "print").select("doc_id", "print", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates of an earlier one: of each group the smallest ``doc_id`` stays."""
    groups = near_duplicates(documents, shingle_words, distance)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
