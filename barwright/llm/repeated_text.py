"""Removing text that repeats across (or within) documents, byte by byte.

A byte goes if it lies in a string of at least ``length`` bytes that also starts earlier: in a document
with a smaller id, or further up in the same one. The method is that of suffix sorting with a
difference cover, cut down to what strings of ``length`` bytes need:

1. *Sample.* A difference cover is a set of positions such that any two suffixes can be compared from
   a sampled position at the same distance ahead. Ours is chosen by content: in every window of
   ``length`` bytes the smallest short string is sampled, so equal windows sample the same place.
2. *Name triples, recurse on names.* The name of 3 bytes is made of three bytes, that of 9 bytes of
   three such names, and so on up to ``length``. Names are 64-bit hashes and not ranks, which saves a
   global sort for each level of the recursion.
3. *Sort the samples* by the name of their short string and of all windows around them. Equal
   neighbours settle those windows at once: all but the first are repeats.
4. *Merge the remaining suffixes.* Where a sampled string occurs in different surroundings, the
   suffixes next to it are sorted by their own names, and equal neighbours are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.blocks import BLOCK_SCHEMA, bucket_count, mix, per_bucket, scatter, text_groups, unpack
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

LENGTH = 100
SLICE = 1 << 19

_SAMPLE = np.dtype([("short", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("first", "<u4"), ("more", "<u4")])
_MARK = np.dtype([("doc", "<i8"), ("first", "<u4"), ("more", "<u4"), ("open", "?")])
_SUFFIX = np.dtype([("name", "<u8"), ("doc", "<i8"), ("first", "<u4")])

_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _join(names: np.ndarray, *offsets: int) -> np.ndarray:
    """Names of longer strings, made of the names of parts that start at the given offsets."""
    n = len(names) - offsets[-1]
    out = names[:n]
    for offset in offsets:
        out = out * _ODD
        out += names[offset:offset + n]
        out ^= out >> np.uint64(29)
    return out


def string_names(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position on."""
    names, size = _BYTE_NAMES[text], 1
    while size * 3 <= length:
        names, size = _join(names, size, 2 * size), size * 3
    if size < length <= 2 * size:
        names = _join(names, length - size)
    elif size < length:
        names = _join(names, size, length - size)
    return names


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or largest of each ``size`` neighbours."""
    have = 1
    while have * 2 <= size:
        values, have = best(values[:-have], values[have:]), have * 2
    return best(values[:len(values) - (size - have)], values[size - have:]) if have < size else values


def samples(text: np.ndarray, ends: np.ndarray, ids: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Sampled positions of documents that lie end to end in ``text``: the names of their short strings
    and of their surroundings, the first window around them and how many more there are."""
    short = max(1, length * 2 // 5)
    reach = length - short + 1
    starts = np.r_[0, ends[:-1]]
    for at in range(0, len(text), SLICE):
        low = max(0, at - 2 * reach)
        part = text[low:at + SLICE + length + reach]
        if len(part) < length:
            continue
        names, whole = string_names(part, short), string_names(part, length)
        least = _sliding(np.minimum, names, reach)
        for end in ends[np.searchsorted(ends, low):np.searchsorted(ends, low + len(part) + length)] - low:
            least[max(0, end - length + 1):max(0, end)] = 0
        edge = np.zeros(reach - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), reach) == names)
        chosen = chosen[(chosen + low >= at) & (chosen + low < at + SLICE)] + low
        doc = np.searchsorted(ends, chosen, side="right")
        first = np.maximum(starts[doc], chosen - reach + 1)
        last = np.minimum(chosen, ends[doc] - length)
        rows = np.empty(len(chosen), _SAMPLE)
        rows["short"] = names[chosen - low]
        place = ((chosen - first) * reach + last - first).astype(np.uint64)
        rows["around"] = mix(whole[first - low] * _ODD + mix(whole[last - low] + place))
        rows["doc"], rows["first"], rows["more"] = ids[doc], first - starts[doc], last - first
        yield rows


def _sort_samples(rows: np.ndarray) -> np.ndarray:
    """Marks for the sampled strings that occur more than once.

    A mark that is not open says that its windows are repeats; an open one that they must be compared."""
    rows = rows[np.argsort(rows["short"], kind="stable")]
    same = rows["short"][1:] == rows["short"][:-1]
    rows = rows[np.r_[False, same] | np.r_[same, False]]
    rows = rows[np.lexsort((rows["first"], rows["doc"], rows["around"], rows["short"]))]
    new_string = np.r_[True, rows["short"][1:] != rows["short"][:-1]][:len(rows)]
    new_place = new_string | np.r_[True, rows["around"][1:] != rows["around"][:-1]][:len(rows)]
    group = np.cumsum(new_string) - 1
    places = np.bincount(group, weights=new_place)[group] if len(rows) else group
    marks = np.empty(len(rows), _MARK)
    for name in ("doc", "first", "more"):
        marks[name] = rows[name]
    marks["open"] = new_place
    return marks[~new_place | (places > 1)]


def _spread(first: np.ndarray, more: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in the ranges ``first`` to ``first + more``."""
    steps = np.bincount(first, minlength=size + 1)[:size + 1] - np.bincount(first + more + 1, minlength=size + 2)[:size + 1]
    return np.cumsum(steps[:size]) > 0


def _by_document(texts: pa.Table, blocks: pa.Table) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Each document of a bucket with its marks."""
    marks = unpack(blocks.column("block"), _MARK)
    marks = marks[np.argsort(marks["doc"], kind="stable")]
    ids = texts.column("doc_id").to_numpy()
    low, high = np.searchsorted(marks["doc"], ids), np.searchsorted(marks["doc"], ids, side="right")
    for doc, text, i, j in zip(ids.tolist(), texts.column("text"), low, high, strict=True):
        yield doc, text.as_py() or b"", marks[i:j]


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (binary: the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are judged on the input and never reach across documents. A null text is empty, and
    texts shorter than ``length`` stay whole. ``doc_id`` must be unique. The marks that documents
    get from sorting are checkpointed to the shared folder.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    buckets = bucket_count(spark)

    @F.pandas_udf("int")
    def bucket_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series((mix(doc_id.to_numpy(np.int64)) % np.uint64(buckets)).astype(np.int32))

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, group in text_groups(batches, 4 << 20):
            text = np.frombuffer(b"".join(group), np.uint8)
            found = list(samples(text, np.cumsum([len(t) for t in group]), ids, length))
            if found:
                rows = np.concatenate(found)
                yield from scatter(rows, mix(rows["short"]), buckets)

    def settle(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        marks = _sort_samples(rows)
        yield from scatter(marks, mix(marks["doc"]), buckets)

    def remaining(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        for doc, text, marks in _by_document(texts, blocks):
            is_open = marks["open"]
            if is_open.any():
                size = len(text) - length + 1
                wanted = (_spread(marks["first"][is_open], marks["more"][is_open], size)
                          & ~_spread(marks["first"][~is_open], marks["more"][~is_open], size))
                at = np.flatnonzero(wanted)
                rows = np.empty(len(at), _SUFFIX)
                rows["name"] = _names_at(np.frombuffer(text, np.uint8), at, length)
                rows["doc"], rows["first"] = doc, at
                found.append(rows)
        rows = np.concatenate(found) if found else np.empty(0, _SUFFIX)
        return pa.Table.from_batches(scatter(rows, mix(rows["name"]), buckets), _BLOCKS)

    def merge(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.lexsort((rows["first"], rows["doc"], rows["name"]))]
        again = rows[1:][rows["name"][1:] == rows["name"][:-1]]
        marks = np.zeros(len(again), _MARK)
        marks["doc"], marks["first"] = again["doc"], again["first"]
        yield from scatter(marks, mix(marks["doc"]), buckets)

    def cut(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        out = []
        for doc, text, marks in _by_document(texts, blocks):
            marks = marks[~marks["open"]]
            kept, gone, spans = text, 0, 0
            if len(marks):
                drop = _spread(marks["first"], marks["more"] + np.uint32(length - 1), len(text))
                gone, spans = int(drop.sum()), int(drop[0]) + int((drop[1:] & ~drop[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~drop].tobytes()
            out.append((doc, kept, len(text), gone, spans))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)

    dealt = texts.withColumn("bucket", bucket_of("doc_id")).groupBy("bucket")
    marks = per_bucket(texts.mapInArrow(sample, BLOCK_SCHEMA), settle, _SAMPLE, BLOCK_SCHEMA).checkpoint()
    suffixes = dealt.cogroup(marks.groupBy("bucket")).applyInArrow(remaining, BLOCK_SCHEMA)
    merged = per_bucket(suffixes, merge, _SUFFIX, BLOCK_SCHEMA)
    return dealt.cogroup(marks.union(merged).groupBy("bucket")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


_BLOCKS = pa.schema([("bucket", pa.int32()), ("block", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                     ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def _names_at(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings that start at the given, ascending positions; works through long texts in slices."""
    out = np.empty(len(at), np.uint64)
    i = 0
    while i < len(at):
        low = at[i]
        j = np.searchsorted(at, low + SLICE)
        out[i:j] = string_names(text[low:at[j - 1] + length], length)[at[i:j] - low]
        i = j
    return out


def drop_repeated_text(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeated strings, all other columns unchanged.

    A character that would lose some of its bytes goes altogether. Documents of which nothing but white
    space is left are dropped, unless they had no more before. ``n_chars``, if there, is brought up to date."""
    kept = without_repeats(documents, length).where("n_removed > 0").select(
        F.col("doc_id").alias("_doc"), F.col("kept").alias("_kept"))

    @F.pandas_udf("string")
    def characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))

    joined = documents.join(kept, F.col("doc_id") == F.col("_doc"), "left").withColumn("_new", characters("_kept"))
    changed = {"text": F.coalesce("_new", "text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("_doc").isNotNull(), F.length("_new").cast("long")).otherwise(F.col("n_chars"))
    return joined.where("_doc is null or _new rlike '\\\\S'").select(
        *(changed[c].alias(c) if c in changed else F.col(c) for c in documents.columns))


def repeated_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the SHA-256 of what stays."""
    found = without_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
