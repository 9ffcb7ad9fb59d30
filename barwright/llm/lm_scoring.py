"""Language-model scores of documents, beside those of a word-frequency model.

A text is scored as its lower-cased words and an end. A causal self-attention model predicts their
subwords; a word's probability is the weighted mean of the model's and of its frequency in the corpus, smoothed as
in the word-frequency model. Word and subword counts cover all training documents. The attention model learns from
all of their text too: a start on some of it, then rounds in which groups of segments are learned from on their own and
the results are averaged, until every segment has had its turn. Hashes choose groups, so that scores do not depend on
how Spark deals the texts. Frequent words, a fixed number of them, are looked up where
the texts are read; the rest are shuffled to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.attention import BEFORE, PROFILE, SEGMENT, AttentionModel, cut_texts, new_model, subword_profiles, train
from barwright.llm.blocks import BLOCK_SCHEMA, bucket_count, mix, per_bucket, scatter, text_groups, unpack
from barwright.llm.quality import held_out
from barwright.llm.tokens import TextEncoder, read_tokenizer
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

FREQUENT_WORDS = 50_000
START_SEGMENTS = 3_125
GROUP_BYTES = 8 << 20
ROUNDS = 2
MODEL_SHARE = 0.5

_COUNT = np.dtype([("word", "<u8"), ("doc", "<i8"), ("n", "<i8"), ("chance", "<f4"), ("total", "?")])
_SUBWORD = np.dtype([("id", "<u8"), ("sums", "<f8", (PROFILE + 1,))])
_VALUE = np.dtype([("at", "<u4"), ("value", "<f8")])
_PART = np.dtype([("doc", "<i8"), ("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8")])


def _segment(vocabulary: int) -> np.dtype:
    return np.dtype([("key", "<u8"), ("ids", np.min_scalar_type(vocabulary), (BEFORE + SEGMENT,))])


def _hash(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64)


def _words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of the texts, the texts as numbers of words end to end, and their lengths."""
    index: dict[bytes, int] = {}
    number = index.setdefault
    texts = [[number(w, len(index)) for w in text.lower().split()] for text in texts]
    return list(index), np.array([w for text in texts for w in text], np.int64), np.array([len(t) for t in texts], np.int64)


class WordEncoder:
    """Subword ids of lower-cased words, each with a space before it, and of the end of a text."""

    def __init__(self, definition: str):
        self.encoder = TextEncoder(definition)
        self.end = len(self.encoder.opens)
        self.opens = np.append(self.encoder.opens, False)

    def encode(self, words: list[bytes], texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the texts end to end, where each word or end begins, and the texts' lengths in ids."""
        table, starts = self.encoder._encode_words([w.decode("utf-8", "replace") for w in words])
        table, starts = np.append(table, self.end).astype(np.int64), np.append(starts, len(table) + 1)
        stops = np.cumsum(sizes)
        with_ends = np.insert(texts, stops, len(words))
        length = (starts[1:] - starts[:-1])[with_ends]
        begin = np.cumsum(length) - length
        ids = table[np.repeat(starts[with_ends] - begin, length) + np.arange(length.sum())]
        last = stops + np.arange(len(stops))
        ends = begin[last] + 1
        return ids, begin, np.diff(np.r_[0, ends])


def read_texts(documents: DataFrame, tokenizer: str, groups: int) -> DataFrame:
    """Blocks of what scoring learns from, all documents read whole: by ``kind`` word counts (0), subwords (1), segments in ``groups`` (2)."""
    buckets = bucket_count(documents.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        subwords = np.zeros((encoder.end + 1, PROFILE + 1))
        for docs, texts in text_groups(batches):
            words, numbers, sizes = _words(texts)
            rows = np.zeros(len(words), _COUNT)
            rows["word"], rows["n"], rows["total"] = _hash(words), np.bincount(numbers, minlength=len(words)), True
            yield from _of_kind(0, scatter(rows, mix(rows["word"]), buckets))
            ids, _, lengths = encoder.encode(words, numbers, sizes)
            subwords += subword_profiles(ids, lengths, len(subwords))
            keys, segments = cut_texts(ids, lengths, docs, len(subwords))
            rows = np.zeros(len(keys), _segment(len(subwords)))
            rows["key"], rows["ids"] = keys, segments
            yield from _of_kind(2, scatter(rows, mix(keys), groups))
        seen = np.flatnonzero(subwords[:, 0])
        rows = np.zeros(len(seen), _SUBWORD)
        rows["id"], rows["sums"] = seen, subwords[seen]
        yield from _of_kind(1, scatter(rows, mix(rows["id"]), buckets))

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, f"{BLOCK_SCHEMA}, kind int")


def _of_kind(kind: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("kind", pa.array(np.full(batch.num_rows, kind, np.int32)))


def count_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """Blocks with the number of times each word (by its hash) occurs in all documents."""
    def add(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        word, at = np.unique(rows["word"], return_inverse=True)
        out = np.zeros(len(word), _COUNT)
        out["word"], out["n"], out["total"] = word, np.bincount(at, weights=rows["n"]).astype(np.int64), True
        yield from scatter(out, mix(word), buckets)

    return per_bucket(blocks, add, _COUNT, BLOCK_SCHEMA)


def _sums(blocks: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    """The second field of all rows, added up by the first, which is below ``size``."""
    key, value = dtype.names

    def add(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, at = np.unique(rows[key], return_inverse=True)
        out = np.zeros(len(keys), dtype)
        out[key] = keys
        np.add.at(out[value], at, rows[value])
        yield from scatter(out, np.zeros(len(out), np.uint64), 1)

    out = np.zeros((size, *dtype[value].shape))
    for row in per_bucket(blocks, add, dtype, BLOCK_SCHEMA).select("block").toArrow().column("block"):
        rows = unpack([row], dtype)
        out[rows[key].astype(np.int64)] = rows[value]
    return out


def fit_model(subwords: DataFrame, segments: DataFrame, encoder: WordEncoder, buckets: int, groups: int) -> AttentionModel:
    """An attention model with the given subword counts, trained on all ``segments``, which lie in ``groups`` for each round."""
    model = new_model(_sums(subwords, _SUBWORD, encoder.end + 1), encoder.opens)
    order, dtype = np.cumsum([0] + [v.size for v in model.values.values()]), _segment(encoder.end + 1)

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [unpack([block], dtype)["key"] for block in batch.column("block")]
            yield pa.record_batch({"n": [len(k) for k in keys], "last": pa.array([Decimal(int(k.max())) for k in keys], pa.decimal128(20, 0))})

    size, last = segments.mapInArrow(extent, "n long, last decimal(20,0)").agg(F.sum("n"), F.max("last")).first()
    if not size:
        return model
    limit = np.uint64(min(int(last), int(last) * START_SEGMENTS // size))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack(batch.column("block"), dtype)
            rows = rows[rows["key"] <= limit]
            yield from scatter(rows, np.zeros(len(rows), np.uint64), 1)

    start = np.sort(unpack(segments.mapInArrow(first, BLOCK_SCHEMA).select("block").toArrow().column("block"), dtype), order="key")
    if len(start):
        model.values = train(model, start["ids"], 0.02, 512, steps=400)

    def go_on(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        values = train(model, np.sort(rows, order="key")["ids"], 0.002, 256)
        out = np.zeros(order[-1] + 1, _VALUE)
        out["at"], out["value"] = np.arange(len(out)), len(rows) * np.r_[np.concatenate([v.ravel() for v in values.values()]), 1]
        yield from scatter(out, mix(out["at"]), buckets)

    for turn in range(ROUNDS):
        own = segments.where(F.col("bucket") % ROUNDS == turn)
        total = _sums(per_bucket(own, go_on, dtype, BLOCK_SCHEMA, together=0, partitions=groups), _VALUE, order[-1] + 1)
        if total[-1]:
            mean = (total[:-1] / total[-1]).astype(np.float32)
            model.values = {name: mean[a:b].reshape(v.shape) for (name, v), a, b in zip(model.values.items(), order, order[1:], strict=False)}
    return model


def score_documents(documents: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    Learns from the documents for which ``training`` is true: word and subword counts and the attention
    model, all from the whole of their text. Tokens are words and one end per text;
    a null text has only the end. ``doc_id`` must be unique. Scores are logarithms to base 10."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    buckets = bucket_count(spark)
    learn = documents.where(training)
    n_texts, size = learn.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = 1 + size // (ROUNDS * GROUP_BYTES)
    read = read_texts(learn, tokenizer, ROUNDS * groups).checkpoint()
    subwords, segments = (read.where(F.col("kind") == kind).drop("kind") for kind in (1, 2))
    counts = count_words(read.where("kind = 0").drop("kind"), buckets).checkpoint()
    each = -(-FREQUENT_WORDS // buckets)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                rows = unpack([block], _COUNT)
                top = rows[np.argsort(-rows["n"], kind="stable")[:each]]
                yield pa.record_batch({"n": [int(rows["n"].sum())], "words": [len(rows)],
                                       "top": pa.array([top["word"].tobytes() + top["n"].tobytes()], pa.binary())})

    totals = counts.mapInArrow(summary, "n long, words long, top binary").collect()
    n_train = sum(r["n"] for r in totals) + n_texts
    divisor = n_train + 0.5 * (sum(r["words"] for r in totals) + (n_texts > 0) + 1)
    top = [np.frombuffer(r["top"], np.int64).reshape(2, -1) for r in totals] or [np.empty((2, 0), np.int64)]
    frequent, times = np.concatenate(top, axis=1)
    frequent = frequent.view(np.uint64)
    order = np.argsort(frequent)
    frequent, times = frequent[order], times[order]

    model = fit_model(subwords, segments, WordEncoder(tokenizer), buckets, groups)

    def mixed(chance: np.ndarray, times: np.ndarray | int) -> np.ndarray:
        return np.log10(MODEL_SHARE * chance + (1 - MODEL_SHARE) * (times + 0.5) / divisor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for docs, texts in text_groups(batches, 8 << 20):
            words, numbers, sizes = _words(texts)
            hashes = _hash(words)
            at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            found = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            known = np.where(found, times[at], 0) if len(frequent) else np.zeros(len(hashes), np.int64)
            text = np.repeat(np.arange(len(docs)), sizes)

            ids, begin, lengths = encoder.encode(words, numbers, sizes)
            by_word = np.exp(np.add.reduceat(model.log_probabilities(ids, lengths), begin, dtype=np.float64))
            stops = np.cumsum(sizes) + np.arange(len(docs))
            end, by_word = by_word[stops], np.delete(by_word, stops)

            part = np.zeros(len(docs), _PART)
            part["doc"], part["tokens"] = docs, sizes + 1
            own = found[numbers]
            part["known"] = np.bincount(text[own], minlength=len(docs)) + (n_texts > 0)
            logs = np.log10((known + 0.5) / divisor)
            part["base"] = np.bincount(text[own], weights=logs[numbers[own]], minlength=len(docs)) + np.log10((n_texts + 0.5) / divisor)
            part["score"] = np.bincount(text[own], weights=mixed(by_word[own], known[numbers[own]]), minlength=len(docs)) + mixed(end, n_texts)
            rare = np.zeros(int((~own).sum()), _COUNT)
            rare["word"], rare["doc"], rare["n"], rare["chance"] = hashes[numbers[~own]], docs[text[~own]], 1, np.log(by_word[~own] + 1e-37)
            for kind, rows, key in ((0, part, "doc"), (1, rare, "word")):
                yield from _of_kind(kind, scatter(rows, mix(rows[key]), buckets))

    def look_up(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = rows[rows["total"]]
        total, rows = total[np.argsort(total["word"])], rows[~rows["total"]]
        at = np.minimum(np.searchsorted(total["word"], rows["word"]), max(len(total) - 1, 0))
        times = np.where(total["word"][at] == rows["word"], total["n"][at], 0) if len(total) else np.zeros(len(rows), np.int64)
        docs, at = np.unique(rows["doc"], return_inverse=True)
        part = np.zeros(len(docs), _PART)
        part["doc"], part["known"] = docs, np.bincount(at, weights=rows["n"] * (times > 0), minlength=len(docs))
        part["base"] = np.bincount(at, weights=rows["n"] * np.log10((times + 0.5) / divisor), minlength=len(docs))
        part["score"] = np.bincount(at, weights=mixed(np.exp(rows["chance"].astype(float)), times), minlength=len(docs))
        yield from scatter(part, mix(part["doc"]), buckets)

    def add(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        docs, at = np.unique(rows["doc"], return_inverse=True)
        sums = {n: np.bincount(at, weights=rows[n], minlength=len(docs)) for n in _PART.names[1:]}
        yield pa.record_batch({"doc_id": docs, "n_tokens": sums["tokens"].astype(np.int64), "n_known": sums["known"].astype(np.int64),
                               "base_score": sums["base"], "score": sums["score"]})

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(score, f"{BLOCK_SCHEMA}, kind int").checkpoint()
    rare = per_bucket(found.where("kind = 1").drop("kind").union(counts), look_up, _COUNT, BLOCK_SCHEMA)
    scored = per_bucket(found.where("kind = 0").drop("kind").union(rare), add, _PART,
                        "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))


def language_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    out = held_out("doc_id", 5, 1)
    return score_documents(documents, ~out, read_tokenizer()).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
