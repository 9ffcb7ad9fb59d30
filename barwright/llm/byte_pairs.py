"""Byte-level BPE of whole texts: ids by a vocabulary's ranks, and texts back from ids.

The words of many texts are merged together, as the rows of a matrix, and each distinct word once per
batch of texts. The ids are those that the vocabulary's own library gives.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from barwright.llm.tokens import PATTERN
from barwright.sources.tables import read_table

LONG_WORD = 256
ROWS_TOGETHER = 20_000
TEXT_TOGETHER = 4 << 20

_SPLIT = regex.compile(PATTERN).findall
#: The same pattern over ASCII, several times as fast.
_SPLIT_ASCII = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII).findall

_NO_PAIR = np.iinfo(np.int32).max
_EMPTY = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str | None = None) -> bytes:
    """The contents of a rank file (a token in base64 and its rank on each line), by default that in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class PairTable:
    """Finds the token that two adjacent tokens merge into, for many pairs at a time, in a hash table with open addresses."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[w[:i]] << 32 | ranks[w[i:]], rank) for w, rank in ranks.items()
                 for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks]
        keys, merged = np.array([k for k, _ in pairs], np.uint64), np.array([m for _, m in pairs], np.int32)
        bits = max(len(pairs), 1).bit_length() + 2
        self.shift, self.last = np.uint64(64 - bits), np.uint64(2**bits - 1)
        self.keys, self.merged = np.full(2**bits, _EMPTY), np.full(2**bits, _NO_PAIR, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == _EMPTY
            self.keys[slot[free]] = keys[free]  # of several keys for one slot, one stays
            placed = self.keys[slot] == keys
            self.merged[slot[placed]] = merged[placed]
            keys, merged, slot = keys[~placed], merged[~placed], slot[~placed] + np.uint64(1) & self.last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * _SPREAD >> self.shift

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair; a great number where there is none. Tokens below zero merge with nothing."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        out = np.full(keys.shape, _NO_PAIR, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[todo]
        slot = self._slot(keys)
        while len(todo):
            there = self.keys[slot]
            found = there == keys
            out.ravel()[todo[found]] = self.merged[slot[found]]
            on = ~found & (there != _EMPTY)
            todo, keys, slot = todo[on], keys[on], slot[on] + np.uint64(1) & self.last
        return out


class ByteEncoder:
    """Encodes and decodes with the vocabulary of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(self.ranks)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        number: dict[str, int] = defaultdict(count().__next__)
        texts = [np.fromiter(map(number.__getitem__, (_SPLIT_ASCII if text.isascii() else _SPLIT)(text)), np.int64) for text in texts]
        ids, starts = self.encode_words([w.encode() for w in number])
        size = np.diff(starts)
        out = []
        for words in texts:
            own = size[words]
            ends = np.cumsum(own)
            out.append(ids[np.repeat(starts[words] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and where each word's begin (and the last one's end).

        A word that is itself a token is that token. Of the others, those of about the same length are merged together."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)
        length = np.array([len(w) for w in words], np.int64)
        parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        rest = np.flatnonzero(whole < 0)
        rest = rest[np.argsort(length[rest], kind="stable")]
        long = np.searchsorted(length[rest], LONG_WORD, side="right")
        parts += [(rest[i:i + 1], self.merge_long(words[rest[i]])[None]) for i in range(long, len(rest))]
        at = 0
        while at < long:
            # Rows of a matrix are at most a quarter longer than its shortest word.
            to = min(at + ROWS_TOGETHER, long, np.searchsorted(length[rest], length[rest[at]] * 5 // 4, side="right"))
            some = rest[at:to]
            parts.append((some, self.merge_rows(self._padded([words[i] for i in some], length[some]))))
            at = to
        size = np.zeros(len(words) + 1, np.int64)
        for some, rows in parts:
            size[some + 1] = (rows >= 0).sum(axis=1)
        starts = np.cumsum(size)
        ids = np.empty(starts[-1], np.int32)
        for some, rows in parts:
            real = rows >= 0
            ids[(starts[some][:, None] + np.arange(rows.shape[1]))[real]] = rows[real]
        return ids, starts

    def _padded(self, words: list[bytes], length: np.ndarray) -> np.ndarray:
        """The words as rows of single-byte tokens, filled up with -1."""
        rows = np.full((len(words), length.max()), -1, np.int32)
        rows[np.arange(rows.shape[1]) < length[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        return rows

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost pair of least rank, time after time, until no row has a pair left."""
        out, own = np.full_like(rows, -1), np.arange(len(rows))
        merged = self.pairs.look_up(rows[:, :-1], rows[:, 1:])
        while len(own):
            n, width = rows.shape
            if width > 1:
                at = merged.argmin(axis=1)
                best = merged[np.arange(n), at]
                going = best < _NO_PAIR
            else:
                going = np.zeros(n, bool)
            if not going.all():
                out[own[~going], :width] = rows[~going]
                own, rows, merged = own[going], rows[going], merged[going]
                if not len(own):
                    break
                at, best = at[going], best[going]
            # Every row loses one token and one pair, so both stay matrices.
            row = np.arange(len(own))
            rows[row, at] = best
            kept = np.ones(rows.shape, bool)
            kept[row, at + 1] = False
            rows = rows[kept].reshape(len(own), width - 1)
            kept = np.ones(merged.shape, bool)
            kept[row, at] = False
            merged = merged[kept].reshape(len(own), width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            merged[before, at[before] - 1] = self.pairs.look_up(rows[before, at[before] - 1], best[before])
            merged[after, at[after]] = self.pairs.look_up(best[after], rows[after, at[after] + 1])
        return out

    def merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one long word: the same merges, kept in a queue, since a matrix row would be copied for each."""
        ranks, end = self.ranks, len(word)
        stop = {i: i + 1 for i in range(end)}  # where the token that begins here ends
        start = {i + 1: i for i in range(end)}
        queue = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, j = heapq.heappop(queue)
            middle = stop.get(i)
            if middle is None or middle == j or stop.get(middle) != j:
                continue  # one of the two tokens has merged with another since
            del stop[middle], start[middle]
            stop[i], start[j] = j, i
            for a, b in ((start.get(i), j), (i, stop.get(j))):
                if a is not None and b is not None and (r := ranks.get(word[a:b])) is not None:
                    heapq.heappush(queue, (r, a, b))
        return np.array([ranks[word[i:j]] for i, j in sorted(stop.items())], np.int32)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the input, some at a time; a null text is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= TEXT_TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def encode_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` (array of int) of every document's whole text, without special tokens.

    One row per input row, whatever its ``doc_id``; a null or empty text has no ids. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(rank_file)
        for docs, texts in _texts(batches):
            yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "ids": pa.array(encoder.encode(texts), pa.list_(pa.int32()))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of documents given by their ``ids``; bytes that are no valid text become U+FFFD, null ids a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(rank_file)
        for batch in batches:
            texts = [None if ids.as_py() is None else encoder.decode(ids.values.to_numpy()).decode("utf-8", "replace")
                     for ids in batch.column("ids")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """What is needed to compare two encodings of a corpus without storing either.

    Per document: ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one space) and ``decoded_sha256`` (of the bytes that
    the ids decode to, equal to the text's own digest if nothing is lost)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(rank_file)
        decimal = {i: str(i) for i in encoder.tokens}
        for docs, texts in _texts(batches):
            ids = encoder.encode(texts)
            yield pa.record_batch({
                "doc_id": pa.array(docs, pa.int64()),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(" ".join([decimal[i] for i in own.tolist()]).encode()).hexdigest() for own in ids],
                "decoded_sha256": [hashlib.sha256(encoder.decode(own)).hexdigest() for own in ids],
            })

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every document, and of the text they decode to."""
    return encoding_digests(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_ranks())
