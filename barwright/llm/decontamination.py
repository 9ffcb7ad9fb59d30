"""Finding benchmark items in training documents, edited copies included.

Smith-Waterman alignment tells how much of an item is in a document. Only passages that can reach the
wanted share are aligned. Each word of an aligned passage that is changed, added or left out costs score, so
a good alignment must hold many close pairs: two words of the item with at most one word between them,
in the item and in the document. An item of ``n`` words has at least ``share * n - 1`` of them, each
beginning at another word. All but one fewer than that many words of an item, its rarest, are seeds; one of
them begins a close pair in every copy that the alignment accepts, wherever the edits are.

A few words are no proof of an edited copy, so items of few words are only searched as they are. Even that proves nothing
where the words are common: such an item counts only if its words would hardly come together by chance anywhere in the documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

REACH = 2
MIN_ITEM_WORDS = 8
MIN_SHARE = 0.5
MAX_CHANCE = 0.01
ITEMS_TOGETHER = 5_000
FOUND_SCHEMA = "doc_id long, item_id long, share double, end_word long"

MATCH, MISMATCH, GAP = 2, -1, -1
_PLAIN = bytes.maketrans(string.punctuation.encode() + string.ascii_uppercase.encode(),
                         b" " * len(string.punctuation) + string.ascii_lowercase.encode())
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])")


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case, without ASCII punctuation; characters where a script has no spaces."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text.decode("utf-8", "replace").lower()).encode()
    return text.translate(_PLAIN).split()


class BenchmarkIndex:
    """The words and close word pairs of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], min_words: int = MIN_ITEM_WORDS):
        self.ids, self.items, self.words = [], [], {}
        self.short_words: list[tuple[int, np.ndarray]] = []
        self.short: list[tuple[np.ndarray, dict[int, list[int]]]] = []
        for item_id, text in items:
            words = np.array([self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)], np.int64)
            if len(words) >= min_words:
                self.ids.append(item_id)
                self.items.append(words)
            elif len(words):
                self.short_words.append((item_id, words))
        pairs = [self.pairs(item) for item in self.items]
        self.keys = np.unique(np.concatenate([p[1] for p in pairs])) if pairs else np.empty(0, np.int64)
        self.pairs_of = [(at, np.searchsorted(self.keys, key)) for at, key in pairs]

    def choose_short(self, counts: np.ndarray, max_chance: float = MAX_CHANCE) -> None:
        """Search the items of few words of which fewer than ``max_chance`` occurrences are expected by chance.

        ``counts`` are the occurrences in all documents of the words by number, 0 standing for all that are in no item. Words
        of a phrase draw each other, so beside the rarest one the others count with the root of their frequency."""
        total = max(counts.sum(), 1)
        kept = []
        for item_id, words in self.short_words:
            share = np.sort(np.maximum(counts[words], 1) / total)
            if total * share[0] * np.sqrt(share[1:]).prod() < max_chance:
                kept.append((item_id, words))
        self.short = self._beginnings(kept)

    def _beginnings(self, items: list[tuple[int, np.ndarray]]) -> list[tuple[np.ndarray, dict[int, list[int]]]]:
        """For each length the beginnings of the items, as numbers in order, and the items that end there."""
        levels, at = [], np.zeros(len(items), np.int64)
        while items:
            key = at * (len(self.words) + 1) + [words[len(levels)] for _, words in items]
            keys, at = np.unique(key, return_inverse=True)
            ends: dict[int, list[int]] = {}
            for (item_id, words), k in zip(items, at.tolist(), strict=True):
                if len(words) == len(levels) + 1:
                    ends.setdefault(k, []).append(item_id)
            levels.append((keys, ends))
            longer = [len(words) > len(levels) for _, words in items]
            items, at = [item for item, more in zip(items, longer, strict=True) if more], at[longer]
        return levels

    def short_items(self, words: np.ndarray) -> dict[int, int]:
        """Items of few words that are in a document as they are, and the place after their last word."""
        found: dict[int, int] = {}
        place, at = np.arange(len(words)), np.zeros(len(words), np.int64)
        for keys, ends in self.short:
            inside = (place < len(words)) & (words[np.minimum(place, len(words) - 1)] > 0)
            place, at = place[inside], at[inside]
            key = at * (len(self.words) + 1) + words[place]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[at] == key
            place, at = place[same] + 1, at[same]
            if not len(place):
                break
            last = dict(zip(at.tolist(), place.tolist(), strict=True))
            found |= {item: last[k] for k in last.keys() & ends.keys() for item in ends[k]}
        return found

    def pairs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words that begin a close pair, in order, and a number for each pair; words in no item (0) have none."""
        places, keys = [], []
        for reach in range(1, REACH + 1):
            first, second = words[:-reach], words[reach:]
            at = np.flatnonzero((first > 0) & (second > 0))
            places.append(at)
            keys.append(first[at] * (len(self.words) + 1) + second[at])
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        return place[order], np.concatenate(keys)[order]

    def look_up(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A document's word numbers (0: in no item), the places where a known pair begins, and which."""
        known = self.words.get
        words = np.array([known(w, 0) for w in plain_words(text)], np.int64)
        places, pairs = self.pairs(words)
        if not len(places) or not len(self.keys):
            return words, places[:0], places[:0]
        key = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = self.keys[key] == pairs
        return words, places[found], key[found]

    def choose_seeds(self, frequency: np.ndarray, min_share: float) -> None:
        """Keep the pairs of each item's rarest words, as many that no copy of ``min_share`` can lack them all."""
        self.needed = [max(1, int(np.ceil(min_share * len(item) - 1e-9)) - 1) for item in self.items]
        # The longest passage that can score enough: every word of the item, and as many more as that leaves room for.
        self.longest = np.array([int((3 - 2 * min_share) * len(item)) + 1 for item in self.items], np.int64)
        keys, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, (at, key) in enumerate(self.pairs_of):
            often = np.bincount(at, weights=frequency[key])
            seeds = np.argsort(often, kind="stable")[:max(1, len(often) - self.needed[i] + 1)]
            keys.append(np.unique(key[np.isin(at, seeds)]))
            items.append(np.full(len(keys[-1]), i))
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        self.seed_key, self.seed_of = key[order], np.concatenate(items)[order]


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the place after its last word in ``words``."""
    best, end = 0, 0
    row = np.zeros(len(words) + 1, np.int64)
    slope = -GAP * np.arange(len(words) + 1)
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_items(index: BenchmarkIndex, text: bytes, min_share: float) -> Iterator[tuple[int, float, int]]:
    """Items of which at least ``min_share`` is in the text: id, share, and the word after which it ends."""
    words, places, keys = index.look_up(text)
    for item_id, end in index.short_items(words).items() if len(words) else ():
        yield item_id, 1.0, end
    low, high = np.searchsorted(index.seed_key, keys), np.searchsorted(index.seed_key, keys, side="right")
    count = high - low
    if not count.sum():
        return
    seed = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item, place = index.seed_of[seed], np.repeat(places, count)
    order = np.lexsort((place, item))
    item, place = item[order], place[order]
    longest = index.longest[item]
    first = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (place[1:] - place[:-1] > longest[1:])])
    best: dict[int, tuple[float, int]] = {}
    for i, j in zip(first, np.r_[first[1:], len(item)] - 1, strict=True):
        at, stop = max(0, place[i] - longest[i]), place[j] + longest[i]
        begins, pairs = index.pairs_of[item[i]]
        here = keys[np.searchsorted(places, at):np.searchsorted(places, stop)]
        if len(np.unique(begins[np.isin(pairs, here)])) >= index.needed[item[i]]:  # else no alignment can score enough
            own = index.items[item[i]]
            score, end = alignment(own, words[at:stop])
            if score >= min_share * MATCH * len(own):
                best[item[i]] = max(best.get(item[i], (0.0, 0)), (score / (MATCH * len(own)), int(at + end)))
    for i, (share, end) in best.items():
        yield index.ids[i], share, end


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                           min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` and ``end_word`` for every document that holds a benchmark item.

    ``share`` is the alignment score over that of a full, unchanged copy. Case, ASCII punctuation and white space
    do not count. Null and empty texts match nothing. Items of fewer than ``min_words`` words are found only as exact,
    whole copies, and only if their words are too rare to meet by chance. The benchmark is taken in blocks of a fixed number of items, each sent
    to all executors, so that its size has no limit.
    """
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    found = documents.sparkSession.createDataFrame([], FOUND_SCHEMA)
    for index in _indexes(texts, benchmark, min_share, min_words):
        found = found.union(_search(texts, index, min_share))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                      min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; see ``contaminated_documents``.

    Every row is judged by its own text where it is read, so that nothing is shuffled, and rows with a
    null or repeated ``doc_id`` are treated like any other. A benchmark of several blocks has the documents
    checkpointed between them, so that a task never holds more than one block."""
    texts = documents.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    for block, index in enumerate(_indexes(texts, benchmark, min_share, min_words)):
        if block:
            checkpoint_root(documents.sparkSession)
            documents = documents.checkpoint()
        documents = _without_items(documents, index, min_share)
    return documents


def _indexes(texts: DataFrame, benchmark: DataFrame, min_share: float, min_words: int) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of ``ITEMS_TOGETHER`` items, with seeds and short items chosen by their frequency in ``texts``."""
    rows = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    items = ((row["item_id"], bytes(row["text"])) for row in rows.toLocalIterator())
    while block := list(islice(items, ITEMS_TOGETHER)):
        index = BenchmarkIndex(block, min_words)
        frequency = _frequencies(texts, index)
        index.choose_seeds(frequency[:len(index.keys)], min_share)
        index.choose_short(frequency[len(index.keys):])
        yield index


def _frequencies(texts: DataFrame, index: BenchmarkIndex) -> np.ndarray:
    """The number of texts that hold each close pair of the index, and after these how often each of its words occurs.

    Words are only counted where the index has items of few words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.keys) + len(index.words) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                words, _, pairs = index.look_up(text.as_py())
                total[np.unique(pairs)] += 1
                if index.short_words:
                    total[len(index.keys):] += np.bincount(words, minlength=len(index.words) + 1)
        yield pa.record_batch({"key": np.flatnonzero(total), "n": total[total > 0]})

    frequency = np.zeros(len(index.keys) + len(index.words) + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
        frequency[row[0]] = row[1]
    return frequency


def _search(texts: DataFrame, index: BenchmarkIndex, min_share: float) -> DataFrame:
    """The items of one block in all documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for hit in find_items(index, text.as_py(), min_share)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "share", "end_word"])

    return texts.mapInArrow(search, FOUND_SCHEMA)


def _without_items(documents: DataFrame, index: BenchmarkIndex, min_share: float) -> DataFrame:
    """The documents that hold no item of one block."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [next(find_items(index, (text.as_py() or "").encode(), min_share), None) is None
                     for text in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def contamination_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds at least half."""
    return contaminated_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                  read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
