"""The best documents for each of many text queries, ranked by the rarity and frequency of their terms.

Queries share terms, so they also share sums: term sets that several queries hold are found first, and their
part of the score is added up once per document. Queries then add such sums, which may hold others. All sums are
whole numbers, so that their order does not matter.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.blocks import text_groups
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

ITEMS_TOGETHER = 2_000
BLOCK_BYTES = 32 << 20

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: stretches of ASCII letters and digits and all other characters, with A-Z in lower case."""
    return text.translate(_TERMS).split()


class SharedSums:
    """How to get the sums of many sets of numbered terms in few additions.

    Node ``i`` below ``n_terms`` is a term. Every further one is the sum of two nodes, a pair that several sets hold:
    time after time the pair in the most sets becomes a node in all of them. ``parts`` are the nodes left in each set."""

    def __init__(self, sets: list[set[int]], n_terms: int):
        self.n_terms, self.pairs, self.parts = n_terms, [], [set(s) for s in sets]
        holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        for i, part in enumerate(self.parts):
            for pair in combinations(sorted(part), 2):
                holders[pair].add(i)
        queue = [(-len(own), pair) for pair, own in holders.items() if len(own) > 1]
        heapq.heapify(queue)
        while queue:
            size, pair = heapq.heappop(queue)
            own = holders[pair]
            if len(own) != -size:  # other pairs took some of its sets since
                if len(own) > 1:
                    heapq.heappush(queue, (-len(own), pair))
                continue
            node, beside = n_terms + len(self.pairs), set()
            self.pairs.append(pair)
            for i in sorted(own):
                part = self.parts[i]
                part.difference_update(pair)
                for other in part:
                    for node_of_pair in pair:
                        holders[min(other, node_of_pair), max(other, node_of_pair)].discard(i)
                    holders[other, node].add(i)
                beside |= part
                part.add(node)
            del holders[pair]
            for other in sorted(beside):
                if len(holders[other, node]) > 1:
                    heapq.heappush(queue, (-len(holders[other, node]), (other, node)))
        self.levels = self._levels()
        self.starts = np.cumsum([0] + [len(p) for p in self.parts[:-1]])
        self.flat = np.array([node for p in self.parts for node in sorted(p)], np.int64)

    def _levels(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pairs in groups whose nodes need only those of earlier groups."""
        depth, groups = [0] * self.n_terms, defaultdict(list)
        for node, (a, b) in enumerate(self.pairs, self.n_terms):
            depth.append(1 + max(depth[a], depth[b]))
            groups[depth[-1]].append((node, a, b))
        return [tuple(np.array(groups[d]).T) for d in sorted(groups)]

    def __len__(self) -> int:
        return self.n_terms + len(self.pairs)

    def sums(self, nodes: np.ndarray) -> np.ndarray:
        """The sets' sums for every column of ``nodes``, whose first ``n_terms`` rows are filled in. No set may be empty."""
        for node, a, b in self.levels:
            nodes[node] = nodes[a] + nodes[b]
        return np.add.reduceat(nodes[self.flat], self.starts, axis=0)


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: ``doc_id``, its number ``n`` of terms, and which of the ``vocabulary`` it holds (``found``) how often (``times``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for docs, texts in text_groups(batches, 4 << 20):
            texts = [terms(text) for text in texts]
            n = np.array([len(t) for t in texts], np.int64)
            known = np.fromiter((number(w, -1) for t in texts for w in t), np.int64, n.sum())
            at = (np.repeat(np.arange(len(n)), n) * len(vocabulary) + known)[known >= 0]
            at, times = np.unique(at, return_counts=True)
            text, found = np.divmod(at, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(text, np.arange(len(n) + 1)), pa.int32())
            yield pa.record_batch({
                "doc_id": docs, "n": n,
                "found": pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
            })

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, found array<int>, times array<int>").where("n > 0")


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first rows of each item: highest score, then smallest document."""
    found = found[np.lexsort((found["doc"], -found["score"], found["item"]))]
    first = np.searchsorted(found["item"], found["item"])
    return found[np.arange(len(found)) - first < k]


_FOUND = np.dtype([("item", "<i8"), ("doc", "<i8"), ("score", "<i8")])


def rank_block(documents: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """``item`` (the number given with its terms), ``doc_id`` and ``score`` of each item's ``k`` best documents, and further ones."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, own in items for w in own}))}
    counted = count_terms(documents, vocabulary).checkpoint()
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():  # at most one row per term of the items
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # A term that an item repeats counts as often, so it is a summand of its own.
    repeated = sorted({(vocabulary[w], times) for _, own in items for w, times in own.items()})
    summand = {key: i for i, key in enumerate(repeated)}
    term, factor = np.array(repeated, np.int64).reshape(-1, 2).T
    shared = SharedSums([{summand[vocabulary[w], times] for w, times in own.items()} for _, own in items], len(repeated))
    names = np.array([name for name, _ in items], np.int64)
    together = max(BLOCK_BYTES // (8 * len(shared)), 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty(0, _FOUND), np.ones(len(names), np.int64)
        for whole in batches:
            for batch in (whole.slice(i, together) for i in range(0, whole.num_rows, together)):
                docs, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
                column = np.repeat(np.arange(len(docs)), batch.column("found").value_lengths().to_numpy())
                found, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("found", "times"))
                measure = 25 + 75 * n * n_docs // length
                part = np.zeros((len(weight), len(docs)), np.int64)
                part[found, column] = weight[found] * (1_000_000_000 * times // (1000 * times + 8 * measure[column]))
                nodes = np.empty((len(shared), len(docs)), np.int64)
                nodes[:len(term)] = part[term] * factor[:, None]
                score = shared.sums(nodes)
                item, at = np.nonzero(score >= least[:, None])
                new = np.empty(len(item), _FOUND)
                new["item"], new["doc"], new["score"] = item, docs[at], score[item, at]
                best = _best(np.concatenate([best, new]), k)
                last = np.flatnonzero(np.bincount(best["item"], minlength=len(names)) == k)
                least[last] = best["score"][np.searchsorted(best["item"], last, side="right") - 1]
        yield pa.record_batch({"item": names[best["item"]], "doc_id": best["doc"].copy(), "score": best["score"].copy()})

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores above 0 for every item (``item_id``, ``text``), as ``rank`` (from 1) and ``score``.

    A term weighs more the fewer documents hold it, and counts more often in a short document. Equal scores rank by ``doc_id``, which must be
    unique and not null. Rows with the same ``item_id`` are one item with the terms of their different texts. Null texts have
    no terms; an item that no document matches has no rows. Other columns are ignored. Items are read a block of ``ITEMS_TOGETHER`` at a time; each
    block takes one pass over the texts."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    grouped = items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    own = ((row["item"], Counter(w for text in row["texts"] for w in terms(text.encode())))
           for row in grouped.select("item", "texts").toLocalIterator())
    own = (item for item in own if item[1])
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    while block := list(islice(own, ITEMS_TOGETHER)):
        found = found.union(rank_block(documents, block, k).checkpoint())
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(grouped, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
