"""Nearest neighbours by inner product, found through a few random projections.

Projecting on normally distributed directions shrinks every distance by a factor whose square has a
chi-square distribution. So candidates are taken in the order of their projected distance, with the
help of a kd-tree, and compared in full; once it is unlikely that a vector nearer than those found
would be projected as far out as the next candidate, the search ends. For inner products instead
of distances, every vector first gets one more component that makes all of them equally long.

The upper part of the tree cuts the whole table into cells, one for each task; the lower part is built within
a cell. A query is sent to its nearest cell first, then to those that the test leaves open. Vectors
stay where they are, so that a larger table means more cells and not more copies of each vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.blocks import mix
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

PROJECTIONS = 8
CONFIDENCE = 0.99
LEAF = 128
CELL_ROWS = 16_384
MAX_CELLS = 1 << 14
SAMPLE_PER_CELL = 64
SEED = 7


def chi_square_share(value: np.ndarray, freedom: int) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(value / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, freedom // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def project(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Places of vectors, each with one more component, on the random directions."""
    directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    return np.column_stack([vectors, extra]) @ directions


def missing_length(vectors: np.ndarray, radius: float) -> np.ndarray:
    """The component that makes every vector ``radius`` long."""
    return np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))


def box_distance(low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Squared distance of a place from each box; 0 inside."""
    return (np.maximum(0, np.maximum(low - place, place - high))**2).sum(axis=1)


def split_cells(places: np.ndarray, cells: int) -> list[tuple[int, float, int, int]]:
    """A kd-tree with ``cells`` leaves over sampled places: the axis, limit and two children of each node.

    A child below 0 is the cell ``-1 - child``. Places up to the limit belong to the first child."""
    nodes: list[tuple[int, float, int, int]] = []
    next_cell = 0

    def build(own: np.ndarray, wanted: int) -> int:
        nonlocal next_cell
        spread = np.ptp(own, axis=0) if len(own) else np.zeros(1)
        if wanted == 1 or spread.max() == 0:
            next_cell += 1
            return -next_cell
        axis, left = int(spread.argmax()), wanted // 2
        values = np.sort(own[:, axis])
        limit = float(values[min(len(values) * left // wanted, np.searchsorted(values, values[-1]) - 1)])
        at = len(nodes)
        nodes.append((axis, limit, 0, 0))
        below = own[:, axis] <= limit
        nodes[at] = axis, limit, build(own[below], left), build(own[~below], wanted - left)
        return at

    build(places, cells)
    return nodes


def cell_of(nodes: list[tuple[int, float, int, int]], places: np.ndarray) -> np.ndarray:
    """The cell of each place."""
    cells, todo = np.zeros(len(places), np.int32), [(0, np.arange(len(places)))] if nodes else []
    while todo:
        at, own = todo.pop()
        if at < 0:
            cells[own] = -1 - at
        elif len(own):
            axis, limit, first, second = nodes[at]
            below = places[own, axis] <= limit
            todo += [(first, own[below]), (second, own[~below])]
    return cells


class ProjectedIndex:
    """A kd-tree over the projections of the vectors of a cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float):
        self.ids, self.vectors, self.radius = ids, vectors, radius
        places = project(vectors, missing_length(vectors, radius))
        self.leaves, todo = [], [np.arange(len(ids))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF:
                self.leaves.append(own)
                continue
            axis = np.ptp(places[own], axis=0).argmax()
            order = own[np.argpartition(places[own, axis], len(own) // 2)]
            todo += [order[:len(own) // 2], order[len(own) // 2:]]
        self.low = np.array([places[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.array([places[leaf].max(axis=0) for leaf in self.leaves])

    def search(self, query: np.ndarray, place: np.ndarray, k: int, confidence: float, bound: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best found, best first, ties by id.

        ``bound`` is the product that ``k`` vectors found elsewhere reach."""
        away = box_distance(self.low, self.high, place)
        order = np.argsort(away, kind="stable")
        length = query @ query + self.radius**2
        best, score = np.empty(0, np.int64), np.empty(0)
        at, step = 0, 2
        while at < len(order):
            least = max(bound, score.min() if len(best) >= k else -np.inf)
            if least > -np.inf and not open_to(away[order[at]], length, least, confidence):
                break
            rows = np.concatenate([self.leaves[i] for i in order[at:at + step]])
            at, step = at + step, step * 2
            best, score = np.append(best, rows), np.append(score, self.vectors[rows] @ query)
            if len(best) > k:  # products that differ by rounding alone stay until they are compared exactly
                keep = score >= np.partition(score, len(score) - k)[len(score) - k] - 1e-9 * length
                best, score = best[keep], score[keep]
        score = (self.vectors[best] * query).sum(axis=1)
        order = np.lexsort((self.ids[best], -score))[:k]
        return self.ids[best][order], score[order]


def open_to(away: np.ndarray, length: float, least: float, confidence: float) -> np.ndarray:
    """Whether a vector with a larger product than ``least`` may well be projected ``away`` (squared) or farther.

    ``length`` is the sum of the squared lengths of the query and of all vectors."""
    return chi_square_share(away / max(length - 2 * least, 1e-12), PROJECTIONS) <= confidence


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null or zero, without null or non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, one per row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


@dataclass
class Cells:
    """The cells of a table: their boxes, and into how many slices each is cut."""

    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    slices: int
    radius: float


def place_vectors(rows: DataFrame, cell_rows: int) -> tuple[DataFrame, Cells]:
    """``cell``, ``slice``, ``vec_id`` and ``embedding`` of every vector, checkpointed, and the cells.

    The cells' limits come from a sample of ``SAMPLE_PER_CELL`` rows a cell. Up to ``MAX_CELLS`` cells hold about ``cell_rows``
    vectors each; those of a larger table are cut into slices of that size by a hash."""
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = rows.agg(F.count("*"), F.max(squares)).first()
    radius, cells = math.sqrt(longest or 0.0), min(MAX_CELLS, 1 + count // cell_rows)
    slices, nodes = 1 + count // (cells * cell_rows * 2), []
    places = [f"p{i}" for i in range(PROJECTIONS)]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("embedding"))
                yield pa.record_batch(list(project(vectors, missing_length(vectors, radius)).T), places)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("embedding"))
                where = project(vectors, missing_length(vectors, radius))
                part = mix(batch.column("vec_id").to_numpy()) % np.uint64(slices)
                yield pa.record_batch([pa.array(cell_of(nodes, where)), pa.array(part.astype(np.int32)), batch.column("vec_id"),
                                       batch.column("embedding"), *map(pa.array, where.T)], ["cell", "slice", "vec_id", "embedding", *places])

    if cells > 1:
        share = cells * SAMPLE_PER_CELL / count
        chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        sample = chosen.select("embedding").mapInArrow(sampled, ", ".join(f"{p} double" for p in places)).toPandas().to_numpy()
        nodes = split_cells(sample[np.lexsort(sample.T)], cells)
    kind = rows.schema["embedding"].dataType.simpleString()
    table = rows.select("vec_id", "embedding").mapInArrow(
        placed, f"cell int, slice int, vec_id long, embedding {kind}, " + ", ".join(f"{p} double" for p in places)).checkpoint()
    boxes = table.groupBy("cell").agg(*(F.min(p) for p in places), *(F.max(p) for p in places)).orderBy("cell").toPandas().to_numpy()
    edges = boxes[:, 1:].astype(np.float64).reshape(len(boxes), 2, PROJECTIONS)
    return table.drop(*places), Cells(boxes[:, 0].astype(np.int32), edges[:, 0], edges[:, 1], slices, radius)


def search_cells(table: DataFrame, queries: DataFrame, cells: Cells, k: int, confidence: float, nearest: bool) -> DataFrame:
    """``query``, ``vec_id`` and ``score`` of up to ``k`` vectors from each cell and slice that a query is sent to.

    ``queries`` has ``query``, ``embedding`` and ``bound``, the product that ``k`` vectors of the nearest cell reach (null: there
    are fewer). With ``nearest`` a query goes to that cell alone, else to all others that its bound leaves open. A task
    holds the vectors of one cell and slice at a time and lets the queries pass by."""
    kind = queries.schema["embedding"].dataType.simpleString()
    shape = f"cell int, slice int, query long, bound double, vec_id long, embedding {kind}"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("embedding"))
            rows, targets = [], []
            bounds = batch.column("bound").to_numpy(zero_copy_only=False)
            for i, (place, bound) in enumerate(zip(project(vectors, np.zeros(len(vectors))), bounds, strict=True)):
                away = box_distance(cells.low, cells.high, place)
                home = away.argmin()
                if nearest:
                    found = np.array([home])
                else:
                    length = vectors[i] @ vectors[i] + cells.radius**2
                    fine = np.ones(len(away), bool) if np.isnan(bound) else open_to(away, length, bound, confidence)
                    fine[home] = False
                    found = np.flatnonzero(fine)
                rows.append(np.full(len(found), i))
                targets.append(cells.numbers[found])
            row, target = np.concatenate(rows), np.concatenate(targets)
            for at in range(0, len(row), 4096):
                own = batch.take(pa.array(row[at:at + 4096]))
                for part in range(cells.slices):
                    yield pa.record_batch([pa.array(target[at:at + 4096]), pa.array(np.full(own.num_rows, part, np.int32)), own.column("query"),
                                           own.column("bound"), pa.nulls(own.num_rows, pa.int64()), own.column("embedding")],
                                          ["cell", "slice", "query", "bound", "vec_id", "embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, vectors, index = None, [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            values, query = matrix(batch.column("embedding")), batch.column("query")
            asks = query.is_valid().to_numpy(zero_copy_only=False)
            keys = np.stack([batch.column("cell").to_numpy(), batch.column("slice").to_numpy(), asks])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            out = []
            for i, j in zip(starts, np.r_[starts[1:], len(asks)], strict=True):
                if tuple(keys[:2, i]) != at:
                    at, ids, vectors, index = tuple(keys[:2, i]), [], [], None
                if not asks[i]:
                    ids.append(batch.column("vec_id")[i:j].to_numpy())
                    vectors.append(values[i:j])
                elif ids:
                    index = index or ProjectedIndex(np.concatenate(ids), np.concatenate(vectors), cells.radius)
                    bounds = np.nan_to_num(batch.column("bound")[i:j].to_numpy(zero_copy_only=False), nan=-np.inf)
                    places = project(values[i:j], np.zeros(j - i))
                    for n, own, place, bound in zip(query[i:j].to_pylist(), values[i:j], places, bounds, strict=True):
                        found, scores = index.search(own, place, k, confidence, bound)
                        out.append((np.full(len(found), n), found, scores))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query", "vec_id", "score"])

    sent = queries.select("query", "bound", "embedding").mapInArrow(send, shape)
    both = table.selectExpr("cell", "slice", "cast(null as long) as query", "cast(null as double) as bound", "vec_id", "embedding").union(sent)
    return both.repartition("cell", "slice").sortWithinPartitions("cell", "slice", F.col("query").isNotNull()).mapInArrow(
        search, "query long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, cell_rows: int = CELL_ROWS,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` largest inner products of each query.

    Both inputs have ``vec_id`` (unique) and ``embedding``, all of one length and type; a query is not its own neighbour.
    Vectors that cannot be compared take no part, and an empty input gives an empty result. Equal vectors are searched once:
    of those in the table the ``k + 1`` with the smallest ids take part, since the others can't be among the best.
    ``confidence`` is the chance with which a search goes on until a true neighbour is found."""
    checkpoint_root(vectors.sparkSession)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = vectors.where(usable("embedding")).select("vec_id", "embedding").withColumn("copy", copy).where(F.col("copy") <= k + 1)
    table, cells = place_vectors(rows.drop("copy"), cell_rows)
    asked = queries.where(usable("embedding")).select("vec_id", "embedding")
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    if not len(cells.numbers):
        return distinct.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = search_cells(table, distinct.withColumn("bound", F.lit(None).cast("double")), cells, k + 1, confidence, True)
    if len(cells.numbers) > 1:
        found = found.checkpoint()
        bounds = found.groupBy("query").agg(F.sort_array(F.collect_list("score"), False).alias("scores")).select(
            "query", F.get("scores", F.lit(k)).alias("bound"))
        found = found.union(search_cells(table, distinct.join(bounds, "query", "left"), cells, k + 1, confidence, False))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1)
    owners = asked.withColumnRenamed("vec_id", "query_id").join(distinct, "embedding").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return owners.join(found, "query").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
