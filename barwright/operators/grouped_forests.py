"""Random forests for many groups of rows at once, such as one per ticker.

A forest per ticker is a small model over a short table: a ticker has at most one bar a day. All forests are
therefore grown in one Spark job, which deals each group's rows to a few tasks, and every task grows some of the
group's trees together, level by level. The number of jobs does not grow with the number of groups.

A forest is a table of nodes, so that any number of them can be stored, joined and applied to new rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.models import ForestSettings

TREES_TOGETHER = 25
NODES = "tree int, node int, feature int, threshold double, probability double"


def _thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins - 1`` places to split a feature: between its distinct values, or at quantiles if it has more."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def grow_trees(x: np.ndarray, y: np.ndarray, trees: np.ndarray, settings: ForestSettings) -> dict[str, np.ndarray]:
    """Nodes of the trees with these numbers, each grown on its own sample of the rows with class weights balanced over all rows.

    Node 1 is a tree's root; node ``i`` has the children ``2 i`` (for values up to its threshold) and ``2 i + 1``.
    A leaf's ``feature`` is -1. ``probability`` is the weighted share of class 1 among the node's rows."""
    share = np.bincount(y, minlength=2)
    weight = (len(y) / (2 * np.maximum(share, 1)))[y]
    edges = [_thresholds(column, settings.max_bins) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    n_bins, tried = max(map(len, edges)) + 1, min(int(settings.feature_subset), x.shape[1])
    rng = [np.random.default_rng([settings.seed, int(tree)]) for tree in trees]
    times = np.stack([r.poisson(1, len(y)) for r in rng])
    tree, row = np.nonzero(times)
    times = times[tree, row].astype(float)
    node, found = np.ones(len(tree), np.int64), []
    for depth in range(settings.max_depth + 1):
        if not len(node):
            break
        # Rows of one node of one tree share a number.
        keys, at = np.unique(tree << 32 | node, return_inverse=True)
        n = len(keys)
        part = times * weight[row]
        total = np.stack([np.bincount(at, weights=part * (y[row] == c), minlength=n) for c in (0, 1)])
        record = {"tree": keys >> 32, "node": keys & 0xFFFFFFFF, "feature": np.full(n, -1), "threshold": np.full(n, np.nan),
                  "probability": total[1] / total.sum(axis=0)}
        found.append(record)
        if depth == settings.max_depth:
            break
        draws = np.concatenate([rng[t].random((k, x.shape[1])) for t, k in enumerate(np.bincount(record["tree"], minlength=len(trees))) if k])
        features = np.argsort(draws, axis=1)[:, :tried]
        cell = (at[:, None] * tried + np.arange(tried)) * n_bins + binned[row[:, None], features[at]]
        left = np.stack([np.bincount(cell.ravel(), weights=np.repeat(w, tried), minlength=n * tried * n_bins)
                         for w in (part * (y[row] == 0), part * (y[row] == 1), times)]).reshape(3, n, tried, n_bins).cumsum(axis=3)
        size = left[2, :, :, -1:]
        right = left[:, :, :, -1:] - left
        impurity = [2 * s[0] * s[1] / np.maximum(s[0] + s[1], 1e-300) for s in (left, right)]
        gain = (2 * total[0] * total[1] / total.sum(axis=0))[:, None, None] - impurity[0] - impurity[1]
        least = settings.min_instances_per_node
        gain[(left[2] < least) | (size - left[2] < least)] = 0
        gain = gain.reshape(n, -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(n), best] > 1e-9 * total.sum(axis=0))
        feature, place = features[split, best[split] // n_bins], best[split] % n_bins
        record["feature"][split] = feature
        record["threshold"][split] = [edges[f][p] for f, p in zip(feature, place, strict=True)]
        going = record["feature"][at] >= 0
        tree, row, times, node, at = tree[going], row[going], times[going], node[going], at[going]
        node = 2 * node + (x[row, record["feature"][at]] > record["threshold"][at])
    nodes = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
    nodes["tree"] = trees[nodes["tree"]]
    return nodes


def apply_trees(x: np.ndarray, nodes: dict[str, np.ndarray]) -> np.ndarray:
    """Probability of class 1 for every row: the mean over all trees."""
    order = np.argsort(nodes["tree"] << 32 | nodes["node"])
    keys = (nodes["tree"] << 32 | nodes["node"])[order]
    feature, threshold, probability = (nodes[c][order] for c in ("feature", "threshold", "probability"))
    trees = np.unique(nodes["tree"])
    at = np.searchsorted(keys, np.broadcast_to(trees << 32 | 1, (len(x), len(trees))))
    row = np.arange(len(x))[:, None]
    while (inner := feature[at] >= 0).any():
        below = 2 * (keys[at] & 0xFFFFFFFF) + (x[row, feature[at]] > threshold[at])
        at = np.where(inner, np.searchsorted(keys, np.where(inner, keys[at] >> 32 << 32 | below, keys[at])), at)
    return probability[at].mean(axis=1)


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().astype(float) for c in columns], axis=1)


def fit_forests(rows: DataFrame, group: str, features: list[str], settings: ForestSettings, label: str = "target",
                order: str = "timestamp") -> DataFrame:
    """One forest per value of ``group``: its nodes, with the group's value.

    Features and labels (0 or 1) must not be null. ``order``, unique within a group, fixes the rows' order and so the samples
    that trees are grown on."""
    tasks = -(-settings.num_trees // TREES_TOGETHER)

    def grow(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        table, first = table.sort_by(order), key[1].as_py() * TREES_TOGETHER
        nodes = grow_trees(_matrix(table, features), table.column(label).to_numpy().astype(np.int64),
                           np.arange(first, min(first + TREES_TOGETHER, settings.num_trees)), settings)
        types = {"tree": pa.int32(), "node": pa.int32(), "feature": pa.int32(), "threshold": pa.float64(), "probability": pa.float64()}
        return pa.table({group: pa.array([key[0].as_py()] * len(nodes["tree"]), pa.string())}
                        | {c: pa.array(nodes[c], t) for c, t in types.items()})

    dealt = rows.select(group, order, label, *features, F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_trees"))
    return dealt.groupBy(group, "_trees").applyInArrow(grow, f"{group} string, {NODES}")


def score_forests(rows: DataFrame, forests: DataFrame, group: str, features: list[str]) -> DataFrame:
    """``rows`` whose group has a forest, with ``probability`` of class 1 and ``prediction`` (1 above one half)."""
    schema = rows.schema

    def apply(table: pa.Table, nodes: pa.Table) -> pa.Table:
        if not table.num_rows or not nodes.num_rows:
            chance = np.empty(0)
            table = table.slice(0, 0)
        else:
            chance = apply_trees(_matrix(table, features), {c: nodes.column(c).to_numpy() for c in nodes.column_names if c != group}
                                 | {c: nodes.column(c).to_numpy().astype(np.int64) for c in ("tree", "node", "feature")})
        return table.append_column("probability", pa.array(chance)).append_column("prediction", pa.array((chance > 0.5).astype(np.int32)))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return rows.groupBy(group).cogroup(forests.groupBy(group)).applyInArrow(apply, f"{columns}, probability double, prediction int")
