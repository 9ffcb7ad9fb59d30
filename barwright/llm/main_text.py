"""The main text of web pages, by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwright.llm.page_blocks import Block, page_blocks
from barwright.llm.page_layouts import labelled_page
from barwright.sources.tables import read_table

TRAINING_PAGES = 600
STEPS = 150


def path_features(path: tuple[str, ...]) -> set[str]:
    """Tags and name words of the elements around a block."""
    features = {"always"}
    for element in path:
        tag, *names = element.split()
        features.add(f"in {tag}")
        features.update(f"named {n}" for n in names)
    return features


def text_features(block: Block) -> tuple[str, ...]:
    """Length, share of links and ending of a block's text, in a few steps."""
    size = len(block.text)
    return (f"size {sum(size > s for s in (20, 60, 150, 400))}", f"links {(block.linked > 0.3) + (block.linked > 0.9)}",
            f"sentence {block.text[-1] in '.!?'}", f"mark {'©' in block.text}")


@dataclass(frozen=True)
class BlockTagger:
    """Weights of the features for "article" against "not article", and of the steps between blocks."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, scores: list[float]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi), from their scores for label 1."""
        (stay0, up), (down, stay1) = self.steps
        best0, best1, back = 0.0, 0.0, []
        for i, score in enumerate(scores):
            if i:
                from0, from1 = best0 + stay0 >= best1 + down, best0 + up > best1 + stay1
                back.append((0 if from0 else 1, 0 if from1 else 1))
                best0, best1 = max(best0 + stay0, best1 + down), max(best0 + up, best1 + stay1)
            best1 += score
        labels = [int(best1 > best0)] if scores else []
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=4)
def train_tagger(pages: int = TRAINING_PAGES, steps: int = STEPS, ridge: float = 1e-3) -> BlockTagger:
    """Fit the field on labelled layouts by maximum likelihood (forward-backward over all pages at once, Adam)."""
    rows, truth = [], []
    for seed in range(pages):
        text, labels = labelled_page(seed)
        blocks = page_blocks(text)
        if len(blocks) == len(labels) and labels:
            rows.append([[*path_features(b.path), *text_features(b)] for b in blocks])
            truth.append(labels)
    names = {n: i for i, n in enumerate(sorted({n for page in rows for block in page for n in block}))}
    longest = max(map(len, rows))
    y = np.full((len(rows), longest), -1)
    for i, labels in enumerate(truth):
        y[i, :len(labels)] = labels
    real = y >= 0
    blocks = [block for page in rows for block in page]
    x = np.zeros((len(blocks), len(names)), np.float32)
    for row, block in zip(x, blocks, strict=True):
        row[[names[n] for n in block]] = 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    value = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weight, move = value[:-4], value[-4:].reshape(2, 2)
        emit = np.zeros((*y.shape, 2))
        emit[real, 1] = x @ weight.astype(np.float32)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1) + emit[:, t]
        for t in range(longest - 2, -1, -1):
            further = np.logaddexp.reduce(move + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], further, 0)
        total = np.logaddexp.reduce((ahead + behind)[:, 0], axis=1)[:, None]
        sure = np.exp((ahead + behind)[..., 1] - total) * real
        pairs = np.exp(ahead[:, :-1, :, None] + move + (emit + behind)[:, 1:, None, :] - total[..., None, None]) * real[:, 1:, None, None]
        slope = np.r_[x.T @ ((y == 1) - sure)[real].astype(np.float32), (seen - pairs.sum(axis=(0, 1))).ravel()] / len(rows) - ridge * value
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    move = value[-4:].reshape(2, 2)
    return BlockTagger({n: float(value[i]) for n, i in names.items()}, tuple(map(tuple, move.tolist())))


def main_text(pages: DataFrame, tagger: BlockTagger) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its article's blocks in page order, one per line.

    A null or empty page, or one without an article, has an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], float] = {}
        weigh = tagger.weights.get
        for batch in batches:
            texts = []
            for page in batch.column("html").to_pylist():
                blocks, scores = page_blocks(page or ""), []
                for block in blocks:
                    if block.path not in known:
                        if len(known) > 100_000:
                            known.clear()
                        known[block.path] = sum(weigh(f, 0.0) for f in path_features(block.path))
                    scores.append(known[block.path] + sum(weigh(f, 0.0) for f in text_features(block)))
                texts.append("\n".join(b.text for b, keep in zip(blocks, tagger.decode(scores), strict=True) if keep))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def main_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    found = main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), train_tagger())
    return found.selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
