"""A small causal self-attention model over subword ids, in numpy.

Subwords are predicted by class: frequent ones have a class of their own, the others share one with
subwords that occur in the same kind of text (the same language, above all) and are told apart by
how often they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barwright.llm.blocks import mix

STEP = 16
CONTEXT = 16
BEFORE = CONTEXT + 1
SEGMENT = 16 * STEP
WIDTH = 16
OWN_CLASS = 80
GROUPS = 16
OWN_VECTOR = 2000
PROFILE = 16


@dataclass
class AttentionModel:
    """``class_of`` and ``share`` (log probability within its class) by subword id, ``vector_of`` by input id."""

    class_of: np.ndarray
    share: np.ndarray
    vector_of: np.ndarray
    values: dict[str, np.ndarray]

    def log_probabilities(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of every id of the texts that lie end to end in ``ids``."""
        out = np.empty(len(ids), np.float32)
        for inputs, places in windows(self.vector_of[ids], sizes, len(self.values["vectors"]) - 1):
            for at in range(0, len(inputs), 64):  # few enough for the processor's cache
                place = places[at:at + 64]
                real = place >= 0
                score = forward(self.values, inputs[at:at + 64])["scores"]
                own = np.take_along_axis(score, self.class_of[ids[np.maximum(place, 0)]][..., None], axis=2)[..., 0]
                out[place[real]] = (own - np.log(_exp(score) @ np.ones(score.shape[2], np.float32)))[real]
        return out + self.share[ids]


def windows(vectors: np.ndarray, sizes: np.ndarray, start: int, texts: int = 256):
    """Inputs of overlapping windows and the places they score, some texts at a time.

    A window scores ``STEP`` places from the ``CONTEXT`` inputs before them on; every place is scored
    once. Before a text there is only the ``start`` vector; places beyond its end are -1."""
    ends = np.cumsum(sizes)
    for at in range(0, len(sizes), texts):
        size = sizes[at:at + texts]
        yield _cut(vectors, size, ends[at:at + texts], np.arange((-(-size // STEP)).sum()), start)


def _cut(vectors: np.ndarray, size: np.ndarray, end: np.ndarray, window: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and scored places of the windows with these numbers, counted through all texts."""
    stop = np.cumsum(-(-size // STEP))
    text = np.searchsorted(stop, window, side="right")
    first = (window - np.r_[0, stop][text]) * STEP
    place = first[:, None] + np.arange(-CONTEXT, STEP)
    begin = (end - size)[text][:, None]
    before = np.minimum(place, size[text][:, None]) - 1
    inputs = np.where(before >= 0, vectors[np.maximum(begin + before, 0)], start)
    place = place[:, CONTEXT:]
    return inputs, np.where(place < size[text][:, None], begin + place, -1)


def cut_texts(ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts in segments of ``SEGMENT`` ids, each after the ids before it, with ``none`` where there is no text.

    Returns each segment's hash of document and place, which does not depend on how the texts are read, and its ids."""
    count = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - (np.cumsum(count) - count)[text]
    begin, out = np.cumsum(sizes) - sizes, np.empty((len(text), BEFORE + SEGMENT), np.min_scalar_type(none))
    for at in range(0, len(text), 4096):
        own = text[at:at + 4096]
        place = number[at:at + 4096, None] * SEGMENT + np.arange(-BEFORE, SEGMENT)
        inside = (place >= 0) & (place < sizes[own, None])
        out[at:at + 4096] = np.where(inside, ids[np.where(inside, begin[own, None] + place, 0)], none)
    return mix(mix(docs)[text] + number.astype(np.uint64)), out


_SEEN = (np.arange(CONTEXT + STEP) <= CONTEXT + np.arange(STEP)[:, None]).astype(np.float32)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` in one product over all windows, not one for each."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _turned(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentials in place, of scores held within what single precision can add up."""
    np.clip(scores, -60, 60, out=scores)
    return np.exp(scores, out=scores)


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> dict[str, np.ndarray]:
    """Class scores for the scored places of each window, and what training needs of the way there."""
    x = w["vectors"].take(inputs, axis=0)
    x += w["places"]
    last = np.ascontiguousarray(x[:, CONTEXT:])
    query, key, value = _times(last, w["query"]), _times(x, w["key"]), _times(x, w["value"])
    weight = _exp(query @ _turned(key))
    weight *= _SEEN
    weight *= (1 / (weight @ np.ones(CONTEXT + STEP, np.float32)))[..., None]
    state = weight @ value
    state += last
    scores = _times(state, w["classes"])
    scores += w["usual"]
    return {"x": x, "last": last, "query": query, "key": key, "value": value, "weight": weight, "state": state, "scores": scores}


def slopes(w: dict[str, np.ndarray], inputs: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the summed log loss; ``wanted`` are classes, -1 where there is nothing to predict."""
    f = forward(w, inputs)
    p = _exp(f["scores"]).reshape(wanted.size, -1)
    wanted = wanted.ravel()
    real = np.flatnonzero(wanted >= 0)
    p *= ((wanted >= 0) / (p @ np.ones(p.shape[1], np.float32))).astype(np.float32)[:, None]
    p[real, wanted[real]] -= 1
    state = (p @ w["classes"].T).reshape(f["state"].shape)
    out = {"classes": f["state"].reshape(-1, WIDTH).T @ p, "usual": np.ones(len(p), np.float32) @ p}
    value = _turned(f["weight"]) @ state
    weight = state @ _turned(f["value"])
    weight *= f["weight"]
    weight -= f["weight"] * (weight @ np.ones(CONTEXT + STEP, np.float32))[..., None]
    query, key = weight @ f["key"], _turned(weight) @ f["query"]
    x = _times(key, w["key"].T)
    x += _times(value, w["value"].T)
    x[:, CONTEXT:] += state + _times(query, w["query"].T)
    for name, slope, source in (("query", query, f["last"]), ("key", key, f["x"]), ("value", value, f["x"])):
        out[name] = source.reshape(-1, WIDTH).T @ slope.reshape(-1, WIDTH)
    out["places"] = x.sum(axis=0)
    at = (inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    out["vectors"] = np.bincount(at, weights=x.ravel(), minlength=w["vectors"].size).reshape(-1, WIDTH).astype(np.float32)
    return out


def subword_profiles(ids: np.ndarray, sizes: np.ndarray, vocabulary: int) -> np.ndarray:
    """For every subword how often it occurs, and the sum of the profiles of the texts it occurs in.

    A text's profile is its distribution of subwords over ``PROFILE`` columns. Rows of several corpora add up."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    profile = np.bincount(text * PROFILE + ids * 40_503 % 65_536 * PROFILE // 65_536, minlength=len(sizes) * PROFILE)
    profile = np.sqrt(profile.reshape(-1, PROFILE) / np.maximum(sizes, 1)[:, None])
    return np.stack([np.bincount(ids, minlength=vocabulary)]
                    + [np.bincount(ids, weights=column[text], minlength=vocabulary) for column in profile.T.copy()], axis=1)


def text_groups_of(profiles: np.ndarray, turns: int = 10) -> np.ndarray:
    """A group for every subword, by the texts it occurs in (k-means)."""
    seen = np.flatnonzero(profiles.any(axis=1))
    place = profiles[seen] / np.linalg.norm(profiles[seen], axis=1, keepdims=True)
    place = place - place.mean(axis=0) if len(seen) else place
    centre = place[np.linspace(0, len(seen) - 1, GROUPS).astype(int)] if len(seen) else place
    own = np.zeros(len(seen), np.int64)
    for _ in range(turns if len(seen) else 0):
        own = ((centre**2).sum(axis=1) - 2 * place @ centre.T).argmin(axis=1)
        for k in np.unique(own):
            centre[k] = place[own == k].mean(axis=0)
    out = np.zeros(len(profiles), np.int64)
    out[seen] = own
    return out


def new_model(profiles: np.ndarray, opens: np.ndarray, seed: int = 5) -> AttentionModel:
    """An untrained model with the classes and frequencies of the subwords in ``profiles``."""
    vocabulary, counts = len(profiles), profiles[:, 0] + 0.01
    order = np.argsort(-counts, kind="stable")
    class_of = np.empty(vocabulary, np.int64)
    class_of[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
    rest = order[OWN_CLASS:]
    class_of[rest] = OWN_CLASS + opens[rest] * GROUPS + text_groups_of(profiles[:, 1:])[rest]
    share = np.log(counts / np.bincount(class_of, weights=counts)[class_of]).astype(np.float32)
    vector_of = np.full(vocabulary + 1, OWN_VECTOR)
    vector_of[order[:OWN_VECTOR]] = np.arange(OWN_VECTOR)
    vector_of[vocabulary] = OWN_VECTOR + 1
    rng, classes = np.random.default_rng(seed), OWN_CLASS + 2 * GROUPS
    shapes = {"vectors": (OWN_VECTOR + 2, WIDTH), "places": (CONTEXT + STEP, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "classes": (WIDTH, classes)}
    w = {n: (rng.standard_normal(s) * 0.3).astype(np.float32) for n, s in shapes.items()}
    w["usual"] = np.log(np.bincount(class_of, weights=counts, minlength=classes) / counts.sum() + 1e-9).astype(np.float32)
    return AttentionModel(class_of, share, vector_of, w)


def train(model: AttentionModel, segments: np.ndarray, rate: float, batch: int, steps: int | None = None,
          seed: int = 5) -> dict[str, np.ndarray]:
    """The model's values after ``steps`` of Adam on the windows of all ``segments``, in random order; by default once through all."""
    w = {n: v.copy() for n, v in model.values.items()}
    none, class_of = len(model.class_of), np.append(model.class_of, -1)
    row, place = np.nonzero(segments[:, BEFORE::STEP] != none)
    first, ids = row * segments.shape[1] + place * STEP, segments.ravel()
    batch = min(batch, len(first))
    steps = steps or -(-len(first) // batch)
    rng, order = np.random.default_rng(seed), np.empty(0, np.int64)
    mean, spread = ({n: np.zeros_like(v) for n, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.r_[order, rng.permutation(len(first))]
        pick, order = order[:batch], order[batch:]
        window = ids[first[pick][:, None] + np.arange(BEFORE + STEP)]
        inputs, wanted = model.vector_of[window[:, :-1]], class_of[window[:, BEFORE:]]
        parts = [slopes(w, inputs[at:at + 64], wanted[at:at + 64]) for at in range(0, batch, 64)]  # few enough for the cache
        real, now = np.float32((wanted >= 0).sum()), rate * min(1, 2 * (1 - step / (steps + 1)))
        for n in w:
            slope = sum(part[n] for part in parts) / real
            mean[n] = 0.9 * mean[n] + 0.1 * slope
            spread[n] = 0.98 * spread[n] + 0.02 * slope**2
            w[n] -= (now * (mean[n] / (1 - 0.9**step)) / (np.sqrt(spread[n] / (1 - 0.98**step)) + 1e-8)).astype(np.float32)
    return w
