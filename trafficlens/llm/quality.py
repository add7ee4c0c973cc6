"""Text quality: a linear classifier over n-grams that are weighted by how telling they are.

A text is the set of its n-grams: words and pairs of words, and runs of up to three word
shapes. A shape notes letter case, length, marks and whether the word repeats the one before
it, so that shouting, markup debris and stuttering show in any language and with unknown words.

Each n-gram counts with the log-ratio of its frequencies in good and bad texts (as in naive
Bayes). On these values a linear model with hinge loss is fitted by dual coordinate descent,
which turns to one text at a time. A logistic curve, fitted on texts kept out of the training,
turns the distance to the boundary into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trafficlens.llm.labelled_texts import labelled_sample
from trafficlens.llm.words import hash_spans, join_texts, map_texts, mix, text_offsets, word_bounds

BUCKETS = 1 << 18
#: Labelled texts of each class that the model is fitted on, about.
SAMPLE_PER_CLASS = 3000

_UPPER, _LETTER, _MARK = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LONGER_THAN = np.array([2, 5, 10, 20])


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A number for each word's look; ``words`` holds the hashes of the words in lower case."""

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        return total[ends] - total[starts]

    letters, upper, marks = count(_LETTER), count(_UPPER), count(_MARK)
    case = np.where(upper == 0, 0, np.where(upper * 2 > letters + 1, 3, np.where(_UPPER[data[starts]], 1, 2)))
    last = np.where(_MARK[data[ends - 1]], data[ends - 1], 0).astype(np.int64)
    repeats = np.concatenate((np.zeros(min(1, len(words)), bool), words[1:] == words[:-1]))
    shape = case + 4 * np.minimum(marks, 3) + 16 * repeats + 32 * np.searchsorted(_LONGER_THAN, ends - starts) + 256 * last
    return mix(shape.astype(np.uint64) + np.uint64(1))


def text_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every different n-gram, in ascending order."""
    data, lowered = join_texts(texts), join_texts(texts, lower=True)
    starts, ends = word_bounds(data)
    words = hash_spans(lowered, starts, ends)
    shapes = word_shapes(data, starts, ends, words)
    text_of = np.searchsorted(text_offsets(texts), starts, side="right") - 1
    found = []
    for seed, (units, longest) in enumerate(((words, 2), (shapes, 3))):
        run = np.full(len(units), seed, np.uint64)
        for n in range(1, longest + 1):
            run = mix(run[:len(units) - n + 1] * np.uint64(31) + units[n - 1:])
            inside = text_of[:len(run)] == text_of[n - 1:]
            found.append(text_of[:len(run)][inside] * BUCKETS + (run[inside] % np.uint64(BUCKETS)).astype(np.int64))
    return np.divmod(np.unique(np.concatenate(found)), BUCKETS)


@dataclass
class QualityModel:
    weights: np.ndarray  # by bucket
    bias: float
    slope: float
    shift: float

    def margins(self, text: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
        """Signed distance of each of ``count`` texts to the boundary."""
        sizes = np.maximum(np.bincount(text, minlength=count), 1)
        return np.bincount(text, self.weights[bucket], minlength=count) / np.sqrt(sizes) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margins = self.margins(*text_ngrams(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For every bucket the log of its share in good texts over its share in the others."""
    counts = np.ones((2, BUCKETS))
    for buckets, label in zip(features, good):
        counts[int(label), buckets] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def fit_hinge(features: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss, by dual coordinate descent.

    A text's values are the ``scale`` of its n-grams over the root of their number. Both
    classes weigh the same, whatever their sizes.
    """
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [scale[f] / np.sqrt(max(len(f), 1)) for f in features]
    lengths = np.array([v @ v + 1 for v in values])
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(good))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(good)):
            gradient = sign[i] * (weights[features[i]] @ values[i] + bias) - 1
            step = min(max(dual[i] - gradient / lengths[i], 0.0), limit[i]) - dual[i]
            if step:
                dual[i] += step
                weights[features[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through ``margins``, by Newton's method.

    The targets stay a little off 0 and 1, which keeps the curve finite if the classes don't overlap.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs = np.stack((margins, np.ones(len(margins))), axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve += np.clip(np.linalg.solve(bend, inputs.T @ (target - chance) - 1e-3 * (curve - [1, 0])), -2, 2)
    return float(curve[0]), float(curve[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on documents (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers.

    Uses about ``sample_per_class`` documents of each class; copies among them count once. A
    quarter is kept out of the fit for the score's curve. Without texts of both classes nothing
    can be told apart, and every text scores the share of good ones, 0.5 if there are none.
    """
    sample = labelled_sample(docs, labels, "quality", sample_per_class).select("doc_id", "text", "quality")

    def ngrams(texts: list[bytes]) -> list[pa.Array]:
        text, bucket = text_ngrams(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))]

    rows = map_texts(sample, "ngrams array<int>", ngrams, keep_text=False).toArrow().sort_by("doc_id")
    known = {(label, f.tobytes()): i for i, (label, f) in enumerate(zip(
        rows.column("quality").to_pylist(), (v.values.to_numpy() for v in rows.column("ngrams"))))}
    good = np.array([label == 1 for label, _ in known], bool)
    features = [np.frombuffer(f, np.int32) for _, f in known]
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, 30.0 if good.any() else -30.0 if len(good) else 0.0)
    # Every fourth text of each class is kept out, if a class has enough of them.
    place = np.where(good, np.cumsum(good), np.cumsum(~good))
    held = (place % 4 == 0) if min(good.sum(), (~good).sum()) >= 8 else np.zeros(len(good), bool)
    chosen = np.flatnonzero(~held)
    train = [features[i] for i in chosen]
    ratios = log_count_ratios(train, good[chosen])
    weights, bias = fit_hinge(train, good[chosen], ratios)
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    judged = np.flatnonzero(held) if held.any() else chosen
    margins = model.margins(np.repeat(np.arange(len(judged)), [len(features[i]) for i in judged]),
                            np.concatenate([features[i] for i in judged]), len(judged))
    model.slope, model.shift = fit_curve(margins, good[judged])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, from its whole text alone; null counts as empty."""
    return map_texts(docs, "score double", lambda texts: [pa.array(model.scores(texts))])
