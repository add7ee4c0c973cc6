"""Toxic-text classifier: a small convolutional network over hashed words.

Each word is the sum of the embeddings of its hash and of the hashes of its first
letters, so that a stem is known whatever ending it takes. Filters that are one, two and
three words wide slide over the text, the strongest response of each filter counts, and a
logistic unit turns those into a score. The network is trained with numpy on a bounded
sample of labelled texts; scoring runs on whole texts in Arrow batches.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.labelled_texts import labelled_sample
from trafficlens.llm.words import hash_spans, join_texts, map_texts, text_offsets, word_bounds

BUCKETS = 1 << 16
PREFIXES = (4, 5, 6)
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
PADDING = max(WIDTHS) - 1
#: Labelled texts of each class that the network is trained on, about.
SAMPLE_PER_CLASS = 3000
DEFAULT_THRESHOLD = 0.7

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word (one row each) and where each text's rows begin.

    ``PADDING`` rows of the empty bucket follow each text, so that no filter sees words of
    two texts at once.
    """
    data = join_texts(texts, lower=True)
    starts, ends = word_bounds(data, _NOT_LETTER)
    spans = [ends, *(np.minimum(starts + n, ends) for n in PREFIXES)]
    hashed = np.stack([(hash_spans(data, starts, e) + np.uint64(i)) % np.uint64(BUCKETS)
                       for i, e in enumerate(spans)], axis=1).astype(np.int32)
    counts = np.searchsorted(starts, text_offsets(texts))
    offsets = counts + PADDING * np.arange(len(counts))
    rows = np.full((int(offsets[-1]), hashed.shape[1]), BUCKETS, np.int32)
    text_of = np.repeat(np.arange(len(texts)), np.diff(counts))
    rows[np.arange(len(starts)) + PADDING * text_of] = hashed
    return rows, offsets


@dataclass
class Network:
    embeddings: np.ndarray  # BUCKETS + 1 rows; the last stays zero
    filters: list[np.ndarray]  # per width: width x DIMENSIONS x FILTERS
    biases: list[np.ndarray]
    output: np.ndarray
    bias: float

    def embed(self, features: np.ndarray) -> np.ndarray:
        total = self.embeddings[features[:, 0]]
        for column in features.T[1:]:
            total += self.embeddings[column]
        return total

    def responses(self, words: np.ndarray) -> list[np.ndarray]:
        """Per width, each filter's response at every word that starts a window."""
        out = []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            length = len(words) - PADDING
            total = words[:length] @ filters[0]
            for i in range(1, width):
                total += words[i:length + i] @ filters[i]
            out.append(total + bias)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Toxicity of each text, from 0 to 1."""
        features, offsets = word_features(texts)
        # The last text's padding starts no window; a padding row of its own keeps empty texts apart.
        words = self.embed(np.concatenate((features, np.full((PADDING, features.shape[1]), BUCKETS, np.int32))))
        pooled = np.concatenate([np.maximum.reduceat(r, offsets[:-1]) for r in self.responses(words)], axis=1)
        return _sigmoid(np.maximum(pooled, 0) @ self.output + self.bias)


def blank_network() -> Network:
    """A network that scores every text 0.5."""
    return Network(np.zeros((BUCKETS + 1, DIMENSIONS), np.float32), [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32), 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(texts: list[bytes], toxic: np.ndarray, steps: int = 1000, seed: int = 7) -> Network:
    """Fit the network with adaptive gradient steps.

    The first embedding dimension starts as the log-odds of the bucket among toxic texts,
    the rest at random.
    """
    rng = np.random.default_rng(seed)
    documents = [word_features([t])[0] for t in texts]
    counts = np.ones((2, BUCKETS + 1))
    for features, label in zip(documents, toxic):
        counts[int(label)][np.unique(features)] += 1
    totals = np.bincount(toxic.astype(int), minlength=2)[:, None] + 2
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    embeddings[BUCKETS] = 0
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0])
    network = Network(embeddings, filters, [np.full(FILTERS, -0.3, np.float32) for _ in WIDTHS],
                      np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0)
    squares = {}

    def step(name, values, gradient, rate, rows=...):
        total = squares.setdefault(name, np.full(values.shape, 1e-3, np.float32))
        total[rows] += gradient ** 2
        values[rows] -= rate * gradient / np.sqrt(total[rows])

    bias = np.array([network.bias], np.float32)
    batches = max(1, len(texts) // 32)
    epochs = max(1, steps // batches)
    for epoch in range(epochs):
        rate = 0.05 / (1 + 3 * epoch / epochs)
        for chosen in np.array_split(rng.permutation(len(texts)), batches):
            output_gradient, bias_gradient = np.zeros_like(network.output), 0.0
            filter_gradients = [np.zeros_like(f) for f in network.filters]
            response_gradients = [np.zeros_like(b) for b in network.biases]
            touched, changes = [], []
            for i in chosen:
                features = documents[i]
                padded = np.concatenate((features, np.full((PADDING, features.shape[1]), BUCKETS, np.int32)))
                words = network.embed(padded)
                responses = network.responses(words)
                places = [r.argmax(axis=0) for r in responses]
                pooled = np.maximum(np.concatenate([r[p, np.arange(FILTERS)] for r, p in zip(responses, places)]), 0)
                error = float(_sigmoid(pooled @ network.output + bias[0]) - toxic[i])
                output_gradient += error * pooled
                bias_gradient += error
                flow = (error * network.output * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
                for k, width in enumerate(WIDTHS):
                    response_gradients[k] += flow[k]
                    for j in range(width):
                        at = places[k] + j
                        filter_gradients[k][j] += (words[at] * flow[k][:, None]).T
                        touched.append(padded[at])
                        changes.append((network.filters[k][j] * flow[k]).T)
            n = len(chosen)
            step("output", network.output, output_gradient / n, rate)
            step("bias", bias, np.array([bias_gradient / n], np.float32), rate)
            for k in range(len(WIDTHS)):
                step(("filter", k), network.filters[k], filter_gradients[k] / n, rate)
                step(("response", k), network.biases[k], response_gradients[k] / n, rate)
            rows, place = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
            gradient = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(gradient, place, np.repeat(np.concatenate(changes), touched[0].shape[1], axis=0) / n)
            gradient[rows == BUCKETS] = 0
            step("embeddings", network.embeddings, gradient, rate, rows)
    network.bias = float(bias[0])
    return network


@dataclass
class ToxicityModel:
    network: Network
    thresholds: dict[str | None, float]  # by language; None for all others


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the highest F1, in the middle of the gap it lies in."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    cut = int(f1.argmax())
    below = scores[order[cut + 1]] if cut + 1 < len(order) else 0.0
    return float((scores[order[cut]] + below) / 2)


def train_model(rows: list[tuple[str, int, str | None]], seed: int = 7) -> ToxicityModel:
    """A model from different (text, toxic, lang), the same whatever their order."""
    rows = sorted(rows, key=lambda r: (r[1], zlib.crc32(r[0].encode()), r[0], r[2] or ""))
    texts = [text.encode() for text, _, _ in rows]
    toxic = np.array([label for _, label, _ in rows], np.float32)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(blank_network(), {None: DEFAULT_THRESHOLD})
    held = np.array([zlib.crc32(text) % 4 == 0 for text in texts], bool)
    chosen = np.flatnonzero(~held) if len(set(toxic[~held])) == 2 else np.arange(len(rows))
    network = train_network([texts[i] for i in chosen], toxic[chosen], seed=seed)
    thresholds: dict[str | None, float] = {None: DEFAULT_THRESHOLD}
    if held.any():
        scores = network.scores([t for t, h in zip(texts, held) if h])
        langs = np.array([lang or "" for (_, _, lang), h in zip(rows, held) if h])
        for name in sorted(set(langs) - {""}):
            own, labels = scores[langs == name], toxic[held][langs == name]
            if min(labels.sum(), (1 - labels).sum()) >= 20:
                thresholds[name] = best_threshold(own, labels)
    return ToxicityModel(network, thresholds)


def training_texts(docs: DataFrame, labels: DataFrame, sample_per_class: int) -> DataFrame:
    """The different texts that a model is trained on, with toxic and lang."""
    return labelled_sample(docs, labels, "toxic", sample_per_class).select("text", "toxic", "lang").distinct()


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS, seed: int = 7) -> ToxicityModel:
    """Train on documents (doc_id, text, and optionally lang) that ``labels`` (doc_id, toxic 0 or 1) covers.

    Uses about ``sample_per_class`` documents of each class; copies among them count once. A
    quarter of them is kept out of training and calibrates one threshold for each language
    that has at least 20 toxic and 20 other texts there. Rows with a null text or label are
    left out. Without texts of both classes nothing can be told apart: every text scores 0.5,
    which is below the threshold.

    The sample is bounded, so one task trains the model and only the model comes back.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(r.values()) for batch in batches for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train_model(rows, seed))], pa.binary())], ["model"])

    trained = training_texts(docs, labels, sample_per_class).coalesce(1).mapInArrow(train, "model binary").first()
    return pickle.loads(trained.model) if trained else train_model([])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` to every row, from its whole text alone; null counts as empty."""
    return map_texts(docs, "score double", lambda texts: [pa.array(model.network.scores(texts).astype(float))])


def threshold_of(lang: str, model: ToxicityModel):
    """Column: the score from which a text in the language of column ``lang`` is toxic."""
    column = F.lit(model.thresholds[None])
    for name, value in model.thresholds.items():
        if name is not None:
            column = F.when(F.col(lang) == name, F.lit(value)).otherwise(column)
    return column
