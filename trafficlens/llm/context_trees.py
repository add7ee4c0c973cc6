"""Log-probability of texts under context-tree weighting, beside a word-frequency baseline.

A text is a stream of bytes: its words, lowered, with one space between and an end mark.
Each byte is decomposed into eight binary decisions. Every decision has a tree of contexts,
the bytes before it, from none to ``DEPTH``. A context estimates the next bit from its counts
(Krichevsky-Trofimov) and the weighting mixes the estimates of all depths by how well each
of them, or the contexts below it, codes the training texts.

All counts are taken over all training texts with Spark, and every byte run keeps its own. The
trees are weighted where the runs are: a task holds all runs that share the ``SHARED`` bytes
before the coded one. Only the decisions of shorter contexts, whose number has a fixed bound,
are weighted in one place. Tasks that score hold the probabilities of the ``MAX_GRAMS`` most
frequent runs and the counts of the ``MAX_WORDS`` most frequent words. All others are looked up
by a join, so both limits change the speed and not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import as_long, bounded_batches, hash_words, map_texts, row_slices
from trafficlens.session import stage

#: Longest context, and the shortest that is weighted in tasks, in bytes.
DEPTH, SHARED = 5, 3
MAX_GRAMS, MAX_WORDS = 1 << 21, 1 << 20
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
_MERGE_AT = 1 << 21
#: Runs that are weighted at once, if the contexts they share are not larger.
_WEIGH_AT = 1 << 17


def read_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``DEPTH`` bytes before it as one number, and each text's first.

    ``texts`` are normalised. ``DEPTH`` line feeds stand before a text, so that its first
    bytes have a context; the one after it is its end mark.
    """
    gap = b"\n" * DEPTH
    data = np.frombuffer(gap.join([b"", *texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + DEPTH)
    coded = np.ones(len(data), bool)
    coded[:DEPTH] = False
    for i in range(1, DEPTH):
        coded[ends + i] = False
    grams = data.astype(np.uint64)
    for i in range(1, DEPTH + 1):
        grams[i:] |= data[:-i].astype(np.uint64) << np.uint64(8 * i)
    return grams[coded], np.concatenate(([0], np.cumsum(sizes + 1)))


def normalise(texts: list[bytes]) -> list[bytes]:
    return [b" ".join(t.lower().split()) for t in texts]


def count_corpus(texts: DataFrame) -> DataFrame:
    """kind ('gram' or 'word'), key, n: how often each byte run and each word occurs in ``texts``.

    Every task sums what it saw before it sends it on.
    """
    bounded_batches(texts.sparkSession)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {kind: [np.zeros(0, np.uint64), np.zeros(0, np.int64)] for kind in ("gram", "word")}
        waiting = {kind: [] for kind in totals}

        def merge(kind: str) -> None:
            keys = np.concatenate([totals[kind][0], *(k for k, _ in waiting[kind])])
            counts = np.concatenate([totals[kind][1], *(n for _, n in waiting[kind])])
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
            totals[kind] = [keys[first], np.add.reduceat(counts, first) if len(first) else counts]
            waiting[kind] = []

        def send(kind: str) -> pa.RecordBatch:
            merge(kind)
            keys, counts = totals[kind]
            totals[kind] = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays([pa.array([kind], pa.string()).take(pa.array(np.zeros(len(keys), int))),
                                               as_long(keys), pa.array(counts)], ["kind", "key", "n"])

        for batch in batches:
            for _, found in row_slices(batch):
                found = normalise(found)
                waiting["gram"].append(np.unique(read_grams(found)[0], return_counts=True))
                keys, counts = np.unique(hash_words(found)[0], return_counts=True)
                waiting["word"].append((np.append(keys, END), np.append(counts, len(found))))
                for kind in totals:
                    if sum(len(k) for k, _ in waiting[kind]) > _MERGE_AT:
                        merge(kind)
                        if len(totals[kind][0]) > 2 * _MERGE_AT:
                            yield send(kind)
        for kind in totals:
            yield send(kind)

    return (texts.select("text").mapInArrow(count, "kind string, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class Lookup:
    """Values by 64-bit key: a table of slots, with the keys that lost theirs beside it.

    The most frequent keys come last in ``keys`` and so win their slots.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(10, int(len(keys) * 2).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.uint64)
        self.values = np.full(len(self.slots), np.nan, np.float32)
        slot = self._slot(keys)
        self.slots[slot] = keys
        self.values[slot] = values
        lost = np.flatnonzero(self.slots[slot] != keys)
        lost = lost[np.argsort(keys[lost])]
        self.lost_keys, self.lost_values = keys[lost], values[lost].astype(np.float32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN if it has none."""
        slot = self._slot(keys)
        found = self.values[slot]
        other = np.flatnonzero(self.slots[slot] != keys)
        found[other] = np.nan
        if len(self.lost_keys):
            at = np.minimum(np.searchsorted(self.lost_keys, keys[other]), len(self.lost_keys) - 1)
            hit = self.lost_keys[at] == keys[other]
            found[other[hit]] = self.lost_values[at[hit]]
        return found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive x, by Stirling's series from 8 on."""
    small = x < 8
    shifted = np.where(small, x + 8, x)
    value = (shifted - 0.5) * np.log(shifted) - shifted + 0.9189385332046727 + 1 / (12 * shifted) - 1 / (360 * shifted ** 3)
    if small.any():
        value[small] -= np.log(x[small][:, None] + np.arange(8)).sum(axis=1)
    return value


def _mask(depth: int) -> np.uint64:
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def _decisions(grams: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, ...]:
    """The decisions on all bits of the last bytes of ``grams``, each in its whole context.

    Returns the distinct decisions, how often their bit was 0 and 1, and for every bit of
    every run (eight rows) the place of its decision and the bit.
    """
    byte, level = grams & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    prefix = (byte | np.uint64(256)) >> (np.uint64(8) - level)
    bits = (byte >> (np.uint64(7) - level)) & np.uint64(1)
    nodes, place = np.unique(((grams & ~np.uint64(255)) | prefix).ravel(), return_inverse=True)
    counts = np.bincount(2 * place + bits.ravel().astype(np.int64), np.tile(often, 8), 2 * len(nodes))
    return nodes, counts.reshape(-1, 2), place.reshape(8, -1), bits


@dataclass
class Level:
    """Decisions in contexts of one length."""

    nodes: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # how much the context counts itself, against the longer ones
    parents: np.ndarray  # places of the same decisions in the context without its oldest byte


def _rise(nodes: np.ndarray, counts: np.ndarray, below: np.ndarray | None, deepest: int,
          shortest: int) -> tuple[list[Level], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Weight decisions from the longest contexts to the shortest.

    ``below`` is how well the longer contexts code what the ``deepest`` ones have seen (a
    natural logarithm), None if there are none. Returns the levels, shortest first, and the
    decisions above them with their counts and what is below.
    """
    levels = []
    for depth in range(deepest, shortest - 1, -1):
        alone = (_log_gamma(counts[:, 0] + 0.5) + _log_gamma(counts[:, 1] + 0.5)
                 - _log_gamma(counts.sum(axis=1) + 1) - np.log(np.pi))
        weighted = alone if below is None else np.logaddexp(alone, below) - np.log(2)
        own = np.ones(len(nodes)) if below is None else np.exp(alone - np.log(2) - weighted)
        above, parents = np.unique(nodes & _mask(depth - 1), return_inverse=True)
        levels.insert(0, Level(nodes, counts, own, parents))
        nodes, below = above, np.bincount(parents, weighted, len(above))
        counts = np.stack([np.bincount(parents, counts[:, bit], len(above)) for bit in (0, 1)], axis=1)
    return levels, (nodes, counts, below)


def _descend(levels: list[Level], settled: np.ndarray, left: np.ndarray, ones: np.ndarray) -> Iterator[tuple]:
    """For each level what its contexts have settled, the weight left for longer ones and the
    probability of a 1. The arguments are those of the decisions above the first level.

    A decision that was never seen takes the probability of the next shorter context.
    """
    for level in levels:
        settled, left, ones = settled[level.parents], left[level.parents], ones[level.parents]
        total = level.counts.sum(axis=1)
        estimate = (level.counts[:, 1] + 0.5) / (total + 1)
        ones = np.where(total > 0, settled + left * estimate, ones)
        settled, left = settled + left * level.own * estimate, left * (1 - level.own)
        yield settled, left, ones


class Roots:
    """The weighted decisions of all contexts shorter than ``SHARED``."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, below: np.ndarray):
        levels, _ = _rise(nodes, counts, below, SHARED - 1, 0)
        self.levels = [(level.nodes, *found) for level, found in
                       zip(levels, _descend(levels, np.zeros(1), np.ones(1), np.full(1, 0.5)))]

    def __call__(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is settled, left and the probability of a 1 for decisions of the longest contexts here."""
        result = np.zeros(len(nodes)), np.ones(len(nodes)), np.full(len(nodes), 0.5)
        for depth, (known, *values) in enumerate(self.levels):  # the longest known context decides
            if len(known):
                own = nodes & _mask(depth)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = known[at] == own
                for old, new in zip(result, values):
                    old[hit] = new[at[hit]]
        return result


def _by_context(runs: DataFrame) -> DataFrame:
    """Runs with the same ``SHARED`` bytes before the last stand together in one task."""
    context = F.shiftright("key", 8).bitwiseAND(F.lit(int(_mask(SHARED - 1))))
    return runs.withColumn("context", context).repartition("context").sortWithinPartitions("context")


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by context, and cut them only between contexts."""
    held, size, enough = [], 0, _WEIGH_AT
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= enough:
            rows = pa.Table.from_batches(held)
            context = rows.column("context").to_numpy()
            end = int(np.searchsorted(context, context[-1]))  # the last one may go on
            if end:
                yield rows.slice(0, end)
            held, size = rows.slice(end).to_batches(), size - end
            enough = max(_WEIGH_AT, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def fit_roots(runs: DataFrame) -> Roots:
    """Weight the contexts of all ``runs`` (key, n) from the longest to the shortest."""
    def rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_contexts(batches):
            nodes, counts, _, _ = _decisions(rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy())
            _, (nodes, counts, below) = _rise(nodes, counts, None, DEPTH, SHARED)
            yield pa.RecordBatch.from_arrays([as_long(nodes), *map(pa.array, (counts[:, 0], counts[:, 1], below))],
                                             ["node", "zeros", "ones", "below"])

    found = (_by_context(runs.select("key", "n")).mapInArrow(rise, "node long, zeros double, ones double, below double")
             .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toArrow())
    nodes, zeros, ones, below = (c.to_numpy() for c in found.columns)
    order = np.argsort(nodes)
    return Roots(nodes[order].view(np.uint64), np.stack([zeros, ones], axis=1)[order], below[order])


def run_probabilities(runs: DataFrame, roots: Roots) -> DataFrame:
    """key, log (log10 probability of the last byte given those before it) and n, where ``asked``.

    ``runs`` (key, n, asked) holds all runs of the training texts; others may be asked for
    with n = 0.
    """
    shared = runs.sparkSession.sparkContext.broadcast(roots)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_contexts(batches):
            asked = rows.column("asked").to_numpy()
            if not asked.any():
                continue
            keys, often = (rows.column(c).to_numpy() for c in ("key", "n"))
            nodes, counts, place, bits = _decisions(keys.view(np.uint64), often)
            levels, (above, _, _) = _rise(nodes, counts, None, DEPTH, SHARED)
            *_, (_, _, ones) = _descend(levels, *shared.value(above))
            one = ones[place[:, asked]]
            logs = np.log10(np.where(bits[:, asked] == 1, one, 1 - one)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (keys[asked], logs, often[asked]))], ["key", "log", "n"])

    return _by_context(runs.select("key", "n", "asked")).mapInArrow(descend, "key long, log double, n long")


@dataclass
class CorpusModel:
    roots: Roots
    runs: DataFrame  # key, n of all byte runs
    frequent: Lookup  # log10 probability of the byte that ends one of the most frequent runs
    words: Lookup  # log10(count + 1) of the most frequent words
    rare_words: DataFrame  # word, n of all others
    tokens: int
    distinct: int


def _fewest(counts: DataFrame, most: int) -> int:
    """A count that at most about ``most`` rows reach; 1 if there are no more rows than that."""
    rows = counts.count()
    return 1 if rows <= most else int(counts.agg(F.percentile_approx("n", 1 - most / rows, 100_000)).first()[0]) + 1


def fit_corpus(texts: DataFrame) -> CorpusModel:
    """Count all of ``texts`` (text; null counts as empty) and weight the context trees."""
    counts = stage(count_corpus(texts), texts.sparkSession, "corpus-counts")
    grams, words = (counts.where(F.col("kind") == kind).select("key", "n") for kind in ("gram", "word"))

    def fetch(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values, the most frequent last."""
        found = rows.toArrow()
        order = np.argsort(found.column("n").to_numpy(), kind="stable")
        return found.column("key").to_numpy().view(np.uint64)[order], found.column(value).to_numpy()[order]

    roots = fit_roots(grams)
    frequent = grams.withColumn("asked", F.col("n") >= _fewest(grams, MAX_GRAMS))
    frequent = Lookup(*fetch(run_probabilities(frequent, roots), "log"))
    fewest = _fewest(words, MAX_WORDS)
    keys, often = fetch(words.where(F.col("n") >= fewest), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return CorpusModel(roots, grams, frequent, Lookup(keys, np.log10(often + 1.0)),
                       words.where(F.col("n") < fewest), total, distinct)


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score, score and bits_per_byte to every row of ``docs``.

    Tokens are the text's words, lowered (A to Z), and one end. ``base_score`` is the log10
    probability of the tokens by their training counts plus one; ``score`` that of the same
    tokens as bytes under the context trees, and ``bits_per_byte`` the code length that this
    gives each byte, the end mark included. A null text has the end only. The text is dropped,
    columns with the new names are replaced, and all others are kept.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.frequent, model.words))

    def score(texts: list[bytes]) -> list[pa.Array]:
        frequent, words = shared.value
        texts = normalise(texts)
        grams, begins = read_grams(texts)
        hashes, offsets = hash_words(texts)
        end = float(words(np.array([END]))[0])
        logs = words(hashes)
        rare = np.isnan(logs)
        coded = frequent(grams)
        other = np.isnan(coded)
        sums = lambda values, at: np.diff(np.concatenate(([0], np.cumsum(values, dtype=float)))[at])
        lists = lambda keys, chosen, at: pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(chosen)))[at], pa.int32()), as_long(keys[chosen]))
        return [pa.array(np.diff(offsets) + 1),
                pa.array(sums(~rare, offsets).astype(np.int64) + (not np.isnan(end))),
                pa.array(sums(np.where(rare, 0, logs), offsets) + (0.0 if np.isnan(end) else end)),
                pa.array(sums(np.where(other, 0, coded), begins)),
                pa.array(np.diff(begins)), lists(hashes, rare, offsets), lists(grams, other, begins)]

    names = "n_tokens long, n_known long, base_score double, score double, _bytes long, _rare array<long>, _runs array<long>"
    scored = stage(map_texts(docs, names, score, keep_text=False).withColumn("_row", F.monotonically_increasing_id()),
                   spark, "scored-texts")
    each_of = lambda column, name: (scored.select(F.col("_row").alias("_of"), F.explode(column).alias(name))
                                    .groupBy("_of", name).agg(F.count("*").alias("times")))
    rare = (each_of("_rare", "word")
            .join(model.rare_words, F.col("word") == F.col("key"))
            .groupBy("_of").agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs")))
    asked = scored.select(F.explode("_runs").alias("key")).distinct().select("key", F.lit(0).cast("long").alias("n"))
    runs = model.runs.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    runs = (each_of("_runs", "run").join(run_probabilities(runs, model.roots), F.col("run") == F.col("key"))
            .groupBy(F.col("_of").alias("_in")).agg(F.sum(F.col("times") * F.col("log")).alias("_coded")))
    kept = [F.col(f"`{c}`") for c in scored.columns if c not in
            ("_row", "_rare", "_runs", "_bytes", "n_known", "base_score", "score", "n_tokens", "train_tokens", "bits_per_byte")]
    each = float(np.log10(model.tokens + model.distinct + 1))
    score = F.col("score") + F.coalesce("_coded", F.lit(0.0))
    return (scored.join(rare, F.col("_row") == F.col("_of"), "left").join(runs, F.col("_row") == F.col("_in"), "left")
            .select(*kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
                    score.alias("score"), (-score / float(np.log10(2)) / F.col("_bytes")).alias("bits_per_byte")))
