"""Language identification of texts that may hold several languages.

Every language has a distribution over the byte trigrams of its words. A text is a mixture:
each of its words comes from one language, with unknown proportions. Expectation
maximisation estimates the proportions; languages enter the text's set one by one as long as
the likelihood gains more than the penalty for another proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import bounded_batches, join_texts, map_texts, row_slices, text_offsets, word_bounds

BUCKETS = 1 << 16
UNDETERMINED = "und"
STEPS = 20

_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words, where each word's begin, and each text's first word.

    A word is a run of letters and of bytes of non-ASCII characters, with a space on
    either side; A to Z and the capitals of Latin-1 are lowered.
    """
    data = join_texts(texts, lower=True)
    lead = np.concatenate(([0], data[:-1]))
    data = np.where((lead == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97), data + 0x20, data)
    padded = np.concatenate(([32], np.where(_NOT_LETTER[data], 32, data), [32])).astype(np.uint32)
    starts, _ = word_bounds(data, _NOT_LETTER)
    keys = ((padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = padded[1:-1] != 32
    before = np.concatenate(([0], np.cumsum(inside)))
    return keys[inside], before[starts], np.searchsorted(starts, text_offsets(texts))


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # BUCKETS x languages


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram distributions from all rows of ``labelled`` (text, lang) that have both.

    Tasks send the counts of the trigrams they saw, summed per language and bucket.
    """
    bounded_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in row_slices(batch):
                langs = np.array(rows.column("lang").to_pylist(), object)
                for lang in set(langs):
                    keys, _, _ = word_trigrams([t for t, x in zip(texts, langs) if x == lang])
                    totals[lang] = totals.get(lang, 0) + np.bincount(keys, minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(counts[seen], pa.int64())], ["lang", "bucket", "n"])

    rows = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang").collect())
    counts = np.full((BUCKETS, len(rows)), 0.5)
    for i, row in enumerate(rows):
        for bucket, n in row.counts:
            counts[bucket, i] += n
    return LanguageModel([r.lang for r in rows], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def mixture(likelihood: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likelihood`` (words x languages) and their log-likelihood.

    Each row is scaled so that its largest entry is 1.
    """
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        new = share * (likelihood / np.maximum(likelihood @ share, 1e-300)[:, None]).mean(axis=0)
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(np.log(np.maximum(likelihood @ share, 1e-300)).sum())


def choose_languages(logs: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The language set of one text from its words' log-likelihoods, and all proportions."""
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    shares, best = mixture(likelihood)
    floor = np.log(np.maximum(likelihood, 1e-12))
    chosen = [int(floor.sum(axis=0).argmax())]
    reached = float(floor[:, chosen[0]].sum())
    penalty = 0.5 * np.log(len(logs)) + 2
    for other in np.argsort(-shares, kind="stable"):
        if other in chosen or best - reached <= penalty:
            continue
        _, gained = mixture(likelihood[:, [*chosen, other]])
        if gained - reached > penalty:
            chosen.append(int(other))
            reached = gained
    return chosen, shares


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and languages to every row, from its whole text alone.

    ``languages`` is the text's language set, ``lang_pred`` the one of it with the largest
    proportion and ``score`` that proportion. A null text and one without a letter get
    ``und``, score 0 and no languages; so does every text if the model has learned none.
    """
    names = model.languages

    def identify(texts: list[bytes]) -> list[pa.Array]:
        keys, words, first = word_trigrams(texts)
        languages, scores, sets = [], [], []
        logs = np.add.reduceat(model.log_likelihood[keys], words, axis=0) if len(words) and names else None
        for i, text in enumerate(texts):
            own = slice(first[i], first[i + 1])
            letters = own.stop > own.start and (
                any(c < 128 and not _NOT_LETTER[c] for c in text[:64])
                or any(c.isalpha() for c in text.decode("utf-8", "replace")))
            if logs is None or not letters:
                languages.append(UNDETERMINED)
                scores.append(0.0)
                sets.append([])
                continue
            chosen, shares = choose_languages(logs[own].astype(float))
            top = max(chosen, key=lambda k: shares[k])
            languages.append(names[top])
            scores.append(min(1.0, float(shares[top])))
            sets.append([names[k] for k in chosen])
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))]

    return map_texts(docs, "lang_pred string, score double, languages array<string>", identify)
