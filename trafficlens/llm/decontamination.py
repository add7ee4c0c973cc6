"""Benchmark items leaked into training texts, found through a BM25 index of the items.

The items are the indexed documents and every passage of every training text is a query.
Scores are divided by the item's score against itself, so that one threshold fits long and
short items. Postings are grouped into blocks of items that keep each term's highest score:
a passage is scored only in the blocks where the sum of these can reach the threshold, which
leaves out nearly all. Terms that many items share stay out of that sum: together they count
as the most that any one item gets from all of them. What passes is verified word by word: both the
question and the answer of the item have to stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import (
    as_long, hash_spans, join_texts, map_texts, rolling_hashes, row_slices, text_offsets, word_bounds)

K1, B = 1.2, 0.75
#: Blocks of an index, and the fewest items in one.
BLOCKS, BLOCK_ITEMS = 256, 4
#: Items per index; more items are searched with several indexes one after the other.
INDEX_ITEMS = 20_000
THRESHOLD, OVERLAP = 0.7, 0.6
GRAM = 3

_NOT_TERM = np.ones(256, bool)
_NOT_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter and digit runs of all texts, lowered, and where each text's begin."""
    data = join_texts(texts, lower=True)
    starts, ends = word_bounds(data, _NOT_TERM)
    return hash_spans(data, starts, ends), np.searchsorted(starts, text_offsets(texts))


def split_items(items: DataFrame) -> DataFrame:
    """item_id, question, answer from items given as one ``text``: the last sentence answers."""
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question = F.regexp_extract(text, parts, 1)
    return items.select("item_id", F.when(question == "", text).otherwise(question).alias("question"),
                        F.regexp_extract(text, parts, 2).alias("answer"))


@dataclass
class Index:
    items: list
    questions: list[np.ndarray]  # hashes of each item's word runs
    answers: list[np.ndarray]
    vocabulary: np.ndarray  # sorted term hashes
    rare: np.ndarray  # places of the terms that few items share
    common: float  # highest score of all other terms together in any item
    begins: np.ndarray  # of each term's postings
    posting_items: np.ndarray
    posting_scores: np.ndarray
    block_items: int
    block_begins: np.ndarray  # of each term's blocks
    blocks: np.ndarray
    block_scores: np.ndarray
    longest: int

    def candidates(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(passage, block) pairs whose highest scores reach ``threshold``, from distinct
        (passage, place of a rare term) pairs."""
        at, pair = _ranges(self.block_begins, term)
        blocks = len(self.items) // self.block_items + 1
        bounds = np.bincount(passage[pair] * blocks + self.blocks[at], self.block_scores[at])
        return np.divmod(np.flatnonzero(bounds >= threshold - self.common - 1e-9), blocks)

    def search(self, found: np.ndarray, block: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Items of one block that reach ``threshold`` for the distinct terms ``found``, and their scores."""
        at, _ = _ranges(self.begins, found)
        item = self.posting_items[at] - block * self.block_items
        inside = (item >= 0) & (item < self.block_items)
        scores = np.bincount(item[inside], self.posting_scores[at[inside]], self.block_items)
        reached = np.flatnonzero(scores >= threshold)
        return reached + block * self.block_items, scores[reached]


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _ranges(begins: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from ``begins[c]`` to ``begins[c + 1]`` for each chosen c, and which c each is of."""
    sizes = begins[chosen + 1] - begins[chosen]
    positions = np.repeat(begins[chosen + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
    return positions, np.repeat(np.arange(len(chosen)), sizes)


def _grams(words: np.ndarray) -> np.ndarray:
    return rolling_hashes(words, min(GRAM, len(words))) if len(words) else words


def build_index(rows: list, frequency: dict[int, int], total: int, mean_length: float,
                threshold: float = THRESHOLD) -> Index:
    """Index ``rows`` (item_id, question, answer as term lists) with statistics of all items.

    The most frequent terms count as common as long as no item gets half of ``threshold``
    from them.
    """
    words = [np.array([*r.question, *r.answer], np.int64).view(np.uint64) for r in rows]
    parts = []
    for i, own in enumerate(words):
        term, count = np.unique(own, return_counts=True)
        seen = np.array([frequency[t] for t in term.view(np.int64).tolist()])
        weight = np.log(1 + (total - seen + 0.5) / (seen + 0.5))
        score = weight * count * (K1 + 1) / (count + K1 * (1 - B + B * len(own) / mean_length))
        parts.append((term, np.full(len(term), i), score / score.sum()))
    term, item, score = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((item, term))
    term, item, score = term[order], item[order], score[order]
    vocabulary, begins = np.unique(term, return_index=True)
    ends = np.append(begins, len(term))
    totals, is_rare, common = np.zeros(len(rows)), np.ones(len(vocabulary), bool), 0.0
    for t in np.argsort(begins - ends[1:], kind="stable"):
        own = slice(ends[t], ends[t + 1])
        totals[item[own]] += score[own]
        if totals[item[own]].max() > threshold / 2:
            break
        common, is_rare[t] = max(common, totals[item[own]].max()), False
    block_items = max(BLOCK_ITEMS, -(-len(rows) // BLOCKS))
    block = item // block_items
    first = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (block[1:] != block[:-1]))))
    return Index([r.item_id for r in rows],
                 [_grams(np.array(r.question, np.int64).view(np.uint64)) for r in rows],
                 [_grams(np.array(r.answer, np.int64).view(np.uint64)) for r in rows],
                 vocabulary, np.flatnonzero(is_rare), common, ends, item, score, block_items,
                 np.append(np.searchsorted(first, begins), len(first)), block[first],
                 np.maximum.reduceat(score, first), max(map(len, words)))


def _leaks(words: np.ndarray, offsets: np.ndarray, index: Index, threshold: float,
           overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of the leaks in some texts.

    Passages are twice as long as the longest item and begin once per such length, so
    every copy of an item lies whole in one of them.
    """
    step = index.longest
    place = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
    is_rare = np.zeros(len(index.vocabulary), bool)
    is_rare[index.rare] = True
    known = np.flatnonzero((index.vocabulary[place] == words) & is_rare[place])
    text = np.searchsorted(offsets, known, "right") - 1
    passages = np.concatenate(([0], np.cumsum(np.diff(offsets) // step + 2)))
    passage = passages[text] + (known - offsets[text]) // step + 1
    keys = np.unique(np.concatenate((passage, passage - 1)) * len(index.vocabulary) + np.tile(place[known], 2))
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for p, block in zip(*index.candidates(*np.divmod(keys, len(index.vocabulary)), threshold)):
        t = int(np.searchsorted(passages, p, "right")) - 1
        begin = offsets[t] + (p - passages[t] - 1) * step
        own = words[max(begin, offsets[t]):min(begin + 2 * step, offsets[t + 1])]
        found = np.unique(np.searchsorted(index.vocabulary, own[_contains(index.vocabulary, own)]))
        items, scores = index.search(found, block, threshold)
        if not len(items):
            continue
        grams = {n: rolling_hashes(own, n) for n in range(1, GRAM + 1)}
        for item, score in zip(items.tolist(), scores.tolist()):
            shares = []
            for part, size in ((index.questions[item], 0), (index.answers[item], 1)):
                hit = np.zeros(len(part), bool)
                for n in grams:
                    hit |= np.isin(part, grams[n])
                shares.append(float(hit.mean()) if len(part) else 1.0)
            if min(shares) >= overlap:
                best[t, item] = max(best.get((t, item), (0.0, 0.0, 0.0)), (score, *shares))
    for (t, item), numbers in best.items():
        yield t, item, *numbers


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """Pairs of a text of ``docs`` (doc_id, text) and an item (item_id, question, answer) it holds.

    Returns doc_id, item_id, score (the passage's share of the item's BM25 score against
    itself), question_overlap and answer_overlap (shares of their word triples in the
    passage). A missing answer or question counts as found; items without any word and null
    or empty texts match nothing. Repeated items and repeated texts each give their own rows.
    """
    spark = docs.sparkSession
    hashed = map_texts(items.select("item_id", F.coalesce("question", F.lit("")).alias("question"),
                                    F.coalesce("answer", F.lit("")).alias("answer")),
                       "question_terms array<long>", _term_lists, text="question", keep_text=False)
    hashed = map_texts(hashed, "answer_terms array<long>", _term_lists, text="answer", keep_text=False)
    hashed = hashed.select("item_id", F.col("question_terms").alias("question"), F.col("answer_terms").alias("answer"),
                           F.concat("question_terms", "answer_terms").alias("terms")).where("size(terms) > 0")
    total, length = hashed.agg(F.count("*"), F.avg(F.size("terms"))).first()
    schema = docs.select("doc_id").schema.simpleString()[7:-1] + "," + items.select("item_id").schema.simpleString()[7:-1]
    schema = schema.replace(":", " ") + ", score double, question_overlap double, answer_overlap double"
    if not total:
        return spark.createDataFrame([], schema)
    frequency = hashed.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    shards = -(-total // INDEX_ITEMS)
    found = None
    for shard in range(shards):
        own = hashed.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(shards)) == shard)
        rows = own.select("item_id", "question", "answer").collect()
        if not rows:
            continue
        used = own.select(F.explode("terms").alias("term")).distinct()
        counts = dict(map(tuple, frequency.join(used, "term").collect()))
        index = spark.sparkContext.broadcast(build_index(rows, counts, total, length, threshold))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in row_slices(batch):
                    leaks = list(_leaks(*terms(texts), index.value, threshold, overlap))
                    if leaks:
                        text, item, *numbers = zip(*leaks)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(text)),
                             pa.array([index.value.items[i] for i in item]), *(pa.array(n, pa.float64()) for n in numbers)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        leaks = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(search, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _term_lists(texts: list[bytes]) -> list[pa.Array]:
    hashes, offsets = terms(texts)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), as_long(hashes))]
