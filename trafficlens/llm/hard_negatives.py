"""Hard negatives for contrastive training, scored exactly by table lookups.

An anchor's positives are the best-scoring rows of its label; the hard negatives of a positive
are the best rows of other labels that score a little less than it. Scores are inner products
of whole-number vectors.

Multiplying is replaced by looking up sums. The components of all rows are stored as bit planes:
one byte holds one bit of eight neighbouring components. For each group of eight components an
anchor has a table with the sum of every subset of them, 256 in all. A row's byte picks its
subset, and doubling the running total from plane to plane gives the full score.

Rows travel in blocks. Every block of anchors meets every block of rows, once to find the
positives and once to find the negatives; each block pair returns only its few best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.whole_vectors import usable_vectors, whole_numbers
from trafficlens.session import stage

BLOCK, ANCHOR_BLOCK = 4096, 256

_NONE = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's-complement bits of whole numbers: plane x row x group of eight columns, lowest plane first."""
    planes = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((values >> p & 1).astype(bool), axis=1, bitorder="little") for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight columns the sum of every subset of them: group x subset x anchor."""
    count, length = anchors.shape
    groups = -(-length // 8)
    columns = np.zeros((count, groups * 8), anchors.dtype)
    columns[:, :length] = anchors
    columns = columns.reshape(count, groups, 8).transpose(2, 1, 0)
    sums = np.zeros((groups, 256, count), anchors.dtype)
    for i, column in enumerate(columns):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + column[:, None]
    return sums


def lookup_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of every row with every anchor: row x anchor."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for number, plane in enumerate(planes[::-1]):
        total *= 2
        for group, subsets in zip(sums, plane.T):
            if number:
                total += group[subsets]
            else:  # the highest plane holds the sign
                total -= group[subsets]
    return total


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row numbers of the k best rows of each anchor, ties to the smaller id."""
    k = min(k, len(ids))
    last = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    anchor, row = np.nonzero((scores >= last[:, None]) & (scores > _NONE))
    order = np.lexsort((ids[row], -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    keep = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
    return anchor[keep], row[keep]


def _packer(size: int, content: Callable[[np.ndarray], np.ndarray], *more: str):
    """Arrow function that joins up to ``size`` neighbouring rows of equal length into one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(np.diff(lengths)) + 1, [len(lengths)]))
            for start, end in ((i, min(i + size, b)) for a, b in zip(edges, edges[1:]) for i in range(a, b, size)):
                rows = batch.slice(start, end - start)
                packed = content(whole_numbers(rows.column("embedding"), int(lengths[start])))
                numbers = [rows.column(c).to_numpy().tobytes() for c in ("vec_id", "label")]
                lists = [rows.column(c).flatten().to_numpy().tobytes() for c in more]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(lengths[start])], pa.int32()), *(pa.array([b]) for b in (*numbers, packed.tobytes(), *lists))],
                    ["length", "ids", "labels", "content", *more])

    return run


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.withColumn("length", F.size("embedding")).sortWithinPartitions("length", "vec_id")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """The hardest negatives for every anchor and positive.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. An
    anchor's positives are its ``positives`` best other rows of the same label. Each gets the
    ``negatives`` best rows of other labels that score at most as much as it and at least
    ``least_percent`` percent of that; so a positive with a score below zero has none. Ties go
    to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without an id or label and unusable vectors take no part. Of rows that share an id the
    one with the smallest label, then vector, counts. Vectors are compared with those of their
    own length. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, "label").where("label IS NOT NULL").withColumn("label", F.col("label").cast("long"))

    def one_per_id(some: DataFrame) -> DataFrame:
        return (some.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                .select("vec_id", "row.label", "row.embedding"))

    block = "length int, ids binary, labels binary, content binary"
    blocks = stage(_in_order(one_per_id(rows)).mapInArrow(_packer(BLOCK, bit_planes), block), spark, "bit-planes")
    anchors = stage(one_per_id(rows.where(is_anchor)), spark, "anchors")

    def search(asked: DataFrame, find: Callable, schema: str, *more: str) -> DataFrame:
        packed = _in_order(asked).mapInArrow(_packer(ANCHOR_BLOCK, lambda values: values, *more),
                                             block + "".join(f", {c} binary" for c in more))
        names = ["length", "ids", "labels", "content", *more]
        packed = stage(packed.toDF(*(f"anchor_{c}" for c in names)), spark, "anchor-blocks")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    pair = batch.slice(i, 1).to_pylist()[0]
                    length = pair["length"]
                    if length != pair["anchor_length"]:
                        continue
                    ids, labels, own_ids, own_labels = (
                        np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
                    planes = np.frombuffer(pair["content"], np.uint8)
                    groups = -(-length // 8)
                    planes = planes.reshape(-1, len(ids), groups) if groups else np.zeros((0, len(ids), 0), np.uint8)
                    values = np.frombuffer(pair["anchor_content"], np.int64).reshape(len(own_ids), length)
                    most = int(np.abs(values).sum(axis=1).max(initial=0)) << len(planes)
                    sums = subset_sums(values.astype(np.int32) if most < 1 << 31 else values)
                    scores = np.ascontiguousarray(lookup_scores(sums, planes).T).astype(np.int64)
                    yield from find(pair, ids, own_ids, scores, own_labels[:, None] == labels)

        # A stated set of anchors against all rows: Spark broadcasts the anchors' blocks if they are
        # small, and deals out pairs of partitions if they aren't.
        return blocks.crossJoin(packed).mapInArrow(compare, schema)

    def same_label(pair: dict, ids: np.ndarray, own: np.ndarray, scores: np.ndarray, same: np.ndarray):
        scores[~same | (own[:, None] == ids)] = _NONE
        anchor, row = _best(scores, ids, positives)
        yield pa.RecordBatch.from_arrays([pa.array(own[anchor]), pa.array(ids[row]), pa.array(scores[anchor, row])],
                                         ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (search(anchors, same_label, "anchor_id long, positive_id long, positive_score long")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    # Every anchor gets exactly ``positives`` places; those it can't fill have a score that nothing matches.
    listed = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))

    def filled(field: str) -> Column:
        unused = F.array_repeat(F.lit(-1).cast("long"), positives)
        return F.slice(F.concat(F.col(f"p.{field}"), unused), 1, positives).alias(f"{field}s")

    asked = (anchors.join(listed, F.col("vec_id") == F.col("anchor_id"))
             .select("vec_id", "label", "embedding", filled("positive_id"), filled("positive_score")))

    def other_labels(pair: dict, ids: np.ndarray, own: np.ndarray, scores: np.ndarray, same: np.ndarray):
        scores[same] = _NONE
        chosen, marks = (np.frombuffer(pair[f"anchor_positive_{c}"], np.int64).reshape(-1, positives) for c in ("ids", "scores"))
        for positive, mark in zip(chosen.T, marks.T):
            # The smallest whole score that is at least the wanted share of the positive's.
            least = -(-least_percent * mark // 100)
            open_ = np.where((scores >= least[:, None]) & (scores <= mark[:, None]) & (mark >= 0)[:, None], scores, _NONE)
            anchor, row = _best(open_, ids, negatives)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[anchor]), pa.array(positive[anchor]), pa.array(ids[row]), pa.array(mark[anchor]),
                 pa.array(scores[anchor, row])],
                ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(asked, other_labels, "anchor_id long, positive_id long, negative_id long, positive_score long, "
                   "negative_score long", "positive_ids", "positive_scores")
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
