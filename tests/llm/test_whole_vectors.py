"""Hard negatives and vector codes against plain numpy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm.hard_negatives import bit_planes, lookup_scores, mine_hard_negatives, subset_sums
from trafficlens.llm.vector_codes import CellMemory, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, error string, rank int"


def table(spark, length=20, rows=700, seed=4):
    """Random vectors with copies and ties, and rows that can't be compared."""
    points = np.random.default_rng(seed).normal(0, 0.3, (rows, length)).astype(np.float32)
    points[50:90] = points[50]
    labels = [None if i % 41 == 7 else i * 7 % 4 for i in range(rows)]
    good = [(i, p.tolist(), label, "x", 1) for i, (p, label) in enumerate(zip(points, labels))]
    odd = [(9000, None, 1, "x", 1), (9100, [float("nan")] * length, 1, "x", 1), (9200, [None] * length, 1, None, 1),
           (9300, [float("-inf")] * length, 1, "x", None), (None, [0.5] * length, 1, "x", 1)]
    return spark.createDataFrame(good + odd, SCHEMA), np.floor(points.astype(float) * 256).astype(int), labels


@pytest.mark.parametrize("length", [1, 8, 13])
def test_lookups_equal_inner_products(length):
    rng = np.random.default_rng(2)
    rows, anchors = rng.integers(-3000, 3000, (40, length)), rng.integers(-3000, 3000, (5, length))
    rows[0] = -4096
    assert (lookup_scores(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


def test_hard_negatives_equal_a_full_ranking(spark):
    vectors, whole, labels = table(spark)
    again = vectors.unionByName(vectors.where("vec_id IN (0, 3, 50)"))
    got = sorted(tuple(r) for r in mine_hard_negatives(again, F.col("vec_id") % 50 == 0).collect())
    ids = np.array([i for i, label in enumerate(labels) if label is not None])
    expected = []
    for anchor in (i for i in ids if i % 50 == 0):
        scores = whole @ whole[anchor]
        ranked = ids[np.lexsort((ids, -scores[ids]))]
        for positive in [i for i in ranked if i != anchor and labels[i] == labels[anchor]][:5]:
            top = scores[positive]
            fits = [i for i in ranked if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top]
            expected += [(anchor, positive, n + 1, i, top, scores[i]) for n, i in enumerate(fits[:5])]
    assert got == sorted(expected) and len(got) > 50


def test_hard_negatives_of_small_tables(spark):
    rows = [(0, [1.0, 0.0], 1, "", 0), (1, [1.0, 0.1], 1, "", 0), (2, [0.9, 0.0], 2, "", 0), (3, [0.5, 0.0], 2, "", 0),
            (4, [1.0], 2, "", 0), (5, [-1.0, 0.0], 3, "", 0), (6, [], 3, "", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got] == [(0, 1, 1, 2)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_cells_keep_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries, points = rng.integers(-200, 200, (30, 3)), rng.integers(-220, 220, (5000, 3))
    entries[7] = entries[3]
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    memory = CellMemory(entries)
    for _ in range(2):
        number, distance = memory.nearest(points)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_equal_plain_refinement(spark):
    vectors, whole, labels = table(spark)
    coded, codebooks = encode_vectors(vectors, parts=5, entries=12, rounds=2)
    pieces = whole.reshape(len(whole), 5, 4)
    books = pieces[:12].transpose(1, 0, 2).copy()

    def assign():
        apart = ((pieces[:, :, None] - books) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(2):
        numbers, _ = assign()
        for part in range(5):
            for entry in set(numbers[:, part].tolist()):
                own = pieces[numbers[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    assert (codebooks == books).all()
    numbers, errors = assign()
    assert sorted((r.vec_id, list(r.codes), r.error, r.label) for r in coded.collect()) == [
        (i, numbers[i].tolist(), errors[i], labels[i]) for i in range(len(whole))]


def test_codes_of_small_tables(spark):
    vectors = spark.createDataFrame([(3, [1.0, 2.0], 1, "", 0), (3, [1.0, 2.0], 1, "", 0), (5, [1.0], 1, "", 0)], SCHEMA)
    coded, codebooks = encode_vectors(vectors, parts=2)
    assert [(r.vec_id, bytes(r.codes), r.error) for r in coded.collect()] == [(3, b"\0\0", 0)] * 2
    assert codebooks.tolist() == [[[256]], [[512]]]
    coded, codebooks = encode_vectors(vectors.limit(0))
    assert coded.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(vectors, parts=3)
