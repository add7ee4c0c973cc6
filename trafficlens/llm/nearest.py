"""Approximate nearest neighbours by stable projections in a kd-tree.

Vectors are scaled to length 1, where the largest cosine is the smallest distance, and
projected to a few dimensions with Gaussian weights. A squared projected distance divided by
the squared true distance follows a chi-square distribution, whatever the data. So once the
k-th best distance found so far is known, vectors whose projected distance is beyond that
distance times a chi-square quantile can be left out, each with a small known probability of
being a neighbour after all.

The kd-tree over the projections is fitted on a bounded sample; every vector is put into one
of its leaves. A query visits the leaves in order of their projected distance: first its own, in
full, then the next few, then the rest. After each step its k-th distance is known better, and
the stopping test closes all leaves and vectors beyond it. Vectors travel in blocks, so comparing
is matrix multiplication; a large leaf is cut into parts that are searched in different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import stage

PROJECTIONS, SEED = 8, 11
#: Vectors that the tree is fitted on, at most, and the fewest of them in a leaf.
SAMPLE, SAMPLE_PER_LEAF = 50_000, 500
BLOCK, QUERY_BLOCK = 4096, 512
#: Vectors in a part of a leaf, about.
PART = 500_000
#: Places, in a query's order of leaves, at which its steps begin.
STEPS = (0, 1, 5)
#: Share of true neighbours that the stopping test keeps on average.
KEPT = 0.98

_BLOCKS = "leaf int, ids binary, vectors binary, projected binary"


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which a chi-square variable of an even number of degrees lies with ``share``."""
    beyond = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > 1 - share else (low, middle)
    return high


@dataclass
class Tree:
    """A complete kd-tree: node i splits into 2i + 1 and 2i + 2."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
            node = 2 * node + 1 + right
        return node - (2 ** self.depth - 1)


def fit_tree(points: np.ndarray, per_leaf: int = SAMPLE_PER_LEAF) -> Tree:
    """Split at medians of the widest axis until leaves would fall below ``per_leaf`` points."""
    depth = max(0, int(math.log2(max(1, len(points) / per_leaf))))
    axes, cuts = np.zeros(2 ** depth - 1 or 1, np.int64), np.zeros(2 ** depth - 1 or 1)
    inside = {0: np.arange(len(points))}
    for node in range(2 ** depth - 1):
        own = inside.pop(node)
        axis = int(np.ptp(points[own], axis=0).argmax()) if len(own) else 0
        cut = float(np.median(points[own, axis])) if len(own) else 0.0
        axes[node], cuts[node] = axis, cut
        right = points[own, axis] > cut
        inside[2 * node + 1], inside[2 * node + 2] = own[~right], own[right]
    return Tree(axes, cuts, depth)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, kept: float = KEPT) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest cosine to each query.

    ``queries`` has the same columns; a vector is no neighbour of a query with its id. Returns
    query_id, rank (from 1), vec_id and score (the cosine of the original vectors), ties to the
    smaller vec_id. Left out are rows without an id and vectors that are null, empty, zero or
    hold a null or non-finite number. Vectors of another length than most are compared with
    their like only. Repeated rows count once; other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (rows.select(F.col("vec_id").cast("long"), numbers.alias("embedding"))
                .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                       & F.exists("embedding", lambda x: x != 0)))

    own, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id", "embedding"])
    lengths = sorted(r.n for r in asked.select(F.size("embedding").alias("n")).distinct().collect())
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy("key", "embedding").orderBy("vec_id")
    distinct = (own.dropDuplicates(["vec_id", "embedding"]).withColumn("key", F.xxhash64("embedding"))
                .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                .select("vec_id", "embedding"))
    distinct = stage(distinct, spark, "vectors")
    found = [_search(distinct.where(F.size("embedding") == n), asked.where(F.size("embedding") == n), n, k, kept)
             for n in lengths]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(vectors: DataFrame, queries: DataFrame, length: int, k: int, kept: float) -> DataFrame:
    spark = vectors.sparkSession
    weights = np.random.default_rng(SEED).normal(size=(length, PROJECTIONS))
    total = vectors.count()
    # A vector's hash decides whether it is in the sample, so only about SAMPLE of them move.
    place_of = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 32)) / (1 << 32)
    sample = vectors.where(place_of < SAMPLE / max(total, 1)).select("embedding").toArrow()
    points = _unit(_matrix(sample.column("embedding").combine_chunks())) @ weights if sample.num_rows else np.zeros((0, PROJECTIONS))
    tree = fit_tree(points)
    parts = -(-total // (PART * 2 ** tree.depth)) or 1
    quantile = chi_square_quantile(kept, PROJECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = _unit(_matrix(batch.column("embedding"))) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaves(projected), pa.int32())],
                                             [*batch.schema.names, "leaf"])

    def pack(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = batch.column("leaf").to_numpy()
                edges = np.concatenate(([0], np.flatnonzero(np.diff(leaf)) + 1, [len(leaf)]))
                for begin, end in ((i, min(i + size, b)) for a, b in zip(edges, edges[1:]) for i in range(a, b, size)):
                    rows = batch.slice(begin, end - begin)
                    own = _matrix(rows.column("embedding"))
                    limits = rows.column("reach").to_numpy() if "reach" in rows.schema.names else _unit(own) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(leaf[begin])], pa.int32()), pa.array([rows.column("vec_id").to_numpy().tobytes()]),
                         pa.array([own.tobytes()]), pa.array([np.ascontiguousarray(limits).tobytes()])],
                        ["leaf", "ids", "vectors", "projected"])
        return run

    def by_part(rows: DataFrame) -> DataFrame:
        """Rows of one part of a leaf stand together; ``leaf`` becomes the number of the part."""
        part = F.col("leaf") * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        return rows.withColumn("leaf", part.cast("int")).repartition("leaf").sortWithinPartitions("leaf", "vec_id")

    placed = vectors.mapInArrow(place, "vec_id long, embedding array<double>, leaf int")
    blocks = stage(by_part(placed).mapInArrow(pack(BLOCK), _BLOCKS), spark, "vector-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                own, theirs = (np.frombuffer(row[c]).reshape(-1, length) for c in ("vectors", "query_vectors"))
                reach = np.frombuffer(row["reach"])
                near, units = _unit(theirs), _unit(own)
                likeness = near @ units.T
                likeness[asked[:, None] == ids] = -np.inf
                # The stopping test: what lies beyond the query's reach in the projection isn't verified.
                here, there = near @ weights, np.frombuffer(row["projected"]).reshape(-1, PROJECTIONS)
                apart = (here ** 2).sum(axis=1)[:, None] + (there ** 2).sum(axis=1) - 2 * here @ there.T
                likeness[apart > reach[:, None]] = -np.inf
                top = min(k, len(ids))
                last = -np.partition(-likeness, top - 1, axis=1)[:, top - 1]
                query, item = np.nonzero((likeness >= last[:, None] - 1e-9) & np.isfinite(likeness))
                score = cosines(theirs[query], own[item])
                order = np.lexsort((ids[item], -score, query))
                query, item, score = query[order], item[order], score[order]
                keep = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[query[keep]]), pa.array(ids[item[keep]]), pa.array(score[keep])],
                    ["query_id", "vec_id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        """Candidates of ``asked`` (vec_id, embedding, leaf, reach), the nearest k of each block."""
        leaf = F.floor(F.col("leaf") / parts) * parts
        packed = (by_part(asked.select("vec_id", "embedding", "leaf", "reach")).mapInArrow(pack(QUERY_BLOCK), _BLOCKS)
                  .select(F.explode(F.sequence(leaf, leaf + parts - 1)).alias("_leaf"), F.col("ids").alias("query_ids"),
                          F.col("vectors").alias("query_vectors"), F.col("projected").alias("reach")))
        return (blocks.join(packed, F.col("leaf") == F.col("_leaf")).drop("leaf", "_leaf")
                .mapInArrow(compare, "query_id long, vec_id long, score double"))

    # Boxes of the leaves: at most SAMPLE / SAMPLE_PER_LEAF of them, about.
    boxes = {}
    for row in blocks.mapInArrow(_boxes, "leaf int, low array<double>, high array<double>").groupBy(
            F.floor(F.col("leaf") / parts).alias("leaf")).agg(
            *[F.min(F.col("low")[i]).alias(f"low{i}") for i in range(PROJECTIONS)],
            *[F.max(F.col("high")[i]).alias(f"high{i}") for i in range(PROJECTIONS)]).collect():
        boxes[row.leaf] = row[1:]
    numbers = np.array(sorted(boxes), np.int32)
    low, high = np.array([boxes[n] for n in numbers.tolist()]).reshape(-1, 2, PROJECTIONS).transpose(1, 0, 2)

    def visit(begin: int, end: int | None):
        """Each query with the leaves at these places of its order that its reach leaves open."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                projected = _unit(_matrix(batch.column("embedding"))) @ weights
                bound = batch.column("bound").to_numpy(zero_copy_only=False).astype(float)
                reach = np.where(np.isnan(bound), np.inf, quantile * np.maximum(2 - 2 * bound, 0) + 1e-9)
                apart = np.array([(np.maximum(np.maximum(low - p, p - high), 0) ** 2).sum(axis=1) for p in projected])
                apart = apart.reshape(len(projected), len(numbers))
                apart[batch.column("leaf").to_numpy()[:, None] == numbers] = -1  # the own leaf comes first
                order = np.argsort(apart, axis=1, kind="stable")[:, begin:end]
                query, at = np.nonzero(np.take_along_axis(apart, order, axis=1) <= reach[:, None])
                rows = batch.select(["vec_id", "embedding"]).take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(numbers[order[query, at]]), pa.array(reach[query])],
                                                 ["vec_id", "embedding", "leaf", "reach"])
        return run

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = stage(queries.mapInArrow(place, "vec_id long, embedding array<double>, leaf int"), spark, "placed-queries")
    found = spark.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    for begin, end in zip(STEPS, (*STEPS[1:], None)):
        bounds = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
        open_leaves = (asked.join(bounds, F.col("vec_id") == F.col("query_id"), "left")
                       .select("vec_id", "embedding", "leaf", "bound")
                       .mapInArrow(visit(begin, end), "vec_id long, embedding array<double>, leaf int, reach double"))
        found = stage(found.drop("rank").unionByName(search(open_leaves)).withColumn("rank", F.row_number().over(best))
                      .where(F.col("rank") <= k), spark, "nearest-so-far")
    return found.select("query_id", "rank", "vec_id", "score")


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = [np.frombuffer(p).reshape(-1, PROJECTIONS) for p in batch.column("projected").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("leaf"), pa.array([p.min(axis=0).tolist() for p in points], pa.list_(pa.float64())),
             pa.array([p.max(axis=0).tolist() for p in points], pa.list_(pa.float64()))], ["leaf", "low", "high"])
