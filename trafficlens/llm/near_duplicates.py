"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches the
threshold. With all shingles in one order, rare ones first, linked documents share one among
the first few of each (the prefix). So documents meet in buckets, one for each prefix shingle.

* Documents with the same set are one class; classes with the same size and prefix are one
  group, and only groups enter the buckets.
* First, each group is compared with one leader of its buckets and each class with its
  group's first: a number of pairs in proportion to the rows, which already joins nearly all
  large groups of copies.
* Then the groups of a bucket that are not yet in one component are paired, and the pairs
  filtered by size, by the place of the shared shingle and by their prefixes. What is left is
  expanded to classes, and those in different components are compared one by one. So no link
  between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trafficlens.llm.words import as_long, bounded_batches, hash_words, mix, rolling_hashes, row_slices
from trafficlens.session import stage

SHINGLE, PERCENT = 5, 75
#: A shingle is frequent where this many texts among some thousands have it. The list of
#: frequent shingles only shapes the common order, so its length may be bounded.
FREQUENT_FROM, FREQUENT = 4, 500_000
COUNTED_TOGETHER = 1 << 22
#: Groups of a bucket that a task pairs with the whole bucket.
PAIRED_TOGETHER = 2000


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, offsets = hash_words(texts, lower=True)
    return [np.unique(rolling_hashes(own, min(size, len(own)))) if len(own) else own
            for own in (words[a:b] for a, b in zip(offsets, offsets[1:]))]


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts and their counts, sorted by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = counts >= FREQUENT_FROM
            return pa.RecordBatch.from_arrays([as_long(shingles[often]), pa.array(counts[often], pa.int64())],
                                              ["shingle", "n"])

        waiting, held = [], 0
        for batch in batches:
            for _, own in row_slices(batch):
                waiting.append(np.concatenate(shingle_sets(own, size)))
                held += len(waiting[-1])
                if held > COUNTED_TOGETHER:
                    yield frequent(waiting)
                    waiting, held = [], 0
        yield frequent(waiting)

    counts = stage(texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")),
                   texts.sparkSession, "shingle-counts")
    found = counts.count()
    if found > FREQUENT:  # from this count on there are no more than that, so nothing is sorted in one task
        counts = counts.where(F.col("n") > counts.agg(F.percentile_approx("n", 1 - FREQUENT / found, 100_000)).first()[0])
    rows = counts.toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("n").to_numpy()[order]


def prefixes(sets: list[np.ndarray], frequent: np.ndarray, counts: np.ndarray, percent: int) -> list[np.ndarray]:
    """The first shingles of each set in the common order, as many as a link needs."""
    out = []
    for own in sets:
        n = len(own)
        weight = np.zeros(n, np.int64)
        if n and len(frequent):
            at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
            weight = np.where(frequent[at] == own, counts[at], 0)
        order = np.lexsort((own, weight)) if weight.any() else slice(None)
        out.append(own[order][:n - -(-percent * n // 100) + 1] if n else own)
    return out


def linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, left in row_slices(batch, "a_text"):
                right, place = np.unique(rows.column("b").to_numpy(), return_index=True)
                other = dict(zip(right.tolist(), shingle_sets(
                    [t or b"" for t in rows.column("b_text").take(pa.array(place)).cast(pa.binary()).to_pylist()], size)))
                hit = []
                for own, b in zip(shingle_sets(left, size), rows.column("b").to_pylist()):
                    theirs = other[b]
                    at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
                    common = int((theirs[at] == own).sum())
                    hit.append(100 * common >= percent * (len(own) + len(theirs) - common))
                yield rows.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    # Only the texts in question move; their ids are stored first, so that Spark knows their size.
    spark = pairs.sparkSession
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), spark, "compared-ids")
    own = stage(texts.join(ids, F.col("doc_id") == F.col("doc"), "left_semi"), spark, "compared-texts")
    a, b = (own.select(F.col("doc_id").alias(f"_{x}"), F.col("text").alias(f"{x}_text")) for x in "ab")
    return (pairs.join(a, F.col("a") == F.col("_a")).join(b, F.col("b") == F.col("_b"))
            .select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest reachable node) for every node of ``links`` (a, b).

    Each step takes the smallest component among a node and its neighbours, then the
    component of that one, which halves the remaining paths. Steps are written to the
    shared folder, so none depends on an executor's memory.
    """
    spark = links.sparkSession
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                 spark, "links")
    state = stage(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")),
                  spark, "components")
    while True:
        near = (both.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_a"))
                .agg(F.min("component").alias("near")))
        step = (state.join(near, F.col("node") == F.col("_a"))
                .select("node", F.col("component").alias("before"), F.least("component", "near").alias("next")))
        jump = state.select(F.col("node").alias("_node"), F.col("component").alias("beyond"))
        step = stage(step.join(jump, F.col("next") == F.col("_node"))
                     .select("node", "before", F.least("next", "beyond").alias("component")), spark, "components")
        state = step.select("node", "component")
        if step.where("component < before").isEmpty():
            return state


def near_duplicate_components(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Words are lowered (A to Z). A text of fewer than ``size`` words is one shingle. A null
    text and one without words have none and are linked with nothing. ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. Repeated rows are linked
    like any copies; a row without an id has no component. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bounded_batches(spark)
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in row_slices(batch):
                sets = shingle_sets(own, size)
                key = lambda parts: as_long(np.array(
                    [mix(p * np.uint64(2 * i + 1)).sum() if (i := len(p)) else 0 for p in parts], np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), key(sets),
                     key(prefixes(sets, *frequent.value, percent))], ["doc_id", "n", "set_key", "prefix_key"])

    def prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in row_slices(batch):
                found = prefixes(shingle_sets(own, size), *frequent.value, percent)
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                                     as_long(np.concatenate(found)))],
                    ["doc_id", "shingles"])

    described = stage(texts.mapInArrow(describe, "doc_id long, n long, set_key long, prefix_key long"),
                      spark, "shingle-sets")
    same_set = ["n", "prefix_key", "set_key"]
    classes = stage(described.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
                    .agg(F.min("doc_id").alias("first")), spark, "classes")
    # Groups of classes with one size and prefix; the first class stands for the group in the buckets.
    groups = (classes.groupBy("n", "prefix_key").agg(F.min("first").alias("leader"), F.count("*").alias("classes")))
    members = stage(classes.join(groups, ["n", "prefix_key"]).where("classes > 1").select("leader", "first", "n"),
                    spark, "members")

    by_place = Window.partitionBy("shingle").orderBy("place", "doc")
    buckets = (texts.mapInArrow(prefix_rows, "doc_id long, shingles array<long>")
               .join(groups.select("leader", "n"), F.col("doc_id") == F.col("leader"))
               .select(F.col("doc_id").alias("doc"), "n", F.posexplode("shingles").alias("place", "shingle"))
               .withColumn("first", F.first(F.struct("doc", "n", "place")).over(by_place))
               .withColumn("next", F.lead("doc").over(by_place))
               .where("doc != first.doc OR next IS NOT NULL"))
    buckets = stage(buckets.drop("next"), spark, "buckets")

    def reachable(n_a: str, place_a: str, n_b: str, place_b: str):
        """Whether sets whose first shared shingle stands at these places can be similar enough."""
        return F.expr(f"{100 + percent} * least({n_a} - {place_a}, {n_b} - {place_b}) >= {percent} * ({n_a} + {n_b})")

    # Each document meets the leader with which it shares most of its buckets.
    nearest = (buckets.where("doc != first.doc").where(reachable("n", "place", "first.n", "first.place"))
               .groupBy("doc", F.col("first.doc").alias("leader")).agg(F.count("*").alias("shared"))
               .groupBy("doc").agg(F.max(F.struct("shared", -F.col("leader"))).alias("most"))
               .select("doc", (-F.col("most.col2")).alias("leader")))
    to_leader = (nearest.select(F.greatest("doc", "leader").alias("a"), F.least("doc", "leader").alias("b"))
                 .unionByName(members.where("first != leader").select(F.col("first").alias("a"), F.col("leader").alias("b")))
                 .distinct())
    to_leader = stage(to_leader, spark, "leader-pairs")
    links = stage(linked(to_leader, texts, size, percent), spark, "links-to-leaders")
    components = connected_components(links)

    # Second step: what is still apart. Groups are paired and filtered first; only then do the
    # classes of the pairs that are left take the place of their groups.
    known = components.select("node", "component")
    members = stage(members.join(known, F.col("first") == F.col("node"), "left")
                    .select("leader", "first", F.coalesce("component", "first").alias("component")), spark, "placed-members")
    extents = members.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = (buckets.select("shingle", "doc", "n", "place")
              .join(extents, F.col("doc") == F.col("leader"), "left").join(known, F.col("doc") == F.col("node"), "left")
              .select("shingle", "doc", "n", "place", *[F.coalesce(c, "component", "doc").alias(c) for c in ("low", "high")]))
    # A large bucket is cut into slices, each of which meets the whole bucket in a task of its own.
    apart = (placed.groupBy(F.col("shingle").alias("_shingle"))
             .agg(F.min("low").alias("_low"), F.max("high").alias("_high"),
                  F.ceil(F.count("*") / PAIRED_TOGETHER).alias("slices")).where("_low < _high"))
    placed = stage(placed.join(apart, F.col("shingle") == F.col("_shingle"))
                   .select("shingle", "doc", "n", "place", "low", "high", "slices"), spark, "open-buckets")
    left, right = (placed.select(*[F.col(c).alias(f"{side}_{c}") for c in placed.columns]) for side in "ab")
    left = left.withColumn("a_slice", F.pmod(F.xxhash64("a_doc"), "a_slices"))
    right = right.withColumn("b_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("b_slices") - 1)))
    pairs = (left.join(right, (F.col("a_shingle") == F.col("b_shingle")) & (F.col("a_slice") == F.col("b_slice"))
                       & (F.col("a_doc") > F.col("b_doc"))
                       & (F.least("a_low", "b_low") < F.greatest("a_high", "b_high"))
                       & reachable("a_n", "a_place", "b_n", "b_place"))
             .select("a_doc", "b_doc", "a_n", "b_n", "a_low", "b_low").distinct())
    # Past the shorter prefix a pair can share no more than the rest of that set, so the
    # prefixes have to share the difference.
    shared = buckets.groupBy("doc").agg(F.collect_set("shingle").alias("prefix"))
    a, b = (shared.select(F.col("doc").alias(f"_{side}"), F.col("prefix").alias(f"{side}_prefix")) for side in "ab")
    enough = F.expr(f"size(array_intersect(a_prefix, b_prefix)) + ceil({percent} * greatest(a_n, b_n) / 100) - 1"
                    f" >= {percent} * (a_n + b_n) / {100 + percent}")
    pairs = stage(pairs.join(a, F.col("a_doc") == F.col("_a")).join(b, F.col("b_doc") == F.col("_b")).where(enough)
                  .select("a_doc", "b_doc", "a_low", "b_low"), spark, "open-groups")

    a, b = (members.select(F.col("leader").alias(f"{side}_leader"), F.col("first").alias(side),
                           F.col("component").alias(f"{side}_component")) for side in "ab")
    between = (pairs.join(a, F.col("a_doc") == F.col("a_leader"), "left").join(b, F.col("b_doc") == F.col("b_leader"), "left")
               .where(F.coalesce("a_component", "a_low") != F.coalesce("b_component", "b_low"))
               .select(F.coalesce("a", "a_doc").alias("a"), F.coalesce("b", "b_doc").alias("b")))
    # Classes of one group have size and prefix in common, so all that are apart are compared.
    within = (a.join(b, (F.col("a_leader") == F.col("b_leader")) & (F.col("a") > F.col("b"))
                     & (F.col("a_component") != F.col("b_component"))).select("a", "b"))
    rest = (between.unionByName(within).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .join(to_leader, ["a", "b"], "left_anti"))
    rest = stage(rest, spark, "open-pairs")
    more = stage(linked(rest, texts, size, percent), spark, "more-links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    by_set = (classes.join(components, F.col("first") == F.col("node"), "left")
              .select(*[F.col(c).alias(f"_{c}") for c in same_set], F.coalesce("component", "first").alias("found")))
    return (described.join(by_set, [F.col(c) == F.col(f"_{c}") for c in same_set], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")))
