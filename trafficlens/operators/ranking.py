"""Article authority from reading moves (PageRank over referer -> path).

Nodes are the (domain, path) pairs of views and the (domain, referer) pairs of
site-relative referers. A view that came from another article of its site
adds weight 1 to the edge referer -> path. Rank mass flows along out-edges in
proportion to weight; mass of nodes without out-edges is spread evenly, as is
the teleport share ``1 - damping``.

Most articles need no iteration: without links to them their value is the
teleport share, and where no link leads on, it follows from the others at the
end. Only the articles between are iterated, as numbers instead of texts. Each
step is a join of their values with the edge list on the source and an aggregate
on the target (map-side partial sums). Every few steps the values are written to
the shared folder, which bounds the plan and the lineage a lost executor would
recompute. The driver reads one number per written chunk (the last step's
change) and the final total.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import new_table_path, stage


def referral_graph(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``domain, path``; edges ``domain, src, dst,
    weight`` with ``weight`` normalised by the source's total out-weight."""
    internal = views.filter(F.col("referer").startswith("/") & (F.col("referer") != F.col("path")))
    raw_edges = internal.groupBy("domain", F.col("referer").alias("src"), F.col("path").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))
    out_weight = raw_edges.groupBy("domain", "src").agg(F.sum("w").alias("out_w"))
    edges = raw_edges.join(out_weight, ["domain", "src"]).select(
        "domain", "src", "dst", (F.col("w") / F.col("out_w")).alias("weight"))
    referers = views.filter(F.col("referer").startswith("/")).select("domain", F.col("referer").alias("path"))
    nodes = views.select("domain", "path").unionByName(referers).distinct()
    return nodes, edges


def page_rank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-10, max_iterations: int = 1000, steps_per_write: int = 5) -> DataFrame:
    """``domain, path, rank`` at the fixed point.

    With dangling mass spread uniformly, PageRank is proportional to the
    solution of ``x = (1 - damping) / N + damping * P^T x`` where dangling
    nodes simply pass nothing on. Iterating that system needs no global sum
    per step, and each step reads the previous one only once, so
    ``steps_per_write`` steps are chained in one plan and written to the
    shared folder; the summed absolute change of the last step decides when
    the fixed point is reached (below ``tolerance``). The result is ``x``
    divided by its total. ``max_iterations`` guards against a tolerance below
    floating-point noise: reaching it is an error, never a result.
    """
    nodes = stage(nodes.dropna(subset=["domain", "path"]).withColumn("id", F.monotonically_increasing_id()), spark, "rank_nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("domain", "path", F.lit(None).cast("double").alias("rank"))
    teleport = F.lit((1.0 - damping) / n)
    for end, number in (("src", "source"), ("dst", "target")):
        edges = edges.join(nodes.select("domain", F.col("path").alias(end), F.col("id").alias(number)), ["domain", end]).drop(end)
    edges = stage(edges, spark, "rank_edges")
    # Whether links lead to an edge's source, and on from its target.
    reached = edges.select(F.col("target").alias("source")).distinct().withColumn("reached", F.lit(True))
    leading = edges.select(F.col("source").alias("target")).distinct()
    onward = stage(edges.join(leading, "target", "left_semi").join(reached, "source", "left"), spark, "rank_onward")
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    parts = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    # Both lists are hash-partitioned once on the node they are joined by and
    # kept for the loop, so within a chained chunk only the aggregate on the
    # target shuffles. Lost blocks are rebuilt from the staged tables.
    inner = onward.filter("reached").select("source", "target", "weight").repartition(parts, "source").persist(
        StorageLevel.MEMORY_AND_DISK)
    fixed = F.sum(F.when(F.col("reached").isNull(), F.col("weight")).otherwise(0.0))
    between = onward.groupBy("domain", F.col("target").alias("id")).agg((teleport * (1 + damping * fixed)).alias("base"))
    kept = inner.groupBy(F.col("source").alias("id")).agg(F.sum("weight").alias("_kept"))
    between = between.join(kept, "id", "left").select(
        "id", "domain", "base", (1 - damping * F.coalesce("_kept", F.lit(0.0))).alias("loss")).repartition(parts, "id").persist(
        StorageLevel.MEMORY_AND_DISK)
    root = new_table_path(spark, "page_rank")
    try:
        x, last = _iterate(spark, root, between, inner, damping, tolerance, max_iterations, steps_per_write)
    finally:
        between.unpersist()
        inner.unpersist()
    # One more step over all edges gives every article its value.
    flow = (edges.join(x.select(F.col("id").alias("source"), "x"), "source", "left").groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.coalesce("x", teleport) * F.col("weight")).alias("_in")))
    values = stage(nodes.join(flow, "id", "left").select(
        "domain", "path", (teleport + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")), spark, "article_rank")
    _remove(spark, last)
    total = values.agg(F.sum("x")).first()[0]
    return values.select("domain", "path", (F.col("x") / F.lit(total)).alias("rank"))


def _balanced(x: DataFrame) -> DataFrame:
    """The values scaled so that each site loses as much as it gets.

    Links never leave their site, and at the fixed point what enters a site's
    articles (``base``) equals what they lose. How much a site holds in all is what
    plain steps find slowest. This sets it at once, from one number per site, and
    leaves the fixed point as it is.
    """
    factors = x.groupBy("domain").agg((F.sum("base") / F.sum(F.col("loss") * F.col("x"))).alias("_factor"))
    return x.join(F.broadcast(factors), "domain").select("id", (F.col("x") * F.col("_factor")).alias("x"))


def _iterate(spark: SparkSession, root: str, nodes: DataFrame, edges: DataFrame, damping: float,
             tolerance: float, max_iterations: int, steps_per_write: int) -> tuple[DataFrame, str]:
    """``id, x`` at the fixed point of ``x = base + damping * P^T x``, and the folder that holds it."""
    def step(x: DataFrame) -> DataFrame:
        flow = (edges.join(x.select(F.col("id").alias("source"), "x"), "source")
                .groupBy(F.col("target").alias("id")).agg(F.sum(F.col("x") * F.col("weight")).alias("_in")))
        return nodes.join(flow, "id", "left").select(
            *nodes.columns, (F.col("base") + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x"))

    # The iteration's plan is the same every step; re-planning each small
    # stage at run time costs more than it saves, so adaptive execution is
    # paused for the loop and restored afterwards.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        x = _write_step(spark, nodes.withColumn("x", F.col("base")), root, 0)
        done = 0
        while done < max_iterations:
            chained = _balanced(x)
            for _ in range(steps_per_write - 1):
                chained = step(chained)
            last = step(chained).join(chained.select("id", F.col("x").alias("_prev")), "id")
            x = _write_step(spark, last, root, done + steps_per_write)
            _remove(spark, os.path.join(root, f"step={done}"))
            done += steps_per_write
            change = x.agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0] or 0.0
            if change < tolerance:
                return x.select("id", "x"), os.path.join(root, f"step={done}")
        raise RuntimeError(f"ranks still change by more than {tolerance} after {done} iterations")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _write_step(spark: SparkSession, df: DataFrame, root: str, step: int) -> DataFrame:
    path = os.path.join(root, f"step={step}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a step folder this run wrote."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
