"""Approximate reports for very large logs.

Sketches replace exact distinct counts and sorts: HyperLogLog++ for distinct
visitors (one fixed-size register array per group, merged map-side), the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles and a
frequent-items summary for the most viewed paths. None of them shuffles all
visitors or paths, as exact counts do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import date_label
from trafficlens.operators.content import top_k


def approx_daily_users(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per domain and day (relative standard
    deviation ``rsd``)."""
    return views.groupBy("domain", date_label(F.col("ts")).alias("date")).agg(
        F.approx_count_distinct("guid", rsd).alias("users"))


def approx_dwell_quantiles(views_with_dwell: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per domain and category: timed views and approximate median and 90th
    percentile of time on page (rank error about 1/``accuracy``)."""
    timed = views_with_dwell.filter(F.col("top").isNotNull())
    q = F.percentile_approx("top", [0.5, 0.9], accuracy)
    return (timed.groupBy("domain", "category")
            .agg(F.count(F.lit(1)).alias("timed_views"), q.alias("_q"))
            .select("domain", "category", "timed_views",
                    F.col("_q")[0].cast("long").alias("top_p50"), F.col("_q")[1].cast("long").alias("top_p90")))


def approx_top_paths(views: DataFrame, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """Most viewed paths over all sites, a view counting for the path of its first copy.

    Each task keeps a frequent-items sketch of at most ``tracked`` paths, and only the
    sketches are merged, so the many rare paths are never shuffled. Its ten times ``k``
    best paths are then counted exactly, which leaves the sketch's error to the choice of
    candidates: a path can be missed only if ``tracked`` or more others come close to it.
    """
    best = views.agg(F.expr(f"approx_top_k(path, {10 * k}, {max(tracked, 10 * k)})").alias("found"))
    candidates = best.select(F.explode("found").alias("f")).select("f.item")
    # At most ten times k rows, whatever the log holds.
    counts = (views.join(F.broadcast(candidates), F.col("path") == F.col("item"), "left_semi")
              .groupBy("path").agg(F.count(F.lit(1)).alias("pageviews")))
    return top_k(counts, "pageviews", ["path"], k)
