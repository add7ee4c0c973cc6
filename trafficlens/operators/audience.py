"""Audience reports: how much visitors read and who reads several sites.

Per-visitor counts group by ``guid``; the map-side partial count means a
crawler that makes a large share of all views still leaves each map task as
one row per visitor. NULL ``guid`` is one group in these per-visitor counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.content import top_k


def views_per_visitor(views: DataFrame) -> DataFrame:
    """``guid, pageviews``; all NULL-guid views form one visitor."""
    return views.groupBy("guid").agg(F.count(F.lit(1)).alias("pageviews"))


def heavy_user_pageviews(views: DataFrame, more_than: int = 10) -> DataFrame:
    """``total_pageviews``: views made by visitors with more than ``more_than``
    views; NULL when no visitor qualifies."""
    heavy = views_per_visitor(views).filter(F.col("pageviews") > more_than)
    return heavy.agg(F.sum("pageviews").alias("total_pageviews"))


def avg_pages_per_user(views: DataFrame) -> DataFrame:
    """``avg_pages``: mean views per visitor; NULL on no views."""
    return views_per_visitor(views).agg(F.avg("pageviews").alias("avg_pages"))


def avg_users_per_path(views: DataFrame) -> DataFrame:
    """``avg_users``: mean distinct readers per path; NULL on no views."""
    per_path = views.groupBy("path").agg(F.count_distinct("guid").alias("users"))
    return per_path.agg(F.avg("users").alias("avg_users"))


def overlap_count(views: DataFrame, sites: Sequence[str]) -> DataFrame:
    """``users``: visitors with at least one view on every listed site.

    One pass over the listed sites: each visitor gets one flag per site
    (``max`` of an equality), so no visitor set is joined to another.
    """
    sites = list(dict.fromkeys(sites))
    scoped = views.filter(F.col("domain").isin(sites))
    flags = [F.max((F.col("domain") == F.lit(s)).cast("int")).alias(f"_on{i}") for i, s in enumerate(sites)]
    per_visitor = scoped.groupBy("guid").agg(*flags)
    on_all = F.lit(True)
    for i in range(len(sites)):
        on_all = on_all & (F.col(f"_on{i}") == 1)
    return per_visitor.agg(F.count_if(on_all).alias("users"))


def top_overlap_users(views: DataFrame, site_a: str, site_b: str, k: int = 10,
                      score: str = "product") -> DataFrame:
    """Top ``k`` visitors of both sites by ``a * b`` (``score='product'``, the
    number of view pairs) or ``a + b`` (``score='sum'``, their views), where a
    and b are their view counts on each site. Conditional counts in one
    aggregate replace a self-join, which would emit a*b rows per visitor."""
    if score not in ("product", "sum"):
        raise ValueError("score must be 'product' or 'sum'")
    scoped = views.filter(F.col("guid").isNotNull() & F.col("domain").isin(site_a, site_b))
    per_visitor = scoped.groupBy("guid").agg(
        F.count_if(F.col("domain") == F.lit(site_a)).alias("_a"),
        F.count_if(F.col("domain") == F.lit(site_b)).alias("_b"))
    both = per_visitor.filter((F.col("_a") > 0) & (F.col("_b") > 0))
    total = F.col("_a") * F.col("_b") if score == "product" else F.col("_a") + F.col("_b")
    return top_k(both.select("guid", total.alias("total_pageviews")), "total_pageviews", ["guid"], k)


def overlap_matrix(views: DataFrame) -> DataFrame:
    """Shared non-NULL visitors for every pair of domains (``domain_a < domain_b``).

    Each visitor is reduced to the sorted set of domains it viewed (bounded by
    the number of domains). Visitors are then counted per distinct set, and
    only those counted sets are expanded into domain pairs, so the pair
    expansion never runs per visitor.
    """
    sets = (views.filter(F.col("guid").isNotNull())
            .groupBy("guid").agg(F.array_sort(F.collect_set("domain")).alias("_set"))
            .filter(F.size("_set") >= 2)
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_n")))
    pairs = sets.select(
        F.explode(F.expr(
            "flatten(transform(sequence(0, size(_set) - 2), i -> "
            "transform(slice(_set, i + 2, size(_set)), b -> named_struct('a', _set[i], 'b', b))))"
        )).alias("_p"), "_n")
    return (pairs.groupBy(F.col("_p.a").alias("domain_a"), F.col("_p.b").alias("domain_b"))
            .agg(F.sum("_n").alias("shared_users")))


def top_visitors(views: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` non-NULL visitors by views, with the number of sites they viewed."""
    per_visitor = (views.filter(F.col("guid").isNotNull()).groupBy("guid")
                   .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("domain").alias("sites")))
    return top_k(per_visitor, "pageviews", ["guid"], k)
