"""Content rankings: categories and paths by views or distinct readers.

Every top-k breaks ties by its group keys, ascending with NULLs last, so the
result is one well-defined set. ``orderBy(...).limit(k)`` plans as a top-k
(``TakeOrderedAndProject``): each partition keeps its k best rows and only
those meet in the final step, with no full sort of the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.traffic import MEASURES


def top_k(df: DataFrame, score: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``score``, ties by ``keys`` ascending, NULLs last."""
    order = [F.col(score).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)


def top_content(views: DataFrame, key: str | Sequence[str], measure: str, k: int = 10) -> DataFrame:
    """Top ``k`` groups of ``key`` by ``pageviews`` or ``users``."""
    keys = [key] if isinstance(key, str) else list(key)
    grouped = views.groupBy(*keys).agg(MEASURES[measure]().alias(measure))
    return top_k(grouped, measure, keys, k)


def path_readers(views: DataFrame) -> DataFrame:
    """Distinct readers of each (category, path) pair; NULL category is a value."""
    return views.groupBy("category", "path").agg(F.count_distinct("guid").alias("users"))


def top_categories_by_path_readers(views: DataFrame, k: int = 10) -> DataFrame:
    """Top categories by the sum of their paths' distinct readers. A reader of
    two paths of a category counts twice (the measure is reach per article)."""
    summed = path_readers(views).groupBy("category").agg(F.sum("users").alias("total_users"))
    return top_k(summed, "total_users", ["category"], k)


def top_category_paths(views: DataFrame, k: int = 10) -> DataFrame:
    """Top (category, path) pairs by readers, reported by path only; a path in
    two categories can appear twice."""
    return top_k(path_readers(views), "users", ["category", "path"], k).select("path", "users")


def top_path(views: DataFrame) -> DataFrame:
    """The most viewed path; the smallest path wins a tie. No row on no views."""
    return top_content(views, "path", "pageviews", 1)


def low_traffic_paths(views: DataFrame, max_views: int = 30) -> DataFrame:
    """Paths with at most ``max_views`` views."""
    counts = views.groupBy("path").agg(F.count(F.lit(1)).alias("pageviews"))
    return counts.filter(F.col("pageviews") <= max_views)


def top_path_per_category(views: DataFrame, k: int = 10) -> DataFrame:
    """For each of the top ``k`` categories by users, its most viewed paths.

    Each path is assigned its smallest non-NULL category and carries all its
    views. Paths are ranked inside their assigned category with ``rank()``,
    keeping ties; Spark limits each window group to its best rank before the
    window is evaluated. The top categories are at most ``k`` rows, so they are
    broadcast.
    """
    top = top_content(views, "category", "users", k).filter(F.col("category").isNotNull())
    per_path = (views.groupBy("path")
                .agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("pageviews"))
                .filter(F.col("category").isNotNull()))
    joined = per_path.join(F.broadcast(top), "category", "inner")
    w = Window.partitionBy("category").orderBy(F.col("pageviews").desc())
    return (joined.withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .select("category", "users", "path", "pageviews"))


def top_per_group(df: DataFrame, group: str, score: str, keys: Sequence[str], k: int,
                  rank_col: str = "rank_in_group") -> DataFrame:
    """The ``k`` best rows of every ``group`` by ``score``, ties by ``keys``
    ascending with NULLs last, numbered 1, 2, ... without gaps."""
    order = [F.col(score).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_paths_per_domain(views: DataFrame, k: int = 10) -> DataFrame:
    counts = views.groupBy("domain", "path").agg(F.count(F.lit(1)).alias("pageviews"))
    return top_per_group(counts, "domain", "pageviews", ["path"], k, "rank_in_domain")


def top_categories_per_domain(views: DataFrame, k: int = 10) -> DataFrame:
    users = views.groupBy("domain", "category").agg(F.count_distinct("guid").alias("users"))
    return top_per_group(users, "domain", "users", ["category"], k, "rank_in_domain")
