"""Content rankings over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import content as C
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, VIEWS_SQL, load_views

CONTENT_COLUMNS = ("domain", "category", "path", "guid")


def _views(spark, base_dir, site=None):
    return site_views(load_views(spark, base_dir, CONTENT_COLUMNS), site)


def top_categories_by_path_readers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_categories_by_path_readers(_views(spark, base_dir), k)


TOP_CATEGORIES_BY_PATH_READERS_SQL = VIEWS_SQL + """
, pr AS (SELECT category, path, count(DISTINCT guid) AS users FROM views GROUP BY ALL)
SELECT category, CAST(sum(users) AS BIGINT) AS total_users FROM pr GROUP BY category
ORDER BY total_users DESC, category ASC NULLS LAST LIMIT 10
"""


def top_category_paths_by_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_category_paths(_views(spark, base_dir), k)


TOP_CATEGORY_PATHS_BY_USERS_SQL = VIEWS_SQL + """
, pr AS (SELECT category, path, count(DISTINCT guid) AS users FROM views GROUP BY ALL)
SELECT path, users FROM pr
ORDER BY users DESC, category ASC NULLS LAST, path ASC NULLS LAST LIMIT 10
"""


def site_top_path(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    return C.top_path(_views(spark, base_dir, site))


SITE_TOP_PATH_SQL = VIEWS_SQL + """
SELECT path, count(*) AS pageviews FROM views WHERE domain = 'tinsang.example'
GROUP BY path ORDER BY pageviews DESC, path ASC LIMIT 1
"""


def site_low_traffic_paths(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                           max_views: int = 30) -> DataFrame:
    return C.low_traffic_paths(_views(spark, base_dir, site), max_views)


SITE_LOW_TRAFFIC_PATHS_SQL = VIEWS_SQL + """
SELECT path, count(*) AS pageviews FROM views WHERE domain = 'tinsang.example'
GROUP BY path HAVING count(*) <= 30
"""


def site_top_categories_by_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                                 k: int = 10) -> DataFrame:
    return C.top_content(_views(spark, base_dir, site), "category", "users", k)


SITE_TOP_CATEGORIES_BY_USERS_SQL = VIEWS_SQL + """
SELECT category, count(DISTINCT guid) AS users FROM views WHERE domain = 'tinsang.example'
GROUP BY category ORDER BY users DESC, category ASC NULLS LAST LIMIT 10
"""


def site_top_path_per_top_category(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                                   k: int = 10) -> DataFrame:
    return C.top_path_per_category(_views(spark, base_dir, site), k)


# Stated with a join to a per-category maximum, independently of the ranking window.
SITE_TOP_PATH_PER_TOP_CATEGORY_SQL = VIEWS_SQL + """
, site AS (SELECT * FROM views WHERE domain = 'tinsang.example')
, top AS (SELECT category, count(DISTINCT guid) AS users FROM site GROUP BY category
          ORDER BY users DESC, category ASC NULLS LAST LIMIT 10)
, paths AS (SELECT path, min(category) AS category, count(*) AS pageviews FROM site GROUP BY path)
, best AS (SELECT category, max(pageviews) AS m FROM paths WHERE category IS NOT NULL GROUP BY category)
SELECT t.category, t.users, p.path, p.pageviews
FROM top t JOIN paths p ON p.category = t.category
JOIN best b ON b.category = p.category AND b.m = p.pageviews
"""


def top_categories_by_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_content(_views(spark, base_dir), "category", "users", k)


TOP_CATEGORIES_BY_USERS_SQL = VIEWS_SQL + """
SELECT category, count(DISTINCT guid) AS users FROM views GROUP BY category
ORDER BY users DESC, category ASC NULLS LAST LIMIT 10
"""


def top_categories_by_pageviews(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_content(_views(spark, base_dir), "category", "pageviews", k)


TOP_CATEGORIES_BY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT category, count(*) AS pageviews FROM views GROUP BY category
ORDER BY pageviews DESC, category ASC NULLS LAST LIMIT 10
"""


def top_paths_by_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_content(_views(spark, base_dir), "path", "users", k)


TOP_PATHS_BY_USERS_SQL = VIEWS_SQL + """
SELECT path, count(DISTINCT guid) AS users FROM views GROUP BY path
ORDER BY users DESC, path ASC NULLS LAST LIMIT 10
"""


def top_paths_by_pageviews(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_content(_views(spark, base_dir), "path", "pageviews", k)


TOP_PATHS_BY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT path, count(*) AS pageviews FROM views GROUP BY path
ORDER BY pageviews DESC, path ASC NULLS LAST LIMIT 10
"""


def top_paths_per_domain(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_paths_per_domain(_views(spark, base_dir), k)


TOP_PATHS_PER_DOMAIN_SQL = VIEWS_SQL + """
, c AS (SELECT domain, path, count(*) AS pageviews FROM views GROUP BY ALL)
SELECT domain, path, pageviews,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY pageviews DESC, path ASC) AS INTEGER)
         AS rank_in_domain
FROM c QUALIFY rank_in_domain <= 10
"""


def top_categories_per_domain_by_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return C.top_categories_per_domain(_views(spark, base_dir), k)


TOP_CATEGORIES_PER_DOMAIN_BY_USERS_SQL = VIEWS_SQL + """
, c AS (SELECT domain, category, count(DISTINCT guid) AS users FROM views GROUP BY ALL)
SELECT domain, category, users,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY users DESC, category ASC NULLS LAST)
            AS INTEGER) AS rank_in_domain
FROM c QUALIFY rank_in_domain <= 10
"""
