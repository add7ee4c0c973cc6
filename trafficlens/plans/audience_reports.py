"""Audience reports over the stored log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import audience as A
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, DEFAULT_SITE_PAIR, VIEWS_SQL, load_views


def site_heavy_user_pageviews(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                              more_than: int = 10) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "guid")), site)
    return A.heavy_user_pageviews(views, more_than)


SITE_HEAVY_USER_PAGEVIEWS_SQL = VIEWS_SQL + """
, pv AS (SELECT guid, count(*) AS n FROM views WHERE domain = 'tinsang.example' GROUP BY guid)
SELECT CAST(sum(n) AS BIGINT) AS total_pageviews FROM pv WHERE n > 10
"""


def site_avg_pages_per_user(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "guid")), site)
    return A.avg_pages_per_user(views)


SITE_AVG_PAGES_PER_USER_SQL = VIEWS_SQL + """
, pv AS (SELECT guid, count(*) AS n FROM views WHERE domain = 'tinsang.example' GROUP BY guid)
SELECT avg(n) AS avg_pages FROM pv
"""


def site_avg_users_per_path(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "path", "guid")), site)
    return A.avg_users_per_path(views)


SITE_AVG_USERS_PER_PATH_SQL = VIEWS_SQL + """
, pp AS (SELECT path, count(DISTINCT guid) AS u FROM views WHERE domain = 'tinsang.example' GROUP BY path)
SELECT avg(u) AS avg_users FROM pp
"""


def overlap_user_count(spark: SparkSession, base_dir: str,
                       sites: Sequence[str] = DEFAULT_SITE_PAIR) -> DataFrame:
    return A.overlap_count(load_views(spark, base_dir, ("domain", "guid")), sites)


# Stated as an intersection of the two visitor sets (NULL guid included).
OVERLAP_USER_COUNT_SQL = VIEWS_SQL + """
SELECT count(*) AS users FROM (
  SELECT guid FROM views WHERE domain = 'tinsang.example'
  INTERSECT
  SELECT guid FROM views WHERE domain = 'vnbeat.example'
)
"""


def overlap_top_users(spark: SparkSession, base_dir: str, site_a: str = DEFAULT_SITE_PAIR[0],
                      site_b: str = DEFAULT_SITE_PAIR[1], k: int = 10, score: str = "product") -> DataFrame:
    return A.top_overlap_users(load_views(spark, base_dir, ("domain", "guid")), site_a, site_b, k, score)


# Stated as the self-join that pairs each site-a view with each site-b view.
OVERLAP_TOP_USERS_SQL = VIEWS_SQL + """
, a AS (SELECT guid FROM views WHERE domain = 'tinsang.example' AND guid IS NOT NULL)
, b AS (SELECT guid FROM views WHERE domain = 'vnbeat.example' AND guid IS NOT NULL)
SELECT a.guid, count(*) AS total_pageviews FROM a JOIN b ON a.guid = b.guid
GROUP BY a.guid ORDER BY total_pageviews DESC, a.guid ASC LIMIT 10
"""


def site_overlap_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.overlap_matrix(load_views(spark, base_dir, ("domain", "guid")))


SITE_OVERLAP_MATRIX_SQL = VIEWS_SQL + """
, dg AS (SELECT DISTINCT domain, guid FROM views WHERE guid IS NOT NULL)
SELECT x.domain AS domain_a, y.domain AS domain_b, count(*) AS shared_users
FROM dg x JOIN dg y ON x.guid = y.guid AND x.domain < y.domain GROUP BY ALL
"""


def top_visitors_by_views(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return A.top_visitors(load_views(spark, base_dir, ("domain", "guid")), k)


TOP_VISITORS_BY_VIEWS_SQL = VIEWS_SQL + """
SELECT guid, count(*) AS pageviews, count(DISTINCT domain) AS sites FROM views
WHERE guid IS NOT NULL GROUP BY guid ORDER BY pageviews DESC, guid ASC LIMIT 10
"""
