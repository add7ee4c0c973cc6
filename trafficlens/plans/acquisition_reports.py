"""Campaign, outside-referrer and device reports over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import acquisition as Q
from trafficlens.plans.common import VIEWS_SQL, load_views


def campaign_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("domain", "guid", "utm_source", "utm_medium", "utm_campaign"))
    return Q.campaign_traffic(views)


def _views_sql(extra: str) -> str:
    """Distinct views with extra raw columns; copies received at the same
    instant are ordered by the columns the report reads, as the Spark side
    does."""
    return f"""
WITH views AS (
  SELECT view_id, dt, domain, guid, {extra}
  FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id
                             ORDER BY received_at, dt NULLS LAST, domain NULLS LAST, guid NULLS LAST,
                                      {", ".join(c.strip() + " NULLS LAST" for c in extra.split(","))}) = 1
)
"""


CAMPAIGN_VIEWS_SQL = _views_sql("utm_source, utm_medium, utm_campaign")
DEVICE_VIEWS_SQL = _views_sql("os_code, os_version")
SCREEN_VIEWS_SQL = _views_sql("screen")

CAMPAIGN_TRAFFIC_SQL = CAMPAIGN_VIEWS_SQL + """
SELECT domain, utm_source, utm_medium, utm_campaign, count(*) AS pageviews, count(DISTINCT guid) AS users
FROM views GROUP BY ALL
"""


def referer_host_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.referer_host_traffic(load_views(spark, base_dir, ("domain", "guid", "referer")))


REFERER_HOST_TRAFFIC_SQL = VIEWS_SQL + """
SELECT domain,
       nullif(lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)', 2)), '')
         AS referer_host,
       count(*) AS pageviews, count(DISTINCT guid) AS users
FROM views WHERE referer IS NOT NULL AND NOT starts_with(referer, '/') GROUP BY ALL
"""


def device_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.device_traffic(load_views(spark, base_dir, ("domain", "guid", "os_code", "os_version")))


DEVICE_TRAFFIC_SQL = DEVICE_VIEWS_SQL + """
, g AS (SELECT domain, os_code, os_version, count(*) AS pageviews, count(DISTINCT guid) AS users
        FROM views GROUP BY ALL)
SELECT *, pageviews * 100 / sum(pageviews) OVER (PARTITION BY domain) AS pageviews_percentage FROM g
"""


def screen_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and visitors per domain and screen class (phone, tablet, desktop)."""
    return Q.screen_traffic(load_views(spark, base_dir, ("domain", "guid", "screen")))


SCREEN_TRAFFIC_SQL = SCREEN_VIEWS_SQL + """
, c AS (SELECT domain, guid,
               CASE WHEN screen IS NULL THEN NULL
                    WHEN NOT regexp_full_match(screen, '[0-9]{1,5}x[0-9]{1,5}') THEN 'unknown'
                    WHEN CAST(split_part(screen, 'x', 1) AS INTEGER) < 600 THEN 'phone'
                    WHEN CAST(split_part(screen, 'x', 1) AS INTEGER) < 1024 THEN 'tablet'
                    ELSE 'desktop' END AS screen_class
        FROM views)
, g AS (SELECT domain, screen_class, count(*) AS pageviews, count(DISTINCT guid) AS users FROM c GROUP BY ALL)
SELECT *, pageviews * 100 / sum(pageviews) OVER (PARTITION BY domain) AS pageviews_percentage FROM g
"""
