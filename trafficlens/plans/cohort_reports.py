"""Cohort, quality and approximate reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import approx as X
from trafficlens.operators import cohorts as H
from trafficlens.operators import demographics as D
from trafficlens.operators import quality as Q
from trafficlens.plans.common import VIEWS_SQL, load_views
from trafficlens.sources.tables import read_dwell_times, read_locations, read_page_views


def rolling_7day_users(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return H.rolling_users(load_views(spark, base_dir, ("dt", "domain", "guid")), days)


# Stated directly: for each active day, distinct visitors in the trailing window.
ROLLING_7DAY_USERS_SQL = VIEWS_SQL + """
, days AS (SELECT DISTINCT domain, CAST(ts AS DATE) AS date FROM views WHERE ts IS NOT NULL)
, act AS (SELECT DISTINCT domain, guid, CAST(ts AS DATE) AS d FROM views
          WHERE ts IS NOT NULL AND guid IS NOT NULL)
SELECT x.domain, x.date, count(DISTINCT a.guid) AS users_7d
FROM days x LEFT JOIN act a ON a.domain = x.domain AND a.d BETWEEN x.date - 6 AND x.date
GROUP BY ALL
"""


def monthly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.monthly_retention(load_views(spark, base_dir, ("dt", "domain", "guid")))


MONTHLY_RETENTION_SQL = VIEWS_SQL + """
, m AS (SELECT DISTINCT domain, guid, date_trunc('month', ts) AS m FROM views
        WHERE ts IS NOT NULL AND guid IS NOT NULL)
SELECT a.domain, strftime(a.m, '%Y-%m') AS month, count(*) AS users, count(b.guid) AS retained
FROM m a LEFT JOIN m b ON a.domain = b.domain AND a.guid = b.guid AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY ALL
"""


def new_vs_returning_users_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.new_vs_returning(load_views(spark, base_dir, ("dt", "domain", "guid")))


NEW_VS_RETURNING_USERS_MONTHLY_SQL = VIEWS_SQL + """
, m AS (SELECT DISTINCT domain, guid, date_trunc('month', ts) AS m FROM views
        WHERE ts IS NOT NULL AND guid IS NOT NULL)
, f AS (SELECT domain, guid, min(m) AS first FROM m GROUP BY ALL)
SELECT m.domain, strftime(m.m, '%Y-%m') AS month, count(*) FILTER (WHERE m.m = f.first) AS new_users,
       count(*) FILTER (WHERE m.m > f.first) AS returning_users
FROM m JOIN f ON m.domain = f.domain AND m.guid = f.guid GROUP BY ALL
"""


def weekday_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.weekday_names(load_views(spark, base_dir, ("dt",)))


WEEKDAY_NAMES_SQL = VIEWS_SQL + """
SELECT view_id, dt, coalesce(strftime(ts, '%A'), 'Invalid Date Format') AS weekday_name FROM views
"""


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quality_summary(read_page_views(spark, base_dir), read_locations(spark, base_dir))


DATA_QUALITY_SUMMARY_SQL = """
WITH copies AS (
  SELECT view_id, guid, loc_id, received_at,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM page_views)
SELECT 'rows' AS "check", (SELECT count(*) FROM copies) AS value
UNION ALL SELECT 'redelivered_rows', (SELECT count(*) - count(DISTINCT view_id) FROM copies)
UNION ALL SELECT 'invalid_dt', (SELECT count(DISTINCT view_id) FROM copies WHERE ts IS NULL)
UNION ALL SELECT 'null_guid', (SELECT count(DISTINCT view_id) FROM copies WHERE guid IS NULL)
UNION ALL SELECT 'unmapped_loc', (SELECT count(DISTINCT view_id) FROM copies c
                                  WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.loc_id = c.loc_id))
UNION ALL SELECT 'late_rows', (SELECT count(*) FROM (SELECT view_id FROM copies GROUP BY view_id
                               HAVING min(received_at) > min(ts) + INTERVAL 1 HOUR))
"""


def approx_domain_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_daily_users(load_views(spark, base_dir, ("dt", "domain", "guid")))


def approx_category_dwell_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("domain", "category"))
    return X.approx_dwell_quantiles(D.with_dwell(views, read_dwell_times(spark, base_dir)))


def approx_top_paths(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return X.approx_top_paths(load_views(spark, base_dir, ("path",)), k)
