"""Enrichment, demographics and dwell-time reports over the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import demographics as D
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, VIEWS_SQL, load_views
from trafficlens.sources.tables import read_dwell_times, read_profiles

# DuckDB: current profile per visitor and one dwell row per view.
PROFILE_SQL = """
, cur AS (
  SELECT guid, age, gender FROM profiles WHERE guid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY updated_at DESC, age DESC NULLS LAST,
                                                        gender DESC NULLS LAST) = 1
)
, dw AS (
  SELECT view_id, tor, tos, top FROM dwell_times
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY tor NULLS LAST, tos NULLS LAST,
                                                            top NULLS LAST) = 1
)
, ev AS (SELECT v.*, c.age, c.gender FROM views v JOIN cur c ON v.guid = c.guid)
"""
BAND_SQL = """CASE WHEN age < 18 THEN 'Under 18' WHEN age BETWEEN 18 AND 24 THEN 'From 18 to 24'
  WHEN age BETWEEN 25 AND 34 THEN 'From 25 to 34' WHEN age BETWEEN 35 AND 50 THEN 'From 35 to 50'
  ELSE 'Over 50' END"""


def enrich_with_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain", "category", "path", "guid"))
    enriched = D.with_profiles(views, read_profiles(spark, base_dir))
    return enriched.select("view_id", "dt", "domain", "category", "path", "guid", "age", "gender")


ENRICH_WITH_PROFILES_SQL = VIEWS_SQL + PROFILE_SQL + """
SELECT view_id, dt, domain, category, path, guid, age, gender FROM ev
"""


def attach_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ())
    return D.with_dwell(views, read_dwell_times(spark, base_dir)).select("view_id", "tor", "tos", "top")


ATTACH_DWELL_TIMES_SQL = VIEWS_SQL + PROFILE_SQL + """
SELECT v.view_id, d.tor, d.tos, d.top FROM views v LEFT JOIN dw d ON v.view_id = d.view_id
"""


def age_share(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("guid",))
    return D.audience_share(views, read_profiles(spark, base_dir), "age_range")


AGE_SHARE_SQL = VIEWS_SQL + PROFILE_SQL + f"""
, g AS (SELECT {BAND_SQL} AS age_range, count(*) AS pageviews, count(DISTINCT guid) AS users
        FROM ev GROUP BY 1)
SELECT age_range, pageviews, users, pageviews / sum(pageviews) OVER () * 100 AS pageviews_percentage,
       users / sum(users) OVER () * 100 AS users_percentage FROM g
"""


def gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("guid",))
    return D.audience_share(views, read_profiles(spark, base_dir), "gender")


GENDER_SHARE_SQL = VIEWS_SQL + PROFILE_SQL + """
, g AS (SELECT gender, count(*) AS pageviews, count(DISTINCT guid) AS users FROM ev GROUP BY 1)
SELECT gender, pageviews, users, pageviews / sum(pageviews) OVER () * 100 AS pageviews_percentage,
       users / sum(users) OVER () * 100 AS users_percentage FROM g
"""


def site_category_engagement(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "category", "guid")), site)
    with_dwell = D.with_dwell(views, read_dwell_times(spark, base_dir))
    return D.category_engagement(with_dwell, read_profiles(spark, base_dir))


SITE_CATEGORY_ENGAGEMENT_SQL = VIEWS_SQL + PROFILE_SQL + """
SELECT e.category, count(*) AS pageviews, count(DISTINCT e.guid) AS users,
       CAST(sum(d.tos) AS BIGINT) AS tos, CAST(sum(d.tor) AS BIGINT) AS tor, CAST(sum(d.top) AS BIGINT) AS top
FROM ev e LEFT JOIN dw d ON e.view_id = d.view_id
WHERE e.domain = 'tinsang.example' GROUP BY e.category
"""


def site_category_segment_mix(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "category", "guid")), site)
    return D.segment_mix(views, read_profiles(spark, base_dir))


SEGMENT_SQL = """gender || '_' || CASE WHEN age BETWEEN 18 AND 24 THEN '18-24'
  WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 49 THEN '35-49'
  WHEN age >= 50 THEN '50+' ELSE 'Unknown' END"""

# Stated with a join to per-category totals rather than a window.
SITE_CATEGORY_SEGMENT_MIX_SQL = VIEWS_SQL + PROFILE_SQL + f"""
, s AS (SELECT category, {SEGMENT_SQL} AS age_gender_category, count(*) AS n FROM ev
        WHERE domain = 'tinsang.example' AND category IS NOT NULL GROUP BY ALL)
, t AS (SELECT category, sum(n) AS total FROM s GROUP BY category)
SELECT s.category, s.age_gender_category, s.n * 100 / t.total AS percentage
FROM s JOIN t ON s.category = t.category
"""


def site_category_segment_pivot(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                                segments: Sequence[str] | None = None) -> DataFrame:
    return D.segment_pivot(site_category_segment_mix(spark, base_dir, site), segments)


def age_band_dwell_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("guid",))
    with_dwell = D.with_dwell(views, read_dwell_times(spark, base_dir))
    return D.band_dwell_averages(with_dwell, read_profiles(spark, base_dir))


AGE_BAND_DWELL_AVERAGES_SQL = VIEWS_SQL + PROFILE_SQL + f"""
SELECT {BAND_SQL} AS age_range, count(*) AS pageviews, avg(d.top) AS avg_top, avg(d.tos) AS avg_tos
FROM ev LEFT JOIN dw d ON ev.view_id = d.view_id GROUP BY 1
"""


def category_dwell_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("domain", "category"))
    return D.category_dwell_averages(D.with_dwell(views, read_dwell_times(spark, base_dir)))


CATEGORY_DWELL_AVERAGES_SQL = VIEWS_SQL + PROFILE_SQL + """
SELECT v.domain, v.category, count(*) AS pageviews, avg(d.tor) AS avg_tor, avg(d.tos) AS avg_tos,
       avg(d.top) AS avg_top
FROM views v LEFT JOIN dw d ON v.view_id = d.view_id GROUP BY ALL
"""
