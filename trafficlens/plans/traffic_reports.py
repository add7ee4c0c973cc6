"""Traffic reports over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import traffic as T
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, VIEWS_SQL, load_views
from trafficlens.sources.tables import read_locations

TIME_COLUMNS = ("dt", "domain", "guid")


def domain_daily_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct visitors per domain and day."""
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "date"])


DOMAIN_DAILY_TRAFFIC_SQL = VIEWS_SQL + """
SELECT domain, strftime(ts, '%Y-%m-%d') AS date, count(*) AS pageviews, count(DISTINCT guid) AS users
FROM views GROUP BY ALL
"""


def domain_daily_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "date"], ["pageviews"])


DOMAIN_DAILY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT domain, strftime(ts, '%Y-%m-%d') AS date, count(*) AS pageviews FROM views GROUP BY ALL
"""


def domain_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "date"], ["users"])


DOMAIN_DAILY_USERS_SQL = VIEWS_SQL + """
SELECT domain, strftime(ts, '%Y-%m-%d') AS date, count(DISTINCT guid) AS users FROM views GROUP BY ALL
"""


def domain_monthly_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "month"], ["pageviews"])


DOMAIN_MONTHLY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT domain, strftime(ts, '%Y-%m') AS month, count(*) AS pageviews FROM views GROUP BY ALL
"""


def domain_monthly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "month"], ["users"])


DOMAIN_MONTHLY_USERS_SQL = VIEWS_SQL + """
SELECT domain, strftime(ts, '%Y-%m') AS month, count(DISTINCT guid) AS users FROM views GROUP BY ALL
"""


def domain_calendar_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and monthly views and users of every domain as one report."""
    return T.calendar_traffic(load_views(spark, base_dir, TIME_COLUMNS))


DOMAIN_CALENDAR_TRAFFIC_SQL = VIEWS_SQL + """
SELECT domain, 'day' AS grain, strftime(ts, '%Y-%m-%d') AS period, count(*) AS pageviews,
       count(DISTINCT guid) AS users FROM views GROUP BY ALL
UNION ALL
SELECT domain, 'month' AS grain, strftime(ts, '%Y-%m') AS period, count(*) AS pageviews,
       count(DISTINCT guid) AS users FROM views GROUP BY ALL
"""


def domain_hour_weekday_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.traffic(load_views(spark, base_dir, TIME_COLUMNS), ["domain", "hour_of_day", "day_of_week"])


DOMAIN_HOUR_WEEKDAY_TRAFFIC_SQL = VIEWS_SQL + """
SELECT domain, CAST(hour(ts) AS INTEGER) AS hour_of_day, strftime(ts, '%a') AS day_of_week,
       count(*) AS pageviews, count(DISTINCT guid) AS users
FROM views GROUP BY ALL
"""


def location_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and visitors per named location; unknown or NULL ids drop out."""
    views = load_views(spark, base_dir, ("loc_id", "guid"))
    return T.location_traffic(views, read_locations(spark, base_dir))


LOCATION_TRAFFIC_SQL = VIEWS_SQL + """
SELECT v.loc_id, l.location, count(*) AS pageviews, count(DISTINCT v.guid) AS users
FROM views v JOIN locations l ON v.loc_id = l.loc_id GROUP BY ALL
"""


def location_monthly_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and visitors per named location and month."""
    views = load_views(spark, base_dir, ("loc_id", "guid", "dt"))
    return T.location_traffic(views, read_locations(spark, base_dir), ["month"])


LOCATION_MONTHLY_USERS_SQL = VIEWS_SQL + """
SELECT v.loc_id, l.location, strftime(v.ts, '%Y-%m') AS month, count(*) AS pageviews,
       count(DISTINCT v.guid) AS users
FROM views v JOIN locations l ON v.loc_id = l.loc_id GROUP BY ALL
"""


def category_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and visitors per domain, category and month, to follow how each
    section of a site grows or fades over the year. NULL categories and
    unreadable times keep their own groups."""
    views = load_views(spark, base_dir, ("dt", "domain", "category", "guid"))
    return T.traffic(views, ["domain", "category", "month"])


CATEGORY_MONTHLY_TREND_SQL = VIEWS_SQL + """
SELECT domain, category, strftime(ts, '%Y-%m') AS month, count(*) AS pageviews,
       count(DISTINCT guid) AS users
FROM views GROUP BY ALL
"""


def site_total_pageviews(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain",)), site)
    return T.traffic(views, [], ["pageviews"])


SITE_TOTAL_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT count(*) AS pageviews FROM views WHERE domain = 'tinsang.example'
"""


def site_total_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, ("domain", "guid")), site)
    return T.total_visitors(views)


SITE_TOTAL_USERS_SQL = VIEWS_SQL + """
SELECT count(DISTINCT guid) + coalesce(max(CASE WHEN guid IS NULL THEN 1 ELSE 0 END), 0) AS users
FROM views WHERE domain = 'tinsang.example'
"""


def site_hourly_pageviews(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["domain", "hour_of_day"], ["pageviews"])


SITE_HOURLY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT domain, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS pageviews
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def site_hourly_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["domain", "hour_of_day"], ["users"])


SITE_HOURLY_USERS_SQL = VIEWS_SQL + """
SELECT domain, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(DISTINCT guid) AS users
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def site_weekday_pageviews(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["day_of_week"], ["pageviews"])


SITE_WEEKDAY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT strftime(ts, '%a') AS day_of_week, count(*) AS pageviews
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def site_weekday_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["day_of_week"], ["users"])


SITE_WEEKDAY_USERS_SQL = VIEWS_SQL + """
SELECT strftime(ts, '%a') AS day_of_week, count(DISTINCT guid) AS users
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def site_monthly_pageviews(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["month"], ["pageviews"])


SITE_MONTHLY_PAGEVIEWS_SQL = VIEWS_SQL + """
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS pageviews
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def site_monthly_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, TIME_COLUMNS), site)
    return T.traffic(views, ["month"], ["users"])


SITE_MONTHLY_USERS_SQL = VIEWS_SQL + """
SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT guid) AS users
FROM views WHERE domain = 'tinsang.example' GROUP BY ALL
"""


def domain_size_tiers(spark: SparkSession, base_dir: str, start: str = "2023-01-01",
                      end: str = "2023-12-31", medium: float = 100_000, big: float = 1_000_000,
                      include_end_day: bool = False) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain"))
    return T.domain_tiers(views, start, end, medium, big, include_end_day)


DOMAIN_SIZE_TIERS_SQL = VIEWS_SQL + """
, counted AS (
  SELECT domain, count(*) AS sum_views FROM views
  WHERE ts >= TIMESTAMP '2023-01-01 00:00:00' AND ts < TIMESTAMP '2023-12-31 00:00:00'
  GROUP BY domain
)
SELECT domain, sum_views, sum_views / 365.0 AS avg_views,
       CASE WHEN sum_views / 365.0 > 1000000 THEN 'big_domain'
            WHEN sum_views / 365.0 >= 100000 THEN 'medium_domain'
            ELSE 'small_domain' END AS domain_category
FROM counted
"""
