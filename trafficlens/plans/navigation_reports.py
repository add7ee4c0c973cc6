"""Reading sequences, chains, sessions and referrer mix over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import navigation as N
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, VIEWS_SQL, load_views

SEQUENCE_COLUMNS = ("dt", "domain", "path", "referer", "guid")


def site_next_referer(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    views = site_views(load_views(spark, base_dir, SEQUENCE_COLUMNS), site)
    return N.sequence_views(views).select("view_id", "guid", "dt", "referer", "path", "row_num", "next_referer")


SEQUENCE_SQL = VIEWS_SQL + """
, seq AS (
  SELECT view_id, guid, dt, referer, path,
         CAST(row_number() OVER w AS INTEGER) AS row_num,
         lead(referer) OVER w AS next_referer
  FROM views WHERE domain = 'tinsang.example'
  WINDOW w AS (PARTITION BY guid ORDER BY ts ASC NULLS FIRST, path ASC NULLS FIRST,
                                          referer ASC NULLS FIRST, view_id)
)
"""

SITE_NEXT_REFERER_SQL = SEQUENCE_SQL + "SELECT * FROM seq"


def site_chain_users(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                     more_than: int = 5) -> DataFrame:
    views = site_views(load_views(spark, base_dir, SEQUENCE_COLUMNS), site)
    return N.chain_users(views, more_than)


# Classic gaps and islands: number the links, and row_num minus that number is
# constant along a run.
SITE_CHAIN_USERS_SQL = SEQUENCE_SQL + """
, links AS (SELECT guid, row_num - row_number() OVER (PARTITION BY guid ORDER BY row_num) AS island
            FROM seq WHERE path = next_referer)
SELECT DISTINCT guid FROM links GROUP BY guid, island HAVING count(*) > 5
"""


def longest_chain_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.longest_chains(load_views(spark, base_dir, SEQUENCE_COLUMNS))


LONGEST_CHAIN_PER_USER_SQL = VIEWS_SQL + """
, seq AS (
  SELECT domain, guid, path,
         row_number() OVER w AS row_num, lead(referer) OVER w AS next_referer
  FROM views
  WINDOW w AS (PARTITION BY domain, guid ORDER BY ts ASC NULLS FIRST, path ASC NULLS FIRST,
                                                  referer ASC NULLS FIRST, view_id)
)
, links AS (SELECT domain, guid,
                   row_num - row_number() OVER (PARTITION BY domain, guid ORDER BY row_num) AS island
            FROM seq WHERE path = next_referer)
, runs AS (SELECT domain, guid, max(n) AS longest FROM
             (SELECT domain, guid, island, count(*) AS n FROM links GROUP BY ALL) GROUP BY ALL)
, keys AS (SELECT DISTINCT domain, guid FROM views)
SELECT k.domain, k.guid, CAST(coalesce(r.longest, 0) AS INTEGER) AS longest_run
FROM keys k LEFT JOIN runs r ON k.domain = r.domain AND k.guid IS NOT DISTINCT FROM r.guid
"""


def site_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain", "guid"))
    return N.sessions(views, gap_minutes * 60).select("guid", "domain", "session_start", "session_end", "views")


SESSIONS_SQL = VIEWS_SQL + """
, timed AS (
  SELECT guid, domain, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY guid, domain ORDER BY ts, view_id) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY guid, domain ORDER BY ts, view_id) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS start
  FROM views WHERE guid IS NOT NULL AND ts IS NOT NULL
)
, numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY guid, domain ORDER BY ts, start DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM timed
)
, sessions AS (
  SELECT guid, domain, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views
  FROM numbered GROUP BY guid, domain, session
)
"""

SITE_SESSIONS_SQL = SESSIONS_SQL + "SELECT * FROM sessions"


def domain_session_stats(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain", "guid"))
    return N.session_stats(N.sessions(views, gap_minutes * 60))


DOMAIN_SESSION_STATS_SQL = SESSIONS_SQL + """
SELECT domain, count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS single_view_sessions,
       avg(views) AS avg_views, avg(epoch(session_end) - epoch(session_start)) AS avg_seconds
FROM sessions GROUP BY domain
"""


def referer_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.referer_source_mix(load_views(spark, base_dir, ("domain", "referer")))


REFERER_SOURCE_MIX_SQL = VIEWS_SQL + """
SELECT domain, CASE WHEN referer IS NULL THEN 'none' WHEN starts_with(referer, '/') THEN 'internal'
                    ELSE 'external' END AS source, count(*) AS pageviews
FROM views GROUP BY ALL
"""


def hourly_referral_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per domain and hour of day, views from the site's own articles versus
    from outside or with no referer."""
    return N.hourly_referral_flow(load_views(spark, base_dir, ("dt", "domain", "referer")))


HOURLY_REFERRAL_FLOW_SQL = VIEWS_SQL + """
SELECT domain, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE starts_with(referer, '/')) AS internal_views,
       count(*) FILTER (WHERE referer IS NOT NULL AND NOT starts_with(referer, '/')) AS external_views,
       count(*) FILTER (WHERE referer IS NULL) AS direct_views,
       count(*) AS pageviews,
       count(*) FILTER (WHERE starts_with(referer, '/')) * 100 / count(*) AS internal_percentage
FROM views GROUP BY ALL
"""
