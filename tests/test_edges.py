"""Empty input and both sides of every threshold, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.time import strict_timestamp
from trafficlens.operators import audience as A
from trafficlens.operators import content as C
from trafficlens.operators import navigation as N
from trafficlens.operators import traffic as T
from trafficlens.plans import audience_reports as AR
from trafficlens.plans import content_reports as CR
from trafficlens.plans import navigation_reports as NR
from trafficlens.plans import traffic_reports as TR

NO_SITE = "nosuch.example"


def _views(spark, rows):
    df = spark.createDataFrame(rows, "view_id long, dt string, domain string, guid string, category string, path string")
    return df.withColumn("ts", strict_timestamp("dt"))


@pytest.mark.parametrize("query,expected", [
    (TR.site_total_pageviews, [(0,)]),
    (TR.site_total_users, [(0,)]),
    (TR.site_hourly_pageviews, []),
    (TR.site_monthly_users, []),
    (CR.site_top_path, []),
    (CR.site_low_traffic_paths, []),
    (CR.site_top_path_per_top_category, []),
    (AR.site_heavy_user_pageviews, [(None,)]),
    (AR.site_avg_pages_per_user, [(None,)]),
    (AR.site_avg_users_per_path, [(None,)]),
    (NR.site_next_referer, []),
    (NR.site_chain_users, []),
], ids=lambda x: getattr(x, "__name__", "expected"))
def test_site_without_views(spark, sf0001, query, expected):
    assert [tuple(r) for r in query(spark, sf0001, site=NO_SITE).collect()] == expected


def test_overlap_with_a_site_without_views(spark, sf0001):
    assert AR.overlap_user_count(spark, sf0001, sites=["tinsang.example", NO_SITE]).first().users == 0
    assert AR.overlap_top_users(spark, sf0001, site_b=NO_SITE).count() == 0


def test_heavy_reader_threshold(spark):
    # Made-up views: u10 has exactly 10 views, u11 has 11, NULL visitors 12.
    rows = [(i, "2023-01-01 00:00:00", "a", "u10", "c", "/x") for i in range(10)]
    rows += [(100 + i, "2023-01-01 00:00:00", "a", "u11", "c", "/x") for i in range(11)]
    rows += [(200 + i, "2023-01-01 00:00:00", "a", None, "c", "/x") for i in range(12)]
    views = _views(spark, rows)
    assert A.heavy_user_pageviews(views, 10).first().total_pageviews == 23
    assert A.avg_pages_per_user(views).first().avg_pages == pytest.approx(11.0)
    assert T.total_visitors(views).first().users == 3


def test_low_traffic_keeps_the_bound(spark):
    rows = [(i, None, "a", "u", "c", "/thirty") for i in range(30)]
    rows += [(100 + i, None, "a", "u", "c", "/thirty-one") for i in range(31)]
    got = {r.path: r.pageviews for r in C.low_traffic_paths(_views(spark, rows), 30).collect()}
    assert got == {"/thirty": 30}


def test_domain_tier_bounds_and_end_day(spark):
    # Ten days from 2023-01-01 to 2023-01-10: 'lo' averages exactly 1 view a day, 'mid' exactly 2,
    # 'hi' 2.1; views on the end day count only with include_end_day.
    rows, i = [], 0
    for domain, per_day in (("lo", 1), ("mid", 2), ("hi", 2)):
        for day in range(1, 11):
            n = per_day + (1 if domain == "hi" and day == 1 else 0)
            for _ in range(n):
                rows.append((i, f"2023-01-{day:02d} 12:00:00" if day < 10 else "2023-01-09 23:59:59", domain, "u", "c", "/p"))
                i += 1
    rows.append((i, "2023-01-10 00:00:00", "lo", "u", "c", "/p"))
    views = _views(spark, rows)
    got = {r.domain: (r.sum_views, r.avg_views, r.domain_category)
           for r in T.domain_tiers(views, "2023-01-01", "2023-01-10", medium=1, big=2).collect()}
    assert got == {"lo": (10, 1.0, "medium_domain"), "mid": (20, 2.0, "medium_domain"),
                   "hi": (21, 2.1, "big_domain")}
    with_end = {r.domain: r.sum_views for r in
                T.domain_tiers(views, "2023-01-01", "2023-01-10", 1, 2, include_end_day=True).collect()}
    assert with_end["lo"] == 11


def test_users_ignore_null_visitors_but_groups_stay(spark):
    rows = [(1, "2023-03-01 10:00:00", "a", None, "c", "/x"), (2, "bad", "a", None, "c", "/x")]
    got = {(r.date, r.pageviews, r.users) for r in T.traffic(_views(spark, rows), ["date"]).collect()}
    assert got == {("2023-03-01", 1, 0), (None, 1, 0)}


def test_sessions_gap_bound(spark):
    base = dt.datetime(2023, 6, 1, 10, 0, 0)
    rows = [(1, "g", base, "/a", None), (2, "g", base + dt.timedelta(minutes=30), "/b", None),
            (3, "g", base + dt.timedelta(minutes=60, seconds=1), "/c", None)]
    views = spark.createDataFrame(rows, "view_id long, guid string, ts timestamp_ntz, path string, referer string") \
        .withColumn("domain", F.lit("a"))
    got = sorted((r.session_start, r.views) for r in N.sessions(views).collect())
    assert [v for _, v in got] == [2, 1]
