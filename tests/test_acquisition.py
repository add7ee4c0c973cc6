import pytest

from trafficlens.plans import acquisition_reports as R
from tests.oracle import assert_same

CASES = [
    (R.campaign_traffic, R.CAMPAIGN_TRAFFIC_SQL),
    (R.referer_host_traffic, R.REFERER_HOST_TRAFFIC_SQL),
    (R.device_traffic, R.DEVICE_TRAFFIC_SQL),
    (R.screen_traffic, R.SCREEN_TRAFFIC_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_referer_hosts(spark):
    from trafficlens.operators.acquisition import referer_host_traffic
    # Made-up referers for the test.
    rows = [(1, "a", "u1", "https://Search.example/?q=x"), (2, "a", "u2", "http://user@mail.example:8080/r"),
            (3, "a", "u1", "/internal"), (4, "a", "u3", None), (5, "a", "u3", "not a url")]
    views = spark.createDataFrame(rows, "view_id long, domain string, guid string, referer string")
    got = {(r.referer_host, r.pageviews) for r in referer_host_traffic(views).collect()}
    assert got == {("search.example", 1), ("mail.example", 1), (None, 1)}


def test_screen_classes(spark):
    from trafficlens.operators.acquisition import screen_traffic
    rows = [(1, "a", "u1", "412x915"), (2, "a", "u2", "599x900"), (3, "a", "u1", "600x960"),
            (4, "a", "u3", "1023x768"), (5, "a", "u3", "1024x768"), (6, "a", "u4", "2560x1440"),
            (7, "a", "u4", None), (8, "a", None, "wide"), (9, "a", "u5", " 800x600"), (10, "b", "u1", "360x800")]
    views = spark.createDataFrame(rows, "view_id long, domain string, guid string, screen string")
    got = {(r.domain, r.screen_class): (r.pageviews, r.users, round(r.pageviews_percentage, 6))
           for r in screen_traffic(views).collect()}
    assert got == {("a", "phone"): (2, 2, round(200 / 9, 6)), ("a", "tablet"): (2, 2, round(200 / 9, 6)),
                   ("a", "desktop"): (2, 2, round(200 / 9, 6)), ("a", None): (1, 1, round(100 / 9, 6)),
                   ("a", "unknown"): (2, 1, round(200 / 9, 6)), ("b", "phone"): (1, 1, 100.0)}
