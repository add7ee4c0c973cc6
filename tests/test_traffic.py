import pytest

from trafficlens.plans import traffic_reports as R
from tests.oracle import assert_same

CASES = [
    (R.domain_daily_traffic, R.DOMAIN_DAILY_TRAFFIC_SQL),
    (R.domain_daily_pageviews, R.DOMAIN_DAILY_PAGEVIEWS_SQL),
    (R.domain_daily_users, R.DOMAIN_DAILY_USERS_SQL),
    (R.domain_monthly_pageviews, R.DOMAIN_MONTHLY_PAGEVIEWS_SQL),
    (R.domain_monthly_users, R.DOMAIN_MONTHLY_USERS_SQL),
    (R.domain_calendar_traffic, R.DOMAIN_CALENDAR_TRAFFIC_SQL),
    (R.domain_hour_weekday_traffic, R.DOMAIN_HOUR_WEEKDAY_TRAFFIC_SQL),
    (R.location_traffic, R.LOCATION_TRAFFIC_SQL),
    (R.location_monthly_users, R.LOCATION_MONTHLY_USERS_SQL),
    (R.category_monthly_trend, R.CATEGORY_MONTHLY_TREND_SQL),
    (R.site_total_pageviews, R.SITE_TOTAL_PAGEVIEWS_SQL),
    (R.site_total_users, R.SITE_TOTAL_USERS_SQL),
    (R.site_hourly_pageviews, R.SITE_HOURLY_PAGEVIEWS_SQL),
    (R.site_hourly_users, R.SITE_HOURLY_USERS_SQL),
    (R.site_weekday_pageviews, R.SITE_WEEKDAY_PAGEVIEWS_SQL),
    (R.site_weekday_users, R.SITE_WEEKDAY_USERS_SQL),
    (R.site_monthly_pageviews, R.SITE_MONTHLY_PAGEVIEWS_SQL),
    (R.site_monthly_users, R.SITE_MONTHLY_USERS_SQL),
    (R.domain_size_tiers, R.DOMAIN_SIZE_TIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)
