import math

import duckdb
import pytest

from trafficlens.operators.approx import approx_top_paths
from trafficlens.plans import cohort_reports as R
from trafficlens.plans.common import VIEWS_SQL
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (R.rolling_7day_users, R.ROLLING_7DAY_USERS_SQL),
    (R.monthly_retention, R.MONTHLY_RETENTION_SQL),
    (R.new_vs_returning_users_monthly, R.NEW_VS_RETURNING_USERS_MONTHLY_SQL),
    (R.weekday_names, R.WEEKDAY_NAMES_SQL),
    (R.data_quality_summary, R.DATA_QUALITY_SUMMARY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_approx_daily_users_within_bounds(spark, sf001):
    got = {(r.domain, r.date): r.users for r in R.approx_domain_daily_users(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, VIEWS_SQL + """
        SELECT domain, strftime(ts, '%Y-%m-%d'), count(DISTINCT guid) FROM views GROUP BY ALL""")
    exact = {(d, t): n for d, t, n in rows}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= allowed and (n != 0 or got[key] == 0)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = R.approx_category_dwell_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW page_views AS SELECT * FROM '{sf001}/page_views.parquet'")
    con.execute(f"CREATE VIEW dwell_times AS SELECT * FROM '{sf001}/dwell_times.parquet'")
    rows = con.sql(VIEWS_SQL + """
        , dw AS (SELECT view_id, tor, tos, top FROM dwell_times QUALIFY row_number() OVER
                 (PARTITION BY view_id ORDER BY tor NULLS LAST, tos NULLS LAST, top NULLS LAST) = 1)
        SELECT v.domain, v.category, list(d.top ORDER BY d.top) FROM views v JOIN dw d USING (view_id)
        WHERE d.top IS NOT NULL GROUP BY ALL""").fetchall()
    values = {(d, c): v for d, c, v in rows}
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.domain, r.category)]
        n = len(vals)
        assert r.timed_views == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, r.top_p50), (0.9, r.top_p90)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < est) + 1
            hi = sum(1 for x in vals if x <= est)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_paths_is_exact_here(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = [(r.path, r.pageviews) for r in R.approx_top_paths(spark, base).collect()]
    _, exact = duckdb_rows(base, VIEWS_SQL + """SELECT path, count(*) n FROM views GROUP BY path
                                                ORDER BY n DESC, path LIMIT 10""")
    assert got == [tuple(r) for r in exact]


def test_a_small_sketch_finds_the_frequent_paths(spark):
    """Made-up views: a few frequent paths among very many rare ones."""
    views = spark.range(40_000).selectExpr(
        "CASE WHEN id % 4 = 0 THEN concat('/often', id % 16) WHEN id % 97 = 1 THEN '/some' ELSE concat('/rare', id) END AS path")
    got = [(r.path, r.pageviews) for r in approx_top_paths(views, k=5, tracked=1000).collect()]
    assert got == [("/often0", 2500), ("/often12", 2500), ("/often4", 2500), ("/often8", 2500),
                   ("/some", sum(i % 97 == 1 and i % 4 > 0 for i in range(40_000)))]
