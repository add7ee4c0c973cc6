import pytest

from trafficlens.plans import audience_reports as A
from trafficlens.plans import content_reports as C
from tests.oracle import assert_same

CASES = [
    (C.top_categories_by_path_readers, C.TOP_CATEGORIES_BY_PATH_READERS_SQL),
    (C.top_category_paths_by_users, C.TOP_CATEGORY_PATHS_BY_USERS_SQL),
    (C.site_top_path, C.SITE_TOP_PATH_SQL),
    (C.site_low_traffic_paths, C.SITE_LOW_TRAFFIC_PATHS_SQL),
    (C.site_top_categories_by_users, C.SITE_TOP_CATEGORIES_BY_USERS_SQL),
    (C.site_top_path_per_top_category, C.SITE_TOP_PATH_PER_TOP_CATEGORY_SQL),
    (C.top_categories_by_users, C.TOP_CATEGORIES_BY_USERS_SQL),
    (C.top_categories_by_pageviews, C.TOP_CATEGORIES_BY_PAGEVIEWS_SQL),
    (C.top_paths_by_users, C.TOP_PATHS_BY_USERS_SQL),
    (C.top_paths_by_pageviews, C.TOP_PATHS_BY_PAGEVIEWS_SQL),
    (C.top_paths_per_domain, C.TOP_PATHS_PER_DOMAIN_SQL),
    (C.top_categories_per_domain_by_users, C.TOP_CATEGORIES_PER_DOMAIN_BY_USERS_SQL),
    (A.site_heavy_user_pageviews, A.SITE_HEAVY_USER_PAGEVIEWS_SQL),
    (A.site_avg_pages_per_user, A.SITE_AVG_PAGES_PER_USER_SQL),
    (A.site_avg_users_per_path, A.SITE_AVG_USERS_PER_PATH_SQL),
    (A.overlap_user_count, A.OVERLAP_USER_COUNT_SQL),
    (A.overlap_top_users, A.OVERLAP_TOP_USERS_SQL),
    (A.site_overlap_matrix, A.SITE_OVERLAP_MATRIX_SQL),
    (A.top_visitors_by_views, A.TOP_VISITORS_BY_VIEWS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_overlap_sum_score_counts_views(spark, sf001):
    from tests.oracle import duckdb_rows
    got = {r.guid: r.total_pageviews for r in A.overlap_top_users(spark, sf001, score="sum", k=1000).collect()}
    _, rows = duckdb_rows(sf001, A.VIEWS_SQL + """
      SELECT guid, count(*) FILTER (WHERE domain='tinsang.example') + count(*) FILTER (WHERE domain='vnbeat.example')
      FROM views WHERE guid IS NOT NULL GROUP BY guid
      HAVING count(*) FILTER (WHERE domain='tinsang.example') > 0 AND count(*) FILTER (WHERE domain='vnbeat.example') > 0""")
    assert got == {g: n for g, n in rows}
