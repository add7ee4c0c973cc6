"""Plan checks and invariants of the reports."""

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import acquisition_reports as Q
from trafficlens.plans import audience_reports as A
from trafficlens.plans import content_reports as C
from trafficlens.plans import demographic_reports as D
from trafficlens.plans import navigation_reports as N
from trafficlens.plans import traffic_reports as T

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_site_top_users_has_no_join(spark, sf001):
    assert "Join" not in _plan(A.overlap_top_users(spark, sf001))


@pytest.mark.parametrize("query", [
    T.domain_daily_traffic, T.location_traffic, C.site_top_path_per_top_category, A.site_overlap_matrix,
    N.site_chain_users, N.domain_session_stats, D.age_share, D.site_category_engagement,
    T.category_monthly_trend, Q.screen_traffic, N.hourly_referral_flow,
], ids=lambda q: q.__name__)
def test_reports_run_without_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(T.site_total_users(spark, sf001))
    schema = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "guid" in schema and "path" not in schema and "browser_code" not in schema


def test_location_join_sees_aggregates_only(spark, sf001):
    plan = _plan(T.location_traffic(spark, sf001))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_days_add_up_to_months_and_users_never_exceed_views(spark, odd):
    cal = T.domain_calendar_traffic(spark, odd)
    days = (cal.filter("grain = 'day'").withColumn("month", F.substring("period", 1, 7))
            .groupBy("domain", "month").agg(F.sum("pageviews").alias("d"), F.max("users").alias("du")))
    months = cal.filter("grain = 'month'").select("domain", F.col("period").alias("month"), "pageviews", "users")
    joined = days.join(months, ["domain", "month"])
    assert joined.count() == months.filter(F.col("month").isNotNull()).count()
    assert joined.filter((F.col("d") != F.col("pageviews")) | (F.col("du") > F.col("users"))).count() == 0
    assert cal.filter(F.col("users") > F.col("pageviews")).count() == 0


def test_chain_users_are_those_with_long_runs(spark, odd):
    chains = {r.guid for r in N.site_chain_users(spark, odd).collect()}
    longest = {(r.domain, r.guid): r.longest_run for r in N.longest_chain_per_user(spark, odd).collect()}
    assert chains == {g for (d, g), n in longest.items() if d == "tinsang.example" and n > 5}


def test_sequence_results_do_not_depend_on_input_partitioning(spark, odd):
    from trafficlens.operators import navigation as NO
    from trafficlens.plans.common import load_views
    views = load_views(spark, odd, ("dt", "domain", "path", "referer", "guid"))
    for op in (lambda v: NO.longest_runs(v, ["domain", "guid"]), NO.sessions):
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert sorted(op(views).collect(), key=key) == sorted(op(views.repartition(13)).collect(), key=key)


def test_category_months_add_up_to_domain_months(spark, odd):
    by_category = {(r.domain, r.month): (r.views, r.top_users) for r in
                   T.category_monthly_trend(spark, odd).groupBy("domain", "month")
                   .agg(F.sum("pageviews").alias("views"), F.max("users").alias("top_users")).collect()}
    views = {(r.domain, r.month): r.pageviews for r in T.domain_monthly_pageviews(spark, odd).collect()}
    users = {(r.domain, r.month): r.users for r in T.domain_monthly_users(spark, odd).collect()}
    assert set(by_category) == set(views) == set(users)
    for key, (n, top) in by_category.items():
        assert n == views[key] and top <= users[key]


def test_hourly_referral_flow_adds_up_to_source_mix(spark, odd):
    hours = N.hourly_referral_flow(spark, odd).groupBy("domain").agg(
        F.sum("internal_views").alias("internal"), F.sum("external_views").alias("external"),
        F.sum("direct_views").alias("none"), F.sum("pageviews").alias("total"))
    mix = {(r.domain, r.source): r.pageviews for r in N.referer_source_mix(spark, odd).collect()}
    for r in hours.collect():
        assert r.internal + r.external + r.none == r.total
        for source in ("internal", "external", "none"):
            assert r[source] == mix.get((r.domain, source), 0)
