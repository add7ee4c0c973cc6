import pytest

from trafficlens.plans import audience_reports as AR
from trafficlens.plans import content_reports as CR
from trafficlens.plans import demographic_reports as DR
from trafficlens.plans import jobs as J
from trafficlens.plans import navigation_reports as NR
from trafficlens.plans import traffic_reports as TR
from tests.oracle import assert_same, normalise


def _report(df, name):
    return {(r.key, r.measure): r.value for r in df.filter(df.report == name).collect()}


def _as_text(v):
    return "NULL" if v is None else str(v)


def test_single_site_job_agrees_with_reports(spark, sf001):
    out = J.single_site_report_job(spark, sf001)
    names = {r.report for r in out.select("report").distinct().collect()}
    assert len(names) == 9
    total = TR.site_total_pageviews(spark, sf001).first().pageviews
    assert _report(out, "site_total_pageviews") == {("", "pageviews"): str(total)}
    hourly = {(_as_text(r.hour_of_day), "users"): str(r.users) for r in TR.site_hourly_users(spark, sf001).collect()}
    assert _report(out, "site_hourly_users") == hourly
    best = {(f"{r.category} | {r.path}", m): str(getattr(r, m))
            for r in CR.site_top_path_per_top_category(spark, sf001).collect() for m in ("users", "pageviews")}
    assert _report(out, "site_top_path_per_top_category") == best


def test_overlap_and_chain_job_agrees_with_reports(spark, sf001):
    out = J.overlap_and_chain_job(spark, sf001)
    users = AR.overlap_user_count(spark, sf001).first().users
    assert _report(out, "overlap_user_count") == {("", "users"): str(users)}
    chains = {(_as_text(r.guid), "chain") for r in NR.site_chain_users(spark, sf001).collect()}
    assert set(_report(out, "site_chain_users")) == chains
    seq = NR.site_next_referer(spark, sf001)
    assert out.filter("report = 'site_next_referer' AND measure = 'row_num'").count() == seq.count()


def test_other_jobs_run(spark, sf001):
    ranking = J.category_path_ranking_job(spark, sf001)
    assert ranking.filter("report = 'top_categories_by_path_readers'").count() == 10
    averages = {r.measure: float(r.value) for r in J.site_averages_job(spark, sf001).collect()}
    assert averages["avg_pages"] == pytest.approx(AR.site_avg_pages_per_user(spark, sf001).first().avg_pages)
    tiers = J.calendar_ranking_tier_job(spark, sf001)
    assert tiers.filter("report = 'domain_size_tiers'").count() == 3 * TR.domain_size_tiers(spark, sf001).count()
    demo = J.site_engagement_demographics_job(spark, sf001)
    engagement = DR.site_category_engagement(spark, sf001)
    assert demo.filter("report = 'site_category_engagement'").count() == 5 * engagement.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_from_the_stored_enriched_log(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    assert_same(J.enriched_log_reports_job(spark, base, out_dir=str(tmp_path)), base, J.ENRICHED_LOG_REPORTS_SQL)
    for name, report in (("category_engagement", DR.site_category_engagement), ("segment_mix", DR.site_category_segment_mix),
                         ("segment_pivot", DR.site_category_segment_pivot)):
        written, expected = spark.read.parquet(str(tmp_path / name)), report(spark, base)
        rows = lambda df: sorted(tuple(normalise(v) for v in r) for r in df.fillna("NULL").collect())
        assert written.columns == expected.columns and rows(written) == rows(expected)
