import os
import tempfile

from pyspark.sql import functions as F

from trafficlens.operators.ingest import rejection_reason
from trafficlens.plans import tables as J
from trafficlens.plans.common import VIEWS_SQL
from trafficlens.plans.demographic_reports import PROFILE_SQL
from tests.oracle import assert_same, duckdb_rows


def test_ingest_keeps_every_good_view_and_every_bad_row(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    clean = J.ingest_page_views(spark, odd, out)
    good_rows = VIEWS_SQL.replace("FROM page_views", """FROM (SELECT * FROM page_views WHERE length(dt) = 19
        AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND domain IS NOT NULL AND path IS NOT NULL)""")
    assert_same(clean, odd, good_rows + """
        SELECT view_id, ts AS dt, domain, path, referer, guid, category, loc_id, received_at FROM views""")
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    raw = spark.read.parquet(os.path.join(odd, "page_views.parquet"))
    bad = raw.filter(rejection_reason(raw).isNotNull())
    assert quarantine.count() == bad.count()
    lost = quarantine.filter("NOT view_is_clean").select("view_id").distinct()
    assert clean.count() + lost.count() == raw.select("view_id").distinct().count()
    assert clean.join(lost, "view_id").count() == 0
    # Running again into the same folder gives the same table.
    first = sorted(clean.collect())
    again = J.ingest_page_views(spark, odd, out)
    assert sorted(again.collect()) == first


def test_weekday_labels_agree_with_ingest(spark, sf001):
    from trafficlens.plans.cohort_reports import weekday_names
    out = tempfile.mkdtemp(prefix="ingest-")
    J.ingest_page_views(spark, sf001, out)
    rejected_dt = (spark.read.parquet(os.path.join(out, "quarantine"))
                   .filter(F.col("reason").startswith("dt")).select("view_id").distinct())
    invalid = weekday_names(spark, sf001).filter(F.col("weekday_name") == "Invalid Date Format").select("view_id")
    assert sorted(invalid.collect()) == sorted(rejected_dt.collect())


def test_enriched_log_matches_sql(spark, odd):
    enriched = J.enrich_page_views(spark, odd, tempfile.mkdtemp(prefix="enriched-") + "/t")
    assert_same(enriched, odd, VIEWS_SQL + PROFILE_SQL + """
        SELECT e.view_id, e.dt, e.domain, e.category, e.path, e.referer, e.guid, e.loc_id, e.age, e.gender,
               d.tor, d.tos, d.top
        FROM ev e LEFT JOIN dw d ON e.view_id = d.view_id""")


def test_profile_merge_is_idempotent_and_order_free(spark, odd):
    profiles = spark.read.parquet(os.path.join(odd, "profiles.parquet"))
    a, b = profiles.randomSplit([0.5, 0.5], seed=3)
    t1 = tempfile.mkdtemp(prefix="profiles-")
    J.merge_profile_batch(spark, t1, a)
    J.merge_profile_batch(spark, t1, b)
    r1 = J.merge_profile_batch(spark, t1, b)
    t2 = tempfile.mkdtemp(prefix="profiles-")
    J.merge_profile_batch(spark, t2, b)
    r2 = J.merge_profile_batch(spark, t2, a)
    assert sorted(r1.collect()) == sorted(r2.collect())
    _, rows = duckdb_rows(odd, """SELECT guid, age, gender, updated_at FROM profiles
        QUALIFY row_number() OVER (PARTITION BY guid ORDER BY updated_at DESC, age DESC NULLS LAST,
                                   gender DESC NULLS LAST) = 1""")
    assert sorted((r.guid, r.age, r.gender, r.updated_at) for r in r1.collect()) == sorted(rows)


def test_reports_over_clean_log_push_site_filter(spark, sf001):
    from trafficlens.operators import traffic as T
    from trafficlens.operators.views import site_views
    from trafficlens.plans.common import load_clean_views, load_views
    out = tempfile.mkdtemp(prefix="ingest-")
    J.ingest_page_views(spark, sf001, out)
    clean = load_clean_views(spark, os.path.join(out, "clean"))
    site = site_views(clean, "tinsang.example")
    plan = site._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(domain), EqualTo(domain,tinsang.example)]" in plan
    got = sorted(T.traffic(site, ["date"]).collect())
    raw = site_views(load_views(spark, sf001, ("dt", "domain", "guid")), "tinsang.example")
    exp = sorted(T.traffic(raw.filter(F.col("ts").isNotNull()), ["date"]).collect())
    assert got == exp
