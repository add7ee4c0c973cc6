"""Multi-report jobs.

Each job computes the narrowed, de-duplicated views it needs once, writes them
to the shared folder (which also cuts lineage, so a lost executor re-reads
files rather than re-running the collapse), and runs all its reports from that
copy. A job returns its reports as one long table,
``report, key, measure, value``: ``key`` joins the report's key values with
' | ' (NULL shown as 'NULL') and ``value`` is the measure as text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators import audience as A
from trafficlens.operators import content as C
from trafficlens.operators import demographics as D
from trafficlens.operators import navigation as N
from trafficlens.operators import traffic as T
from trafficlens.operators.views import site_views
from trafficlens.plans.common import DEFAULT_SITE, DEFAULT_SITE_PAIR, load_views
from trafficlens.plans.demographic_reports import AGE_SHARE_SQL, GENDER_SHARE_SQL
from trafficlens.plans.tables import enrich_page_views
from trafficlens.session import new_table_path, stage
from trafficlens.sources.sinks import write_table
from trafficlens.sources.tables import read_dwell_times, read_locations, read_profiles


def report_rows(report: str, df: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """One report in the long layout."""
    names = list(df.columns)
    measures = list(measures) if measures is not None else [c for c in names if c not in keys]
    # Columns are addressed by position: pivoted segment names can differ
    # only in case, which name resolution would find ambiguous.
    df = df.toDF(*[f"_c{i}" for i in range(len(names))])
    pos = {n: f"_c{i}" for i, n in reversed(list(enumerate(names)))}
    key = (F.concat_ws(" | ", *[F.coalesce(F.col(pos[k]).cast("string"), F.lit("NULL")) for k in keys])
           if keys else F.lit(""))
    measure_cols = [(n, f"_c{i}") for i, n in enumerate(names) if n in measures and n not in keys]
    cells = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(c).cast("string").alias("value"))
                      for n, c in measure_cols])
    return df.select(F.lit(report).alias("report"), key.alias("key"), F.explode(cells).alias("_c")) \
        .select("report", "key", "_c.measure", "_c.value")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranked(df: DataFrame, score: str, keys: Sequence[str]) -> DataFrame:
    """Number the rows of a small top-k result 1, 2, ... in ranking order."""
    order = [F.col(score).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def category_path_ranking_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top categories by summed per-path readers and top (category, path)
    pairs by readers, over all sites. Both rank the same per-pair reader
    counts, which are staged once."""
    readers = stage(C.path_readers(load_views(spark, base_dir, ("category", "path", "guid"))),
                    spark, "path_readers")
    cats = C.top_k(readers.groupBy("category").agg(F.sum("users").alias("total_users")),
                   "total_users", ["category"], k)
    pairs = C.top_k(readers, "users", ["category", "path"], k)
    return _union([
        report_rows("top_categories_by_path_readers", _ranked(cats, "total_users", ["category"]),
                    ["rank", "category"], ["total_users"]),
        report_rows("top_category_paths_by_users", _ranked(pairs, "users", ["category", "path"]),
                    ["rank", "category", "path"], ["users"]),
    ])


def single_site_report_job(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                           k: int = 10, max_views: int = 30, more_than: int = 10) -> DataFrame:
    """Nine reports on one site: total views and visitors, views and visitors
    per hour, the top path, low-traffic paths, views of heavy visitors, top
    categories and the top paths of those categories."""
    views = stage(site_views(load_views(spark, base_dir, ("dt", "domain", "category", "path", "guid")), site),
                  spark, "site_views")
    return _union([
        report_rows("site_total_pageviews", T.traffic(views, [], ["pageviews"]), []),
        report_rows("site_total_users", T.total_visitors(views), []),
        report_rows("site_hourly_pageviews", T.traffic(views, ["hour_of_day"], ["pageviews"]), ["hour_of_day"]),
        report_rows("site_hourly_users", T.traffic(views, ["hour_of_day"], ["users"]), ["hour_of_day"]),
        report_rows("site_top_path", C.top_path(views), ["path"]),
        report_rows("site_low_traffic_paths", C.low_traffic_paths(views, max_views), ["path"]),
        report_rows("site_heavy_user_pageviews", A.heavy_user_pageviews(views, more_than), []),
        report_rows("site_top_categories_by_users", C.top_content(views, "category", "users", k), ["category"]),
        report_rows("site_top_path_per_top_category", C.top_path_per_category(views, k),
                    ["category", "path"], ["users", "pageviews"]),
    ])


def overlap_and_chain_job(spark: SparkSession, base_dir: str, site_a: str = DEFAULT_SITE_PAIR[0],
                          site_b: str = DEFAULT_SITE_PAIR[1], k: int = 10, more_than: int = 5) -> DataFrame:
    """Visitors shared by two sites, their top shared visitors, every view of
    the first site with its next referer, and its visitors with long chains."""
    views = load_views(spark, base_dir, ("dt", "domain", "path", "referer", "guid"))
    views = stage(views.filter(F.col("domain").isin(site_a, site_b)), spark, "pair_views")
    first = site_views(views, site_a)
    sequence = N.sequence_views(first).select("view_id", "guid", "dt", "referer", "path", "row_num", "next_referer")
    return _union([
        report_rows("overlap_user_count", A.overlap_count(views, [site_a, site_b]), []),
        report_rows("overlap_top_users", A.top_overlap_users(views, site_a, site_b, k), ["guid"]),
        report_rows("site_next_referer", sequence, ["view_id"]),
        report_rows("site_chain_users", N.chain_users(first, more_than).withColumn("chain", F.lit(True)),
                    ["guid"], ["chain"]),
    ])


def enriched_log_reports_job(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE,
                             segments: Sequence[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the enriched log once and run the demographic reports from it alone.

    Under ``out_dir`` it writes ``enriched_log``, and for ``site`` the tables ``category_engagement``,
    ``segment_mix`` and ``segment_pivot`` (for the given ``segments`` or all). Returns views and
    visitors per age band and per stored gender over all sites.
    """
    out_dir = out_dir or new_table_path(spark, "enriched_reports")
    log = enrich_page_views(spark, base_dir, os.path.join(out_dir, "enriched_log"))
    of_site = site_views(log, site)
    write_table(D.category_engagement(of_site, None), os.path.join(out_dir, "category_engagement"))
    mix_path = os.path.join(out_dir, "segment_mix")
    write_table(D.segment_mix(of_site, None), mix_path)
    write_table(D.segment_pivot(spark.read.parquet(mix_path), segments), os.path.join(out_dir, "segment_pivot"))
    return _union([D.audience_share(log, None, by).select(F.lit(name).alias("report"), F.col(by).alias("group_value"), "pageviews",
                                                          "users", "pageviews_percentage", "users_percentage")
                   for name, by in (("age", "age_range"), ("gender", "gender"))])


ENRICHED_LOG_REPORTS_SQL = f"""
SELECT 'age' AS report, age_range AS group_value, pageviews, users, pageviews_percentage, users_percentage FROM ({AGE_SHARE_SQL})
UNION ALL SELECT 'gender', gender, pageviews, users, pageviews_percentage, users_percentage FROM ({GENDER_SHARE_SQL})
"""


def site_averages_job(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Views per visitor and distinct readers per path of one site."""
    views = stage(site_views(load_views(spark, base_dir, ("domain", "path", "guid")), site), spark, "site_views")
    return _union([
        report_rows("site_avg_pages_per_user", A.avg_pages_per_user(views), []),
        report_rows("site_avg_users_per_path", A.avg_users_per_path(views), []),
    ])


def calendar_ranking_tier_job(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE, k: int = 10,
                              start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Weekday and monthly traffic of one site; traffic by location, top
    categories and paths, and domain size tiers over all sites."""
    views = stage(load_views(spark, base_dir, ("dt", "domain", "category", "path", "guid", "loc_id")),
                  spark, "views")
    site_only = site_views(views, site)
    return _union([
        report_rows("site_weekday_traffic", T.traffic(site_only, ["day_of_week"]), ["day_of_week"]),
        report_rows("site_monthly_traffic", T.traffic(site_only, ["month"]), ["month"]),
        report_rows("location_traffic", T.location_traffic(views, read_locations(spark, base_dir)),
                    ["loc_id", "location"]),
        report_rows("top_categories_by_users", C.top_content(views, "category", "users", k), ["category"]),
        report_rows("top_categories_by_pageviews", C.top_content(views, "category", "pageviews", k), ["category"]),
        report_rows("top_paths_by_users", C.top_content(views, "path", "users", k), ["path"]),
        report_rows("top_paths_by_pageviews", C.top_content(views, "path", "pageviews", k), ["path"]),
        report_rows("domain_size_tiers", T.domain_tiers(views, start, end), ["domain"]),
    ])


def site_engagement_demographics_job(spark: SparkSession, base_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """For one site's categories: views, visitors and dwell sums; the share of
    views per gender and age segment; and that share pivoted."""
    views = site_views(load_views(spark, base_dir, ("domain", "category", "guid")), site)
    views = stage(D.with_dwell(views, read_dwell_times(spark, base_dir)), spark, "site_views_dwell")
    profiles = read_profiles(spark, base_dir)
    mix = D.segment_mix(views, profiles)
    pivot = D.segment_pivot(mix)
    return _union([
        report_rows("site_category_engagement", D.category_engagement(views, profiles), ["category"]),
        report_rows("site_category_segment_mix", mix, ["category", "age_gender_category"]),
        report_rows("site_category_segment_pivot", pivot, ["category"]),
    ])
