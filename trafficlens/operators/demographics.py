"""Profiles, dwell times, demographics and engagement.

Views are enriched with the visitor's *current* profile (latest change) and
with the view's dwell times. Reports that only need per-band or per-category
totals aggregate views per visitor first and join the aggregate to the
profiles: the join then sees one row per visitor instead of one per view, and
a crawler with a large share of the log is already a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.bands import segment, share_band

DWELL_COLUMNS = ("tor", "tos", "top")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per ``guid``: the change with the latest ``updated_at``; on a tie
    the largest age, then the largest gender, NULLs losing. The rule is a
    maximum, so it is independent of batch order and of repeated rows."""
    newest = F.max(F.struct("updated_at", "age", "gender")).alias("_p")
    return (profiles.filter(F.col("guid").isNotNull()).groupBy("guid").agg(newest)
            .select("guid", "_p.age", "_p.gender", "_p.updated_at"))


def dwell_per_view(dwell: DataFrame) -> DataFrame:
    """One row per ``view_id`` with ``tor, tos, top``; when a view has differing
    rows, the smallest (tor, tos, top) with NULLs last in each place."""
    key = F.struct(*[x for c in DWELL_COLUMNS for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))])
    return (dwell.groupBy("view_id").agg(F.min(key).alias("_d"))
            .select("view_id", *[F.col(f"_d.{c}").alias(c) for c in DWELL_COLUMNS]))


def with_dwell(views: DataFrame, dwell: DataFrame) -> DataFrame:
    """Views with their dwell times (NULL when a view has none). Both sides
    are grouped by ``view_id``, so the join reuses that partitioning."""
    return views.join(dwell_per_view(dwell), "view_id", "left")


def join_current_profiles(views: DataFrame, current: DataFrame) -> DataFrame:
    """Views with ``age`` and ``gender`` of ``current`` (one row per ``guid``);
    views without a visitor id or a profile drop out.

    Adaptive execution splits a crawler's views over several tasks only where
    both sides of the join come straight from a shuffle. A grouping by ``guid``
    would spare the profiles theirs, so the join has a second, implied key: it
    moves one row per visitor once more and keeps the log's hot keys splittable.
    """
    keyed = current.select("guid", "age", "gender", F.length("guid").alias("_length"))
    return (views.filter(F.col("guid").isNotNull()).withColumn("_length", F.length("guid"))
            .join(keyed, ["guid", "_length"], "inner").drop("_length"))


def with_profiles(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Views with the visitor's current ``age`` and ``gender``; views without
    a visitor id or a profile drop out."""
    return join_current_profiles(views, current_profiles(profiles))


def _visitor_totals(views: DataFrame, profiles: DataFrame | None, by: Sequence[str] = (),
                    sums: Sequence[str] = ()) -> DataFrame:
    """Per (guid, *by): view count and sums/counts of ``sums``, with the
    visitor's current profile attached. Without ``profiles`` the views carry
    ``age`` and ``gender`` themselves, as the enriched log does."""
    aggs = [F.count(F.lit(1)).alias("_views")]
    for c in sums:
        aggs += [F.sum(c).alias(f"_sum_{c}"), F.count(c).alias(f"_cnt_{c}")]
    known = views.filter(F.col("guid").isNotNull())
    if profiles is None:
        return known.groupBy("guid", "age", "gender", *by).agg(*aggs)
    per_visitor = known.groupBy("guid", *by).agg(*aggs)
    current = current_profiles(profiles).select("guid", "age", "gender")
    return per_visitor.join(current, "guid", "inner")


def _with_shares(df: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    return (df.withColumn("pageviews_percentage",
                          F.col("pageviews") / F.sum("pageviews").over(everything) * 100)
              .withColumn("users_percentage", F.col("users") / F.sum("users").over(everything) * 100))


def audience_share(views: DataFrame, profiles: DataFrame | None, by: str = "age_range") -> DataFrame:
    """Views and visitors per age band (``by='age_range'``) or stored gender
    (``by='gender'``), each with its percentage of the total. The user share
    divides by the sum of per-group visitors, so shares add up to 100."""
    totals = _visitor_totals(views, profiles)
    key = share_band(F.col("age")) if by == "age_range" else F.col(by)
    grouped = totals.groupBy(key.alias(by)).agg(
        F.sum("_views").alias("pageviews"), F.count(F.lit(1)).alias("users"))
    return _with_shares(grouped)


def band_dwell_averages(views_with_dwell: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per age band: views and mean time on page and on site, over views where
    the time is known."""
    totals = _visitor_totals(views_with_dwell, profiles, sums=["top", "tos"])
    grouped = totals.groupBy(share_band(F.col("age")).alias("age_range")).agg(
        F.sum("_views").alias("pageviews"),
        (F.sum("_sum_top") / F.sum("_cnt_top")).alias("avg_top"),
        (F.sum("_sum_tos") / F.sum("_cnt_tos")).alias("avg_tos"))
    return grouped


def category_engagement(views_with_dwell: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Per category of profiled views: views, visitors and summed dwell times."""
    totals = _visitor_totals(views_with_dwell, profiles, by=["category"], sums=DWELL_COLUMNS)
    return totals.groupBy("category").agg(
        F.sum("_views").alias("pageviews"), F.count(F.lit(1)).alias("users"),
        F.sum("_sum_tos").alias("tos"), F.sum("_sum_tor").alias("tor"), F.sum("_sum_top").alias("top"))


def segment_mix(views: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Share of each category's profiled views per '<gender>_<band>' segment
    (NULL when gender is NULL); NULL categories are left out."""
    totals = _visitor_totals(views.filter(F.col("category").isNotNull()), profiles, by=["category"])
    counts = totals.groupBy("category", segment(F.col("gender"), F.col("age")).alias("age_gender_category")) \
        .agg(F.sum("_views").alias("_n"))
    per_category = Window.partitionBy("category")
    return counts.select("category", "age_gender_category",
                         (F.col("_n") * 100 / F.sum("_n").over(per_category)).alias("percentage"))


def segment_pivot(mix: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """``segment_mix`` with one column per segment, missing cells 0. Stored
    genders that differ only in case or outer blanks share a lower-case column,
    since column names ignore case. Without ``segments`` Spark first finds the
    distinct segments (a small job over the aggregated mix); a NULL segment
    becomes a column named 'null'."""
    label = F.regexp_replace(F.lower(F.trim("age_gender_category")), r"\s+_", "_")
    grouped = mix.withColumn("_segment", label).groupBy("category")
    pivoted = (grouped.pivot("_segment", [s.lower() for s in segments]) if segments is not None
               else grouped.pivot("_segment"))
    return pivoted.agg(F.sum("percentage")).na.fill(0.0)


def category_dwell_averages(views_with_dwell: DataFrame) -> DataFrame:
    """Per domain and category: views and mean of each dwell time where known."""
    return views_with_dwell.groupBy("domain", "category").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.avg("tor").alias("avg_tor"), F.avg("tos").alias("avg_tos"), F.avg("top").alias("avg_top"))
