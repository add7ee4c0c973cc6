"""Validation of the raw log and the clean view table.

Rows are checked one by one. The first good copy of a view becomes its clean
row, so a view is never lost to a bad copy; every bad row goes to quarantine as
delivered, marked if the view is in the clean table all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import strict_timestamp
from trafficlens.operators.demographics import dwell_per_view, join_current_profiles
from trafficlens.operators.views import VIEW_COLUMNS, distinct_views

CLEAN_COLUMNS = ("view_id", "dt", "domain", "path", "referer", "guid", "category", "loc_id", "received_at")


def rejection_reason(df: DataFrame):
    """Why a raw row is bad, or NULL for a good row (first failing check)."""
    return (F.when(F.col("dt").isNull(), "dt is NULL")
            .when(strict_timestamp("dt").isNull(), "dt is not a yyyy-MM-dd HH:mm:ss time")
            .when(F.col("domain").isNull(), "domain is NULL")
            .when(F.col("path").isNull(), "path is NULL"))


def clean_views(raw: DataFrame) -> DataFrame:
    """One row per view with a good copy: that copy, ``dt`` parsed to a zone-free timestamp."""
    good = raw.filter(rejection_reason(raw).isNull())
    return distinct_views(good, VIEW_COLUMNS, keep_received_at=True).select(
        "view_id", F.col("ts").alias("dt"), "domain", "path", "referer", "guid", "category", "loc_id",
        "received_at")


def quarantined_rows(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Every bad row as delivered, with its ``reason`` and whether its view is in ``clean``."""
    bad = raw.withColumn("reason", rejection_reason(raw)).filter(F.col("reason").isNotNull())
    known = clean.select("view_id", F.lit(True).alias("_known"))
    return bad.join(known, "view_id", "left").withColumn(
        "view_is_clean", F.coalesce("_known", F.lit(False))).drop("_known")


def enriched_views(views: DataFrame, current_profiles: DataFrame, dwell: DataFrame) -> DataFrame:
    """Views with the visitor's current ``age, gender`` (inner: views without a
    profile drop out) and the view's dwell times (left: NULL when none).

    Views without a visitor id are removed before the profile join, and a
    visitor with a large share of the views is split over several tasks there.
    """
    with_times = views.join(dwell_per_view(dwell), "view_id", "left")
    profiled = join_current_profiles(with_times, current_profiles)
    return profiled.select("view_id", "dt", "domain", "category", "path", "referer", "guid", "loc_id",
                           "age", "gender", "tor", "tos", "top")
