"""Data-quality reports on the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import INVALID_DATE_TEXT, full_weekday, strict_timestamp

QUALITY_CHECKS = ("rows", "redelivered_rows", "invalid_dt", "null_guid", "unmapped_loc", "late_rows")


def weekday_names(views: DataFrame) -> DataFrame:
    """``view_id, dt, weekday_name``: the full English weekday of a readable
    time, else the fixed text 'Invalid Date Format'."""
    return views.select("view_id", "dt",
                        F.coalesce(full_weekday(F.col("ts")), F.lit(INVALID_DATE_TEXT)).alias("weekday_name"))


def quality_summary(raw: DataFrame, locations: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Counts of the log's known faults, one row per check.

    ``raw`` holds the rows as delivered. Copies of a view can differ; a view has
    a fault when any of its copies has it, and it is late when its first arrival
    is more than ``late_after_seconds`` after its earliest readable time. The
    rows meet the few locations where they are read and are then reduced to one
    row per view.
    """
    known = locations.select("loc_id", F.lit(True).alias("_known"))
    faults = (raw.select("view_id", "loc_id", "guid", "received_at", strict_timestamp("dt").alias("ts")).join(known, "loc_id", "left")
              .groupBy("view_id").agg(
                  F.count(F.lit(1)).alias("copies"), F.max(F.col("ts").isNull()).alias("invalid_dt"),
                  F.max(F.col("guid").isNull()).alias("null_guid"), F.max(F.col("_known").isNull()).alias("unmapped_loc"),
                  F.timestamp_diff("SECOND", F.min("ts"), F.min("received_at")).alias("delay")))
    totals = faults.agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("redelivered_rows"),
        *(F.count_if(F.col(c)).alias(c) for c in ("invalid_dt", "null_guid", "unmapped_loc")),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"))
    pairs = ", ".join(f"'{c}', coalesce(CAST({c} AS BIGINT), 0)" for c in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check, value)")
