"""Visitor cohorts over time: rolling reach, retention, new and returning.

All three start from distinct (domain, visitor, day or month) activity, which
is far smaller than the log, and never expand a visitor's activity into all
pairs of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import month_label


def _active(views: DataFrame) -> DataFrame:
    return views.filter(F.col("ts").isNotNull() & F.col("guid").isNotNull())


def rolling_users(views: DataFrame, days: int = 7) -> DataFrame:
    """Distinct visitors per domain over each day and the ``days - 1`` days
    before it, for every day on which the domain has timed views.

    Each visitor-day covers the window [d, d + days - 1]. Clipping it at the
    visitor's next active day makes a visitor's windows disjoint, so counting
    covering windows counts visitors. Each window adds +1 on its first day and
    -1 after its last; a running sum of these per domain over dates (with the
    days that have views added as zero steps) gives the count, without
    expanding any visitor-day into several rows.
    """
    visitor_days = _active(views).select("domain", "guid", F.to_date("ts").alias("day")).distinct()
    per_visitor = Window.partitionBy("domain", "guid").orderBy("day")
    covered = visitor_days.withColumn("_next", F.lead("day").over(per_visitor)).withColumn(
        "_end", F.least(F.date_add("day", days - 1), F.coalesce(F.date_sub("_next", 1), F.date_add("day", days - 1))))
    days_with_views = views.filter(F.col("ts").isNotNull()).select("domain", F.to_date("ts").alias("date")).distinct()
    steps = covered.select("domain", F.explode(F.array(
        F.struct(F.col("day").alias("date"), F.lit(1).alias("_d"), F.lit(False).alias("_active")),
        F.struct(F.date_add("_end", 1).alias("date"), F.lit(-1).alias("_d"), F.lit(False).alias("_active")),
    )).alias("_s")).select("domain", "_s.*")
    deltas = (steps.unionByName(days_with_views.select("domain", "date", F.lit(0).alias("_d"),
                                                       F.lit(True).alias("_active")))
              .groupBy("domain", "date").agg(F.sum("_d").alias("_d"), F.max("_active").alias("_active")))
    running = Window.partitionBy("domain").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    reach = deltas.withColumn("users_7d", F.sum("_d").over(running))
    return reach.filter("_active").select("domain", "date", F.col("users_7d").cast("long").alias("users_7d"))


def _visitor_months(views: DataFrame) -> DataFrame:
    return _active(views).select("domain", "guid", F.trunc(F.to_date("ts"), "month").alias("_m")).distinct()


def monthly_retention(views: DataFrame) -> DataFrame:
    """Per domain and month: visitors, and those of them seen again on the
    domain in the following calendar month."""
    per_visitor = Window.partitionBy("domain", "guid").orderBy("_m")
    months = _visitor_months(views).withColumn("_next", F.lead("_m").over(per_visitor))
    back = F.col("_next") == F.add_months("_m", 1)
    return months.groupBy("domain", month_label(F.col("_m")).alias("month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(back).alias("retained"))


def new_vs_returning(views: DataFrame) -> DataFrame:
    """Per domain and month: visitors in their first month on the domain and
    visitors who had been seen there before."""
    per_visitor = Window.partitionBy("domain", "guid")
    months = _visitor_months(views).withColumn("_first", F.min("_m").over(per_visitor))
    new = F.col("_m") == F.col("_first")
    return months.groupBy("domain", month_label(F.col("_m")).alias("month")).agg(
        F.count_if(new).alias("new_users"), F.count_if(~new).alias("returning_users"))
