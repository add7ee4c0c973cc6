"""Traffic reports: views and distinct visitors by site, calendar and place.

Two measures recur: ``pageviews`` counts views and ``users`` counts distinct
non-NULL ``guid``. Users do not add up across groups, so every grain is counted
from the views themselves. Both measures come out of one aggregate: Spark
groups by (keys, guid) with a map-side partial count, then by the keys, so a
visitor who makes a large share of all views is pre-aggregated before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import date_label, hour_of_day, month_label, short_weekday

MEASURES = {
    "pageviews": lambda: F.count(F.lit(1)),
    "users": lambda: F.count_distinct(F.col("guid")),
}

# Calendar keys derived from the parsed view time ``ts``; NULL ``ts`` gives a
# NULL key, so unreadable times form their own group.
CALENDAR_KEYS = {
    "date": lambda: date_label(F.col("ts")),
    "month": lambda: month_label(F.col("ts")),
    "hour_of_day": lambda: hour_of_day(F.col("ts")),
    "day_of_week": lambda: short_weekday(F.col("ts")),
}


def key_column(name: str | Column) -> Column:
    if isinstance(name, Column):
        return name
    if name in CALENDAR_KEYS:
        return CALENDAR_KEYS[name]().alias(name)
    return F.col(name)


def traffic(views: DataFrame, by: Sequence[str | Column],
            measures: Sequence[str] = ("pageviews", "users")) -> DataFrame:
    """The ``by`` keys followed by the requested measures."""
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    aggs = [MEASURES[m]().alias(m) for m in measures]
    keys = [key_column(k) for k in by]
    return views.groupBy(*keys).agg(*aggs) if keys else views.agg(*aggs)


def calendar_traffic(views: DataFrame) -> DataFrame:
    """Daily and monthly views and users per domain in one table:
    ``domain, grain ('day' | 'month'), period, pageviews, users``.

    Both grains start from one pre-aggregate, views per (domain, day,
    visitor): daily figures sum it per day, monthly figures regroup it per
    (month, visitor) first, so a visitor active on many days of a month is
    still counted once for the month. The pre-aggregate is computed once and
    shared by both grains.
    """
    per_day = views.groupBy("domain", key_column("date"), "guid").agg(F.count(F.lit(1)).alias("_n"))
    daily = per_day.groupBy("domain", "date").agg(
        F.sum("_n").alias("pageviews"), F.count("guid").alias("users"))
    per_month = per_day.groupBy("domain", F.substring("date", 1, 7).alias("month"), "guid").agg(
        F.sum("_n").alias("_n"))
    monthly = per_month.groupBy("domain", "month").agg(
        F.sum("_n").alias("pageviews"), F.count("guid").alias("users"))
    return (daily.select("domain", F.lit("day").alias("grain"), F.col("date").alias("period"), "pageviews", "users")
            .unionByName(monthly.select("domain", F.lit("month").alias("grain"), F.col("month").alias("period"),
                                        "pageviews", "users")))


def total_visitors(views: DataFrame) -> DataFrame:
    """``users``: distinct ``guid`` values where views without an id, if any,
    count as one more visitor. 0 on no views."""
    anonymous = F.max(F.col("guid").isNull().cast("long"))
    return views.agg((F.count_distinct("guid") + F.coalesce(anonymous, F.lit(0))).alias("users"))


def location_traffic(views: DataFrame, locations: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Views and users per named location (and optional further keys).

    Views are aggregated per ``loc_id`` first and only the aggregate meets the
    dimension, so the join handles one row per location rather than the log.
    NULL or unknown ``loc_id`` drops out in the inner join.
    """
    keys = [key_column(k) for k in by]
    per_loc = traffic(views.filter(F.col("loc_id").isNotNull()), [F.col("loc_id"), *keys])
    names = locations.select("loc_id", "location")
    cols = ["loc_id", "location"] + [c for c in per_loc.columns if c not in ("loc_id", "pageviews", "users")]
    return per_loc.join(names, "loc_id", "inner").select(*cols, "pageviews", "users")


def domain_tiers(views: DataFrame, start: str, end: str, medium: float = 100_000,
                 big: float = 1_000_000, include_end_day: bool = False) -> DataFrame:
    """Average daily views of each domain over ``start``..``end`` and a size tier.

    Views count from ``start`` up to the day before ``end`` (or through ``end``
    with ``include_end_day``). The divisor is the number of days from ``start``
    to ``end``, both included. The range is a timestamp comparison on ``ts``,
    so it can be pushed to a stored, parsed log.
    """
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    end_day = F.lit(end).cast("date")
    hi = F.date_add(end_day, 1 if include_end_day else 0).cast("timestamp_ntz")
    days = F.datediff(end_day, F.lit(start).cast("date")) + 1
    counted = views.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
    per_domain = counted.groupBy("domain").agg(F.count(F.lit(1)).alias("sum_views"))
    avg = F.try_divide(F.col("sum_views").cast("double"), days.cast("double"))
    tier = (F.when(F.col("avg_views") > F.lit(big), "big_domain")
            .when(F.col("avg_views") >= F.lit(medium), "medium_domain")
            .otherwise("small_domain"))
    return (per_domain.withColumn("avg_views", avg)
            .withColumn("domain_category", tier)
            .select("domain", "sum_views", "avg_views", "domain_category"))
