"""Telling automated visitors from people.

A visitor is automated when one of its browsers says so, or when it makes more
views on one day than a person could. Views are counted per visitor and day
with map-side partial sums, so a crawler with a large share of the log reaches
the shuffle as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import date_label

MAX_DAILY_VIEWS = 200
CRAWLER_NAMES = ("bot", "crawler", "spider")


def declares_automation(browser_code: Column) -> Column:
    """Whether a user-agent text names a crawler, in any letter case."""
    return F.coalesce(F.lower(browser_code).rlike("|".join(CRAWLER_NAMES)), F.lit(False))


def automated_visitors(views: DataFrame, max_daily_views: int = MAX_DAILY_VIEWS) -> DataFrame:
    """``guid, reason`` of every automated visitor: 'declared' or 'daily views'.

    Views without a readable time count for no day.
    """
    days = (views.filter(F.col("guid").isNotNull())
            .groupBy("guid", F.to_date("ts").alias("day"))
            .agg(F.count("ts").alias("views"), F.max(declares_automation(F.col("browser_code"))).alias("declared")))
    visitors = days.groupBy("guid").agg(F.max("views").alias("most"), F.max("declared").alias("declared"))
    return (visitors.filter(F.col("declared") | (F.col("most") > max_daily_views))
            .select("guid", F.when(F.col("declared"), "declared").otherwise("daily views").alias("reason")))


def undeclared_or_known() -> Column:
    """Views that their visitor decides on, and those without a visitor id that declare nothing."""
    return F.col("guid").isNotNull() | ~declares_automation(F.col("browser_code"))


def human_views(views: DataFrame, automated: DataFrame) -> DataFrame:
    """Views by people: without those of ``automated`` visitors and without declared
    views that have no visitor id. The list of automated visitors is short, so Spark
    broadcasts it once it has measured it; else it splits the crawlers' views."""
    return views.filter(undeclared_or_known()).join(automated.select("guid"), "guid", "left_anti").select(*views.columns)


def screened_daily_traffic(views: DataFrame, automated: DataFrame) -> DataFrame:
    """Per domain and date: all views, views by people and distinct people.

    People are those of ``human_views``. The views are read once and marked with the list
    of ``automated`` visitors, which names each once."""
    marked = (views.select("domain", date_label(F.col("ts")).alias("date"), "guid", undeclared_or_known().alias("_undeclared"))
              .join(automated.select("guid", F.lit(True).alias("_automated")), "guid", "left"))
    human = F.col("_undeclared") & F.col("_automated").isNull()
    return marked.groupBy("domain", "date").agg(
        F.count(F.lit(1)).alias("pageviews"), F.count_if(human).alias("human_pageviews"),
        F.countDistinct(F.when(human, F.col("guid"))).alias("human_users"))
