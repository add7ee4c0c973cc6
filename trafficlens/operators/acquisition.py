"""Where readers come from and what they read on: campaign tags, outside
referring hosts and operating systems, per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.traffic import traffic

# scheme://[user@]host[:port]...: the host part of an absolute URL.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)"

# A screen as stored: width x height in pixels, e.g. 1920x1080.
SCREEN_SIZE = r"^([0-9]{1,5})x([0-9]{1,5})$"
# Screen classes by width in pixels: phones below the first bound, tablets
# below the second, desktops from there on.
PHONE_MAX_WIDTH = 600
TABLET_MAX_WIDTH = 1024


def campaign_traffic(views: DataFrame) -> DataFrame:
    """Views and visitors per domain and campaign tags (source, medium,
    campaign); untagged views form the all-NULL group."""
    return traffic(views, ["domain", "utm_source", "utm_medium", "utm_campaign"])


def referer_host_traffic(views: DataFrame) -> DataFrame:
    """Views and visitors per domain and lower-cased host of outside referers
    (referers that are neither NULL nor site-relative); a referer that is not
    an absolute URL has a NULL host."""
    outside = views.filter(F.col("referer").isNotNull() & ~F.col("referer").startswith("/"))
    host = F.nullif(F.lower(F.regexp_extract("referer", URL_HOST, 2)), F.lit(""))
    return traffic(outside.withColumn("referer_host", host), ["domain", "referer_host"])


def device_traffic(views: DataFrame) -> DataFrame:
    """Views and visitors per domain, operating system and version, with the
    share of the domain's views (computed over the aggregated rows)."""
    counts = traffic(views, ["domain", "os_code", "os_version"])
    per_domain = Window.partitionBy("domain")
    return counts.withColumn("pageviews_percentage",
                             F.col("pageviews") * 100 / F.sum("pageviews").over(per_domain))


def screen_class(screen: Column) -> Column:
    """'phone', 'tablet' or 'desktop' from the stored screen width; 'unknown'
    when the value is not ``WIDTHxHEIGHT``, NULL when no screen was sent."""
    width = F.regexp_extract(screen, SCREEN_SIZE, 1).cast("int")
    readable = screen.rlike(SCREEN_SIZE)
    return (F.when(screen.isNull(), F.lit(None).cast("string"))
            .when(~readable, "unknown")
            .when(width < PHONE_MAX_WIDTH, "phone")
            .when(width < TABLET_MAX_WIDTH, "tablet")
            .otherwise("desktop"))


def screen_traffic(views: DataFrame) -> DataFrame:
    """Views and visitors per domain and screen class, with the share of the
    domain's views; views without a screen keep a NULL class of their own."""
    counts = traffic(views.withColumn("screen_class", screen_class(F.col("screen"))), ["domain", "screen_class"])
    per_domain = Window.partitionBy("domain")
    return counts.withColumn("pageviews_percentage",
                             F.col("pageviews") * 100 / F.sum("pageviews").over(per_domain))
