"""Shared inputs of the reports and the SQL that states them for DuckDB."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.views import VIEW_COLUMNS, distinct_views
from trafficlens.sources.tables import read_page_views

# Defaults of the single-site and two-site reports.
DEFAULT_SITE = "tinsang.example"
DEFAULT_SITE_PAIR = ("tinsang.example", "vnbeat.example")


def load_views(spark: SparkSession, base_dir: str, columns: Iterable[str] = VIEW_COLUMNS,
               keep_received_at: bool = False) -> DataFrame:
    """Distinct views of the stored raw log, with the named columns and ``ts``."""
    return distinct_views(read_page_views(spark, base_dir), columns, keep_received_at)


def load_clean_views(spark: SparkSession, clean_path: str) -> DataFrame:
    """Views from the clean log written by the ingest job, in the shape the
    operators take (``dt`` as text, ``ts`` as the parsed time).

    The clean log already holds one row per view, so no collapse is needed
    and site or date filters reach the Parquet scan. Views whose time was
    unreadable were quarantined by the ingest, so reports read this way have
    no NULL-time group.
    """
    clean = spark.read.parquet(clean_path)
    return clean.withColumn("ts", F.col("dt")).withColumn("dt", F.col("ts").cast("string"))


# DuckDB: distinct views (earliest copy per view_id) with the strictly parsed time.
VIEWS_SQL = """
WITH views AS (
  SELECT *,
         CASE WHEN length(dt) = 19
               AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id
                             ORDER BY received_at, dt NULLS LAST, domain NULLS LAST,
                                      path NULLS LAST, guid NULLS LAST, referer NULLS LAST,
                                      category NULLS LAST, loc_id NULLS LAST) = 1
)
"""
