"""Jobs that write tables: the clean log, the enriched log and the current
profile table. Each returns the written table read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators.demographics import current_profiles
from trafficlens.operators.ingest import clean_views, enriched_views, quarantined_rows
from trafficlens.plans.common import load_views
from trafficlens.session import new_table_path
from trafficlens.sources.sinks import update_table, write_table
from trafficlens.sources.tables import read_dwell_times, read_page_views, read_profiles


def ingest_page_views(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw log, collapse re-deliveries and write ``clean`` and
    ``quarantine`` under ``out_dir`` (a fresh folder in the shared folder by
    default). Re-running with the same ``out_dir`` rewrites the same tables."""
    out_dir = out_dir or new_table_path(spark, "ingest")
    raw = read_page_views(spark, base_dir)
    # Clustered by (domain, dt): each file covers a narrow range of sites and
    # times, so Parquet statistics let site and date filters skip files.
    clean = clean_views(raw).repartitionByRange("domain", "dt").sortWithinPartitions("domain", "dt")
    write_table(clean, os.path.join(out_dir, "clean"))
    stored = spark.read.parquet(os.path.join(out_dir, "clean"))
    write_table(quarantined_rows(raw, stored), os.path.join(out_dir, "quarantine"))
    return stored


def enrich_page_views(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the enriched log: views with current age, gender and dwell times."""
    out_path = out_path or new_table_path(spark, "enriched_page_views")
    views = load_views(spark, base_dir, ("dt", "domain", "category", "path", "referer", "guid", "loc_id"))
    enriched = enriched_views(views.drop("ts"), current_profiles(read_profiles(spark, base_dir)),
                              read_dwell_times(spark, base_dir))
    write_table(enriched, out_path)
    return spark.read.parquet(out_path)


def merge_profile_batch(spark: SparkSession, table_path: str, changes: DataFrame) -> DataFrame:
    """Upsert a batch of profile changes into the current-profile table.

    The newest version and the batch are reduced to one row per visitor by the
    current-profile rule (a maximum), which makes the merge idempotent and
    independent of batch order, also where two batches are merged at once.
    """
    incoming = changes.select("guid", "age", "gender", "updated_at")
    return update_table(spark, table_path, lambda newest: current_profiles(
        incoming if newest is None else newest.unionByName(incoming)))


def merge_profiles(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the stored profile changes into a current-profile table."""
    table_path = table_path or new_table_path(spark, "current_profiles")
    return merge_profile_batch(spark, table_path, read_profiles(spark, base_dir))
