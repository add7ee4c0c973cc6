"""Table readers.

Tables are Parquet files or folders named after the table under a base folder
(``<base>/page_views.parquet``). Readers project nothing themselves: Spark
prunes columns and pushes filters into the Parquet scan once an operator's
plan is known.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw collector log: 27 columns in delivery order. The collector fields
# that are always NULL are part of the format even though no report reads them.
RAW_PAGE_VIEW_COLUMNS = (
    "view_id", "dt", "cookietime", "browser_code", "browser_ver", "os_code",
    "os_version", "ip", "loc_id", "domain", "siteId", "channelId", "path",
    "referer", "guid", "geo", "org_ip", "pageloadId", "screen", "d_guid",
    "category", "utm_source", "utm_campaign", "utm_medium", "milis", "ipV6",
    "received_at",
)

# Columns the reports read, with the types they are read as.
PAGE_VIEW_TYPES = {
    "view_id": T.LongType(),
    "dt": T.StringType(),
    "domain": T.StringType(),
    "path": T.StringType(),
    "referer": T.StringType(),
    "guid": T.StringType(),
    "category": T.StringType(),
    "loc_id": T.LongType(),
    "received_at": T.TimestampNTZType(),
}

LOCATION_SCHEMA = T.StructType([
    T.StructField("loc_id", T.LongType()),
    T.StructField("location", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def check_raw_page_views(df: DataFrame) -> DataFrame:
    """Check that ``df`` has the raw log's columns and cast the read ones.

    All-NULL collector columns may arrive with no useful type (a writer that
    only saw NULLs), so they are cast to string after reading rather than
    forced on the reader.
    """
    missing = [c for c in RAW_PAGE_VIEW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"page-view log lacks columns: {missing}")
    cols = []
    for name in RAW_PAGE_VIEW_COLUMNS:
        wanted = PAGE_VIEW_TYPES.get(name, T.StringType())
        # Columns of the right type pass unchanged (no alias), so two branches
        # reading the same log keep identical plans and share their shuffles.
        cols.append(df[name] if df.schema[name].dataType == wanted else df[name].cast(wanted).alias(name))
    return df.select(*cols)


def read_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw page-view log, schema-checked."""
    return check_raw_page_views(read_table(spark, base_dir, "page_views"))


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profiles").select("guid", "age", "gender", "updated_at")


def read_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dwell_times").select("view_id", "tor", "tos", "top")


def read_finished_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "finished_reads").select("read_id", "guid", "domain", "category", "read_at", "seconds")


def read_locations(spark: SparkSession, base_dir: str | None = None, csv_path: str | None = None) -> DataFrame:
    """The location dimension, from the Parquet table or from a UTF-8 CSV file
    with a ``Loc_id,Location`` header (read with an explicit schema)."""
    if csv_path is not None:
        return spark.read.csv(csv_path, schema=LOCATION_SCHEMA, header=True, encoding="UTF-8")
    return read_table(spark, base_dir, "locations").select("loc_id", "location")


def read_site_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_rules").select("domain", "menu", "article_tag")


def read_crawled_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawled_pages").select(
        "page_id", "url", "fetched_at", "http_status", "html")
