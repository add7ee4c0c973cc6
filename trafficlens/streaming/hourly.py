"""Per-domain hourly traffic from log files as they arrive, with bounded
lateness.

A row counts when it arrives at most ``lateness`` after its time. Copies of a
view can differ and arrive at any distance; those within the same hour are one
view, which the copy received first stands for. Files of several collectors can
land in any order, so that copy is not always the first one read. Each
micro-batch therefore drops late rows, reduces the rest to one narrow row per
view and hour and keeps them in a view log; the hourly table picks the first copy
over all batches and counts it. The stream itself holds no state, so a file that
lands late neither fails nor gets lost.

Every batch writes a folder of its own: a batch replayed after a failure
rewrites the same rows, and a restarted job resumes at the first unfinished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import hour_start, strict_timestamp
from trafficlens.sources.tables import check_raw_page_views

LOG_SCHEMA = ("view_id bigint, window_start timestamp_ntz, received_at timestamp_ntz, dt string, domain string, "
              "guid string, batch bigint")


def rows_in_time(raw: DataFrame, lateness_seconds: int) -> DataFrame:
    """Rows with a readable time that arrived within the lateness, with their hour."""
    ts = strict_timestamp("dt")
    return (raw.filter(F.timestamp_diff("SECOND", ts, F.col("received_at")) <= F.lit(lateness_seconds))
            .select("view_id", hour_start(ts).alias("window_start"), "received_at", "dt", "domain", "guid"))


def first_per_hour(rows: DataFrame) -> DataFrame:
    """Of a view's rows in the same hour the one received first."""
    copies = Window.partitionBy("view_id", "window_start").orderBy(
        "received_at", *(F.col(c).asc_nulls_last() for c in ("dt", "domain", "guid")))
    return rows.withColumn("_first", F.lag(F.lit(1)).over(copies).isNull()).filter("_first").drop("_first")


def hourly_traffic(rows: DataFrame) -> DataFrame:
    """Views and visitors per domain and hour."""
    return (first_per_hour(rows).groupBy("domain", "window_start")
            .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("guid").alias("users")))


def run_hourly_domain_traffic(spark: SparkSession, source: str, root: str, lateness_seconds: int = 6 * 3600,
                              files_per_batch: int | None = None) -> DataFrame:
    """Process the log files under ``source`` that arrived since the last run
    and return the hourly table kept under ``root``."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log_path = os.path.join(root, "view_log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_per_hour(rows_in_time(check_raw_page_views(batch), lateness_seconds))
        first.write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))

    query = (reader.parquet(source).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_traffic(spark.read.schema(LOG_SCHEMA).parquet(log_path))
