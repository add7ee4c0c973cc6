"""Keep the per-domain daily traffic table current as log files arrive.

The stream's ``foreachBatch`` merges each micro-batch in three idempotent
steps, so a batch replayed after a failure changes nothing twice:

1. collapse re-deliveries inside the batch and drop views already in the
   view log, whatever date their first copy had;
2. append the new views to the view log, partitioned by date;
3. recount every (domain, date) the batch touched from the view log and
   overwrite just those date partitions of the daily table.

Late rows therefore update their old day, and distinct visitors are always
counted over the whole day. Offsets are committed by the stream checkpoint,
so a restarted query resumes at the first unfinished batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.time import date_label
from trafficlens.operators.views import distinct_views
from trafficlens.sources.tables import check_raw_page_views

LOG_SCHEMA = "view_id bigint, domain string, guid string, received_at timestamp_ntz, date string"
DAILY_SCHEMA = "domain string, pageviews bigint, users bigint, date string"


class DailyTrafficTable:
    """The view log and daily table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_path = os.path.join(root, "view_log")
        self.daily_path = os.path.join(root, "daily")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _log_for(self, dates: list) -> DataFrame | None:
        if not self._exists(self.log_path):
            return None
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        known = [d for d in dates if d is not None]
        cond = F.col("date").isin(known) if known else F.lit(False)
        if any(d is None for d in dates):
            cond = cond | F.col("date").isNull()
        return log.filter(cond)

    def merge_batch(self, batch: DataFrame, batch_id: int | None = None) -> None:
        views = distinct_views(check_raw_page_views(batch), ("dt", "domain", "guid"), keep_received_at=True)
        views = views.select("view_id", "domain", "guid", "received_at", date_label(F.col("ts")).alias("date"))
        dates = [r.date for r in views.select("date").distinct().collect()]
        if not dates:
            return
        new = views
        if self._exists(self.log_path):
            # A re-delivery can carry another time than the first copy, so all dates count. Only the id
            # column is read, and a small batch is broadcast to the log rather than the log shuffled.
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).select("view_id")
            known = log.join(views.select("view_id"), "view_id", "left_semi")
            new = views.join(known, "view_id", "left_anti")
        # Range-partitioning on (date, view_id) gives balanced tasks that each
        # hold a few consecutive dates, so a batch writes about one file per
        # date instead of one per task and date.
        (new.repartitionByRange("date", "view_id").write.mode("append")
         .partitionBy("date").parquet(self.log_path))
        touched = self._log_for(dates)
        daily = touched.groupBy("domain", "date").agg(
            F.count(F.lit(1)).alias("pageviews"), F.count_distinct("guid").alias("users"))
        (daily.select("domain", "pageviews", "users", "date").repartitionByRange("date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.daily_path))

    def read(self) -> DataFrame:
        return (self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path)
                .select("domain", "date", "pageviews", "users"))


def run_incremental_daily_traffic(spark: SparkSession, source: str, root: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Process all log files under ``source`` (a folder or glob) that arrived
    since the last run and return the daily table. ``root`` holds the tables
    and the stream checkpoint; run it again to pick up new files."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = DailyTrafficTable(spark, root)
    query = (reader.parquet(source).writeStream
             .foreachBatch(table.merge_batch)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
