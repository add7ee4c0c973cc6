"""Session helpers: building a session for command-line use and locating the
shared folder that jobs use to cut lineage and stage intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "trafficlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach). Only a local-mode session without the setting gets a private
    folder, which keeps tests and single-machine runs working.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="trafficlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for a table written by a job."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def stage(df, spark: SparkSession, name: str):
    """Write ``df`` to a fresh folder in the shared folder and read it back.

    Used by multi-report jobs: the narrowed, de-duplicated log is computed once
    and every report reads the written copy, which also cuts lineage so a lost
    executor only re-reads files instead of recomputing the shuffle.
    """
    path = new_table_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffle_tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Shuffles of the jobs run inside keep at least ``least`` tasks.

    Spark otherwise merges tasks by the bytes they read, which says little about
    the memory they need where rows multiply or compress well.
    """
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    wanted = {"spark.sql.shuffle.partitions": str(max(least, int(setting) if setting.isdigit() else 1)),
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
