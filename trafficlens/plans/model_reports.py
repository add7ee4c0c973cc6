"""Link authority and demographic inference over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import inference as I
from trafficlens.operators import ranking as K
from trafficlens.operators import returns as V
from trafficlens.operators.views import distinct_views
from trafficlens.plans.common import load_views
from trafficlens.sources.tables import read_finished_reads, read_page_views, read_profiles


def article_referral_rank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    nodes, edges = K.referral_graph(load_views(spark, base_dir, ("domain", "path", "referer")))
    return K.page_rank(spark, nodes, edges, damping)


def gender_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain", "category", "guid"))
    return I.infer_gender(views, read_profiles(spark, base_dir), read_finished_reads(spark, base_dir))


def return_visit_prediction(spark: SparkSession, base_dir: str, cutoff: str = "2023-12-01") -> DataFrame:
    """The chance of every visitor to come back in the month from ``cutoff`` on, from rows received before it."""
    known = read_page_views(spark, base_dir).filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return V.predict_returns(distinct_views(known, ("dt", "domain", "path", "guid")), date.fromisoformat(cutoff))


def age_band_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("dt", "domain", "category", "guid"))
    return I.infer_age_band(views, read_profiles(spark, base_dir))
