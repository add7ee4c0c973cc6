"""Which visitors will come back next month, learned from the month before.

A visitor is described by what was known of it at a point in time: how recent,
how frequent, how long-standing and how broad its reading was. The model learns
from the state one month before the wanted month, when it is known who came
back, and is applied to the newest state. Nothing later than a state's point in
time enters it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import stage

PERIODS = (7, 30, 90)


def visitor_state(days: DataFrame, at: date) -> DataFrame:
    """``guid, features`` of the visitors seen before ``at``; ``days`` has one row per visitor, day and site."""
    age = F.datediff(F.lit(at), F.col("day"))
    seen = days.filter(F.col("day") < F.lit(at)).withColumn("age", age)
    recent = [F.sum(F.when(F.col("age") <= n, F.col("views")).otherwise(0)) for n in PERIODS]
    active = [F.countDistinct(F.when(F.col("age") <= n, F.col("day"))) for n in PERIODS]
    measures = [F.min("age"), F.max("age"), F.sum("views"), F.countDistinct("day"), F.countDistinct("domain"), *recent, *active]
    return seen.groupBy("guid").agg(array_to_vector(F.array(*(F.log1p(m.cast("double")) for m in measures))).alias("features"))


def predict_returns(views: DataFrame, cutoff: date) -> DataFrame:
    """``guid, return_probability``: the chance of a view in the month from ``cutoff`` (its first day) on.

    One row for each visitor with a readable view before ``cutoff``. Views from
    then on have no influence. If all visitors of the month before came back, or
    none, everybody gets that share; without an earlier month it is one half.
    """
    spark = views.sparkSession
    before = date(cutoff.year - (cutoff.month == 1), (cutoff.month - 2) % 12 + 1, 1)
    days = stage(views.filter(F.col("guid").isNotNull() & (F.to_date("ts") < F.lit(cutoff)))
                 .groupBy("guid", "domain", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("views")), spark, "visitor_days")
    came_back = days.filter(F.col("day") >= F.lit(before)).select("guid", F.lit(1.0).alias("label")).distinct()
    known = stage(visitor_state(days, before).join(came_back, "guid", "left").fillna(0.0, ["label"]), spark, "known_returns")
    newest = visitor_state(days, cutoff)
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return newest.select("guid", F.lit(0.5 if share is None else share).alias("return_probability"))
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(known)
    return model.transform(newest).select("guid", vector_to_array("probability")[1].alias("return_probability"))
