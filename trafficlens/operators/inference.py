"""Predicting missing demographics from reading behaviour (Spark ML).

A visitor's features are the shares of their views per site, per category,
per hour of day and per weekday, the log of their view count, and how many
articles of each section they finished where such reads are given. Views are
first counted per (visitor, feature), so even a crawler is a handful of rows;
each visitor then becomes one dense vector over the feature vocabulary
(bounded by the number of sites, categories, hours and weekdays, not by the
data). A regularised logistic regression is trained on visitors with a
usable current profile and applied to the others; its regularisation is
picked on held-out training visitors, so noise in the features is not fitted.
The vocabulary size is fetched by one small job before the vectors are built.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.bands import SHARE_BANDS, share_band
from trafficlens.functions.time import short_weekday
from trafficlens.operators.demographics import current_profiles
from trafficlens.session import stage


def _vectors_of_counts(counts: DataFrame, name: str) -> tuple[DataFrame, int]:
    """One row per visitor with the counts of its tokens by number, and how many different tokens there are."""
    vocab = counts.select("token").distinct().withColumn("idx", F.dense_rank().over(Window.orderBy("token")) - 1)
    rows = counts.join(vocab, "token").groupBy("guid").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "count"))).alias(name), F.sum("count").alias(f"{name}_n"))
    return rows, vocab.count()


def visitor_features(views: DataFrame, reads: DataFrame | None = None) -> DataFrame:
    """``guid, features`` (a vector) for every non-NULL visitor with views.

    ``reads`` are articles read to the end; how often a visitor finished each
    section joins the features (a ``read_id`` counts once).
    """
    known = views.filter(F.col("guid").isNotNull())
    tokens = F.array(
        F.concat(F.lit("site="), F.coalesce("domain", F.lit("?"))),
        F.concat(F.lit("category="), F.coalesce("category", F.lit("?"))),
        F.concat(F.lit("hour="), F.coalesce(F.hour("ts").cast("string"), F.lit("?"))),
        F.concat(F.lit("weekday="), F.coalesce(short_weekday(F.col("ts")), F.lit("?"))))
    counts = known.select("guid", F.explode(tokens).alias("token")).groupBy("guid", "token").count()
    visitors, size = _vectors_of_counts(counts, "_m")

    def numbers(name: str, length: int, scale: Column) -> Column:
        if not length:
            return F.array().cast("array<double>")
        return F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                           lambda i: F.coalesce(F.col(name)[i], F.lit(0)).cast("double") * scale)

    parts = [numbers("_m", size, 4.0 / F.col("_m_n")), F.array(F.log1p(F.col("_m_n").cast("double")))]
    if reads is not None:
        finished = (reads.dropDuplicates(["read_id"]).filter(F.col("guid").isNotNull())
                    .groupBy("guid", F.concat_ws(" ", "domain", F.coalesce("category", F.lit("?"))).alias("token")).count())
        readers, sections = _vectors_of_counts(finished, "_r")
        visitors = visitors.join(readers, "guid", "left")
        parts.append(numbers("_r", sections, F.lit(1.0)))
    return visitors.select("guid", array_to_vector(F.concat(*parts)).alias("features"))


def _split(features: DataFrame, labels: DataFrame):
    # Model selection fits several models over the same vectors: write them
    # once to the shared folder with their labels, instead of computing and
    # joining (which can send all labels through the driver) once per fit.
    visitors = stage(features.join(labels, "guid", "left"), features.sparkSession, "visitor_features")
    return visitors.filter(F.col("label").isNotNull()), visitors.filter(F.col("label").isNull()).drop("label")


# Regularisation strengths tried, weakest first; the strongest leaves little
# more than the class prior.
REG_GRID = (0.001, 0.01, 0.1, 1.0, 1000.0)


def _model(labelled: DataFrame, multinomial: bool, seed: int = 29):
    """Logistic regression with its L2 strength chosen by the one-standard-
    error rule: each strength is fitted on three quarters of the training
    visitors and scored on the rest; the strongest whose validation accuracy
    is within one standard error of the best is refitted on all of them. When
    reading behaviour carries no signal this keeps the prior instead of
    fitting noise."""
    family = "multinomial" if multinomial else "binomial"
    fit_part, check_part = labelled.randomSplit([0.75, 0.25], seed=seed)
    n_check = check_part.count()
    scores = []
    for reg in REG_GRID:
        model = LogisticRegression(regParam=reg, maxIter=100, family=family).fit(fit_part)
        acc = model.transform(check_part).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
        scores.append((reg, acc))
    best = max(acc for _, acc in scores)
    se = (best * (1 - best) / max(n_check, 1)) ** 0.5
    chosen = max(reg for reg, acc in scores if acc >= best - se)
    return LogisticRegression(regParam=chosen, maxIter=100, family=family).fit(labelled)


def gender_labels(profiles: DataFrame) -> DataFrame:
    """``guid, label``: 1.0 for 'Male', 0.0 for 'Female' (current profile)."""
    current = current_profiles(profiles)
    return current.filter(F.col("gender").isin("Male", "Female")).select(
        "guid", (F.col("gender") == "Male").cast("double").alias("label"))


def age_band_labels(profiles: DataFrame) -> DataFrame:
    """``guid, label``: index of the age band of a plausible current age (0-120)."""
    current = current_profiles(profiles).filter(F.col("age").between(0, 120))
    bands = F.array(*[F.lit(b) for b in SHARE_BANDS])
    return current.select("guid", (F.array_position(bands, share_band(F.col("age"))) - 1).cast("double").alias("label"))


def infer_gender(views: DataFrame, profiles: DataFrame, reads: DataFrame | None = None) -> DataFrame:
    """``guid, predicted_gender, probability_male`` for visitors without a
    'Male' or 'Female' current profile."""
    labelled, unlabelled = _split(visitor_features(views, reads), gender_labels(profiles))
    model = _model(labelled, multinomial=False)
    scored = model.transform(unlabelled).withColumn("probability_male", vector_to_array("probability")[1])
    return scored.select("guid", F.when(F.col("probability_male") >= 0.5, "Male").otherwise("Female")
                         .alias("predicted_gender"), "probability_male")


def infer_age_band(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """``guid, predicted_band`` for visitors without a plausible current age."""
    labelled, unlabelled = _split(visitor_features(views), age_band_labels(profiles))
    model = _model(labelled, multinomial=True)
    bands = F.array(*[F.lit(b) for b in SHARE_BANDS])
    return model.transform(unlabelled).select(
        "guid", F.element_at(bands, F.col("prediction").cast("int") + 1).alias("predicted_band"))


def holdout_accuracy(views: DataFrame, labels: DataFrame, multinomial: bool, seed: int = 17,
                     reads: DataFrame | None = None) -> tuple[float, float]:
    """``(accuracy, majority share)`` on a held-out fifth of labelled visitors."""
    labelled, _ = _split(visitor_features(views, reads), labels)
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = _model(train, multinomial)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    share = test.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    return acc, share
