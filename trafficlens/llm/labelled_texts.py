"""A bounded sample of labelled documents, drawn without moving the other texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import stage


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` documents of each class (0 and 1) as doc_id, ``label``, text and lang.

    The hash of the id decides who is in, so reruns agree. Only ids and labels are shuffled; the
    chosen ids, few by construction, are sent to wherever the documents are read. All documents
    are taken if a class has no more. An id labelled both ways is left out, and so are null
    texts; of documents that share an id the smallest text counts. lang is null where ``docs``
    has no such column.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).cast("int").alias(label), F.max(label).alias("_most"))
             .where(F.col(label) == F.col("_most")).drop("_most"))
    known = stage(known, docs.sparkSession, "known-labels")
    share = F.lit(0.0)
    for row in known.groupBy(label).count().collect():
        share = F.when(F.col(label) == row[label], F.lit(per_class / row["count"])).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = known.where(place < share)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return (docs.where("text IS NOT NULL").select("doc_id", "text", lang.cast("string").alias("lang"))
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", label)
            .agg(F.min(F.struct("text", "lang")).alias("_first")).select("doc_id", label, "_first.text", "_first.lang"))
