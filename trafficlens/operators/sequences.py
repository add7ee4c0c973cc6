"""Ordered per-visitor sequences that stay balanced when one visitor is huge.

A window partitioned by visitor sends every view of a visitor to one task; a
crawler holding a third of the log would then sort a third of the log alone.
Here each sequence is cut into time buckets (the hour of the view by default)
and windows run per (visitor, bucket), so one visitor is spread over as many
tasks as it has active hours. What crosses a bucket border is carried by a
per-bucket summary with one row per (visitor, bucket); only that summary is
regrouped by visitor, which is small even for the crawler (one row per hour).

Two ways of using it:

* ``with_sequence`` gives every row sequence-wide values (position, next or
  previous value). The summary is a map-side partial aggregate of the input
  and is joined back to the windowed rows, which keep their partitioning.
* ``bucket_frames`` exposes the per-bucket windows and the key columns so a
  report can aggregate inside buckets first and stitch the buckets together on
  the summary alone, with no join back to the rows (chains, sessions).

Keys may be NULL (views without a visitor id form one sequence); they travel
as a non-NULL value plus a NULL flag so partitions and joins never lose them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sorts before every real bucket: rows whose time is unknown come first.
NO_TIME_BUCKET = -(2 ** 62)
BUCKET = "__sq_bucket"


def text_range(text: Column) -> Column:
    """The first seven bytes of ``text`` as a number, which ascends with the text; 0 for NULL."""
    start = F.rpad(F.hex(F.substring(text, 1, 7).cast("binary")), 14, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(0).cast("long"))


def time_bucket(ts: Column, seconds: int = 3600, untimed: Column | None = None) -> Column:
    """Zone-free index of the ``seconds``-long slice of time holding ``ts``
    (hours by default). Shorter slices spread a visitor with very many views per
    hour over more tasks at the price of a larger per-bucket summary.

    Rows without a time come first. They are spread by the beginning of
    ``untimed``, a text that orders them, and share one bucket without it."""
    epoch_seconds = (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
                     + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
    return F.coalesce(F.floor(epoch_seconds / F.lit(seconds)).cast("long"), F.lit(NO_TIME_BUCKET).cast("long")
                      + (F.lit(0) if untimed is None else text_range(untimed)))


def hour_bucket(ts: Column) -> Column:
    """Zone-free hour index of a timestamp; rows without a time share the
    first bucket."""
    return time_bucket(ts, 3600)


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.lit(0).cast(dtype)
    return F.lit(None).cast(dtype)


def key_columns(keys: Sequence[str]) -> list[str]:
    return [c for k in keys for c in (f"__sq_kv_{k}", f"__sq_kn_{k}")]


def restore_keys(keys: Sequence[str]) -> list[Column]:
    """The original key columns from their non-NULL form."""
    return [F.when(F.col(f"__sq_kn_{k}"), F.lit(None)).otherwise(F.col(f"__sq_kv_{k}")).alias(k) for k in keys]


def bucket_frames(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """``df`` with non-NULL key columns and the bucket column added, and the
    names of those partition columns (keys then bucket)."""
    for k in keys:
        df = (df.withColumn(f"__sq_kv_{k}", F.coalesce(F.col(k), _placeholder(df.schema[k].dataType)))
                .withColumn(f"__sq_kn_{k}", F.col(k).isNull()))
    return df.withColumn(BUCKET, bucket), key_columns(keys) + [BUCKET]


def order_key(order: Sequence[str]) -> Column:
    """A struct whose ascending order (NULLs first in every field) is the
    sequence order; usable both in windows and in ``min_by``/``max_by``."""
    return F.struct(*[F.col(c) for c in order])


def with_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  lead: Sequence[str] = (), lag: Sequence[str] = (),
                  position: str | None = "seq_pos") -> DataFrame:
    """Add sequence-wide columns to every row.

    ``order`` names columns whose ascending order (NULLs first) is a total
    order within a key; ``bucket`` must never decrease along it. Adds
    ``position`` (1-based), ``next_<c>`` for ``lead`` and ``prev_<c>`` for
    ``lag``.
    """
    df, parts = bucket_frames(df, keys, bucket)
    ordering = order_key(order)
    local = Window.partitionBy(*parts).orderBy(ordering)
    rows = df.withColumn("__sq_rn", F.row_number().over(local))
    for c in lead:
        rows = rows.withColumn(f"__sq_lead_{c}", F.lead(c).over(local))
    for c in lag:
        rows = rows.withColumn(f"__sq_lag_{c}", F.lag(c).over(local))

    aggs = [F.count(F.lit(1)).alias("__sq_n")]
    aggs += [F.min_by(F.col(c), ordering).alias(f"__sq_first_{c}") for c in lead]
    aggs += [F.max_by(F.col(c), ordering).alias(f"__sq_last_{c}") for c in lag]
    summary = df.groupBy(*parts).agg(*aggs)
    across = Window.partitionBy(*parts[:-1]).orderBy(BUCKET)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__sq_offset", F.coalesce(F.sum("__sq_n").over(earlier), F.lit(0)))
    for c in lead:
        summary = summary.withColumn(f"__sq_nextfirst_{c}", F.lead(f"__sq_first_{c}").over(across))
    for c in lag:
        summary = summary.withColumn(f"__sq_prevlast_{c}", F.lag(f"__sq_last_{c}").over(across))
    keep = [*parts, "__sq_n", "__sq_offset"] + [f"__sq_nextfirst_{c}" for c in lead] \
        + [f"__sq_prevlast_{c}" for c in lag]
    out = rows.join(summary.select(*keep), parts, "inner")

    if position:
        out = out.withColumn(position, F.col("__sq_offset") + F.col("__sq_rn"))
    for c in lead:
        out = out.withColumn(f"next_{c}", F.when(F.col("__sq_rn") == F.col("__sq_n"), F.col(f"__sq_nextfirst_{c}"))
                             .otherwise(F.col(f"__sq_lead_{c}")))
    for c in lag:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__sq_rn") == 1, F.col(f"__sq_prevlast_{c}"))
                             .otherwise(F.col(f"__sq_lag_{c}")))
    return out.drop(*[c for c in out.columns if c.startswith("__sq_")])
