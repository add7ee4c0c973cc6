"""Navigation: reading sequences, article-link chains, sessions, referrers.

A visitor's sequence on a site is ordered by the parsed view time (unknown
times first), then path, referer (NULLs first) and ``view_id``, which makes
the order total. A view is a *link* when its path equals the next view's
referer: the reader followed a link from this article to the next one. A run
is a maximal stretch of links at consecutive positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import hour_of_day
from trafficlens.operators.sequences import (
    BUCKET, bucket_frames, restore_keys, time_bucket, with_sequence)

# Reading order within a sequence: time (unknown first), path, referer, view id.
READING_ORDER = ("ts", "path", "referer", "view_id")


def reading_order() -> list[Column]:
    return [F.col("ts").asc_nulls_first(), F.col("path").asc_nulls_first(),
            F.col("referer").asc_nulls_first(), F.col("view_id").asc()]


def sequence_views(views: DataFrame, keys: Sequence[str] = ("guid",), bucket_seconds: int = 3600) -> DataFrame:
    """Every view with ``row_num`` (1-based position in its sequence) and
    ``next_referer`` (the next view's referer, NULL for the last)."""
    seq = with_sequence(views, keys, READING_ORDER, time_bucket(F.col("ts"), bucket_seconds, F.col("path")),
                        lead=["referer"], position="row_num")
    return seq.withColumn("row_num", F.col("row_num").cast("int"))


def longest_runs(views: DataFrame, keys: Sequence[str] = ("guid",), bucket_seconds: int = 3600) -> DataFrame:
    """``keys`` and ``longest_run``: the most links in a run of the sequence.

    Runs are measured inside each (key, hour) bucket first, treating the
    bucket's last view as provisionally not a link (its next referer lies in
    the next bucket). That last view then stands for its bucket, with what the
    rows before it have told: views ``n``, the run that opens the bucket, the
    run that ends just before the last view, the best run and the first
    referer. These rows are put in order per key; the next bucket's first
    referer settles the last view, and runs crossing buckets are the tail of
    one bucket, the views of the all-link buckets after it, and the opening run
    of the next one. No row is joined back and no window is partitioned by the
    key alone over rows. Rows are ordered by their own columns, since a struct
    of them would be shuffled as a second copy, and each shuffle is sorted once.
    """
    df, parts = bucket_frames(views, keys, time_bucket(F.col("ts"), bucket_seconds, F.col("path")))
    kparts = parts[:-1]
    local = Window.partitionBy(*parts).orderBy(*reading_order())
    so_far = local.rowsBetween(Window.unboundedPreceding, 0)
    df = (df.withColumn("_n", F.row_number().over(local))
          .withColumn("_last", F.lead(F.lit(False), 1, True).over(local))
          .withColumn("_link", F.coalesce(F.col("path") == F.lead("referer").over(local), F.lit(False)))
          .withColumn("_gap", F.when(~F.col("_link"), F.col("_n"))))
    df = df.withColumn("_run", F.col("_n") - F.coalesce(F.max("_gap").over(so_far), F.lit(0)))
    buckets = (df.withColumn("_open", F.min("_gap").over(so_far) - 1)
               .withColumn("_before_last", F.lag("_run", 1, 0).over(local))
               .withColumn("_best", F.max("_run").over(so_far))
               .withColumn("_first_ref", F.first("referer").over(so_far))
               .filter("_last").select(*parts, "_n", "_open", "_before_last", "_best", "_first_ref", "path"))
    across = Window.partitionBy(*kparts).orderBy(BUCKET)
    so_far = across.rowsBetween(Window.unboundedPreceding, 0)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    last_link = F.coalesce(F.col("path") == F.lead("_first_ref").over(across), F.lit(False))
    buckets = (buckets.withColumn("_last_link", last_link)
               .withColumn("_full", F.col("_last_link") & (F.col("_open") == F.col("_n") - 1))
               .withColumn("_tail", F.when(F.col("_last_link"), F.col("_before_last") + 1).otherwise(F.lit(0)))
               .withColumn("_carried", F.sum(F.when(F.col("_full"), F.col("_n")).otherwise(F.lit(0))).over(so_far)))
    # The run that reaches a bucket: the tail of the last bucket that isn't full, and the full ones since.
    tail = F.last(F.when(~F.col("_full"), F.col("_tail") - F.col("_carried")), ignorenulls=True).over(earlier)
    closed = buckets.withColumn("_crossing", F.coalesce(tail, F.lit(0)) + F.col("_carried") + F.col("_open")).filter(~F.col("_full"))
    return closed.groupBy(*kparts).agg(F.max(F.greatest("_best", "_tail", "_crossing")).cast("int").alias("longest_run")) \
        .select(*restore_keys(keys), "longest_run")


def chain_users(views: DataFrame, more_than: int = 5) -> DataFrame:
    """Visitors (NULL id included) with a run of more than ``more_than`` links."""
    return longest_runs(views, ["guid"]).filter(F.col("longest_run") > more_than).select("guid")


def longest_chains(views: DataFrame) -> DataFrame:
    """``domain, guid, longest_run`` for every visitor of every domain."""
    return longest_runs(views, ["domain", "guid"])


def join_pieces(pieces: DataFrame, within: Sequence[str], gap_seconds: int, start: str, end: str, views: Column,
                first: str | None = None, last: str | None = None) -> DataFrame:
    """Join the pieces of every ``within`` that follow each other after at most ``gap_seconds``.

    ``start``, ``end`` and ``views`` say when a piece begins and ends and what it holds; ``first`` and
    ``last`` name columns of which the joined piece keeps the first and the last value. Its last row gets
    all it needs from the rows before it, so one sort serves every step and nothing is grouped again.
    """
    in_order = Window.partitionBy(*within).orderBy(start, *([first] if first else []))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    pause = F.timestamp_diff("SECOND", F.lag(end).over(in_order), F.col(start))
    pieces = (pieces.withColumn("_opens", F.coalesce(pause > F.lit(gap_seconds), F.lit(True)))
              .withColumn("_so_far", F.sum(views).over(so_far)))
    opening = F.struct(F.col(start).alias("start"), (F.col("_so_far") - views).alias("before"),
                       *([F.col(first).alias("first")] if first else []))
    joined = (pieces.withColumn("_opening", F.last(F.when(F.col("_opens"), opening), ignorenulls=True).over(so_far))
              .withColumn("_closes", F.coalesce(F.lead("_opens").over(in_order), F.lit(True))).filter("_closes"))
    return joined.select(
        *within, F.col("_opening.start").alias("session_start"), F.col(end).alias("session_end"),
        (F.col("_so_far") - F.col("_opening.before")).alias("views"),
        *([F.col("_opening.first").alias("_first"), F.col(last).alias("_last")] if first else []))


def sessions(views: DataFrame, gap_seconds: int = 30 * 60, bucket_seconds: int = 3600,
             edges_of: str | None = None) -> DataFrame:
    """Cut each (guid, domain) sequence of timed views into sessions.

    A view more than ``gap_seconds`` after the previous one starts a new
    session (exactly the gap stays). Views without a visitor or time are
    ignored. One row per session: start, end and number of views. ``edges_of``
    names a column whose values at the first and last view are added as
    ``first_<column>`` and ``last_<column>`` (views at the same time are ordered by it).

    Views are joined inside each (visitor, site, hour) bucket first and
    reduced to pieces (start, end, views). A piece ends only at a pause longer
    than the gap, so an hour holds at most two pieces and a visitor's pieces
    are bounded by its active buckets, not its views. The pieces are then joined
    per visitor and site in the same way; only pieces are regrouped.
    """
    timed = views.filter(F.col("guid").isNotNull() & F.col("ts").isNotNull())
    keys = ["guid", "domain"]
    df, parts = bucket_frames(timed, keys, time_bucket(F.col("ts"), bucket_seconds))
    pieces = join_pieces(df, parts, gap_seconds, "ts", "ts", F.lit(1), edges_of, edges_of)
    edges = ("_first", "_last") if edges_of else ()
    merged = join_pieces(pieces, parts[:-1], gap_seconds, "session_start", "session_end", F.col("views"), *edges)
    return merged.select(*restore_keys(keys), "session_start", "session_end", "views",
                         *(F.col(edge).alias(f"{edge[1:]}_{edges_of}") for edge in edges))


def session_stats(sessions_df: DataFrame) -> DataFrame:
    """Per domain: sessions, one-view sessions, mean views and mean length (s)."""
    length = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return sessions_df.groupBy("domain").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") == 1).alias("single_view_sessions"),
        F.avg("views").alias("avg_views"),
        F.avg(length.cast("double")).alias("avg_seconds"))


def referer_source(referer: Column) -> Column:
    """'internal' (an article of the site, referer starting with '/'),
    'none' (no referer) or 'external'."""
    return (F.when(referer.isNull(), "none")
            .when(referer.startswith("/"), "internal")
            .otherwise("external"))


def referer_source_mix(views: DataFrame) -> DataFrame:
    """Views per domain by source: 'internal', 'external' or 'none'."""
    source = referer_source(F.col("referer"))
    return views.groupBy("domain", source.alias("source")).agg(F.count(F.lit(1)).alias("pageviews"))


def hourly_referral_flow(views: DataFrame) -> DataFrame:
    """Per domain and hour of day: views arriving from another article of the
    site, from outside and with no referer, and the internal share of all
    views in percent. Shows at which hours readers browse on from article to
    article rather than land from elsewhere. All counts come from one
    aggregate with map-side partial sums; an unreadable time is a NULL hour."""
    source = referer_source(F.col("referer"))

    def views_from(name: str) -> Column:
        return F.count(F.when(source == name, F.lit(1)))

    counts = views.groupBy("domain", hour_of_day(F.col("ts")).alias("hour_of_day")).agg(
        views_from("internal").alias("internal_views"),
        views_from("external").alias("external_views"),
        views_from("none").alias("direct_views"),
        F.count(F.lit(1)).alias("pageviews"))
    return counts.withColumn("internal_percentage", F.col("internal_views") * 100 / F.col("pageviews"))
