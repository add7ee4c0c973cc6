"""From the raw log to views.

The collector can deliver a view more than once under the same ``view_id``.
Every report counts a view once: the copy received first stands for the view.
Copies are ranked by a total order (``received_at``, then the view's columns),
so a task re-run after a lost executor picks the same copy.

The collapse shuffles on ``view_id`` only, which is close to unique, so it
stays balanced however skewed visitors or sites are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.time import strict_timestamp

VIEW_COLUMNS = ("dt", "domain", "path", "guid", "referer", "category", "loc_id")


def distinct_views(raw: DataFrame, columns: Iterable[str] = VIEW_COLUMNS,
                   keep_received_at: bool = False) -> DataFrame:
    """One row per ``view_id`` with the given columns of its earliest copy.

    Adds ``ts``, the strictly parsed view time (NULL when ``dt`` is unreadable),
    when ``dt`` is among the columns. Only the named columns are read, so the
    scan and the shuffle stay narrow.

    The copies of a view meet in one window partition (a shuffle on
    ``view_id``) and are ranked there; with few re-deliveries a map-side
    pre-aggregation would sort everything and remove almost nothing, so the
    only sort is the one after the shuffle.
    """
    cols = [c for c in columns if c not in ("view_id", "received_at")]
    # Copies received at the same instant are ordered by (dt, domain) and then
    # the other read columns in the fixed order of VIEW_COLUMNS, NULLs last.
    order = ["dt", "domain"] + [c for c in VIEW_COLUMNS if c in cols and c not in ("dt", "domain")]
    order += [c for c in cols if c not in order]
    copies = Window.partitionBy("view_id").orderBy(
        F.col("received_at").asc_nulls_first(), *[F.col(c).asc_nulls_last() for c in order])
    # The first copy is the one with no copy before it. (Stated with lag, the
    # filter is not rewritten into a map-side group limit, which would sort
    # every map partition to drop the ~1.5% re-deliveries.)
    ranked = raw.select("view_id", "received_at", *order).withColumn(
        "_first", F.lag(F.lit(1)).over(copies).isNull())
    keep = ["view_id"] + (["received_at"] if keep_received_at else []) + cols
    out = ranked.filter(F.col("_first")).select(*keep)
    if "dt" in cols:
        out = out.withColumn("ts", strict_timestamp("dt"))
    return out


def site_views(views: DataFrame, site: str | None) -> DataFrame:
    """Views of one site (exact match on ``domain``), or all views."""
    return views if site is None else views.filter(F.col("domain") == F.lit(site))
