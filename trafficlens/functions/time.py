"""Time parsing and calendar labels.

The log's ``dt`` is wall-clock text with no zone. It is parsed to a zone-free
timestamp (``timestamp_ntz``) so labels and hours never shift with the session
time zone or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly four-digit year, month, day, hour, minute, second; nothing around it.
DT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INVALID_DATE_TEXT = "Invalid Date Format"


def strict_timestamp(dt: Column | str) -> Column:
    """``dt`` as a zone-free timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss``
    and a real calendar time; NULL otherwise (junk, blanks, impossible dates).

    The pattern check comes first because the cast alone also accepts bare
    dates, a ``T`` separator and surrounding blanks.
    """
    dt = F.col(dt) if isinstance(dt, str) else dt
    well_formed = (F.length(dt) == 19) & dt.rlike(DT_PATTERN)
    return F.when(well_formed, dt.try_cast("timestamp_ntz"))


# English weekday names, Sunday first (the order of Spark's dayofweek 1-7).
SHORT_WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
FULL_WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Labels are built from the zone-free date and hour of ``ts``. Formatting a
# zone-free timestamp with date_format would pass it through the session time
# zone, where a wall-clock time inside a daylight-saving gap does not exist.


def date_label(ts: Column) -> Column:
    """'yyyy-MM-dd' of a timestamp."""
    return F.to_date(ts).cast("string")


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.substring(F.to_date(ts).cast("string"), 1, 7)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def hour_start(ts: Column) -> Column:
    """The zone-free timestamp of the start of the hour of ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def short_weekday(ts: Column) -> Column:
    """English three-letter weekday ('Mon' ... 'Sun')."""
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in SHORT_WEEKDAYS]),
                                               F.dayofweek(F.to_date(ts))))


def full_weekday(ts: Column) -> Column:
    """English weekday name ('Monday' ... 'Sunday')."""
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in FULL_WEEKDAYS]),
                                               F.dayofweek(F.to_date(ts))))
