"""Age bands.

Two banding schemes are in use: the audience-share reports and the segment
reports draw their boundaries differently (age 50 and unknown ages fall into
different bands), so each has its own preset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audience-share bands, in order: under 18, 18-24, 25-34, 35-50, everything else.
SHARE_BANDS = ("Under 18", "From 18 to 24", "From 25 to 34", "From 35 to 50", "Over 50")
# Segment bands: 18-24, 25-34, 35-49, 50 and above; other ages are unknown.
SEGMENT_BANDS = ("18-24", "25-34", "35-49", "50+", "Unknown")


def share_band(age: Column) -> Column:
    """Band for the audience-share reports; NULL age falls into 'Over 50'."""
    return (F.when(age < 18, "Under 18")
            .when(age.between(18, 24), "From 18 to 24")
            .when(age.between(25, 34), "From 25 to 34")
            .when(age.between(35, 50), "From 35 to 50")
            .otherwise("Over 50"))


def segment_band(age: Column) -> Column:
    """Band for the segment reports; minors and NULL are 'Unknown'."""
    return (F.when(age.between(18, 24), "18-24")
            .when(age.between(25, 34), "25-34")
            .when(age.between(35, 49), "35-49")
            .when(age >= 50, "50+")
            .otherwise("Unknown"))


def segment(gender: Column, age: Column) -> Column:
    """'<gender>_<band>'; NULL when gender is NULL."""
    return F.concat(gender, F.lit("_"), segment_band(age))
