import os

import pytest

from trafficlens.operators import  screening


def test_screened_traffic_of_odd_views(spark):
    """Made-up views: without visitor, time or browser, and one that comes twice."""
    rows = [("a", "2024-02-01", "u", "Firefox"), ("a", "2024-02-01", "u", "Firefox"), ("a", "2024-02-01", "v", None), ("a", "2024-02-01", None, None),
            ("a", "2024-02-01", None, "Some-Bot"), ("a", None, "v", "x"), ("b", "2024-02-01", "crawls", "SPIDER"), ("b", "2024-02-01", "crawls", "Firefox"),
            (None, "2024-02-01", "u", "Firefox"), ("b", None, None, "bot")]
    views = spark.createDataFrame(rows, "domain string, day string, guid string, browser_code string").selectExpr("*", "cast(day AS timestamp_ntz) AS ts")
    automated = screening.automated_visitors(views)
    assert [tuple(r) for r in automated.collect()] == [("crawls", "declared")]
    assert screening.human_views(views, automated).count() == 6
    got = {tuple(r)[:2]: tuple(r)[2:] for r in screening.screened_daily_traffic(views, automated).collect()}
    assert got == {("a", "2024-02-01"): (5, 4, 2), ("a", None): (1, 1, 1), ("b", "2024-02-01"): (2, 0, 0),
                   (None, "2024-02-01"): (1, 1, 1), ("b", None): (1, 0, 0)}
