"""Time parsing and labels do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.time import (date_label, full_weekday, hour_of_day, hour_start, month_label,
                                        short_weekday, strict_timestamp)

# Made-up view times: one inside the New York spring-forward gap, one at a
# year boundary, and unreadable ones.
TIMES = ["2023-03-12 02:30:00", "2023-12-31 23:59:59", "2023-02-30 10:00:00", " 2023-07-01 08:00:00",
         "2023-05-04", "2023-01-01 10:00:00\n", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_labels_are_zone_free(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "dt string").withColumn("ts", strict_timestamp("dt"))
        rows = df.select("dt", date_label(F.col("ts")).alias("d"), month_label(F.col("ts")).alias("m"),
                         hour_of_day(F.col("ts")).alias("h"), short_weekday(F.col("ts")).alias("w"),
                         full_weekday(F.col("ts")).alias("fw"), hour_start(F.col("ts")).cast("string").alias("hs"))
        got = {r.dt: (r.d, r.m, r.h, r.w, r.fw, r.hs) for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["2023-03-12 02:30:00"] == ("2023-03-12", "2023-03", 2, "Sun", "Sunday", "2023-03-12 02:00:00")
    assert got["2023-12-31 23:59:59"] == ("2023-12-31", "2023-12", 23, "Sun", "Sunday", "2023-12-31 23:00:00")
    for bad in TIMES[2:]:
        assert got[bad] == (None, None, None, None, None, None)
