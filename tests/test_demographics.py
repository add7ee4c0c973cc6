import pytest
from pyspark.sql import functions as F

from trafficlens.operators import demographics as D
from trafficlens.operators.ingest import enriched_views
from trafficlens.plans import demographic_reports as R
from tests.oracle import assert_same

CASES = [
    (R.enrich_with_profiles, R.ENRICH_WITH_PROFILES_SQL),
    (R.attach_dwell_times, R.ATTACH_DWELL_TIMES_SQL),
    (R.age_share, R.AGE_SHARE_SQL),
    (R.gender_share, R.GENDER_SHARE_SQL),
    (R.site_category_engagement, R.SITE_CATEGORY_ENGAGEMENT_SQL),
    (R.site_category_segment_mix, R.SITE_CATEGORY_SEGMENT_MIX_SQL),
    (R.age_band_dwell_averages, R.AGE_BAND_DWELL_AVERAGES_SQL),
    (R.category_dwell_averages, R.CATEGORY_DWELL_AVERAGES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_shares_add_up_to_100(spark, odd):
    for df in (R.age_share(spark, odd), R.gender_share(spark, odd)):
        row = df.agg(F.sum("pageviews_percentage").alias("p"), F.sum("users_percentage").alias("u")).first()
        assert abs(row.p - 100) < 1e-9 and abs(row.u - 100) < 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pivot_can_be_stored_and_rows_add_up_to_100(spark, folder, request, tmp_path):
    path = str(tmp_path / "pivot")
    R.site_category_segment_pivot(spark, request.getfixturevalue(folder)).write.parquet(path)
    pivot = spark.read.parquet(path)
    cols = [c for c in pivot.columns if c != "category"]
    for row in pivot.collect():
        values = [row[c] for c in cols]
        assert all(v is not None for v in values)
        assert abs(sum(values) - 100) < 1e-9


def test_pivot_with_known_segments_and_null_gender(spark):
    # Made-up views and profiles for the test.
    views = spark.createDataFrame(
        [(1, "u1", "news"), (2, "u1", "news"), (3, "u2", "news"), (4, "u3", "sport")],
        "view_id long, guid string, category string")
    profiles = spark.createDataFrame(
        [("u1", 17, "Male", "2023-01-01 00:00:00"), ("u2", 50, "Female", "2023-01-01 00:00:00"),
         ("u3", 30, None, "2023-01-01 00:00:00")],
        "guid string, age long, gender string, updated_at string"
    ).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    mix = {(r.category, r.age_gender_category): r.percentage for r in D.segment_mix(views, profiles).collect()}
    assert mix == {("news", "Male_Unknown"): 200 / 3, ("news", "Female_50+"): 100 / 3, ("sport", None): 100.0}
    pivot = D.segment_pivot(D.segment_mix(views, profiles))
    assert set(pivot.columns) == {"category", "male_unknown", "female_50+", "null"}


def test_pivot_merges_spellings_of_a_gender(spark):
    mix = spark.createDataFrame([("news", "Female_50+", 40.0), ("news", "FEMALE _50+", 35.0), ("news", "Male_18-24", 25.0)],
                                "category string, age_gender_category string, percentage double")
    assert D.segment_pivot(mix).first().asDict() == {"category": "news", "female_50+": 75.0, "male_18-24": 25.0}
    assert D.segment_pivot(mix, ["Female_50+"]).first().asDict() == {"category": "news", "female_50+": 75.0}


def test_current_profile_rule(spark):
    # Made-up profile changes for the test.
    rows = [("g", 30, "Male", "2023-01-01 00:00:00"), ("g", 31, None, "2023-02-01 00:00:00"),
            ("g", 20, "Female", "2023-02-01 00:00:00"), ("g", None, "Female", "2023-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "guid string, age long, gender string, updated_at string") \
        .withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    row = D.current_profiles(df).first()
    assert (row.age, row.gender) == (31, None)


def test_hot_visitor_is_split_in_the_profile_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    # Every second view belongs to one made-up crawler.
    guid = F.when(F.col("id") % 2 == 0, "crawler").otherwise(F.concat(F.lit("g"), F.col("id") % 500))
    views = spark.range(0, 40_000, 1, 16).select(
        F.col("id").alias("view_id"), guid.alias("guid"), F.sha2(F.col("id").cast("string"), 256).alias("path"),
        *[F.lit("x").alias(c) for c in ("dt", "domain", "category", "referer", "loc_id")])
    profiles = views.select("guid").distinct().select(
        "guid", F.lit(30).alias("age"), F.lit("f").alias("gender"), F.lit(1).alias("updated_at"))
    dwell = spark.createDataFrame([(1, 1, 1, 1)], "view_id long, tor int, tos int, top int")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for joined in (D.with_profiles(views, profiles), enriched_views(views, D.current_profiles(profiles), dwell)):
            assert len(joined.collect()) == 40_000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
