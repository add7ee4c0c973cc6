import pytest
from pyspark.sql import functions as F

from trafficlens.operators import navigation as N
from trafficlens.operators.sequences import time_bucket, with_sequence
from trafficlens.plans import navigation_reports as R
from tests.oracle import assert_same

CASES = [
    (R.site_next_referer, R.SITE_NEXT_REFERER_SQL),
    (R.site_chain_users, R.SITE_CHAIN_USERS_SQL),
    (R.longest_chain_per_user, R.LONGEST_CHAIN_PER_USER_SQL),
    (R.site_sessions, R.SITE_SESSIONS_SQL),
    (R.domain_session_stats, R.DOMAIN_SESSION_STATS_SQL),
    (R.referer_source_mix, R.REFERER_SOURCE_MIX_SQL),
    (R.hourly_referral_flow, R.HOURLY_REFERRAL_FLOW_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def _chain_rows(spark, rows):
    df = spark.createDataFrame(rows, "view_id long, guid string, ts timestamp_ntz, path string, referer string")
    return df


def test_only_unbroken_chains_qualify(spark):
    """Made-up readers: one follows links through a night, one returns to the front
    page halfway, so neither half of that chain is long enough."""
    import datetime as dt
    start = dt.datetime(2024, 6, 3, 21, 40)
    night = ["/storm", "/harbour", "/ferry", "/island", "/school", "/teacher", "/pension", "/budget"]
    rows = []
    for reader, visits in (("owl", [night]), ("lark", [night[:4], night[4:]])):
        for visit in visits:
            for before, path in zip([None, *visit], visit):
                rows.append((len(rows), reader, start + dt.timedelta(minutes=25 * len(rows)), path, before))
    got = [r.guid for r in N.chain_users(_chain_rows(spark, rows), 5).collect()]
    assert got == ["owl"]


@pytest.mark.parametrize("links,expected", [(5, []), (6, ["u"])])
def test_chain_threshold_both_sides(spark, links, expected):
    import datetime as dt
    base = dt.datetime(2023, 3, 1)
    rows = [(i, "u", base + dt.timedelta(hours=5 * i), f"/a{i}", None if i == 0 else f"/a{i - 1}")
            for i in range(links + 1)]
    got = [r.guid for r in N.chain_users(_chain_rows(spark, rows), 5).collect()]
    assert got == expected


def test_sequence_matches_plain_window_across_buckets(spark):
    """Brute force: the bucketed sequence equals a single window per visitor."""
    import random
    import datetime as dt
    from pyspark.sql import Window
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        guid = rnd.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rnd.random() < 0.05 else dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        rows.append((i, guid, ts, f"/p{rnd.randrange(6)}", rnd.choice([None, "/p1", "/p2", "/p3"])))
    df = _chain_rows(spark, rows)
    got = N.sequence_views(df).select("view_id", "row_num", "next_referer")
    w = Window.partitionBy("guid").orderBy(*N.reading_order())
    exp = df.select("view_id", F.row_number().over(w).alias("row_num"), F.lead("referer").over(w).alias("next_referer"))
    assert sorted(got.collect()) == sorted(exp.collect())
    lag = with_sequence(df, ["guid"], N.READING_ORDER, F.lit(0).cast("long"), lag=["path"], position=None)
    exp_lag = df.select("view_id", F.lag("path").over(w).alias("prev_path"))
    assert sorted(lag.select("view_id", "prev_path").collect()) == sorted(exp_lag.collect())


def _brute_longest(rows):
    """Longest run per visitor by walking each sorted sequence in Python."""
    from itertools import groupby
    key = lambda r: (r[2] is not None, r[2] or 0, r[3], r[4] is not None, r[4] or "", r[0])
    out = {}
    for guid, seq in groupby(sorted(rows, key=lambda r: (r[1] is None, r[1] or "")), key=lambda r: r[1]):
        seq = sorted(seq, key=key)
        best = run = 0
        for a, b in zip(seq, seq[1:] + [None]):
            if b is not None and b[4] is not None and a[3] == b[4]:
                run += 1
                best = max(best, run)
            else:
                run = 0
        out[guid] = best
    return out


def test_longest_runs_across_many_hours_match_brute_force(spark):
    """Chains that run through whole hours, open and close hours, and visitors
    without id or time."""
    import random
    import datetime as dt
    rnd = random.Random(11)
    rows, i = [], 0
    for guid in ["hot", "a", "b", None]:
        t = dt.datetime(2023, 5, 1)
        prev_path = None
        for _ in range(600 if guid == "hot" else 80):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 20, 61, 130]))
            path = f"/p{rnd.randrange(40)}"
            ref = prev_path if rnd.random() < 0.85 else rnd.choice([None, "/p1", "https://x.example/"])
            ts = None if rnd.random() < 0.03 else t
            rows.append((i, guid, ts, path, ref))
            prev_path, i = path, i + 1
    df = _chain_rows(spark, rows)
    got = {r.guid: r.longest_run for r in N.longest_runs(df, ["guid"]).collect()}
    assert got == _brute_longest(rows)


def test_sessions_sort_once_per_shuffle(spark):
    views = spark.createDataFrame([], "guid string, domain string, ts timestamp_ntz, article string, view_id long")
    plan = N.sessions(views, edges_of="article")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Sort [") == 2


def test_sessions_of_odd_views(spark):
    """Made-up views: no site, no article, no visitor, no time, a view that comes twice, a pause of exactly the gap."""
    import datetime as dt
    start = dt.datetime(2024, 2, 1, 9, 50)
    at = [start + dt.timedelta(minutes=m) for m in (0, 30, 60)] + [start + dt.timedelta(minutes=90, seconds=1)]
    rows = [("u", "a", at[0], "/y"), ("u", "a", at[0], None), ("u", "a", at[1], "/b"), ("u", "a", at[2], "/c"), ("u", "a", at[2], "/d"),
            ("u", "a", at[3], None), ("u", None, at[1], "/n"), ("u", None, at[1], "/n"), (None, "a", at[1], "/b"), ("u", "a", None, "/b")]
    views = spark.createDataFrame(rows, "guid string, domain string, ts timestamp_ntz, article string").withColumn("view_id", F.lit(1))
    got = {tuple(r) for r in N.sessions(views, edges_of="article").collect()}
    assert got == {("u", "a", at[0], at[2], 5, None, "/d"), ("u", "a", at[3], at[3], 1, None, None), ("u", None, at[1], at[1], 2, "/n", "/n")}
    assert {tuple(r) for r in N.sessions(views).collect()} == {r[:5] for r in got}


def test_runs_shuffle_each_text_once_and_sort_once_per_shuffle(spark):
    df = _chain_rows(spark, [(1, "u", None, "/a", None)])
    plan = N.longest_runs(df, ["guid"])._jdf.queryExecution().executedPlan().toString()
    assert "struct(" not in plan
    assert plan.count("Exchange ") == plan.count("Sort [") == 2


def test_runs_of_odd_views(spark):
    """Made-up views: no path, no visitor, a view that comes twice, a visitor of one view."""
    import datetime as dt
    at = [dt.datetime(2024, 2, 1, 9 + hour // 2, 30 * (hour % 2)) for hour in range(8)]
    rows = [(1, "u", at[0], None, None), (2, "u", at[1], "/a", None), (3, "u", at[2], "/b", "/a"), (4, "u", at[4], "/c", "/b"),
            (5, "u", at[6], "/d", "/c"), (6, None, at[0], "/x", "/y"), (7, None, at[3], "/z", "/x"),
            (8, "twice", at[0], "/a", "/a"), (8, "twice", at[0], "/a", "/a"), (9, "once", None, None, None)]
    got = {r.guid: r.longest_run for r in N.longest_runs(_chain_rows(spark, rows)).collect()}
    assert got == {"u": 3, None: 1, "twice": 1, "once": 0}
    assert N.longest_runs(_chain_rows(spark, [])).count() == 0


def test_hot_visitor_is_spread_over_partitions(spark):
    """A made-up log where one visitor makes a third of all views: after the
    sequence window no partition holds more than a fifth of the rows (a plain
    per-visitor window would put the third in one partition)."""
    import datetime as dt
    rows = []
    for i in range(6000):
        guid = "crawler" if i % 3 == 0 else f"u{i % 500}"
        rows.append((i, guid, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=7 * i), f"/p{i % 50}", f"/p{(i - 1) % 50}"))
    df = _chain_rows(spark, rows)
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        sizes = [r["count"] for r in N.sequence_views(df).groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 6000
    assert max(sizes) < 6000 / 5


def test_views_without_a_time_are_spread_by_path(spark):
    """Made-up views of one visitor, none with a readable time."""
    rows = [(i, None, f"/{'abcdefgh'[i * 5 % 8]}{i % 97}" if i % 50 else None, f"/{'abcdefgh'[i % 8]}{i % 89}", "v") for i in range(4000)]
    views = spark.createDataFrame(rows, "view_id long, ts timestamp_ntz, path string, referer string, guid string")
    buckets = views.groupBy(time_bucket(F.col("ts"), untimed=F.col("path"))).count().collect()
    assert len(buckets) > 500 and max(r["count"] for r in buckets) < 100
    order = sorted(rows, key=lambda r: (r[2] is not None, r[2] or "", r[3], r[0]))
    expected = {r[0]: (n + 1, order[n + 1][3] if n + 1 < len(order) else None) for n, r in enumerate(order)}
    assert {r.view_id: (r.row_num, r.next_referer) for r in N.sequence_views(views).collect()} == expected


@pytest.mark.parametrize("seconds", [60, 900, 86400])
def test_bucket_length_does_not_change_results(spark, odd, seconds):
    from trafficlens.plans.common import load_views
    views = load_views(spark, odd, ("dt", "domain", "path", "referer", "guid"))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    base_runs = sorted(N.longest_runs(views, ["domain", "guid"]).collect(), key=key)
    assert sorted(N.longest_runs(views, ["domain", "guid"], seconds).collect(), key=key) == base_runs
    assert sorted(N.sessions(views, bucket_seconds=seconds).collect(), key=key) == \
        sorted(N.sessions(views).collect(), key=key)
    site = views.filter("domain = 'tinsang.example'")
    assert sorted(N.sequence_views(site, bucket_seconds=seconds).select("view_id", "row_num", "next_referer")
                  .collect(), key=key) == \
        sorted(N.sequence_views(site).select("view_id", "row_num", "next_referer").collect(), key=key)


def test_hourly_referral_flow(spark):
    rows = [(1, "a", "2024-01-01 09:15:00", "/x"), (2, "a", "2024-01-02 09:59:59", "https://out.example/"),
            (3, "a", "2024-01-01 09:00:00", None), (4, "a", "2024-01-01 10:00:00", "/y"),
            (5, "a", "bad time", "/z"), (6, "b", "2024-01-01 09:30:00", "")]
    views = (spark.createDataFrame(rows, "view_id long, domain string, dt string, referer string")
             .withColumn("ts", F.col("dt").try_cast("timestamp_ntz")))
    got = {(r.domain, r.hour_of_day): (r.internal_views, r.external_views, r.direct_views, r.pageviews,
                                       round(r.internal_percentage, 6))
           for r in N.hourly_referral_flow(views).collect()}
    assert got == {("a", 9): (1, 1, 1, 3, round(100 / 3, 6)), ("a", 10): (1, 0, 0, 1, 100.0),
                   ("a", None): (1, 0, 0, 1, 100.0), ("b", 9): (0, 1, 0, 1, 0.0)}
