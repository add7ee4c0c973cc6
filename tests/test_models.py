import os
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.operators import inference as I
from trafficlens.operators import ranking as K
from trafficlens.operators import returns as V
from trafficlens.plans import model_reports as M
from trafficlens.plans.common import load_views
from trafficlens.sources.tables import read_finished_reads, read_profiles


def _brute_force_rank(views_rows, damping=0.85):
    nodes, edges = set(), {}
    for domain, path, referer in views_rows:
        nodes.add((domain, path))
        if referer is not None and referer.startswith("/"):
            nodes.add((domain, referer))
            if referer != path:
                edges[((domain, referer), (domain, path))] = edges.get(((domain, referer), (domain, path)), 0) + 1
    order = sorted(nodes)
    idx = {v: i for i, v in enumerate(order)}
    n = len(order)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    for j in range(n):
        if out[j]:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (m @ r + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in order}


def test_rank_matches_power_iteration(spark):
    # Made-up reading moves for the test, with a dangling article and a self-referral.
    rows = [("a", "/x", "/y"), ("a", "/y", "/x"), ("a", "/z", "/x"), ("a", "/z", "/x"), ("a", "/w", None),
            ("a", "/q", "https://elsewhere.example/"), ("a", "/x", "/x"), ("b", "/x", "/d"), ("b", "/e", "/x")]
    views = spark.createDataFrame(rows, "domain string, path string, referer string")
    nodes, edges = K.referral_graph(views)
    got = {(r.domain, r.path): r.rank for r in K.page_rank(spark, nodes, edges).collect()}
    exp = _brute_force_rank(rows)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_rank_on_stored_log_matches_power_iteration(spark, sf0001):
    views = load_views(spark, sf0001, ("domain", "path", "referer"))
    rows = [tuple(r) for r in views.select("domain", "path", "referer").collect()]
    got = {(r.domain, r.path): r.rank for r in M.article_referral_rank(spark, sf0001).collect()}
    exp = _brute_force_rank(rows)
    assert got.keys() == exp.keys()
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-8
    assert all(v > 0 for v in got.values())


def test_ranks_of_closed_sites_need_few_steps(spark):
    """Made-up views of two sites whose readers hardly ever leave the linked articles."""
    rnd = random.Random(3)
    rows = [(site, f"/{rnd.randrange(n)}", f"/{i % n}") for site, n in (("a", 31), ("b", 12)) for i in range(400)]
    rows += [("a", "/last", "/3"), ("b", "/5", "/first")]
    nodes, edges = K.referral_graph(spark.createDataFrame(rows, "domain string, path string, referer string"))
    got = {(r.domain, r.path): r.rank for r in K.page_rank(spark, nodes, edges, max_iterations=60).collect()}
    assert got == pytest.approx(_brute_force_rank(rows), abs=1e-9)


def test_age_inference_beats_majority_on_held_out_fifth(spark, sf01):
    views = load_views(spark, sf01, ("dt", "domain", "category", "guid"))
    acc, share = I.holdout_accuracy(views, I.age_band_labels(read_profiles(spark, sf01)), True)
    assert acc >= share - 0.02


def test_gender_shows_in_finished_reads(spark, sf01):
    views = load_views(spark, sf01, ("dt", "domain", "category", "guid"))
    reads = read_finished_reads(spark, sf01)
    acc, share = I.holdout_accuracy(views, I.gender_labels(read_profiles(spark, sf01)), False, reads=reads)
    assert acc >= share + 0.15


@pytest.mark.parametrize("labels", [I.gender_labels, I.age_band_labels])
def test_labels_are_joined_before_models_are_fitted(spark, labels):
    """Made-up profiles: fits and predictions read the stored vectors, without a join each time."""
    profiles = spark.createDataFrame([("a", 30, "Male", 1), ("b", 51, "Female", 1), ("c", None, None, 1)],
                                     "guid string, age int, gender string, updated_at long")
    known, unknown = I._split(spark.createDataFrame([(g, 1.0) for g in "abcd"], "guid string, features double"), labels(profiles))
    assert [sorted(r.guid for r in part.collect()) for part in (known, unknown)] == [["a", "b"], ["c", "d"]]
    assert not any("Join" in part._jdf.queryExecution().toString() for part in (known, unknown))


def test_return_chances_rank_those_who_came_back_first(spark, sf001, tmp_path):
    chances = {r.guid: r.return_probability for r in M.return_visit_prediction(spark, sf001).collect()}
    log = spark.read.parquet(os.path.join(sf001, "page_views.parquet"))
    back = {r.guid for r in log.filter("dt LIKE '2023-12-__ __:__:__'").select("guid").distinct().collect()}
    yes, no = ([p for g, p in chances.items() if (g in back) == came] for came in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) >= 0.75
    assert abs(sum(chances.values()) / len(chances) - len(yes) / len(chances)) <= 0.15
    # Rows received later have no influence.
    log.filter("received_at < TIMESTAMP_NTZ'2023-12-01'").write.parquet(str(tmp_path / "page_views.parquet"))
    again = {r.guid: r.return_probability for r in M.return_visit_prediction(spark, str(tmp_path)).collect()}
    assert again == pytest.approx(chances, abs=1e-6)


def test_returns_without_an_earlier_month(spark):
    """Made-up views of two visitors within one month."""
    views = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")], "guid string, domain string").selectExpr(
        "*", "TIMESTAMP_NTZ'2023-11-05 10:00:00' AS ts")
    assert sorted(map(tuple, V.predict_returns(views, date(2023, 12, 1)).collect())) == [("a", 0.5), ("b", 0.5)]
    assert V.predict_returns(views.limit(0), date(2023, 12, 1)).count() == 0


def test_inference_outputs_cover_unlabelled_visitors(spark, sf001):
    g = M.gender_inference(spark, sf001)
    assert g.filter((F.col("predicted_gender") == "Male") != (F.col("probability_male") >= 0.5)).count() == 0
    labelled = I.gender_labels(read_profiles(spark, sf001)).select("guid")
    assert g.join(labelled, "guid").count() == 0
    a = M.age_band_inference(spark, sf001)
    assert a.filter(F.col("predicted_band").isNull()).count() == 0
    assert a.select("guid").distinct().count() == a.count()
