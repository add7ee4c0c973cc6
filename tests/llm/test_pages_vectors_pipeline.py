import numpy as np
import pytest

from trafficlens.llm import nearest
from trafficlens.llm.main_text import extract_main_text, extract_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<nav><a href="/a>b">Home</a></nav><div class="notice">We changed our terms of use today</div>
<article><h1>A &lt;b&gt; title</h1><p>First <b>li</b>ne&nbsp;of
 text.<div class="ad">Buy this thing now</div><p>Second &amp;amp; last.<script>if (a < b) { "<p>no</p>" }</script>
<form><p>Your name</p></form><p>End.</p></article><section class="comments"><p>I read all of this and liked it</p></section>
<footer>Imprint</footer>"""


@pytest.mark.parametrize("page,text", [
    (PAGE, "A <b> title First line of text. Second &amp; last. End."),
    (None, ""), ("", ""), ("<p></p>", ""), ("just text", "just text"),
    ("<div><p>Short.</p></div>", "Short."),
    ("<nav>Only</nav><footer>rest</footer>", ""),
    ("<p>a < b and c > d</p>", "a < b and c > d"),
    ('<article><p>First.</p><section class="side effects"><p>Dizzy.</p></section><div class="message"><p>To all.</p></div>'
     '<div hidden><p>Last.</p></div></article>', "First. Dizzy. To all. Last."),
    ('<div class="kopfzeile"><p>Morgenblatt, Ausgabe vom Dienstag</p></div><article><p>Der Weg ist offen.</p></article>'
     '<div class="kommentare"><p>' + "Das finde ich gut. " * 30 + "</p></div>", "Der Weg ist offen."),
    ("<main>" + "<p>word</p>" * 20_000 + "</main>", " ".join(["word"] * 20_000)),
])
def test_main_text(page, text):
    assert extract_main_text(page) == text


def test_pages_keep_their_columns(spark):
    rows = spark.createDataFrame([(1, PAGE, "old", 2), (1, PAGE, "old", 2), (2, None, None, None)],
                                 "page_id long, html string, text string, tags long")
    got = extract_pages(rows)
    assert sorted(got.columns) == ["page_id", "tags", "text"]
    assert sorted((r.page_id, r.text[:3]) for r in got.collect()) == [(1, "A <"), (1, "A <"), (2, "")]
    assert extract_pages(rows.limit(0)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf string, score int")


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)).astype(np.float32)
    points[100:140] = points[100]
    rows = [(i, p.tolist(), "x", 1) for i, p in enumerate(points)]
    odd = [(5000, None, "x", 1), (5001, [0.0] * 24, "x", 1), (5002, [float("nan")] * 24, "x", 1),
           (5003, [None] + [1.0] * 23, "x", 1), (5004, [], "x", 1), (5005, [float("inf")] * 24, "x", 1), rows[7]]
    table = vectors(spark, rows + odd)
    got = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).collect()
    assert len(got) == 60 * 5
    exact = points.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    found = 0
    for q in range(0, 3000, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        found += len(set(best) & {r.vec_id for r in own})
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
    assert found >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 100] == [101, 102, 103, 104, 105]


def test_nearest_neighbours_in_the_own_leaf_are_all_kept(spark):
    points = np.random.default_rng(3).normal(size=(400, 24)).astype(np.float32)
    table = vectors(spark, [(i, p.tolist(), "x", 1) for i, p in enumerate(points)])
    unit = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    expected = {(q, v) for q, row in enumerate(scores) for v in np.argsort(-row)[:5].tolist()}
    assert {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(table, table, k=5).collect()} == expected


def test_nearest_neighbours_do_not_depend_on_parts_of_leaves(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(3000, 16)).astype(np.float32)
    table = vectors(spark, [(i, p.tolist(), "x", 1) for i, p in enumerate(points)])
    find = lambda: sorted(nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect())
    whole = find()
    monkeypatch.setattr(nearest, "PART", 100)
    in_parts = find()
    assert [r[:3] for r in in_parts] == [r[:3] for r in whole] and len(whole) == 750


def test_nearest_neighbours_of_small_tables(spark):
    table = vectors(spark, [(0, [1.0, 0.0], "x", 1), (1, [1.0, 1.0], "x", 1), (2, [0.0, 2.0], "x", 1)])
    got = nearest.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2)]
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    assert nearest.nearest_neighbours(table.limit(1), table.limit(1)).count() == 0


def corpus(spark, folder, rows, labels=(), items=()):
    """Documents with a column of their own named like a score, and a folder with the other tables."""
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame([(*row, "en", "own") for row in rows], "doc_id long, text string, source string, lang string, score string")
