import random

import pytest

from trafficlens.llm.quality import fit_quality, score_quality

SCHEMA = "doc_id long, text string, lang string, score string, quality int"


def texts(count: int, first: int = 0):
    """Made-up texts of random words; every third one shouts, stutters or is full of marks."""
    random.seed(first)
    rows = []
    for i in range(first, first + count):
        words = ["".join(random.choices("aeiourstnl", k=random.randint(2, 9))) for _ in range(random.randint(20, 80))]
        spoiled = [" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(5)), " | ".join(words)]
        text = spoiled[i // 3 % 3] if i % 3 == 0 else " ".join(words).capitalize() + "."
        rows.append((i, text, "en", "old", int(i % 3 > 0)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    docs = spark.createDataFrame(texts(400), SCHEMA)
    labels = docs.select("doc_id", "quality").unionByName(
        spark.createDataFrame([(None, 1), (3, None), (1, 7), (99999, 1)], "doc_id long, quality int"))
    model = fit_quality(docs, labels)
    odd = [(9001, None, None, None, None), (9001, None, None, None, None), (9002, "", "en", "", 1), (9003, " \n", "en", "", 1),
           (None, "word " * 100_000, "en", "", 1)]
    got = score_quality(spark.createDataFrame(texts(300, 1000) + odd, SCHEMA), model).collect()
    assert len(got) == 305 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.quality) for r in got if r.doc_id and r.doc_id < 9000) >= 290
    assert {f for f in got[0].asDict()} == {"doc_id", "text", "lang", "score", "quality"}


@pytest.mark.parametrize("quality,score", [(1, 1.0), (0, 0.0), (None, 0.5)])
def test_without_both_classes_nothing_is_told_apart(spark, quality, score):
    docs = spark.createDataFrame(texts(10), SCHEMA)
    labels = docs.selectExpr("doc_id", f"CAST({'NULL' if quality is None else quality} AS INT) AS quality")
    assert {round(r.score, 9) for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {score}
