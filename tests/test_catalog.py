import duckdb
from pyspark.sql import functions as F
from trafficlens.plans import catalog_reports as R

# Made-up pages and rules for the test.
HOME = """<html><head><script>var t='<div class="menu"><a href="/fake.chn">x</a></div>';</script></head>
<body><div class="menu top"><ul><li><a href="/news.chn">n</a></li><li><span><a href="/news.chn">n</a></span>
<li><a href="/empty.htm">e</a><li><a href="/about.html">a</a><li><a href="#top">t</a></ul></div>
<div class="other"><a href="/other.chn">o</a></div></body></html>"""
SECTION = """<html><body><h3><a href="/x">x</a></h3><h3><a href="/x">x again</a></h3>
<div><h3><a href="/y">y</a><a>no link</a></div><p><a href="/z">z</a></p>
<script>document.write('<h3><a href="/w">w</a></h3>')</script></body></html>"""
EMPTY = "<html><body><p>nothing here</p></body></html>"


def _inputs(spark):
    pages = spark.createDataFrame([
        (1, "https://a.example/", 200, HOME),
        (2, "https://a.example/news.chn", 200, SECTION),
        (3, "https://a.example/news.chn?page=2", 200, SECTION),
        (4, "https://a.example/empty.htm", 200, EMPTY),
        (5, "https://a.example/gone.chn", 404, None),
        (6, "https://b.example/news.chn", 200, SECTION),
    ], "page_id long, url string, http_status int, html string")
    rules = spark.createDataFrame([("a.example", ".menu", "h3")], "domain string, menu string, article_tag string")
    return pages, rules


def test_uncatalogued_never_lists_catalogued(spark, sf001):
    catalog = R.content_catalog(spark, sf001)
    missing = R.uncatalogued_paths(spark, sf001)
    assert missing.join(catalog, ["domain", "path"], "inner").count() == 0
    assert missing.agg(F.sum("pageviews")).first()[0] > 0
