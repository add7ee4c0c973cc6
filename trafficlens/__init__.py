"""trafficlens: batch and streaming web-traffic analytics on Apache Spark.

The library turns a raw page-view log of news sites into reports: traffic by
site, time and location; content rankings; audience overlap; reading chains and
sessions; demographics and engagement; a content catalogue built from stored
web pages. Every operator is a function from DataFrame to DataFrame that Spark
plans and runs; the ``plans`` package wires operators to stored tables.
"""

__version__ = "0.1.0"
