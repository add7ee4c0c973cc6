"""Content catalogue reports over stored pages and site rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import catalog as K
from trafficlens.plans.common import load_views
from trafficlens.session import new_table_path
from trafficlens.sources.tables import read_crawled_pages, read_site_rules


def section_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.section_links(read_crawled_pages(spark, base_dir), read_site_rules(spark, base_dir))


def article_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.article_links(read_crawled_pages(spark, base_dir), read_site_rules(spark, base_dir))


def content_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, rules = read_crawled_pages(spark, base_dir), read_site_rules(spark, base_dir)
    return K.content_catalog(K.section_links(pages, rules), K.article_links(pages, rules))


def build_content_catalog(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Extract the catalogue and write it as a table (under the shared folder
    unless ``out_path`` is given); returns the written table."""
    path = out_path or new_table_path(spark, "content_catalog")
    content_catalog(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_path_count(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, rules = read_crawled_pages(spark, base_dir), read_site_rules(spark, base_dir)
    return K.catalog_size(K.section_links(pages, rules), K.article_links(pages, rules))


def uncatalogued_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    views = load_views(spark, base_dir, ("domain", "path"))
    return K.uncatalogued(views, content_catalog(spark, base_dir))
