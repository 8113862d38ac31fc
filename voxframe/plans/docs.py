"""Documentation search jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.operators import docsearch as D
from voxframe.sources import load_tables


def split_sections(spark: SparkSession, path: str) -> DataFrame:
    return D.split_sections(load_tables(spark, path).documents)


def keyword_search(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Knowledge-base questions ranked against the web pages."""
    t = load_tables(spark, path)
    pages, sections = D.html_pages(t.pages)
    return D.keyword_search(t.kb_queries, pages, sections, k)
