"""Reports over the tables of a dump and its searches. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.operators import reports as rp, search as se
from factsift.plans.common import country_index, dump_articles, folder, indexed_records, parsed_requests, table
from factsift.sources import tables


def country_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by population, area, GDP, GDP per head and density."""
    return rp.country_rankings(indexed_records(spark, tables_dir))


def rejected_country_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with country facts that the country filters reject, to judge the filters."""
    return rp.rejected_country_pages(dump_articles(spark, tables_dir))


def known_item_search_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether people find a country by its title, name or capital; a summary per field is written beside the ranks."""
    ranks = rp.known_item_ranks(country_index(spark, tables_dir))
    root = folder(spark, "known_item_search_check", tables_dir)
    version = tables.commit_tables(spark, root, {"ranks": ranks})
    written = spark.read.parquet(f"{version}/ranks")
    tables.commit_tables(spark, f"{root}/summary", {"summary": rp.known_item_summary(written)})
    return written


def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people search for after a search that found nothing."""
    requests = parsed_requests(spark, tables_dir).requests
    hits = se.count_hits(country_index(spark, tables_dir), requests)
    return rp.query_reformulations(table(spark, tables_dir, "search_requests"), requests, hits)
