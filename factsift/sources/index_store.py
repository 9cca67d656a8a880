"""Saving and opening a search index: Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.operators.index_tables import (
    BOUNDS_SCHEMA, FIELD_STATS_SCHEMA, POSTINGS_SCHEMA, RANKED_SCHEMA, SEARCH_DOCS_SCHEMA, TERMS_SCHEMA, Index,
)
from factsift.operators.indexing import build_postings, field_stats, score_bounds, with_levels
from factsift.session import settle, spread
from factsift.sources import tables


def write_index(spark: SparkSession, index: Index, root: str) -> str:
    """Write the tables as a new version of the index under ``root``.

    The new index replaces the earlier one as a whole when its commit record is
    written; returns the version folder.
    """
    folder = tables.begin_version(spark, root)
    index.search_docs.sortWithinPartitions("doc_id", "field").write.parquet(f"{folder}/search_docs")
    _write_postings(spark, index.postings, index.field_stats, folder)
    tables.commit_version(spark, root, folder)
    return folder


def _write_postings(spark: SparkSession, postings: DataFrame, stats: DataFrame, folder: str) -> None:
    """Write postings and what is counted from them.

    Postings lie in the order of field, term, weight (highest level first) and doc_id over all files. A
    term thus lies in few files, its postings that count most side by side, and a very
    common term is spread over several.
    """
    stats.coalesce(1).write.parquet(f"{folder}/field_stats")
    in_order = ["field", "term", F.desc("level"), "doc_id"]
    stats = spark.read.schema(FIELD_STATS_SCHEMA).parquet(f"{folder}/field_stats")
    levelled = with_levels(postings, stats).drop("weight")
    levelled.repartitionByRange(*in_order).sortWithinPartitions(*in_order).write.parquet(f"{folder}/postings")
    written = spark.read.schema(RANKED_SCHEMA).parquet(f"{folder}/postings")
    score_bounds(with_levels(written, stats)).sortWithinPartitions("field", "term").write.parquet(f"{folder}/bounds")
    bounds = spark.read.schema(BOUNDS_SCHEMA).parquet(f"{folder}/bounds")
    terms = bounds.groupBy("field", "term").agg(F.sum("n").alias("df"))
    terms.sortWithinPartitions("field", "term").write.parquet(f"{folder}/terms")


def read_index(spark: SparkSession, root: str) -> Index:
    """Open the current version of a saved index."""
    folder = tables.current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no index has been committed under {root}")
    return Index(
        spark.read.schema(SEARCH_DOCS_SCHEMA).parquet(f"{folder}/search_docs"),
        spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings"),
        spark.read.schema(TERMS_SCHEMA).parquet(f"{folder}/terms"),
        spark.read.schema(FIELD_STATS_SCHEMA).parquet(f"{folder}/field_stats"),
        spark.read.schema(RANKED_SCHEMA).parquet(f"{folder}/postings"),
        spark.read.schema(BOUNDS_SCHEMA).parquet(f"{folder}/bounds"),
    )


def build_index(spark: SparkSession, search_docs: DataFrame, root: str, store_docs: bool = True, note: str | None = None) -> str:
    """Build an index from long-form documents and commit it under ``root``.

    Each stage reads the table the previous stage wrote, so tokenising runs
    once and lineage stays short: stored fields, then postings (in the order of
    field, term and doc_id over all files, so that a term lies in few of them, and
    a very common one is split by doc_id), then term and field statistics
    from the written postings. ``note`` is kept with the commit. Returns the committed version folder.
    """
    folder = tables.begin_version(spark, root)
    if store_docs:
        search_docs.sortWithinPartitions("doc_id", "field").write.parquet(f"{folder}/search_docs")
        docs = spark.read.schema(SEARCH_DOCS_SCHEMA).parquet(f"{folder}/search_docs")
    else:
        docs = spread(search_docs)
    inverted = settle(build_postings(docs))
    _write_postings(spark, inverted, field_stats(inverted), folder)
    if not store_docs:
        spark.createDataFrame([], SEARCH_DOCS_SCHEMA).write.parquet(f"{folder}/search_docs")
    tables.commit_version(spark, root, folder, note=note)
    return folder
