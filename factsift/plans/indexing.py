"""Index jobs: country records or prose documents to postings and statistics.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.operators import grouping as gr, indexing as ix
from factsift.plans.common import (
    build_country_index, country_index, country_index_root, folder, indexed_records, input_state, table,
)
from factsift.plans.extraction import records_from_dump_files
from factsift.sources import index_store, records as rec, tables


def to_search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text fields of each indexed country record."""
    return ix.to_search_docs(indexed_records(spark, tables_dir))


def add_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default search field of each indexed record."""
    return ix.add_content(indexed_records(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with positions of every stored field value."""
    return ix.tokenize(ix.to_search_docs(indexed_records(spark, tables_dir)))


def build_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings (tf, field length, positions) of the country documents."""
    return ix.build_postings(ix.to_search_docs(indexed_records(spark, tables_dir)))


def index_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequencies; field statistics are written beside them."""
    postings = ix.build_postings(ix.to_search_docs(indexed_records(spark, tables_dir)))
    root = folder(spark, "index_statistics", tables_dir)
    version = tables.begin_version(spark, root)
    postings.write.parquet(f"{version}/postings")
    written = spark.read.schema(index_store.POSTINGS_SCHEMA).parquet(f"{version}/postings")
    terms, stats = ix.index_statistics(written)
    terms.write.parquet(f"{version}/terms")
    stats.coalesce(1).write.parquet(f"{version}/field_stats")
    tables.commit_version(spark, root, version)
    return spark.read.schema(index_store.TERMS_SCHEMA).parquet(f"{version}/terms")


def frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most common terms of each field of the country index."""
    return ix.frequent_terms(country_index(spark, tables_dir).terms, 100)


def vocabulary_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms per field of the country index."""
    return ix.vocabulary_size_estimate(ix.tokenize(ix.to_search_docs(indexed_records(spark, tables_dir))))


def country_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and commit the country index; return its postings."""
    build_country_index(spark, tables_dir)
    return index_store.read_index(spark, country_index_root(spark, tables_dir)).postings


def write_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the country index's four tables as a new index; return postings read back."""
    root = folder(spark, "written_index", tables_dir)
    index_store.write_index(spark, country_index(spark, tables_dir), root)
    return index_store.read_index(spark, root).postings


def read_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the saved country index; its field statistics."""
    country_index(spark, tables_dir)
    return index_store.read_index(spark, country_index_root(spark, tables_dir)).field_stats


def records_index_root(spark: SparkSession, tables_dir: str) -> str:
    """Build the index from the records folder that the dump-file extraction wrote."""
    records = rec.read_records(spark, records_from_dump_files(spark, tables_dir))
    firsts = gr.first_per_title(gr.ungroup_records(records))
    root = folder(spark, "records_index", tables_dir)
    index_store.build_index(spark, ix.to_search_docs(firsts), root)
    return root


def records_folder_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index built from the saved records folder; its postings."""
    return index_store.read_index(spark, records_index_root(spark, tables_dir)).postings


def build_document_index(spark: SparkSession, tables_dir: str) -> str:
    """Build and commit the one-field index over the shared prose documents."""
    source = table(spark, tables_dir, "documents")
    root = folder(spark, "document_index", tables_dir)
    docs = ix.text_docs(source, "doc_id", "text")
    index_store.build_index(spark, docs, root, store_docs=False, note=input_state(source))
    return root


def document_index_root(spark: SparkSession, tables_dir: str) -> str:
    """The document index of ``tables_dir``, built again if the documents have changed since."""
    root = folder(spark, "document_index", tables_dir)
    last = tables.latest_commit(spark, root)
    if last is not None and last.note == input_state(table(spark, tables_dir, "documents")):
        return root
    return build_document_index(spark, tables_dir)


def document_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the prose-document index; its postings."""
    return index_store.read_index(spark, build_document_index(spark, tables_dir)).postings
