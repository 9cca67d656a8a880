"""Shared inputs of the jobs: the project's tables read from one folder.

``tables_dir`` is a folder holding one Parquet table per name
(``dump_pages.parquet``, ``search_requests.parquet``, ...). Jobs that write
tables put them in a folder of their own under the session's work root
(``spark.checkpoint.dir``), keyed by the job and its inputs, so a rerun, also
in a later application, resumes or replaces the job's earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.operators import extraction, grouping, requests as req
from factsift.operators.copies import drop_copies
from factsift.operators.indexing import to_search_docs
from factsift.session import job_folder, read_table
from factsift.sources import dump, index_store, tables


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The output folder of ``job`` over ``tables_dir`` ."""
    return job_folder(spark, job, tables_dir)


def input_state(*inputs: DataFrame) -> str:
    """A digest of the files behind tables: it changes when a file is added, removed or rewritten."""
    states = []
    for df in inputs:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()
        states.append(f"{row[0]}:{row[1]}")
    return "input " + " ".join(states)


def dump_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles (page_id, title, text) of the parsed dump, copies kept."""
    return dump.articles(table(spark, tables_dir, "dump_pages"))


def distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct dump page id with non-NULL text: page_id, text."""
    arts = dump_articles(spark, tables_dir)
    return drop_copies(arts.where(F.col("text").isNotNull()).select("page_id", "text"), "page_id")


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country records extracted from the parsed dump."""
    return extraction.extract_countries(dump_articles(spark, tables_dir))


def indexed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record indexed per title: the lowest page id."""
    return grouping.first_per_title(countries(spark, tables_dir))


def country_index_root(spark: SparkSession, tables_dir: str) -> str:
    return folder(spark, "country_index", tables_dir)


def build_country_index(spark: SparkSession, tables_dir: str) -> str:
    """Build and commit the country index; returns the version folder."""
    docs = to_search_docs(indexed_records(spark, tables_dir))
    state = input_state(table(spark, tables_dir, "dump_pages"))
    return index_store.build_index(spark, docs, country_index_root(spark, tables_dir), note=state)


def country_index(spark: SparkSession, tables_dir: str) -> index_store.Index:
    """The country index over ``tables_dir``, built again if the dump has changed since."""
    root = country_index_root(spark, tables_dir)
    last = tables.latest_commit(spark, root)
    if last is None or last.note != input_state(table(spark, tables_dir, "dump_pages")):
        build_country_index(spark, tables_dir)
    return index_store.read_index(spark, root)


def parsed_requests(spark: SparkSession, tables_dir: str) -> req.ParsedRequests:
    return req.parse_requests(
        table(spark, tables_dir, "search_requests"), table(spark, tables_dir, "answer_flags")
    )


def write_quarantine(rows: DataFrame, path: str) -> str:
    """Keep rejected rows with their reason as the new current quarantine of ``path``."""
    return tables.commit_tables(rows.sparkSession, path, {"quarantine": rows})
