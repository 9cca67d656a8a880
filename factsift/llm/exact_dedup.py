"""Exact duplicates: of documents with equal text, the one with the smallest id stays.

Texts are equal when they are identical after every run of white space is
replaced by one space. Copies are combined three times, always with the whole
text as part of the grouping key: inside each task before anything is
shuffled, then by digest and salt, then by digest alone. A text that makes up a
third of the corpus therefore reaches the last step as at most ``SALTS`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from factsift.llm.common import row_key
from factsift.session import read_table, settle

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one space; null becomes empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest.

    ``docs`` needs doc_id and text; other columns are ignored. ``digest`` only
    brings equal texts together: texts that share a digest are still told apart.
    A null text counts as empty. Rows that repeat a doc_id and its text are kept
    together. A row without doc_id stays only if no copy has one.
    """
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    local = texts.withColumn("salt", F.spark_partition_id() % SALTS)
    salted = local.groupBy("digest", "salt", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    merged = salted.groupBy("digest", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = settle(
        merged.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    )
    single = groups.where("texts = 1").drop("texts")
    found = texts.drop("text").join(single, "digest")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():  # different texts under one digest are matched by their text
        clashing = merged.join(shared, "digest", "left_semi")
        found = found.unionByName(texts.join(clashing, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, the one with the smallest doc_id.

    Rows are judged one by one, so other texts under the doc_id of a copy stay. A row
    without doc_id stays if no copy has one, and of rows that repeat a doc_id and its text one stays.
    """
    judged = settle(exact_groups(docs.select(row_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "kept"))
    counts = settle(judged.groupBy("row").agg(F.every("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1"))
    same = row_key() == F.col("c.row")
    once = docs.join(counts.alias("c"), same, "left_anti")
    repeated = docs.join(counts.where("kept").alias("c"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, and the text's SHA-256."""
    return exact_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


#: The same result in plain SQL, for small tables.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
