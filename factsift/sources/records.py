"""Saved country records: one row per title with the list of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.sources import tables

# Fixed schema of a saved records folder; nothing is inferred when reading.
RECORD_STRUCT = (
    "struct<page_id: bigint, name: string, capital: string, population: double, "
    "area: double, gdp: double, currency: string, languages: array<string>>"
)
RECORDS_SCHEMA = f"title string, records array<{RECORD_STRUCT}>"


def write_records(records: DataFrame, path: str) -> str:
    """Save grouped records under ``path`` as its new current version.

    The new version replaces the earlier one for every reader once it is
    committed; nothing already under ``path`` is deleted. Returns the version
    folder.
    """
    return tables.commit_tables(records.sparkSession, path, {"records": records})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the current records of ``path`` with the fixed schema.

    Every data file of the version's folder is read; marker and hidden files
    (names starting with ``_`` or ``.``) are ignored.
    """
    records = tables.read_current(spark, path, "records", RECORDS_SCHEMA)
    if records is None:
        raise FileNotFoundError(f"no records have been written under {path}")
    return records
