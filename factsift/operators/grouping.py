"""Grouping country records by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from factsift.operators.extraction import FACT_COLUMNS

RECORD_FIELDS = ["page_id", *FACT_COLUMNS]


def group_by_title(countries: DataFrame) -> DataFrame:
    """One row per exact title with all its records, ordered by page_id.

    The list is built with partial aggregation before the shuffle. A title's
    list is the output row itself, so its size is that title's record count.
    """
    return countries.groupBy("title").agg(
        F.sort_array(F.collect_list(F.struct(*RECORD_FIELDS))).alias("records")
    )


def ungroup_records(grouped: DataFrame) -> DataFrame:
    """Take (title, records) rows apart into one row per record."""
    return grouped.select("title", F.inline("records")).select("page_id", "title", *FACT_COLUMNS)


def first_per_title(countries: DataFrame) -> DataFrame:
    """One row per exact title: the whole record with the lowest page_id.

    ``min`` over a struct led by page_id is an ordinary aggregate, combined
    on the map side, so a title with very many records costs one row per task.
    """
    firsts = countries.groupBy("title").agg(F.min(F.struct(*RECORD_FIELDS)).alias("r"))
    return firsts.select("r.page_id", "title", *[f"r.{c}" for c in FACT_COLUMNS])


def language_country_lookup(firsts: DataFrame) -> DataFrame:
    """For each language phrase: how many indexed records list it, and their titles."""
    pairs = firsts.select("title", F.explode("languages").alias("language"))
    return pairs.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.array_sort(F.collect_set("title")).alias("titles"),
    )
