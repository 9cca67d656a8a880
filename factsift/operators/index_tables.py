"""The tables of an inverted index and their schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

SEARCH_DOCS_SCHEMA = "doc_id bigint, field string, value string"
POSTINGS_SCHEMA = "field string, term string, doc_id bigint, tf int, dl int, positions array<int>"
TERMS_SCHEMA = "field string, term string, df bigint"
FIELD_STATS_SCHEMA = "field string, n_docs bigint, avgdl double"
RANKED_SCHEMA = "field string, term string, level int, doc_id bigint, tf int, dl int"
BOUNDS_SCHEMA = "field string, term string, level int, n bigint, least double, most double"


class Index(NamedTuple):
    """An inverted index as plain tables.

    ``search_docs`` holds the stored fields, ``postings`` one row per
    (field, term, doc_id), ``terms`` the document frequencies and
    ``field_stats`` the per-field document count and mean length. An index may
    lack the last two. ``ranked`` are the postings with their ``level``, a block of similar
    weights (see ``indexing.with_levels``), highest first within a term. ``bounds``
    says how many postings each block has, and the least and most weight among them.
    """

    search_docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    field_stats: DataFrame
    ranked: DataFrame | None = None
    bounds: DataFrame | None = None
