"""Queries compared with DuckDB statements that state what they return."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from factsift.operators import filters, indexing, requests, search
from factsift.plans import extraction as px, feed as pf, indexing as pi, search as ps

TABLES = ["dump_pages", "page_updates", "search_requests", "answer_flags", "documents", "benchmark"]

CHECKS = [
    ("select_articles", px.select_articles, filters.SELECT_ARTICLES_SQL),
    ("drop_incomplete", px.drop_incomplete, filters.DROP_INCOMPLETE_SQL),
    ("exclude_titles", px.exclude_titles, filters.EXCLUDE_TITLES_SQL),
    ("require_marker", px.require_marker, filters.REQUIRE_MARKER_SQL),
    ("request_parsing", ps.request_parsing, requests.REQUEST_PARSING_SQL),
    ("popular_queries", ps.popular_queries, requests.POPULAR_QUERIES_SQL),
    ("latest_revision_per_page", pf.latest_revision_per_page, pf.LATEST_REVISION_PER_PAGE_SQL),
    ("dump_update_merge", pf.dump_update_merge, pf.DUMP_UPDATE_MERGE_SQL),
    ("articles_as_of", pf.articles_as_of, pf.ARTICLES_AS_OF_SQL),
    ("document_index_build", pi.document_index_build, indexing.DOCUMENT_POSTINGS_SQL),
    ("document_search_benchmark", ps.document_search_benchmark, search.DOCUMENT_SEARCH_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_query_matches_sql(spark, data_dir, scale, name, query, sql):
    folder = os.path.join(data_dir, scale)
    df = query(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    assert got == want
