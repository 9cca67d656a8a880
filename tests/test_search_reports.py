"""Rankings, rejected pages, known-item searches and reformulations against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from factsift.operators import extraction as ex, filters, search as se
from factsift.plans import common, extraction as px, reports, search as ps
from factsift.functions.tokens import tokens
from factsift.session import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_country_rankings(spark, tables_dir):
    values = {}
    for r in common.indexed_records(spark, tables_dir).collect():
        for name, value, by in [
            ("population", r.population, 1), ("area", r.area, 1), ("gdp", r.gdp, 1),
            ("gdp_per_head", r.gdp, r.population), ("density", r.population, r.area),
        ]:
            if value is not None and by:
                values[r.page_id, r.title, name] = value / by
    by_measure = defaultdict(list)
    for (_, _, name), value in values.items():
        by_measure[name].append(value)
    expected = {(*key, value, 1 + sum(v > value for v in by_measure[key[2]])) for key, value in values.items()}
    found = reports.country_rankings(spark, tables_dir)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected) > 0


def test_rejected_country_pages(spark, tables_dir):
    texts = {r.page_id: r for r in common.dump_articles(spark, tables_dir).collect() if r.title is not None and r.text is not None}
    found = {r.page_id: r for r in reports.rejected_country_pages(spark, tables_dir).collect()}
    assert found or tables_dir.endswith("sf0.001")  # which has few pages
    assert not found.keys() & {r.page_id for r in px.extract_countries(spark, tables_dir).collect()}
    articles = spark.createDataFrame([(p, r.title, r.text) for p, r in texts.items()], "page_id long, title string, text string")
    facts = {r.page_id: sum(r[c] is not None for c in ex.FACT_COLUMNS) for r in ex.extract_facts(ex.prepare(articles)).collect()}
    expected = {}
    for page_id, r in texts.items():
        words = [w for w in filters.TITLE_BLOCK_WORDS if w in r.title.lower()]
        marked = filters.COUNTRY_MARKER in r.text
        if (words or not marked) and facts[page_id]:
            expected[page_id] = (r.title, words, marked, facts[page_id])
    assert {p: (r.title, r.title_words, r.has_marker, r.n_facts) for p, r in found.items()} == expected


def test_known_items(spark, tables_dir):
    index = common.country_index(spark, tables_dir)
    rows = [r for r in index.search_docs.collect() if r.field in ("country_name", "name", "capital")]
    requests = spark.createDataFrame([(i, r.value) for i, r in enumerate(rows)], "request_id long, text string")
    ranks = {(r.request_id, r.doc_id): r.rank for r in se.top_k(index, requests).collect()}
    expected = {(r.doc_id, r.field, ranks.get((i, r.doc_id))) for i, r in enumerate(rows)}
    found = reports.known_item_search_check(spark, tables_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_query_reformulations(spark, tables_dir):
    parsed = common.parsed_requests(spark, tables_dir).requests
    words = {r.request_id: " ".join(r.t) for r in parsed.select("request_id", tokens(parsed.text).alias("t")).collect()}
    matches = {r.request_id: r.n_matches for r in ps.count_hits(spark, tables_dir).collect()}
    sessions = defaultdict(dict)
    for r in read_table(spark, tables_dir, "search_requests").collect():
        sessions[r.session_id][r.ts, r.request_id] = r.line
    pairs = defaultdict(list)
    for session, lines in sessions.items():
        waiting = []
        for (_, request), line in sorted(lines.items()):
            if line == "-exit":
                waiting = []
            elif words.get(request):
                if matches[request]:
                    for failed in waiting:
                        pairs[failed, words[request]].append(session)
                    waiting = []
                else:
                    waiting.append(words[request])
    found = {(r.failed, r.succeeded): (r.n_requests, r.n_sessions) for r in reports.query_reformulations(spark, tables_dir).collect()}
    assert found == {pair: (len(s), len(set(s))) for pair, s in pairs.items()}
