"""Reports checked against plain-Python counts over the same records."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from factsift.operators import extraction as ex, grouping as gr, indexing as ix
from factsift.sources import dump, index_store


@pytest.fixture(scope="module")
def records(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "dump_pages.parquet"))
    return ex.extract_countries(dump.articles(pages))


def test_extraction_coverage(records):
    rows = records.collect()
    got = {r.field: (r.n_records, r.n_filled, r.share) for r in ex.extraction_coverage(records).collect()}
    for fact in ex.FACT_COLUMNS:
        filled = sum(1 for r in rows if r[fact] is not None)
        assert got[fact] == (len(rows), filled, pytest.approx(filled / len(rows)))


def test_language_country_lookup(records):
    firsts = gr.first_per_title(records)
    expected = defaultdict(set)
    for r in firsts.collect():
        for lang in r.languages or []:
            expected[lang].add(r.title)
    got = {r.language: (r.n_countries, list(r.titles)) for r in gr.language_country_lookup(firsts).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in expected.items()}


def test_terms_frequent_terms_and_vocabulary(spark, records, tmp_path):
    docs = ix.to_search_docs(gr.first_per_title(records))
    toks = ix.tokenize(docs).collect()
    df = Counter()
    seen = set()
    for t in toks:
        if (t.field, t.term, t.doc_id) not in seen:
            seen.add((t.field, t.term, t.doc_id))
            df[(t.field, t.term)] += 1
    root = str(tmp_path / "idx")
    index_store.build_index(spark, docs, root)
    index = index_store.read_index(spark, root)
    assert {(r.field, r.term): r.df for r in index.terms.collect()} == dict(df)
    top = {(r.field, r.term): (r.df, r.rank) for r in ix.frequent_terms(index.terms, 3).collect()}
    for field in {f for f, _ in df}:
        ranked = sorted(((t, n) for (f, t), n in df.items() if f == field), key=lambda x: (-x[1], x[0]))[:3]
        for rank, (term, n) in enumerate(ranked, 1):
            assert top[(field, term)] == (n, rank)
    exact = Counter(f for f, _ in df)
    for r in ix.vocabulary_size_estimate(ix.tokenize(docs)).collect():
        assert abs(r.n_terms_est - exact[r.field]) <= 0.05 * exact[r.field]
