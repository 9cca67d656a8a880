"""BM25 search and query forms on a three-document index with known scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from factsift.functions.tokens import idf_value
from factsift.operators import search as se
from factsift.session import settle
from factsift.sources import index_store

CONTENT = {1: "paris euro", 2: "euro euro berlin germany", 3: "paris texas dollar"}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    docs = spark.createDataFrame(
        [(i, "content", v) for i, v in CONTENT.items()], "doc_id bigint, field string, value string"
    )
    root = str(tmp_path_factory.mktemp("idx"))
    index_store.build_index(spark, docs, root)
    return index_store.read_index(spark, root)


def scores(df):
    return {r.doc_id: round(r.score, 6) for r in df.collect()}


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, text string, return_field string")


def brute_bm25(query: str, k1: float = 1.2, b: float = 0.75) -> dict[int, float]:
    """Plain-Python BM25 over CONTENT, the formula written out term by term."""
    docs = {i: v.split() for i, v in CONTENT.items()}
    n = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n
    out: dict[int, float] = {}
    for q in query.lower().split():
        df = sum(1 for t in docs.values() if q in t)
        for i, t in docs.items():
            tf = t.count(q)
            if tf:
                s = idf_value(df, n) * tf / (tf + k1 * (1 - b + b * len(t) / avgdl))
                out[i] = out.get(i, 0.0) + s
    return {i: round(s, 6) for i, s in out.items()}


def test_statistics(index):
    stats = index.field_stats.collect()[0]
    assert stats.n_docs == 3 and stats.avgdl == pytest.approx(3.0)
    terms = {r.term: r.df for r in index.terms.collect()}
    assert terms["euro"] == 2 and terms["paris"] == 2 and terms["dollar"] == 1
    dl_sum = index.postings.groupBy("doc_id").agg(F.sum("tf").alias("s"), F.first("dl").alias("dl")).collect()
    assert all(r.s == r.dl for r in dl_sum)
    assert all(len(r.positions) == r.tf for r in index.postings.collect())


def test_bm25_examples(spark, index):
    req = requests(spark, [(1, "EURO", "content"), (2, "paris euro", "content"), (3, "yen", "content"),
                           (4, "", "content")])
    got = {}
    for r in se.score_bm25(index, req).collect():
        got.setdefault(r.request_id, {})[r.doc_id] = round(r.score, 6)
    assert got[1] == {2: 0.268574, 1: 0.247370}
    assert got[2] == {1: 0.494741, 2: 0.268574, 3: 0.213638}
    assert 3 not in got and 4 not in got
    assert got[2] == brute_bm25("paris euro")
    counts = {r.request_id: (r.n_matches, r.n_hits) for r in se.count_hits(index, req).collect()}
    assert counts == {1: (2, 2), 2: (3, 3), 3: (0, 0), 4: (0, 0)}


def test_top_k_rank_and_ties(spark, index):
    req = requests(spark, [(7, "paris", "content")])
    rows = sorted((r.rank, r.doc_id) for r in se.top_k(index, req, k=1).collect())
    assert rows == [(1, 1)]
    rows = sorted((r.rank, r.doc_id) for r in se.top_k(index, req, k=5).collect())
    assert rows == [(1, 1), (2, 3)]


def test_batch_equals_single_requests(spark, index):
    rows = [(1, "paris euro", "content"), (2, "dollar", "content"), (3, "paris euro", "content")]
    batch = {(r.request_id, r.doc_id, r.rank, r.score) for r in se.top_k(index, requests(spark, rows)).collect()}
    single = set()
    for row in rows:
        single |= {(r.request_id, r.doc_id, r.rank, r.score) for r in se.top_k(index, requests(spark, [row])).collect()}
    assert batch == single


def test_search_answers_and_empty_fields(spark, index):
    req = requests(spark, [(1, "paris", "content"), (2, "paris", "capital")])
    answers = se.select_answer(index, req).collect()
    assert {(r.request_id, r.doc_id) for r in answers} == {(1, 1), (1, 3), (2, 1), (2, 3)}
    assert all(r.answer is None for r in answers if r.request_id == 2)
    shown = se.search(index, req).collect()
    assert {(r.request_id, r.doc_id) for r in shown} == {(1, 1), (1, 3)}


def test_idf_formula():
    assert idf_value(2, 3) == pytest.approx(math.log(1 + 1.5 / 2.5))


@pytest.fixture(scope="module")
def prose_index(spark, tmp_path_factory):
    """3,000 invented texts: ``often`` is in all of them, ``half`` in every second, ``seldom`` in few."""
    filler = F.array_join(F.transform(F.sequence(F.lit(1), 3 + F.col("id") * 7919 % 60), lambda k: F.concat(F.lit("w"), k)), " ")
    text = F.concat_ws(
        " ", F.repeat(F.lit("often "), (1 + F.col("id") * 31 % 7).cast("int")), F.when(F.col("id") % 2 == 0, F.lit("half")),
        F.when(F.col("id") % 500 == 3, F.lit("seldom")), filler,
    )
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("content").alias("field"), text.alias("value"))
    root = str(tmp_path_factory.mktemp("prose"))
    index_store.build_index(spark, docs, root)
    return index_store.read_index(spark, root)


@pytest.mark.parametrize("k", [1, 20, 150, 2000, 5000])
def test_skipping_blocks_keeps_the_best(spark, prose_index, k):
    texts = ["often", "half", "seldom", "often half", "often seldom", "often often half seldom w3", "w1 w2 w60", "nowhere often"]
    req = requests(spark, [(i, t, "content") for i, t in enumerate(texts)])
    kept = lambda index: sorted((r.request_id, r.rank, r.doc_id, round(r.score, 9)) for r in se.top_k(index, req, k).collect())
    assert kept(prose_index) == kept(prose_index._replace(bounds=None))


def test_a_frequent_term_reads_few_postings(spark, prose_index):
    terms = se.query_terms(se.keyed_requests(requests(spark, [(1, "often", "content")])))
    assert se.term_matches(prose_index, terms).count() == 3000
    assert 150 <= se.term_matches(prose_index, terms, k=150).count() < 600


def test_many_hits_of_one_query_are_not_sent_to_every_task(spark, prose_index):
    keyed = se.keyed_requests(spark.createDataFrame([(1, "often", "content")], "request_id long, text string, return_field string"))
    best = spark.range(100_001).select(
        F.unhex(F.sha2(F.lit("often"), 256)).alias("qkey"), F.col("id").alias("doc_id"), F.lit(1.0).alias("score"), F.lit(1).alias("rank")
    )
    answers = se.stored_answers(prose_index, keyed, settle(best))
    assert answers.count() == 100_001
    assert "BroadcastHashJoin" not in answers._jdf.queryExecution().sparkPlan().toString()


def test_postings_of_a_common_term_are_dealt_by_document(spark, prose_index, monkeypatch):
    monkeypatch.setattr(se, "MATCHES", 1000)
    terms = se.query_terms(se.keyed_requests(requests(spark, [(1, "often", "content")])))
    scores = se.score_queries(prose_index, terms)
    assert scores.count() == 3000
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert ", 4), REPARTITION_BY_NUM" in plan and "hashpartitioning(qkey" not in plan
