"""Laws that must hold whatever the data: partitioning, query nesting, plans, tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from factsift.functions.tokens import TOKEN, tokens
from factsift.operators import extraction as ex, grouping as gr, indexing as ix, search as se
from factsift.sources import dump, index_store


@pytest.fixture(scope="module")
def country_index(spark, data_dir, tmp_path_factory):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "dump_pages.parquet"))
    firsts = gr.first_per_title(ex.extract_countries(dump.articles(pages)))
    root = str(tmp_path_factory.mktemp("country_index"))
    index_store.build_index(spark, ix.to_search_docs(firsts), root)
    return index_store.read_index(spark, root)


def as_counter(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_postings_do_not_depend_on_partitioning(spark, data_dir):
    docs = ix.text_docs(spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")), "doc_id", "text")
    one = as_counter(ix.build_postings(docs.repartition(1)))
    many = as_counter(ix.build_postings(docs.repartition(7, "doc_id")))
    assert one == many
    tf_sum = ix.build_postings(docs).groupBy("doc_id").agg(F.sum("tf").alias("s"), F.max("dl").alias("dl"))
    assert tf_sum.where(F.col("s") != F.col("dl")).count() == 0


def test_search_does_not_depend_on_partitioning(spark, country_index, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "search_requests.parquet"))
    requests = raw.select("request_id", F.substring_index("line", " ", -1).alias("text")) \
        .withColumn("return_field", F.lit("capital"))
    a = as_counter(se.search(country_index, requests.repartition(1)))
    b = as_counter(se.search(country_index, requests.repartition(5)))
    assert a == b and sum(a.values()) > 0


def test_core_plans_run_without_python(spark, country_index, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "dump_pages.parquet"))
    requests = spark.createDataFrame([(1, "rupee", "capital")], "request_id bigint, text string, return_field string")
    for df in [ex.extract_countries(dump.articles(pages)),
               ix.build_postings(ix.to_search_docs(gr.first_per_title(ex.extract_countries(dump.articles(pages))))),
               se.search(country_index, requests)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "InPandas" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


_TOKEN_RE = regex.compile(TOKEN.replace("*+", "*"))


def test_tokens_match_the_rule(spark):
    rnd = random.Random(11)
    alphabet = list("abcXYZ019 _.'-,é Ünñ\tß") + ["Ω", "ж", "́"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.toks) for r in df.select("i", tokens(F.col("t")).alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _TOKEN_RE.findall(t.lower()), t


@pytest.mark.parametrize("table,key", [("dump_pages", "id"), ("page_updates", "rev_id")])
def test_drop_copies_equals_a_full_dedupe(spark, data_dir, table, key):
    from factsift.operators.copies import drop_copies

    df = spark.read.parquet(os.path.join(data_dir, "odd", f"{table}.parquet"))
    assert df.count() > df.select(key).distinct().count()  # the odd tables hold copies
    expected = as_counter(df.dropDuplicates([key]))
    assert as_counter(drop_copies(df, key)) == expected
