"""The parameter inventory, record histories and the term order of the index, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factsift.functions import infobox
from factsift.operators import extraction as ex, feed as fd, filters as fl, search as se
from factsift.plans import extraction as px, feed as pf
from factsift.session import read_table
from factsift.sources import dump, index_store


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parameter_inventory(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    found = {r.param: (r.n_pages, r.n_filled) for r in px.infobox_parameter_inventory(spark, folder).collect()}
    articles = fl.candidate_articles(dump.articles(read_table(spark, folder, "dump_pages")))
    prepared = ex.prepare(articles).dropDuplicates(["page_id"])
    using = defaultdict(set)
    for r in prepared.collect():
        for name in re.findall(r"\|[ \t]*(\w+)[ \t]*=", r.prepared):
            using[name].add(r.page_id)
    assert {k: v[0] for k, v in found.items()} == {k: len(v) for k, v in using.items()} and found
    for param in ["capital", "currency", sorted(found)[0]]:  # each parameter searched on its own
        values = F.filter(infobox.cleaned_values(F.col("prepared"), param), lambda v: v.isNotNull())
        assert prepared.where(F.size(values) > 0).count() == found[param][1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_history(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    pages, updates = (read_table(spark, folder, t) for t in ("dump_pages", "page_updates"))
    columns = ["page_id", "title", "rev_id", "rev_ts", "text", "action"]
    revisions = fd.dump_revisions(pages).select(*columns).unionByName(fd.feed_events(updates).select(*columns))
    numbered = revisions.withColumn("n", F.monotonically_increasing_id()).checkpoint()
    live = numbered.where("action <> 'delete'").select(F.col("n").alias("page_id"), "title", "text")
    records = {r.page_id: str(r[1:]) for r in ex.extract_countries(live).collect()}
    by_page = defaultdict(dict)
    for r in sorted(numbered.drop("text").collect(), key=lambda r: r.rev_id):
        by_page[r.page_id][r.rev_ts] = records.get(r.n)
    expected = []
    for page, moments in by_page.items():
        runs = []
        for moment in sorted(moments, key=lambda t: (t is not None, t)):
            if not runs or runs[-1][1] != moments[moment]:
                runs.append((moment, moments[moment]))
        ends = [start for start, _ in runs[1:]] + [None]
        expected += [(page, start, end, record) for (start, record), end in zip(runs, ends) if record]
    history = pf.country_fact_history(spark, folder)
    found = [(r.page_id, r.valid_from, r.valid_to, str(r[3:])) for r in history.collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    merged = fd.dump_update_merge(pages, updates).select("page_id", "title", "text")
    current = history.where("valid_to is null").drop("valid_from", "valid_to")
    assert sorted(map(str, current.collect())) == sorted(map(str, ex.extract_countries(merged).collect()))


def test_a_term_lies_in_few_files(spark, work):
    words = [f"word{i:03d}" for i in range(400)]
    docs = [(d, "content", " ".join(words[(d * 7 + k) % 400] for k in range(40))) for d in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(docs, "doc_id bigint, field string, value string")
        index_store.build_index(spark, table, os.path.join(work, "index"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    index = index_store.read_index(spark, os.path.join(work, "index"))
    files = index.postings.select(F.input_file_name()).distinct().count()
    one = index.postings.where("term = 'word123'").select(F.input_file_name()).distinct().count()
    assert files >= 4 and one == 1
    asked = spark.createDataFrame([(1, "word123", "content")], "request_id bigint, text string, return_field string")
    plan = se.score_bm25(index, asked)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,word123)" in plan.replace(" ", "") or "In(term,[word123])" in plan.replace(" ", "")
