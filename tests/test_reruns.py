"""Jobs that run again: after a stop, over a changed dump, and over tables kept as folders."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from factsift.functions import text as T, tokens as tk
from factsift.operators import extraction as ex, feed as fd, grouping as gr, indexing as ix
from factsift.plans import common, feed as pf, search as ps
from factsift.session import read_table
from factsift.streaming import refresh as st


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def tables_dir(data_dir, work):
    """A copy of the small tables that a test may change."""
    shutil.copytree(os.path.join(data_dir, "sf0.001"), os.path.join(work, "tables"), copy_function=shutil.copyfile)
    os.chmod(os.path.join(work, "tables"), 0o755)
    return os.path.join(work, "tables")


def as_folder(spark, tables_dir, target, name, parts=3):
    read_table(spark, tables_dir, name).repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_streams_read_tables_kept_as_folders(spark, tables_dir, work):
    target = os.path.join(work, "folders")
    for name in ("dump_pages", "page_updates", "search_requests", "answer_flags"):
        as_folder(spark, tables_dir, target, name)
    merged = fd.dump_update_merge(read_table(spark, tables_dir, "dump_pages"), read_table(spark, tables_dir, "page_updates"))
    expected = rows(ex.extract_countries(merged.select("page_id", "title", "text")))
    answers = rows(ps.request_answering(spark, tables_dir).select("request_id", "rank", "doc_id", "answer"))
    for folder in (tables_dir, target):
        assert rows(st.streaming_country_refresh(spark, folder)) == expected
        streamed = st.streaming_request_answering(spark, folder)
        assert rows(streamed.select("request_id", "rank", "doc_id", "answer")) == answers


def test_feed_resumes_and_takes_a_newer_dump(spark, tables_dir, work):
    first = rows(pf.dump_update_merge(spark, tables_dir))
    assert rows(pf.dump_update_merge(spark, tables_dir)) == first  # a rerun applies nothing twice
    pages = read_table(spark, tables_dir, "dump_pages")
    newer = pages.limit(1).withColumn("id", F.lit(987654).cast("long"))  # a page that only the next dump has
    pages.unionByName(newer).write.parquet(os.path.join(work, "next"))
    os.rename(os.path.join(tables_dir, "dump_pages.parquet"), os.path.join(work, "old.parquet"))
    os.rename(os.path.join(work, "next"), os.path.join(tables_dir, "dump_pages.parquet"))
    spark.catalog.refreshByPath(tables_dir)
    again = pf.dump_update_merge(spark, tables_dir)
    assert again.where("page_id = 987654").count() == 1 and again.count() == len(first) + 1


def check_streams(spark, tables_dir):
    """The three streams give what their batch jobs give."""
    merged = fd.dump_update_merge(read_table(spark, tables_dir, "dump_pages"), read_table(spark, tables_dir, "page_updates"))
    countries = ex.extract_countries(merged.select("page_id", "title", "text"))
    assert rows(st.streaming_country_refresh(spark, tables_dir)) == rows(countries)
    postings = ix.build_postings(ix.to_search_docs(gr.first_per_title(countries)))
    assert rows(st.streaming_index_refresh(spark, tables_dir).select(postings.columns)) == rows(postings)
    answers = ps.request_answering(spark, tables_dir)
    assert rows(st.streaming_request_answering(spark, tables_dir).select("request_id", "rank", "doc_id", "answer")) == rows(
        answers.select("request_id", "rank", "doc_id", "answer")
    )


def test_search_and_streams_see_added_pages(spark, tables_dir, work):
    check_streams(spark, tables_dir)
    before = common.country_index(spark, tables_dir)
    docs = before.search_docs.select("doc_id").distinct().count()
    pages = read_table(spark, tables_dir, "dump_pages")
    made_up = "{{Infobox country\n| common_name = Testonia\n| capital = [[Probeville]]\n}}"
    changed = F.col("revision").withField("text._VALUE", F.lit(made_up))
    extra = pages.where("revision.text is not null").limit(1).withColumn("id", F.lit(987654).cast("long"))
    extra = extra.withColumn("title", F.lit("Testonia")).withColumn("revision", changed)
    pages.unionByName(extra).write.parquet(os.path.join(work, "next"))
    os.rename(os.path.join(tables_dir, "dump_pages.parquet"), os.path.join(work, "old.parquet"))
    os.rename(os.path.join(work, "next"), os.path.join(tables_dir, "dump_pages.parquet"))
    spark.catalog.refreshByPath(tables_dir)
    assert [r.capital for r in ps.capitals_for(spark, tables_dir, "testonia").collect()] == ["Probeville"]
    assert common.country_index(spark, tables_dir).search_docs.select("doc_id").distinct().count() == docs + 1
    check_streams(spark, tables_dir)


def test_text_rules_for_rare_characters(spark):
    one = lambda value, column: spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]
    assert one("a&#65279;b&#xFEFF;", T.decode_entities) == "a\ufeffb\ufeff"
    assert one("ΟΔΟΣ İzmir", tk.tokens) == ["οδοσ", "izmir"]
    assert one("{{x| hidden |y}}", T.strip_noise) == "{{x    y}}"
