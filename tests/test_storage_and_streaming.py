"""Saved tables, XML dumps and streaming refresh with stops and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from factsift.operators import extraction as ex, feed as fd, grouping as gr, indexing as ix
from factsift.sources import dump, index_store, records as rec, tables
from factsift.streaming import refresh as st


def rows(df):
    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_index_versions_replace_as_a_whole(spark, work):
    docs1 = spark.createDataFrame([(1, "content", "a b")], "doc_id bigint, field string, value string")
    docs2 = spark.createDataFrame([(2, "content", "c")], "doc_id bigint, field string, value string")
    root = os.path.join(work, "index")
    index_store.build_index(spark, docs1, root)
    assert {r.term for r in index_store.read_index(spark, root).postings.collect()} == {"a", "b"}
    pending = tables.begin_version(spark, root)
    docs2.write.parquet(f"{pending}/search_docs")  # a build that stopped before its commit
    assert {r.term for r in index_store.read_index(spark, root).postings.collect()} == {"a", "b"}
    index_store.build_index(spark, docs2, root)
    idx = index_store.read_index(spark, root)
    assert {r.term for r in idx.postings.collect()} == {"c"}
    assert idx.field_stats.collect()[0].n_docs == 1
    copy_root = os.path.join(work, "copy")
    index_store.write_index(spark, idx, copy_root)
    assert rows(index_store.read_index(spark, copy_root).postings) == rows(idx.postings)


def test_records_round_trip(spark, work):
    countries = spark.createDataFrame([
        (2, "A", "n", None, 1.5, None, None, "c", ["X language"]),
        (1, "A", None, None, None, None, None, None, None),
        (3, "B", None, "cap", None, 2.0, 3e12, None, []),
    ], ex.COUNTRIES_SCHEMA)
    grouped = gr.group_by_title(countries)
    path = os.path.join(work, "records")
    version = rec.write_records(grouped, path)
    with open(os.path.join(version, "records", ".hidden-note"), "w") as fh:
        fh.write("not data")
    back = rec.read_records(spark, path)
    assert rows(back) == rows(grouped)
    assert [r.page_id for r in back.where("title = 'A'").first().records] == [1, 2]
    assert rows(gr.ungroup_records(back)) == rows(countries)
    rec.write_records(grouped.where("title = 'B'"), path)  # a new version replaces the old one
    assert [r.title for r in rec.read_records(spark, path).collect()] == ["B"]


HEADER = '<mediawiki xmlns="http://example.org/xml/export-0.11/" version="0.11">\n  <siteinfo><sitename>W</sitename></siteinfo>\n'
PAGE = (
    "  <page>\n    <title>{title}</title>\n    <ns>0</ns>\n    <id>{id}</id>\n    <revision>\n"
    "      <id>{rev}</id>\n      <timestamp>2020-01-01T00:00:00Z</timestamp>\n"
    "      <contributor><ip>192.0.2.1</ip></contributor>\n"
    '      <text bytes="10" xml:space="preserve">{text}</text>\n      <sha1>x</sha1>\n    </revision>\n  </page>\n'
)


def test_xml_chunks_quarantine_and_audit(spark):
    # Made-up dump files: the second one is cut off inside its last page.
    good = PAGE.format(title="Zarnia", id=1, rev=11, text="{{Infobox country\n| capital = [[Kessa]]\n}}")
    other = PAGE.format(title="Other", id=2, rev=12, text="plain &amp;amp; text")
    deleted = PAGE.replace('<text bytes="10" xml:space="preserve">{text}</text>', '<text deleted="deleted" />').format(
        title="Gone", id=3, rev=13)
    cut = PAGE.format(title="Cut", id=4, rev=14, text="never ends")[:60]
    chunks = spark.createDataFrame([
        ("f1.xml", 0, HEADER), ("f1.xml", 1, good), ("f1.xml", 2, deleted), ("f1.xml", 3, "</mediawiki>\n"),
        ("f2.xml", 4, HEADER), ("f2.xml", 5, other + good), ("f2.xml", 6, cut),
    ], "file_name string, chunk_id bigint, xml string")
    parsed = dump.parse_page_chunks(chunks)
    pages = {(r.file_name, r.id): r for r in parsed.pages.collect()}
    assert set(pages) == {("f1.xml", 1), ("f1.xml", 3), ("f2.xml", 2), ("f2.xml", 1)}
    assert pages[("f2.xml", 2)].revision.text._VALUE == "plain &amp; text"
    assert pages[("f1.xml", 3)].revision.text._VALUE is None
    assert [(r.file_name, r.reason) for r in parsed.quarantine.collect()] == [("f2.xml", "truncated page")]
    audit = {r.file_name: (r.n_pages, r.n_bad, r.complete) for r in dump.dump_file_audit(chunks).collect()}
    assert audit == {"f1.xml": (2, 0, True), "f2.xml": (2, 1, False)}
    countries = ex.extract_countries(dump.articles(parsed.pages)).collect()
    assert [(r.page_id, r.capital) for r in countries] == [(1, "Kessa")]
    report = [tuple(r) for r in dump.quarantine_report(parsed.quarantine).collect()]
    assert report == [("f2.xml", "truncated page", 1, 6, 6)]


def test_read_xml_file(spark, work):
    path = os.path.join(work, "dump.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + PAGE.format(title="Zarnia", id=1, rev=11, text="a &lt;b&gt;") + "</mediawiki>\n")
    read = dump.read_wiki_dump(spark, path)
    got = read.pages.select("id", "title", "revision.text._VALUE").collect()
    assert [tuple(r) for r in got] == [(1, "Zarnia", "a <b>")]


@pytest.mark.parametrize("folded", [False, True])
def test_streaming_refresh_restarts_without_loss(spark, data_dir, work, folded):
    tables_dir = os.path.join(data_dir, "sf0.001")
    pages = spark.read.parquet(os.path.join(tables_dir, "dump_pages.parquet"))
    updates = spark.read.parquet(os.path.join(tables_dir, "page_updates.parquet"))
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    ordered = updates.withColumn("part", F.ntile(3).over(Window.orderBy("seen_at", "rev_id")))
    for part in (1, 2, 3):
        target = landing if part < 3 else staged
        ordered.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(os.path.join(target, f"b{part}"))
    root = os.path.join(work, "state")

    def run():
        stream = (spark.readStream.schema(st.UPDATES_SCHEMA).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        st.run_refresh(spark, root, pages, stream)

    run()  # the first two files
    commits = tables.commit_log(spark, root).count()
    assert commits == 3  # the dump state plus one per file
    st.apply_revision_batch(spark, root, updates.limit(5), 0)  # a replayed batch id is skipped
    assert tables.commit_log(spark, root).count() == commits
    if folded:
        st.fold_refresh(spark, root)
        commits += 1
    os.rename(os.path.join(staged, "b3"), os.path.join(landing, "b3"))  # the third file arrives
    run()  # restart on the same checkpoint: only the new file is applied
    assert tables.commit_log(spark, root).count() == commits + 1

    final = st.refreshed_countries(spark, root)
    merged = fd.dump_update_merge(pages, updates)
    expected = ex.extract_countries(merged.select("page_id", "title", "text"))
    assert rows(final) == rows(expected.select(*final.columns))
    index = st.refreshed_index(spark, root)
    docs = ix.to_search_docs(gr.first_per_title(expected))
    want = ix.build_postings(docs)
    assert rows(index.search_docs.select(*docs.columns)) == rows(docs)
    assert rows(index.postings.select(*want.columns)) == rows(want)
    terms, stats = ix.index_statistics(want)
    assert rows(index.terms) == rows(terms)
    assert rows(index.field_stats) == rows(stats)


def test_postings_of_many_documents_lie_in_order(spark, work):
    docs = spark.range(1100).select(
        F.col("id").alias("doc_id"), F.explode(F.array(F.lit("content"), F.lit("name"))).alias("field"),
        F.when(F.col("id") % 2 == 0, "b a b").alias("value"),
    )
    index_store.build_index(spark, docs.repartition(1), work)
    found = [tuple(r) for r in index_store.read_index(spark, work).postings.coalesce(1).collect()]
    assert sorted(found) == sorted(
        (field, term, i, len(places), 3, places)
        for i in range(0, 1100, 2) for field in ("content", "name") for term, places in (("a", [1]), ("b", [0, 2]))
    )
    assert [r[:2] for r in found] == sorted(r[:2] for r in found)
