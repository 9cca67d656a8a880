"""Dump files cut anywhere, read from a table of chunks or from a path."""

from __future__ import annotations

import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from factsift.operators import extraction as ex, grouping as gr
from factsift.plans import extraction as px
from factsift.session import read_table
from factsift.sources import dump

SCHEMA = "file_name string, chunk_id bigint, xml string"


def whole_files(spark, folder):
    files: dict[str, str] = {}
    for r in read_table(spark, folder, "dump_xml").orderBy("chunk_id").collect():
        files[r.file_name] = files.get(r.file_name, "") + r.xml
    return files


def records(pages):
    return sorted(map(str, gr.group_by_title(ex.extract_countries(dump.articles(pages))).collect()))


@pytest.mark.parametrize("size", [7, 900, 50_000])
def test_chunks_may_be_cut_anywhere(spark, data_dir, size):
    chunks = read_table(spark, os.path.join(data_dir, "sf0.001"), "dump_xml")
    pick, cut = random.Random(size), []
    for name, text in whole_files(spark, os.path.join(data_dir, "sf0.001")).items():
        text = text if size > 7 else text[:3000]
        at = 0
        while at < len(text):
            step = pick.randint(1, 2 * size)
            cut.append((name, len(cut), text[at : at + step]))
            at += step
    if size == 7:
        joined: dict[str, str] = {}
        for name, _, xml in cut:
            joined[name] = joined.get(name, "") + xml
        chunks = spark.createDataFrame([(n, i, x) for i, (n, x) in enumerate(joined.items())], SCHEMA)
    again = spark.createDataFrame(cut, SCHEMA)
    expected, found = dump.parse_page_chunks(chunks), dump.parse_page_chunks(again)
    assert sorted(map(str, found.pages.collect())) == sorted(map(str, expected.pages.collect()))
    reasons = [sorted(map(tuple, q.select("file_name", "reason").collect())) for q in (found.quarantine, expected.quarantine)]
    assert reasons[0] == reasons[1]
    audits = [sorted(map(tuple, dump.dump_file_audit(c).collect())) for c in (again, chunks)]
    assert audits[0] == audits[1]


def test_dump_path_gives_the_same_records(spark, data_dir, work):
    tables_dir = os.path.join(data_dir, "sf0.01")
    for name, text in whole_files(spark, tables_dir).items():
        with open(os.path.join(work, name + "-p1p41242"), "w", encoding="utf-8") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # many splits of each file
    try:
        found = sorted(map(str, px.dump_path_to_country_records(spark, work).collect()))
        bad = dump.read_wiki_dump(spark, work).quarantine.select("reason").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    parsed = dump.parse_page_chunks(read_table(spark, tables_dir, "dump_xml"))
    assert found == sorted(map(str, px.dump_files_to_country_records(spark, tables_dir).collect()))
    assert found == records(parsed.pages) and found
    assert bad == parsed.quarantine.select("reason").collect() and bad


def test_titles_keep_their_spaces_and_pages_parse_once(spark):
    # A made-up page with spaces around its title.
    xml = "<mediawiki><page><title> Zarnia </title><ns>0</ns><id>1</id><revision><id>2</id></revision></page></mediawiki>"
    chunks = spark.createDataFrame([("f", 1, xml)], SCHEMA)
    assert [r.title for r in dump.parse_page_chunks(chunks).pages.collect()] == [" Zarnia "]
    good = dump._parse(dump._page_texts(chunks)).where("reason is null").select("page.title")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("fromxml") <= 2  # one for whole pages and one for crossing ones


@pytest.mark.parametrize("module", ["functions", "sources", "operators", "plans", "streaming"])
def test_each_subpackage_imports_alone(module):
    subprocess.run([sys.executable, "-c", f"import factsift.{module}"], check=True, timeout=120)
