"""Cleaning functions and country extraction on small rows built here."""

from __future__ import annotations

import html.entities
import os
import re

import pytest
from pyspark.sql import functions as F

from factsift.functions import infobox, text as T, tokens as K
from factsift.operators import extraction as ex, filters as fl, grouping as gr, indexing as ix

_REF = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def brute_decode(s: str) -> str:
    """Reference decoding: one left-to-right pass, HTML5 names ending in ';'."""
    def one(m: re.Match) -> str:
        body = m.group(1)
        if body.startswith("#"):
            cp = int(body[2:], 16) if body[1:2] in "xX" else int(body[1:])
            if cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF:
                return chr(cp)
            return m.group(0)
        return html.entities.html5.get(body + ";", m.group(0))
    return _REF.sub(one, s)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_decode_then_strip_tags(spark):
    cases = {
        "<b>A</b> &amp; B": "A & B",
        "&lt;i&gt;x&lt;/i&gt;": "x",
        "&amp;lt;": "&lt;",
        "<!-- a\nb -->": "<!-- a\nb -->",
        "x&apos;y&#39;": "x'y'",
        "&#99999999;": "&#99999999;",
        "&#xD800;&nbsp;&bogus;&amp": "&#xD800; &bogus;&amp",
    }
    got = one_col(spark, list(cases), lambda c: T.strip_tags(T.decode_entities(c)))
    assert got == list(cases.values())
    assert one_col(spark, [None], T.decode_entities) == [None]


def test_decode_matches_reference_on_dump_texts(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "odd", "dump_pages.parquet"))
    rows = pages.select(F.col("revision.text._VALUE").alias("t")).where("t is not null").select(
        "t", T.decode_entities(F.col("t")).alias("d")).collect()
    assert rows
    for r in rows:
        assert r.d == brute_decode(r.t)
        assert len(r.d) <= len(r.t)


def test_long_value_does_not_overflow(spark):
    long_text = "| capital = " + "word " * 30000 + "\n" + "[[x]]" * 20000
    got = one_col(spark, [long_text], lambda c: infobox.merged_text(T.prepare_article(c), "capital"))
    assert got[0].startswith("word word")


FIELD_CASES = [
    ("| common_name = United States\n", "name", "United States"),
    ("| common_name = Guinea-Bissau\n", "name", "Guinea-Bissau"),
    ("| common_name = Zarn\n| common_name = Zarn Union\n", "name", "Zarn Zarn Union"),
    ("| capital = [[Washington, D.C.]]\n", "capital", "Washington D.C."),
    ("| capital = [[Bogotá]]\n", "capital", "Bogotá"),
    ("| capital = [[Paris|City of Paris]]\n", "capital", "Paris"),
    ("| capital = [[N'Djamena]]\n", "capital", "N'Djamena"),
    ("| capital = [[Socialist City]]\n", "capital", "Socialist City"),
    ("| capital = {{nowrap|[[Kessa]]}}\n", "capital", "Kessa"),
    ("| capital = \n", "capital", None),
    ("| currency = [[Euro]] (€)\n", "currency", "Euro"),
    ("| currency = [[Zarn dollar|dollar]] ($)\n", "currency", "Zarn dollar"),
    ("| currency = {{unbulleted list|[[A krona]]|[[B mark]]}}\n", "currency", "A krona B mark"),
    ("| population_estimate = {{increase}} 67,413,000\n", "population", 67413000.0),
    ("| population_estimate = 1,200 (2021)\n", "population", 1200.0),
    ("| population_estimate = 5.2 million\n", "population", 5200000.0),
    ("| population_estimate = 1,200<ref>2021</ref>\n", "population", 1200.0),
    ("| population_estimate = \n| population_census = 900\n", "population", 900.0),
    ("| area_km2 = 10\n| area_km2 = 20\n", "area", 10.0),
    ("| GDP_PPP = {{nowrap|$3 billion}}\n", "gdp", 3e9),
    ("| GDP_PPP = $2.5&nbsp;trillion\n", "gdp", 2.5e12),
    ("| GDP_PPP = $500 thousand\n", "gdp", 500000.0),
    ("| GDP_PPP = 4.1 million\n", "gdp", 4100000.0),
    ("| GDP_PPP = not known\n", "gdp", None),
    ("| languages = [[French language|French]]\n", "languages", ["French language"]),
    ("| languages = French\n", "languages", []),
    ("| official_languages = [[French language|French]]\n", "languages", None),
    ("| languages = x\nThe Official language and Zarnic languages\n", "languages", ["Zarnic language"]),
]


@pytest.mark.parametrize("wikitext,fact,expected", FIELD_CASES)
def test_fact_cases(spark, wikitext, fact, expected):
    df = spark.createDataFrame([(1, "Land", "{{Infobox country\n" + wikitext + "}}")], "page_id bigint, title string, text string")
    row = ex.extract_countries(df).collect()[0]
    assert row[fact] == expected


def test_filters_and_copies(spark):
    rows = [
        (1, "France", "{{Infobox country}}"),
        (1, "France", "{{Infobox country}}"),  # an exact copy of page 1
        (2, "History of France", "{{Infobox country}}"),
        (3, "Socialist Republic of Romania", "{{Infobox country}}"),
        (4, "France", "{{Infobox Country}}"),
        (5, "France", None),
        (6, None, "{{Infobox country}}"),
        (7, "Bristolia", "see {{Infobox country/doc}}"),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, title string, text string")
    kept = sorted(r.page_id for r in fl.candidate_articles(df).collect())
    assert kept == [1, 1, 7]
    out = ex.extract_countries(df).collect()
    assert sorted(r.page_id for r in out) == [1, 7]
    assert all(r[c] is None for r in out for c in ex.FACT_COLUMNS)


def test_strip_helpers(spark):
    assert one_col(spark, ["| capital = x\n|de_facto_capital\n=y capital_type = z"], T.strip_keys) == [
        " x\n|de_facto_y capital_type = z"]
    assert one_col(spark, ["{{increase}} {{ hlist |a|b}} x | hidden |y* increase in trade"], T.strip_noise) == [
        "{{}} {{  a b}} x     y  increase in trade"]
    assert one_col(spark, ["  [[a]], {b}  ''x'' N'Dara \tz  ", "  ", None], T.strip_punctuation) == [
        "a b x N'Dara z", None, None]


def test_quantity_rules(spark):
    vals = ["67413000", "2.5 trillion", "1200 2021", "x", None, "3 millions", "7 thousand"]
    got = one_col(spark, vals, infobox.quantity)
    assert got == [67413000.0, 2.5e12, 1200.0, None, None, 3.0, 7000.0]


def test_tokens(spark):
    got = one_col(spark, ["D.C. N'Dara 2.5 Zarn-Bissau ÉCOLE x_y"], K.tokens)[0]
    assert got == ["d.c", "n'dara", "2.5", "zarn", "bissau", "école", "x_y"]
    assert one_col(spark, ["d.c n'dara"], K.tokens)[0] == ["d.c", "n'dara"]


def test_grouping_and_first_per_title(spark):
    rows = [(3, "A", "n3"), (1, "A", "n1"), (2, "B", None)]
    df = spark.createDataFrame(rows, "page_id bigint, title string, name string")
    for c in ex.FACT_COLUMNS[1:]:
        df = df.withColumn(c, F.lit(None).cast("array<string>" if c == "languages" else
                                        "double" if c in ("population", "area", "gdp") else "string"))
    grouped = {r.title: [x.page_id for x in r.records] for r in gr.group_by_title(df).collect()}
    assert grouped == {"A": [1, 3], "B": [2]}
    firsts = {r.title: (r.page_id, r.name) for r in gr.first_per_title(df).collect()}
    assert firsts == {"A": (1, "n1"), "B": (2, None)}
    assert sorted(r.page_id for r in gr.ungroup_records(gr.group_by_title(df)).collect()) == [1, 2, 3]


def test_search_docs_number_text(spark):
    df = spark.createDataFrame(
        [(9, "T", "N", None, 900.0, 1250.5, 2.5e12, "C", ["A language", "B language"]),
         (8, "U", None, None, None, None, None, None, [])],
        ex.COUNTRIES_SCHEMA)
    docs = {(r.doc_id, r.field): r.value for r in ix.to_search_docs(df).collect()}
    assert docs[(9, "population")] == "900" and docs[(9, "area")] == "1250.5"
    assert docs[(9, "gdp")] == "2500000000000"
    assert docs[(9, "languages")] == "A language, B language"
    assert docs[(9, "content")] == "N 900 1250.5 2500000000000 C A language, B language"
    assert docs[(8, "country_name")] == "U" and (8, "content") not in docs and (8, "languages") not in docs
    assert [r.doc_id for r in ix.add_content(df).collect()] == [9]


def test_per_occurrence_outputs(spark):
    text = (
        "{{Infobox country\n| common_name = Zarn\n| capital = [[Kessa]]\n| capital = \n"
        "| area_km2 = 10\n| area_km2 = x\n| area_km2 = 20\n| GDP_PPP = $1.5 billion\n"
        "| languages = y\nThe Zarnic language and The Official language\n}}"
    )
    df = spark.createDataFrame([(5, "Zarn", text), (5, "Zarn", text)], "page_id bigint, title string, text string")
    merged = {(r.param, r.value) for r in ex.merge_matches(df).collect()}
    assert merged == {("common_name", "Zarn"), ("capital", "Kessa"), ("currency", None)}
    quantities = sorted((r.param, r.occurrence, r.quantity) for r in ex.parse_quantity(df).collect())
    assert quantities == [("GDP_PPP", 1, 1.5e9), ("area_km2", 1, 10.0), ("area_km2", 2, None), ("area_km2", 3, 20.0)]
    phrases = [list(r.languages) for r in ex.remove_stop_phrases(df).collect()]
    assert phrases == [["Zarnic language"]]


def test_clean_page_markup_matches_reference(spark, data_dir):
    from factsift.plans import extraction as px

    folder = os.path.join(data_dir, "sf0.001")
    got = {r.page_id: r.text for r in px.clean_page_markup(spark, folder).collect()}
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
    assert len(got) == len(pages)
    for p in pages:
        want = None if p.html is None else re.sub(r"<[^>\n]*>", "", brute_decode(p.html))
        assert got[p.page_id] == want
