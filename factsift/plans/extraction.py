"""Extraction jobs over the project's tables: dump to typed country records.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.functions import text as T
from factsift.operators import extraction as ex, filters as fl, grouping as gr
from factsift.plans.common import (
    countries, distinct_texts, dump_articles, folder, indexed_records, table, write_quarantine,
)
from factsift.sources import dump, records as rec, tables


def select_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages projected to page_id, title and revision text."""
    return fl.select_articles(table(spark, tables_dir, "dump_pages"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with both a title and a text."""
    return fl.drop_incomplete(dump_articles(spark, tables_dir))


def exclude_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete articles whose titles do not mark a non-country page."""
    return fl.exclude_titles(fl.drop_incomplete(dump_articles(spark, tables_dir)))


def require_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate country articles: complete, allowed title, infobox marker present."""
    return fl.candidate_articles(dump_articles(spark, tables_dir))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_texts(spark, tables_dir).select("page_id", T.decode_entities(F.col("text")).alias("text"))


def _tag_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir).select("page_id", T.strip_tags(F.col("text")).alias("text"))


def decode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct page's text with character references decoded once."""
    return _decoded(spark, tables_dir)


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded page texts without one-line tags."""
    return _tag_free(spark, tables_dir)


def strip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-free page texts without the capital, currency and GDP_PPP labels."""
    return _tag_free(spark, tables_dir).select("page_id", T.strip_keys(F.col("text")).alias("text"))


def strip_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-free page texts without trend, nowrap and list template names."""
    return _tag_free(spark, tables_dir).select("page_id", T.strip_noise(F.col("text")).alias("text"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-free page texts without brackets, braces, commas and doubled apostrophes."""
    return _tag_free(spark, tables_dir).select("page_id", T.strip_punctuation(F.col("text")).alias("text"))


def merge_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged values of common_name, capital and currency per candidate page."""
    return ex.merge_matches(dump_articles(spark, tables_dir))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities of every numeric parameter occurrence per candidate page."""
    return ex.parse_quantity(dump_articles(spark, tables_dir))


def remove_stop_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language phrases per candidate page without generic stop phrases."""
    return ex.remove_stop_phrases(dump_articles(spark, tables_dir))


def extract_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed country record per candidate article."""
    return countries(spark, tables_dir)


def _one_fact(spark: SparkSession, tables_dir: str, fact: str) -> DataFrame:
    return countries(spark, tables_dir).select("page_id", fact)


def extract_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country name per candidate article."""
    return _one_fact(spark, tables_dir, "name")


def extract_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital per candidate article."""
    return _one_fact(spark, tables_dir, "capital")


def extract_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency per candidate article."""
    return _one_fact(spark, tables_dir, "currency")


def extract_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per candidate article (estimate, else census)."""
    return _one_fact(spark, tables_dir, "population")


def extract_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area in square kilometres per candidate article."""
    return _one_fact(spark, tables_dir, "area")


def extract_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDP (PPP) per candidate article."""
    return _one_fact(spark, tables_dir, "gdp")


def extract_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages mentioned in candidate articles that have a languages parameter."""
    return _one_fact(spark, tables_dir, "languages")


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many country records carry each fact."""
    return ex.extraction_coverage(countries(spark, tables_dir))


def infobox_parameter_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every infobox parameter of country articles and how often it is filled."""
    return ex.parameter_inventory(dump_articles(spark, tables_dir))


def country_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the countries table (replacing an earlier one) and return it as written."""
    path = folder(spark, "countries", tables_dir)
    version = tables.commit_tables(spark, path, {"countries": countries(spark, tables_dir)})
    return spark.read.schema(ex.COUNTRIES_SCHEMA).parquet(f"{version}/countries")


def group_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All country records of each title, ordered by page id."""
    return gr.group_by_title(countries(spark, tables_dir))


def first_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-page-id record of each title."""
    return indexed_records(spark, tables_dir)


def language_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries per language phrase, over the indexed records."""
    return gr.language_country_lookup(indexed_records(spark, tables_dir))


def _written_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = folder(spark, "records", tables_dir)
    rec.write_records(gr.group_by_title(countries(spark, tables_dir)), path)
    return rec.read_records(spark, path)


def write_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save grouped records to a folder and return the folder read back."""
    return _written_records(spark, tables_dir)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A saved records folder read back with the fixed schema."""
    return _written_records(spark, tables_dir)


def dump_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: well-formed pages, broken pages and completeness."""
    return dump.dump_file_audit(table(spark, tables_dir, "dump_xml"))


def _write_dump_records(spark: SparkSession, parsed: dump.DumpPages, source: str) -> str:
    """Quarantine broken pages, extract, group by title and write the records folder. Returns the folder."""
    write_quarantine(parsed.quarantine, folder(spark, "dump_quarantine", source))
    records = gr.group_by_title(ex.extract_countries(dump.articles(parsed.pages)))
    path = folder(spark, "dump_records", source)
    rec.write_records(records, path)
    return path


def records_from_dump_files(spark: SparkSession, tables_dir: str) -> str:
    """The extraction job from XML dump files kept as a table of chunks. Returns the records folder."""
    return _write_dump_records(spark, dump.parse_page_chunks(table(spark, tables_dir, "dump_xml")), tables_dir)


def dump_files_to_country_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped country records extracted from the XML dump files."""
    return rec.read_records(spark, records_from_dump_files(spark, tables_dir))


def dump_path_to_country_records(spark: SparkSession, dump_path: str) -> DataFrame:
    """Grouped country records extracted from XML dump files at ``dump_path``, a file or a folder."""
    return rec.read_records(spark, _write_dump_records(spark, dump.read_wiki_dump(spark, dump_path), dump_path))


def clean_page_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web pages with entities decoded once and one-line tags removed."""
    pages = table(spark, tables_dir, "pages")
    return pages.select("page_id", T.strip_tags(T.decode_entities(F.col("html"))).alias("text"))


def extraction_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file and reason: pages set aside before extraction."""
    return dump.quarantine_report(dump.parse_page_chunks(table(spark, tables_dir, "dump_xml")).quarantine)
