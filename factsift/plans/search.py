"""Search jobs: prompt lines answered in batch, and the structured query forms.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
query-form jobs run one representative query against the country index of
the tables; their parameters are the defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.operators import matchers as mt, query_batch, requests as req, search as se, spelling
from factsift.plans.common import country_index, folder, parsed_requests, table, write_quarantine
from factsift.plans.indexing import document_index_root, records_index_root
from factsift.sources import index_store, tables

# Defaults of the query-form jobs: words that occur in country articles.
LANGUAGE_WORD = "stoundfia"
FIELD_QUERY = ("languages", "kolzeth language")
BOOLEAN_QUERY = {"must": ["language"], "should": ["rupee"], "must_not": ["dollar"]}
PHRASE_QUERY = ("content", "stoundfia language")
NEAR_QUERY = ("content", "rupee language", 2)
PATTERN_QUERY = ("content", "kol*", "wildcard")
FUZZY_QUERY = ("content", "kolzet", 2)
TERM_RANGE_QUERY = ("content", "a", "c", True, False)
NUMERIC_RANGE_QUERY = ("population", 1_000_000.0, 100_000_000.0, True, True)
BOOST_QUERY = ("content", "rupee", 2.0)


def request_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests; lines with unknown flags go to quarantine."""
    parsed = parsed_requests(spark, tables_dir)
    write_quarantine(parsed.rejected, folder(spark, "request_quarantine", tables_dir))
    return parsed.requests


def popular_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most asked queries."""
    return req.popular_queries(parsed_requests(spark, tables_dir).requests, 100)


def approx_popular_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter queries estimated in one bounded-memory pass."""
    return req.approx_popular_queries(parsed_requests(spark, tables_dir).requests)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_requests(spark, tables_dir).requests


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For words people search for in vain, the nearest word that finds something."""
    return spelling.suggestions(country_index(spark, tables_dir), _requests(spark, tables_dir))


def match_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the content postings of its tokens."""
    return se.match_terms(country_index(spark, tables_dir), _requests(spark, tables_dir))


def score_bm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 per request and matching document."""
    return se.score_bm25(country_index(spark, tables_dir), _requests(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 150 best documents per request."""
    return se.top_k(country_index(spark, tables_dir), _requests(spark, tables_dir))


def fetch_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored fields of every kept hit."""
    index = country_index(spark, tables_dir)
    return se.fetch_hits(index, se.top_k(index, _requests(spark, tables_dir)))


def select_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept hit, the value of the field the request's flag chose."""
    return se.select_answer(country_index(spark, tables_dir), _requests(spark, tables_dir)).select(
        "request_id", "rank", "doc_id", "answer"
    )


def drop_empty_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept hits with a non-empty answer."""
    answers = se.select_answer(country_index(spark, tables_dir), _requests(spark, tables_dir))
    return se.drop_empty_answers(answers).select("request_id", "rank", "doc_id", "answer")


def search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered in one job."""
    return se.search(country_index(spark, tables_dir), _requests(spark, tables_dir))


def count_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents and shown hits per request, zero included."""
    return se.count_hits(country_index(spark, tables_dir), _requests(spark, tables_dir))


def answer_requests(spark: SparkSession, index: index_store.Index, tables_dir: str, job: str) -> DataFrame:
    """Answer every prompt line of the tables against ``index``.

    The parsed lines and each query's best documents are written once and read
    back, so the request log is parsed once and the postings joined once for
    all three outputs: rejected lines go to quarantine, per-request hit counts
    (before empty answers are hidden, zero included) are written beside the
    answers, and the answers are returned.
    """
    root = folder(spark, job, tables_dir)
    base = tables.begin_version(spark, root)
    parsed_requests(spark, tables_dir).lines.write.parquet(f"{base}/lines")
    staged = req.split_parsed(spark.read.schema(req.PARSED_LINES_SCHEMA).parquet(f"{base}/lines"))
    staged.rejected.write.parquet(f"{base}/quarantine")
    keyed = se.keyed_requests(staged.requests)
    best = se.best_documents(index, keyed)
    se.shown_hits(keyed, best).write.parquet(f"{base}/hit_counts")
    tables.commit_version(spark, root, base)
    return se.drop_empty_answers(se.stored_answers(index, keyed, best))


def request_answering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prompt line answered: top 150 by BM25, flagged field of each hit."""
    return answer_requests(spark, country_index(spark, tables_dir), tables_dir, "request_answering")


def forgiving_request_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request the 150 best countries, also for misspelt words, first those with its words side by side."""
    clauses = query_batch.forgiving_clauses(_requests(spark, tables_dir))
    found = query_batch.answer_queries(country_index(spark, tables_dir), clauses)
    return found.withColumnRenamed("query_id", "request_id")


def capitals_for(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    """Capitals of the countries whose records best match ``text``."""
    one = spark.createDataFrame([(0, text, "capital")], "request_id bigint, text string, return_field string")
    hits = se.search(country_index(spark, tables_dir), one)
    return hits.select("rank", "doc_id", F.col("answer").alias("capital"), "score")


def capitals_by_language_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capitals of the countries whose records mention a language."""
    return capitals_for(spark, tables_dir, LANGUAGE_WORD)


def match_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, text = FIELD_QUERY
    return mt.match_field(spark, country_index(spark, tables_dir), field, text)


def match_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.match_boolean(spark, country_index(spark, tables_dir), **BOOLEAN_QUERY)


def match_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, text = PHRASE_QUERY
    return mt.match_phrase(spark, country_index(spark, tables_dir), field, text)


def match_near(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, text, slop = NEAR_QUERY
    return mt.match_near(spark, country_index(spark, tables_dir), field, text, slop)


def match_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, pattern, kind = PATTERN_QUERY
    return mt.match_pattern(spark, country_index(spark, tables_dir), field, pattern, kind)


def match_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, term, edits = FUZZY_QUERY
    return mt.match_fuzzy(spark, country_index(spark, tables_dir), field, term, edits)


def match_term_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, lo, hi, inc_lo, inc_hi = TERM_RANGE_QUERY
    return mt.match_term_range(spark, country_index(spark, tables_dir), field, lo, hi, inc_lo, inc_hi)


def match_numeric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, lo, hi, inc_lo, inc_hi = NUMERIC_RANGE_QUERY
    return mt.match_numeric_range(spark, country_index(spark, tables_dir), field, lo, hi, inc_lo, inc_hi)


def boost(spark: SparkSession, tables_dir: str) -> DataFrame:
    field, text, weight = BOOST_QUERY
    return mt.boost(mt.match_field(spark, country_index(spark, tables_dir), field, text), weight)


def match_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.match_all(country_index(spark, tables_dir))


def document_search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-150 BM25 over the prose documents for every benchmark row."""
    index = index_store.read_index(spark, document_index_root(spark, tables_dir))
    queries = table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("request_id"), "text")
    return se.top_k(index, queries).withColumnRenamed("request_id", "query_id")


def dump_to_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML dump files to records, records to an index, every prompt line answered."""
    index = index_store.read_index(spark, records_index_root(spark, tables_dir))
    return answer_requests(spark, index, tables_dir, "dump_to_answers")
