"""BM25 search over an index, for a whole table of requests in one job.

Requests that ask the same thing share the work: each request is keyed by
its sorted token multiset, scoring and the top-k cut run once per distinct
key, and answers are fanned back out to requests at the end. A prompt line
that makes up a tenth of the log therefore costs one query, not thousands.

Query terms are joined to postings on (field, term); Spark picks a broadcast
join when the query side measures small at run time (adaptive execution) and
a shuffle join otherwise, with skewed partitions split. For a broadcast, postings are first
dealt by document into parts of similar work: those of common terms lie side by side and
match in many queries, and a document's score then needs no further shuffle. The top-k cut uses a
per-key window whose limit is applied before the shuffle as well as after
it, so a query that matches most documents still sends at most k rows per
task. Postings of frequent terms are kept in blocks of similar weight, and blocks
that can't reach a query's k best documents are not read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, functions as F

from factsift.functions.tokens import bm25_term, idf, rounded, tokens
from factsift.operators.index_tables import Index
from factsift.operators.indexing import DOCUMENT_POSTINGS_SQL
from factsift.session import join_hint, settle, sized

DEFAULT_FIELD = "content"
TOP_K = 150

# Up to this many distinct query terms are named in the filter on the postings,
# which lie in term order, so a small batch reads only its terms' part of the index.
NAMED_TERMS = 1000

# Matches of a query term and a posting that one task scores.
MATCHES = 4_000_000


def keyed_requests(requests: DataFrame, id_col: str = "request_id", text_col: str = "text") -> DataFrame:
    """Add ``toks`` (query tokens) and ``qkey``, the 32-byte SHA-256 of the sorted
    tokens: requests with the same token multiset share a key, and every
    match row carries 32 bytes of key instead of the whole query text."""
    toks = tokens(F.col(text_col))
    canonical = F.array_join(F.array_sort(F.col("toks")), " ")
    return requests.withColumn("toks", toks).withColumn("qkey", F.unhex(F.sha2(canonical, 256)))


def query_terms(keyed: DataFrame) -> DataFrame:
    """Distinct query keys as (qkey, term, qtf); requests without tokens drop out."""
    distinct = keyed.select("qkey", "toks").where(F.size("toks") > 0).dropDuplicates(["qkey"])
    return (
        distinct.select("qkey", F.explode("toks").alias("term"))
        .groupBy("qkey", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("qtf"))
    )


def _field_postings(index: Index, field: str) -> DataFrame:
    return index.postings.where(F.col("field") == field).select("term", "doc_id", "tf", "dl")


def field_statistics(index: Index, field: str):
    """(n_docs, avgdl) of ``field`` as scalar subqueries, evaluated once per query.

    field_stats holds one row per field, so each subquery yields one value;
    no join (and no broadcast of the statistics) is needed.
    """
    stats = index.field_stats.where(F.col("field") == field)
    return stats.select("n_docs").scalar(), stats.select("avgdl").scalar()


def _weighted_terms(index: Index, qterms: DataFrame, field: str) -> DataFrame:
    """Query terms with idf and the field's avgdl attached (terms absent from the field drop)."""
    n_docs, avgdl = field_statistics(index, field)
    terms = index.terms.where(F.col("field") == field).select("term", "df")
    return qterms.join(terms, "term").select(
        "qkey", "term", "qtf", idf(F.col("df"), n_docs).alias("idf"), avgdl.alias("avgdl"), "df"
    )


def _lowest_levels(index: Index, weighted: DataFrame, field: str, k: int) -> DataFrame:
    """``weighted`` with ``from_level``: postings of lower levels can't be among the k best of their query.

    ``df`` becomes the number of postings that are left.

    At least k documents score the ``bar`` or more: as many postings of a single term do by
    themselves. A posting counts if it reaches the bar together with the most that all other
    terms of the query can add. A document that reaches the bar keeps all its postings this
    way, so its score is whole. Only the bounds are read for this, a few rows per term.
    """
    bounds = index.bounds.where(F.col("field") == field).drop("field")
    gain = F.col("qtf") * F.col("idf")
    levels = weighted.join(bounds, "term").withColumns({"low": gain * F.col("least"), "high": gain * F.col("most")})
    term, query = Window.partitionBy("qkey", "term"), Window.partitionBy("qkey")
    down = term.orderBy(F.desc("level"))
    levels = levels.withColumns({
        "seen": F.sum("n").over(down), "first": F.row_number().over(down) == 1, "peak": F.max("high").over(term),
    })
    levels = levels.withColumns({
        "bar": F.max(F.when(F.col("seen") >= k, F.col("low"))).over(query),
        "total": F.sum(F.when(F.col("first"), F.col("peak"))).over(query),
    })
    # Scores are compared at 6 decimals, so one just below the bar may still tie with it.
    reach = F.col("high") + F.col("total") - F.col("peak") + F.lit(2e-6)
    kept = levels.where(F.isnull("bar") | (reach >= F.col("bar"))).groupBy(weighted.drop("df").columns)
    return kept.agg(F.sum("n").alias("df"), F.min("level").alias("from_level"))


def term_matches(index: Index, qterms: DataFrame, field: str = DEFAULT_FIELD, k: int | None = None) -> DataFrame:
    """(qkey, term, doc_id, qtf, tf, dl, idf, avgdl) for every posting of a query term.

    With ``k``, postings that can't take part in a query's k best documents are left out, if the
    index has bounds. The weighted query terms are written first, so their size is known: few
    terms are broadcast and the postings read in place. A large query batch
    is joined with a shuffle, where adaptive execution splits skewed terms.
    """
    qterms = settle(qterms)
    how = join_hint(qterms)
    weighted = _weighted_terms(index, qterms.hint(how), field).hint(how)
    pruned = k is not None and index.bounds is not None
    if pruned:
        weighted, postings = _lowest_levels(index, weighted, field, k), index.ranked.where(F.col("field") == field).drop("field")
    else:
        weighted, postings = weighted.withColumn("from_level", F.lit(0)), _field_postings(index, field)
    weighted = settle(weighted)
    named = weighted.groupBy("term").agg(F.min("from_level").alias("level")).limit(NAMED_TERMS + 1).collect()
    if len(named) <= NAMED_TERMS:
        levels = sorted({r.level for r in named})
        wanted = [F.col("term").isin([r.term for r in named if r.level == level]) & (F.col("level") >= level if pruned else F.lit(True)) for level in levels]
        postings = postings.where(reduce(or_, wanted, F.lit(False)))
    elif how == "broadcast":
        postings = postings.join(F.broadcast(weighted.select("term").distinct()), "term", "left_semi")
    if how == "broadcast":
        matches = weighted.agg(F.sum("df")).first()[0] or 0
        postings = postings.repartition(matches // MATCHES + 1, "doc_id")
    found = postings.join(weighted.drop("df").hint(how), "term")
    return (found.where("level >= from_level").drop("level") if pruned else found).drop("from_level")


def score_queries(index: Index, qterms: DataFrame, field: str = DEFAULT_FIELD, k: int | None = None) -> DataFrame:
    """BM25 per (qkey, doc_id): each query token occurrence adds its term score.

    With ``k``, only the k best documents of each query are sure to be there, with whole scores.
    """
    m = term_matches(index, qterms, field, k)
    contrib = F.col("qtf") * bm25_term(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))
    return m.groupBy("qkey", "doc_id").agg(F.sum(contrib).alias("score"))


def top_k_by(scores: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Per ``key``: the k best by score rounded to 6 places, ties to the lower doc_id."""
    w = Window.partitionBy(key).orderBy(F.desc(rounded(F.col("score"))), F.asc("doc_id"))
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def match_terms(index: Index, requests: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per request: every (term, doc_id) where a distinct request token occurs in the field."""
    keyed = keyed_requests(requests)
    m = term_matches(index, query_terms(keyed), field)
    return keyed.select("request_id", "qkey").join(m, "qkey").select(
        "request_id", "term", "doc_id", "qtf", "tf", "dl"
    )


def score_bm25(index: Index, requests: DataFrame, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per request and matching document: the BM25 score (k1 1.2, b 0.75)."""
    keyed = keyed_requests(requests)
    scores = score_queries(index, query_terms(keyed), field)
    return keyed.select("request_id", "qkey").join(scores, "qkey").select(
        "request_id", "doc_id", "score"
    )


def best_documents(index: Index, keyed: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD) -> DataFrame:
    """The k best documents of each distinct query of ``keyed``: qkey, doc_id, score, rank.

    They are written before requests are joined with them. Both sides of such a
    join are then plain scans, so adaptive execution can split a query that
    makes up much of the log.
    """
    return settle(top_k_by(score_queries(index, query_terms(keyed), field, k), "qkey", k))


def top_k(index: Index, requests: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per request: the k best documents with score and rank 1..k."""
    keyed = keyed_requests(requests)
    return keyed.select("request_id", "qkey").join(sized(best_documents(index, keyed, k, field)), "qkey").select(
        "request_id", "doc_id", "score", "rank"
    )


def _matches_per_request(keyed: DataFrame, matches: DataFrame) -> DataFrame:
    """Per keyed request: n_matches, its query's rows in ``matches``, 0 included."""
    per_key = settle(matches.groupBy("qkey").agg(F.count(F.lit(1)).alias("n")))
    return keyed.select("request_id", "qkey").join(sized(per_key), "qkey", "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matches")
    )


def count_hits(index: Index, requests: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per request: matching documents (uncapped) and the hits a prompt shows (capped at k)."""
    keyed = keyed_requests(requests)
    matches = term_matches(index, query_terms(keyed), field).select("qkey", "doc_id").distinct()
    return _matches_per_request(keyed, matches).withColumn("n_hits", F.least("n_matches", F.lit(k).cast("bigint")))


def shown_hits(keyed: DataFrame, best: DataFrame) -> DataFrame:
    """Per keyed request: n_hits, how many of the ``best`` documents it gets, 0 included."""
    return _matches_per_request(keyed, best).withColumnRenamed("n_matches", "n_hits")


def stored_answers(index: Index, keyed: DataFrame, best: DataFrame) -> DataFrame:
    """Per keyed request and kept hit: rank, score and the stored value of its return field.

    The field lookup runs once per distinct (query, return field); the answers
    are then fanned out to every request that asked it.
    """
    groups = keyed.select("qkey", "return_field").distinct()
    docs = index.search_docs.select("doc_id", F.col("field").alias("return_field"), F.col("value").alias("answer"))
    found = settle(groups.join(sized(best), "qkey").join(sized(docs), ["doc_id", "return_field"], "left"))
    return keyed.select("request_id", "qkey", "return_field").join(sized(found), ["qkey", "return_field"]).select(
        "request_id", "rank", "doc_id", "score", "answer"
    )


def select_answer(index: Index, requests: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per kept hit: the stored value of the request's return field (NULL if absent)."""
    keyed = keyed_requests(requests)
    return stored_answers(index, keyed, best_documents(index, keyed, k, field))


def drop_empty_answers(answers: DataFrame) -> DataFrame:
    """Hide hits whose answer is NULL or empty; ranks are not renumbered."""
    return answers.where(F.col("answer").isNotNull() & (F.length("answer") > 0))


def search(index: Index, requests: DataFrame, k: int = TOP_K, field: str = DEFAULT_FIELD) -> DataFrame:
    """Answer a table of requests: score, cut to k, fetch the chosen field, hide empty answers."""
    return drop_empty_answers(select_answer(index, requests, k, field))


def fetch_hits(index: Index, hits: DataFrame) -> DataFrame:
    """Every stored field of every kept hit (late materialisation after the cut)."""
    return hits.select("request_id", "doc_id", "rank").join(index.search_docs, "doc_id").select(
        "request_id", "doc_id", "field", "rank", "value"
    )


# DuckDB statement stating top-150 BM25 over the prose documents, one query
# per benchmark row (k1 1.2, b 0.75, scores ranked at 6 decimals).
DOCUMENT_SEARCH_SQL = r"""
WITH p AS (""" + DOCUMENT_POSTINGS_SQL + r"""),
fs AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM (SELECT DISTINCT doc_id, dl FROM p)),
tf AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT item_id AS query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+(?:[.''][\p{L}\p{M}\p{N}_]+)*')) AS term FROM benchmark),
qt AS (SELECT query_id, term, count(*) AS qtf FROM q GROUP BY ALL),
s AS (
  SELECT qt.query_id, p.doc_id,
         sum(qt.qtf * ln(1 + (fs.n_docs - tf.df + 0.5) / (tf.df + 0.5)) * p.tf
             / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.dl / fs.avgdl))) AS score
  FROM qt JOIN p USING (term) JOIN tf USING (term) CROSS JOIN fs GROUP BY ALL),
r AS (SELECT query_id, doc_id, score,
             CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS rank
      FROM s)
SELECT query_id, doc_id, score, rank FROM r WHERE rank <= 150
"""
