"""Prompt lines as typed search requests, and what users ask most.

A line is ``<flag> <words>``: the flag picks the stored field to print for
each hit and the words are the query. Lines with unknown flags are set aside
with a reason rather than dropped silently.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from factsift.functions.tokens import tokens

EXIT_LINE = "-exit"
DEFAULT_FIELD = "country_name"


class ParsedRequests(NamedTuple):
    requests: DataFrame  # request_id, session_id, text, return_field
    rejected: DataFrame  # request_id, line, reason
    lines: DataFrame  # every parsed line: request_id, session_id, line, text, return_field, reason


def parse_requests(raw: DataFrame, flags: DataFrame) -> ParsedRequests:
    """Split prompt lines at the first space into flag and text.

    Copies of a request id count once; ``-exit`` ends a session and is not a
    request; an empty flag means the country name; a flag must equal one in
    ``flags`` exactly, otherwise the line is rejected.
    """
    line = F.col("line")
    space = F.instr(line, " ")
    lines = raw.dropDuplicates(["request_id"]).where(line != EXIT_LINE).select(
        "request_id",
        "session_id",
        "line",
        F.when(space > 0, F.substring_index(line, " ", 1)).otherwise(line).alias("flag"),
        F.when(space > 0, line.substr(space + 1, F.length(line))).otherwise(F.lit("")).alias("text"),
    )
    small_flags = flags.select("flag", F.col("field").alias("flag_field"))
    return_field = F.when(F.col("flag") == "", F.lit(DEFAULT_FIELD)).otherwise(F.col("flag_field"))
    parsed = lines.join(small_flags, "flag", "left").select(
        "request_id", "session_id", "line", "text",
        return_field.alias("return_field"),
        F.when(return_field.isNull(), F.concat(F.lit("unknown flag: "), F.col("flag"))).alias("reason"),
    )
    return split_parsed(parsed)


PARSED_LINES_SCHEMA = (
    "request_id bigint, session_id bigint, line string, text string, return_field string, reason string"
)


def split_parsed(parsed: DataFrame) -> ParsedRequests:
    """Requests and rejected lines of a parsed-lines table (for example one read back)."""
    requests = parsed.where(F.col("reason").isNull()).select("request_id", "session_id", "text", "return_field")
    rejected = parsed.where(F.col("reason").isNotNull()).select("request_id", "line", "reason")
    return ParsedRequests(requests, rejected, parsed)


def query_counts(requests: DataFrame) -> DataFrame:
    """Requests per query (return_field, tokens joined by one space); token-free requests skipped."""
    terms = F.array_join(tokens(F.col("text")), " ")
    q = requests.select("return_field", terms.alias("terms")).where(F.length("terms") > 0)
    return q.groupBy("return_field", "terms").agg(F.count(F.lit(1)).alias("n_requests"))


def popular_queries(requests: DataFrame, k: int = 100) -> DataFrame:
    """The k most asked queries with their counts and ranks (ties by return_field, terms)."""
    counts = query_counts(requests)
    top = counts.orderBy(F.desc("n_requests"), F.asc("return_field"), F.asc("terms")).limit(k)
    w = Window.orderBy(F.desc("n_requests"), F.asc("return_field"), F.asc("terms"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def _misra_gries(batches, capacity: int):
    """Per partition: a Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch is first counted exactly (vectorised), then merged into
    the summary; when more than ``capacity`` keys remain, the
    (capacity+1)-th largest count is subtracted from all and non-positive
    counters are dropped. Counts are underestimated by at most n/(capacity+1)
    for the n rows of the partition. One extra row with NULL keys carries n.
    """
    summary = None
    n_rows = 0
    for pdf in batches:
        n_rows += len(pdf)
        if not len(pdf):
            continue
        counts = pdf.groupby(["return_field", "terms"]).size()
        summary = counts if summary is None else summary.add(counts, fill_value=0)
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    keys = [] if summary is None else list(summary.index)
    values = [] if summary is None else [int(v) for v in summary.values]
    fields = [k[0] for k in keys]
    terms = [k[1] for k in keys]
    yield pd.DataFrame({
        "return_field": fields + [None],
        "terms": terms + [None],
        "n": values + [n_rows],
    })


def approx_popular_queries(requests: DataFrame, capacity: int = 2000,
                           report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter queries estimated in one bounded-memory pass.

    Every partition keeps a Misra-Gries summary of ``capacity`` counters; the
    per-partition summaries are summed by key, so the shuffle carries at most
    ``capacity`` rows per partition. Each estimate undercounts by at most
    N/(capacity+1), N being all counted requests, and queries whose estimate
    reaches ``report_share`` of N are reported: with the defaults every query
    at 1% of N appears, none below 0.5% does, and estimates are within 0.05%
    of N.
    """
    terms = F.array_join(tokens(F.col("text")), " ")
    q = requests.select("return_field", terms.alias("terms")).where(F.length("terms") > 0)
    summaries = q.mapInPandas(lambda it: _misra_gries(it, capacity), "return_field string, terms string, n long")
    est = summaries.groupBy("return_field", "terms").agg(F.sum("n").cast("double").alias("n_est"))
    n_total = est.where(F.col("terms").isNull()).select("n_est").scalar()
    return (
        est.where(F.col("terms").isNotNull())
        .where(F.col("n_est") >= F.lit(report_share) * n_total)
        .select("return_field", "terms", "n_est", (F.col("n_est") / n_total).alias("share"))
    )


# DuckDB statements over the raw tables that state what parsing and the
# popularity report return.
REQUEST_PARSING_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, session_id, line FROM search_requests),
l AS (
  SELECT request_id, session_id,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS flag,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE '' END AS text
  FROM r WHERE line <> '-exit')
SELECT request_id, session_id, text,
       CASE WHEN l.flag = '' THEN 'country_name' ELSE f.field END AS return_field
FROM l LEFT JOIN answer_flags f ON l.flag = f.flag
WHERE l.flag = '' OR f.field IS NOT NULL
"""

POPULAR_QUERIES_SQL = """
WITH p AS (""" + REQUEST_PARSING_SQL + """),
q AS (SELECT return_field, array_to_string(regexp_extract_all(lower(text), '""" + r"[\p{L}\p{M}\p{N}_]+(?:[.''][\p{L}\p{M}\p{N}_]+)*" + """'), ' ') AS terms FROM p),
c AS (SELECT return_field, terms, count(*) AS n_requests FROM q WHERE length(terms) > 0 GROUP BY ALL),
r AS (SELECT return_field, terms, n_requests,
             CAST(row_number() OVER (ORDER BY n_requests DESC, return_field, terms) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 100
"""
