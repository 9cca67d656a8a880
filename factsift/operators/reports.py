"""Reports on country records, on the filters that choose them and on how searches fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from factsift.functions.tokens import tokens
from factsift.operators import extraction as ex, filters, requests as req, search as se
from factsift.operators.index_tables import Index
from factsift.session import settle

#: Fields by whose value people look for a record they know.
KNOWN_ITEM_FIELDS = ["country_name", "name", "capital"]


def country_rankings(countries: DataFrame) -> DataFrame:
    """Rank countries by each measure: page_id, title, measure, value, rank.

    Equal values share a rank. The distinct values are counted in sorted ranges, so no task
    needs all countries of a measure: a rank is the countries in earlier ranges plus
    those with greater values in its own.
    """
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    measures = {
        "population": F.col("population"), "area": F.col("area"), "gdp": F.col("gdp"),
        "gdp_per_head": ratio("gdp", "population"), "density": ratio("population", "area"),
    }
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in measures.items()]))
    values = settle(countries.select("page_id", "title", each).where("value is not null"))
    ordered = ["measure", F.desc("value")]
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).repartitionByRange(*ordered)
    counts = settle(counts.withColumn("part", F.spark_partition_id()))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("measure", "part").agg(F.sum("n").alias("all"))
    parts = parts.select("measure", "part", F.coalesce(F.sum("all").over(before("measure").orderBy("part")), F.lit(0)).alias("earlier"))
    greater = F.coalesce(F.sum("n").over(before("measure", "part").orderBy(F.desc("value"))), F.lit(0))
    ranks = counts.withColumn("greater", greater).join(parts, ["measure", "part"])
    ranks = settle(ranks.select("measure", "value", (1 + F.col("earlier") + F.col("greater")).alias("rank")))
    return values.join(ranks, ["measure", "value"]).select("page_id", "title", "measure", "value", "rank")


def rejected_country_pages(articles: DataFrame) -> DataFrame:
    """Complete pages that the title words or the marker reject although they hold country facts.

    Returns page_id, title, title_words (those the title contains), has_marker and n_facts. Copies of a page count once.
    """
    held = F.array_compact(F.array(*[F.when(F.contains(F.lower("title"), F.lit(w)), F.lit(w)) for w in filters.TITLE_BLOCK_WORDS]))
    has_marker = F.contains("text", F.lit(filters.COUNTRY_MARKER))
    complete = filters.drop_incomplete(articles)
    rejected = complete.where((F.size(held) > 0) | ~has_marker)
    # The marker is looked up in the raw text, which the prepared text no longer shows.
    found = [
        ex.extract_facts(ex.prepare(rejected.where(has_marker == flag))).withColumn("has_marker", F.lit(flag)) for flag in (True, False)
    ]
    n_facts = sum((F.isnotnull(c).cast("int") for c in ex.FACT_COLUMNS), F.lit(0))
    pages = found[0].unionByName(found[1]).select("page_id", "title", held.alias("title_words"), "has_marker", n_facts.alias("n_facts"))
    return pages.where("n_facts > 0").dropDuplicates(["page_id"])


def known_item_ranks(index: Index, k: int = se.TOP_K) -> DataFrame:
    """Where each record comes when its title, name or capital is searched: doc_id, field, rank (NULL beyond ``k``)."""
    values = index.search_docs.where(F.col("field").isin(KNOWN_ITEM_FIELDS))
    keyed = settle(se.keyed_requests(values, "doc_id", "value").select("doc_id", "field", "qkey", "toks"))
    best = se.best_documents(index, keyed, k).select("qkey", "doc_id", "rank")
    return keyed.join(best, ["qkey", "doc_id"], "left").select("doc_id", "field", "rank")


def known_item_summary(ranks: DataFrame) -> DataFrame:
    """Per field: values, the share found first and among the first ten, and the mean of 1 / rank."""
    share = lambda test: F.avg(F.coalesce(test, F.lit(False)).cast("double"))
    return ranks.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_values"), share(F.col("rank") == 1).alias("share_first"),
        share(F.col("rank") <= 10).alias("share_first_ten"), F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    )


def query_reformulations(lines: DataFrame, requests: DataFrame, hits: DataFrame) -> DataFrame:
    """What people typed after a search that found nothing: failed, succeeded, n_requests, n_sessions.

    ``lines`` are the logged prompt lines, ``requests`` the typed requests among them and ``hits`` their
    n_matches. A failed search is paired with the next one of its session that finds something,
    unless the session was left in between.
    """
    words = F.array_join(tokens(F.col("text")), " ")
    typed = requests.select("request_id", words.alias("words")).where("words <> ''").join(hits.select("request_id", "n_matches"), "request_id")
    steps = lines.dropDuplicates(["request_id"]).select("request_id", "session_id", "ts", (F.col("line") == req.EXIT_LINE).alias("left"))
    steps = steps.join(settle(typed), "request_id", "left").where("left or words is not null")
    session = Window.partitionBy("session_id").orderBy("ts", "request_id")
    visits = steps.withColumn("visit", F.sum(F.col("left").cast("int")).over(session))
    later = Window.partitionBy("session_id", "visit").orderBy("ts", "request_id").rowsBetween(1, Window.unboundedFollowing)
    found = F.first(F.when(F.col("n_matches") > 0, F.col("words")), ignorenulls=True).over(later)
    pairs = visits.withColumn("succeeded", found).where("n_matches = 0 and succeeded is not null")
    return pairs.groupBy(F.col("words").alias("failed"), "succeeded").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("session_id").alias("n_sessions")
    )
