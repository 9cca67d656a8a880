"""A whole table of structured queries in one job.

A query is a few clauses, each a row with a form of its own: words, a phrase, a
pattern, a range. Equal clauses are looked up once, whichever queries hold
them, and equal queries are combined once.

Patterns, fuzzy words and term ranges first find their terms in the list of all terms. No
clause is tested against every term: a pattern names up to three characters in a row that
its terms must have, a range the first characters of its terms, and a
fuzzy word its beginning without some characters. Only terms that agree are
tested. Regular expressions name nothing, so they alone see every term of their field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from factsift.functions.tokens import bm25_term, idf, lowered, tokens
from factsift.operators.index_tables import Index
from factsift.operators.indexing import NUMBER_FIELDS, SEARCH_FIELDS
from factsift.operators.search import NAMED_TERMS, TOP_K, top_k_by
from factsift.session import settle, sized

#: A clause's columns; those that its form doesn't use may be null, and any but the first three may be missing.
CLAUSES_SCHEMA = (
    "query_id bigint, form string, text string, field string, role string, weight double, "
    "edits int, low string, high string, with_low boolean, with_high boolean"
)
DEFAULTS = {"field": "content", "role": "should", "weight": 1.0, "edits": 0, "with_low": True, "with_high": True}
ROLES = ["must", "should", "must_not"]
PATTERNS = ["prefix", "wildcard", "regex", "term_range"]
FORMS = ["words", "phrase", "near", "fuzzy", *PATTERNS, "numeric_range", "all"]


def _checked(clauses: DataFrame) -> DataFrame:
    """Clauses with every column filled, and ``clause``, a digest of what they look for."""
    names = [part.split() for part in CLAUSES_SCHEMA.split(", ")]
    given = [F.col(n) if n in clauses.columns else F.lit(None).cast(t).alias(n) for n, t in names]
    filled = clauses.select(given).withColumns({n: F.coalesce(n, F.lit(v)) for n, v in DEFAULTS.items()})
    valid = F.col("role").isin(ROLES) & F.col("form").isin(FORMS) & (F.col("weight") > 0) & F.col("edits").between(
        0, F.when(F.col("form") == "fuzzy", 2).otherwise(2**31 - 1)
    ) & F.when(F.col("form") == "numeric_range", F.col("field").isin(NUMBER_FIELDS)).otherwise(F.col("field").isin(SEARCH_FIELDS))
    looked_for = F.to_json(F.struct("form", "text", "field", "edits", "low", "high", "with_low", "with_high"))
    wrong = F.raise_error(F.concat(F.lit("not a valid clause: "), F.to_json(F.struct(*filled.columns))))
    return filled.withColumn("clause", F.when(F.coalesce(valid, F.lit(False)), F.unhex(F.md5(looked_for))).otherwise(wrong.cast("binary")))


def _bounded(value: Column, low: Column, high: Column) -> Column:
    above = F.isnull(low) | (value > low) | (F.col("with_low") & (value == low))
    return above & (F.isnull(high) | (value < high) | (F.col("with_high") & (value == high)))


def _grams(term: Column) -> Column:
    """All one to three characters in a row of a term, with ``^`` before and ``$`` after it."""
    marked = F.concat(F.lit("^"), term, F.lit("$"))
    each = lambda n: F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: marked.substr(i, F.lit(n)))
    return F.array_distinct(F.concat(each(1), each(2), each(3)))


def pattern_terms(terms: DataFrame, clauses: DataFrame) -> DataFrame:
    """The terms that each pattern or term range matches, with what was asked: clause, form, field, term, df."""
    form, text = F.col("form"), F.when(F.col("form") == "regex", F.col("text")).otherwise(lowered(F.col("text")))
    clauses = clauses.withColumn("text", text)
    literal = F.when(form == "prefix", F.array(F.concat(F.lit("^"), "text"))).when(
        form == "wildcard", F.split(F.concat(F.lit("^"), "text", F.lit("$")), "[*?]")
    ).otherwise(F.array(F.lit("^")))
    longest = F.array_max(F.transform(literal, lambda s: F.struct(F.least(F.length(s), F.lit(3)).alias("size"), s.alias("part"))))
    # A pattern such as "*" leaves nothing but its ends, and these are in every term.
    gram = F.when(longest["size"] > 0, longest["part"].substr(1, 3)).otherwise(F.lit("^"))
    patterns = clauses.where(form != "term_range").withColumn("gram", gram)
    # There are no more first characters than there are characters.
    first = terms.select("field", F.col("term").substr(1, 1).alias("first")).distinct()
    within = (F.isnull("low") | (F.col("first") >= F.col("low").substr(1, 1))) & (F.isnull("high") | (F.col("first") <= F.col("high").substr(1, 1)))
    ranges = clauses.where(form == "term_range").join(first, "field").where(within)
    ranges = ranges.withColumn("gram", F.concat(F.lit("^"), "first")).drop("first")

    # A term has dozens of these, so they are never sent to every task as a whole.
    grams = terms.withColumn("gram", F.explode(_grams(F.col("term")))).hint("merge")
    candidates = grams.join(patterns.unionByName(ranges), ["field", "gram"])
    # Lower-case text holds no \E, so it can be quoted as it is.
    wildcard = F.concat(F.lit(r"\Q"), F.replace(F.replace("text", F.lit("*"), F.lit(r"\E.*\Q")), F.lit("?"), F.lit(r"\E.\Q")), F.lit(r"\E"))
    regex = F.concat(F.lit("^(?s:"), F.when(form == "wildcard", wildcard).otherwise(F.col("text")), F.lit(")$"))
    matches = F.when(form == "prefix", F.startswith("term", "text")).when(
        form == "term_range", _bounded(F.col("term"), F.col("low"), F.col("high"))
    ).otherwise(F.rlike("term", regex))
    return candidates.where(matches).select("clause", "form", "field", "term", "df", F.lit(1.0).alias("share"))


def _words(terms: DataFrame, clauses: DataFrame) -> DataFrame:
    """The words of each clause that are terms; a repeated one counts as often as it stands there."""
    words = clauses.select("clause", "form", "field", F.explode(tokens(F.col("text"))).alias("term"))
    words = words.groupBy(words.columns).agg(F.count(F.lit(1)).cast("double").alias("share"))
    return words.join(sized(terms), ["field", "term"]).select("clause", "form", "field", "term", "df", "share")


def _postings_of(index: Index, wanted: DataFrame, *columns: str) -> DataFrame:
    """The postings of all terms in ``wanted``; few terms are named to the scan, which then reads their part only."""
    postings = index.postings.select("field", "term", "doc_id", "tf", "dl", *columns)
    named = wanted.select("term").distinct().limit(NAMED_TERMS + 1).collect()
    return postings.where(F.col("term").isin([r.term for r in named])) if len(named) <= NAMED_TERMS else postings


def _weighed(wanted: DataFrame, index: Index) -> DataFrame:
    """``wanted`` terms with idf and the mean length of their field instead of df."""
    return wanted.join(index.field_stats, "field").withColumn("idf", idf(F.col("df"), F.col("n_docs"))).drop("df", "n_docs")


def _term_hits(index: Index, wanted: DataFrame) -> DataFrame:
    """Documents that hold a clause's terms: words add up, of fuzzy terms the best counts, and patterns score 1."""
    wanted = settle(_weighed(wanted, index))
    found = _postings_of(index, wanted).join(sized(wanted), ["field", "term"])
    score = F.col("share") * bm25_term(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))
    found = found.withColumn("score", F.when(F.col("form").isin(PATTERNS), 1.0).otherwise(score))
    hits = found.groupBy("clause", "form", "doc_id").agg(F.sum("score").alias("sum"), F.max("score").alias("max"))
    return hits.select("clause", "doc_id", F.when(F.col("form") == "words", F.col("sum")).otherwise(F.col("max")).alias("score"))


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: its power of two, with its sign."""
    power = F.greatest(F.floor(F.log2(F.abs(value))), F.lit(-1)) + 2
    return F.when(value == 0, 0).otherwise(F.signum(value) * power).cast("int")


def _number_hits(index: Index, clauses: DataFrame) -> DataFrame:
    """Documents with a number in a clause's range; only numbers of its magnitudes are tested."""
    low, high = F.col("low").try_cast("double"), F.col("high").try_cast("double")
    ends = [F.coalesce(_magnitude(low), F.lit(-1030)), F.coalesce(_magnitude(high), F.lit(1030))]
    ranges = clauses.withColumns({"low": low, "high": high}).where(ends[0] <= ends[1])
    ranges = ranges.withColumn("magnitude", F.explode(F.sequence(*ends)))
    numbers = index.search_docs.where(F.col("field").isin(NUMBER_FIELDS)).select("doc_id", "field", F.col("value").try_cast("double").alias("value"))
    found = numbers.withColumn("magnitude", _magnitude(F.col("value"))).join(ranges, ["field", "magnitude"])
    found = found.where(_bounded(F.col("value"), F.col("low"), F.col("high")))
    return found.select("clause", "doc_id", F.lit(1.0).alias("score")).distinct()


def forgiving_clauses(requests: DataFrame) -> DataFrame:
    """What a person who types a request may mean, as clauses.

    Its words count in any order, more if they stand together, and half as much if a longer
    one is misspelt by a character.
    """
    asked = requests.select(F.col("request_id").alias("query_id"), "text", tokens(F.col("text")).alias("words"))
    clause = lambda form, weight, edits=0: [F.lit(form).alias("form"), F.lit(weight).alias("weight"), F.lit(edits).alias("edits")]
    words = asked.select("query_id", "text", *clause("words", 1.0))
    together = asked.where(F.size("words") > 1).select("query_id", "text", *clause("phrase", 1.0))
    misspelt = asked.select("query_id", F.explode(F.array_distinct("words")).alias("text"), *clause("fuzzy", 0.5, 1))
    return words.unionByName(together).unionByName(misspelt.where(F.length("text") > 4))
