"""Turning candidate articles into typed country records.

The article text is prepared once (comments and footnotes removed, entities
decoded, tags stripped) in its own projection; every fact is then a column
expression over that text, so the whole extraction is one narrow stage with
no Python worker. Copies of a page are removed after extraction, when rows
are small, instead of shuffling whole article texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from factsift.functions import infobox, text as T
from factsift.operators.filters import candidate_articles
from factsift.session import spread

# Text facts and the parameter each is read from.
TEXT_FACTS = {"name": "common_name", "capital": "capital", "currency": "currency"}

# Numeric facts and their parameters, in order of preference.
NUMBER_FACTS = {
    "population": ["population_estimate", "population_census"],
    "area": ["area_km2"],
    "gdp": ["GDP_PPP"],
}

# Columns of a country record, in table order.
FACT_COLUMNS = ["name", "capital", "population", "area", "gdp", "currency", "languages"]
COUNTRY_COLUMNS = ["page_id", "title", *FACT_COLUMNS]
COUNTRIES_SCHEMA = (
    "page_id bigint, title string, name string, capital string, population double, "
    "area double, gdp double, currency string, languages array<string>"
)

_PREPARED = "prepared"


def prepare(candidates: DataFrame, spread_input: bool = True) -> DataFrame:
    """Add the prepared text that fact patterns search (keeps ``page_id`` and ``title``).

    Comments and footnotes go in their own projection, so the entity decoder,
    which reads its input several times, gets it computed once. Candidates
    read straight from a scan are spread over all cores first
    (``spread_input``); pass False for input that comes out of a shuffle.
    """
    source = spread(candidates) if spread_input else candidates
    bare = source.select("page_id", "title", T.strip_comments_and_refs(F.col("text")).alias("bare"))
    return bare.select("page_id", "title", T.strip_tags(T.decode_entities(F.col("bare"))).alias(_PREPARED))


def fact_column(fact: str, prepared: str = _PREPARED):
    """The column expression of one fact over a prepared-text column."""
    text = F.col(prepared)
    if fact in TEXT_FACTS:
        return infobox.merged_text(text, TEXT_FACTS[fact]).alias(fact)
    if fact in NUMBER_FACTS:
        firsts = [infobox.first_quantity(text, key) for key in NUMBER_FACTS[fact]]
        return (F.coalesce(*firsts) if len(firsts) > 1 else firsts[0]).alias(fact)
    if fact == "languages":
        return infobox.languages(text).alias(fact)
    raise ValueError(f"unknown fact {fact!r}")


def extract_facts(prepared: DataFrame, facts: list[str] | None = None) -> DataFrame:
    """Project ``page_id``, ``title`` and the chosen facts from prepared articles."""
    facts = FACT_COLUMNS if facts is None else facts
    return prepared.select("page_id", "title", *[fact_column(f) for f in facts])


def extract_countries(articles_df: DataFrame, spread_input: bool = True) -> DataFrame:
    """One typed record per candidate article; copies of a page count once.

    A candidate with no facts keeps a row whose fact columns are NULL. See
    ``prepare`` for ``spread_input``.
    """
    records = extract_facts(prepare(candidate_articles(articles_df), spread_input))
    return records.dropDuplicates(["page_id"])


def _found_per_page(articles_df: DataFrame, found: Column) -> DataFrame:
    """What ``found`` extracts from each candidate page. Copies go afterwards, so no text is shuffled."""
    return prepare(candidate_articles(articles_df)).select("page_id", found.alias("found")).dropDuplicates(["page_id"])


def merge_matches(articles_df: DataFrame, params: list[str] | None = None) -> DataFrame:
    """Per candidate page and text parameter: distinct cleaned values joined by a space."""
    params = list(TEXT_FACTS.values()) if params is None else params
    value = lambda p: infobox.merged_text(F.col(_PREPARED), p)
    merged = _found_per_page(articles_df, F.array(*[F.struct(F.lit(p).alias("param"), value(p).alias("value")) for p in params]))
    return merged.select("page_id", F.inline("found"))


def parse_quantity(articles_df: DataFrame, params: list[str] | None = None) -> DataFrame:
    """Per occurrence of a numeric parameter: its 1-based place and quantity."""
    params = [k for keys in NUMBER_FACTS.values() for k in keys] if params is None else params
    values = lambda p: infobox.quantities(F.col(_PREPARED), p)
    per_page = _found_per_page(articles_df, F.array(*[F.struct(F.lit(p).alias("param"), values(p).alias("qs")) for p in params]))
    return per_page.select("page_id", F.inline("found")).select("page_id", "param", F.posexplode("qs").alias("pos", "quantity")).select(
        "page_id", "param", (F.col("pos") + 1).cast("int").alias("occurrence"), "quantity"
    )


def remove_stop_phrases(articles_df: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Per candidate page: distinct language phrases minus stop phrases, sorted."""
    phrases = infobox.language_phrases(F.col(_PREPARED), stop_words)
    return _found_per_page(articles_df, phrases).withColumnRenamed("found", "languages")


def parameter_inventory(articles_df: DataFrame) -> DataFrame:
    """How many candidate pages use each infobox parameter, and how many fill it.

    A parameter inside another one's value counts too; repeats within a page count once.
    """
    prepared = prepare(candidate_articles(articles_df))
    found = prepared.select("page_id", F.explode(infobox.parameters(F.col(_PREPARED))).alias("p"))
    per_page = found.groupBy("page_id", F.col("p.param").alias("param")).agg(F.count("p.value").alias("values"))
    return per_page.groupBy("param").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(F.col("values") > 0).alias("n_filled")
    )


def extraction_coverage(countries: DataFrame) -> DataFrame:
    """How many records carry each fact: one row per fact column.

    One pass with partial aggregation; the seven counters are unpivoted after.
    """
    counts = countries.agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count(F.col(c)).alias(c) for c in FACT_COLUMNS],
    )
    stacked = counts.select(
        "n_records",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("n_filled")) for c in FACT_COLUMNS])).alias("s"),
    )
    return stacked.select(
        F.col("s.field").alias("field"),
        F.col("n_records").cast("bigint").alias("n_records"),
        F.col("s.n_filled").cast("bigint").alias("n_filled"),
        F.when(F.col("n_records") > 0, F.col("s.n_filled") / F.col("n_records")).alias("share"),
    )
