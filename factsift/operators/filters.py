"""Row filters that pick country articles out of a dump.

All are plain column predicates, so Catalyst fuses them into one filter in
the scan's code-generated stage; cheap title tests come before text tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from factsift.functions.text import any_substring
from factsift.sources.dump import articles

# Title words that mark pages which are not about a country; matched as
# substrings of the lower-cased title.
TITLE_BLOCK_WORDS = [
    "history", "demographics", "geography", "government", "template", "list",
    "abbey", "special", "university",
]

# The infobox marker a country article must contain, case-sensitive.
COUNTRY_MARKER = "Infobox country"


def select_articles(pages: DataFrame) -> DataFrame:
    """Project dump pages to ``page_id``, ``title`` and revision ``text``; copies are kept."""
    return articles(pages)


def drop_incomplete(articles_df: DataFrame) -> DataFrame:
    """Keep rows whose title and text are both non-NULL (empty strings are kept)."""
    return articles_df.where(F.col("title").isNotNull() & F.col("text").isNotNull())


def exclude_titles(articles_df: DataFrame, words: list[str] | None = None) -> DataFrame:
    """Drop rows whose lower-cased title contains any of ``words``."""
    words = TITLE_BLOCK_WORDS if words is None else words
    return articles_df.where(~any_substring(F.lower(F.col("title")), [w.lower() for w in words]))


def require_marker(articles_df: DataFrame, marker: str = COUNTRY_MARKER) -> DataFrame:
    """Keep rows whose raw text contains ``marker`` (case-sensitive)."""
    return articles_df.where(F.col("text").contains(marker))


def candidate_articles(articles_df: DataFrame) -> DataFrame:
    """Articles that pass all three filters: complete, allowed title, marker present."""
    return require_marker(exclude_titles(drop_incomplete(articles_df)))


# DuckDB statements that state what the filters return over the dump table.
SELECT_ARTICLES_SQL = "SELECT id AS page_id, title, revision.text._VALUE AS text FROM dump_pages"

DROP_INCOMPLETE_SQL = (
    "SELECT page_id, title, text FROM (" + SELECT_ARTICLES_SQL + ") a "
    "WHERE title IS NOT NULL AND text IS NOT NULL"
)

EXCLUDE_TITLES_SQL = (
    "SELECT page_id, title, text FROM (" + DROP_INCOMPLETE_SQL + ") a WHERE NOT ("
    + " OR ".join(f"contains(lower(title), '{w}')" for w in TITLE_BLOCK_WORDS)
    + ")"
)

REQUIRE_MARKER_SQL = (
    "SELECT page_id, title, text FROM (" + EXCLUDE_TITLES_SQL + ") a "
    f"WHERE contains(text, '{COUNTRY_MARKER}')"
)
