"""End-to-end jobs over a folder of the project's tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``.
"""

from factsift.plans import common, extraction, feed, indexing, search

__all__ = ["common", "extraction", "feed", "indexing", "search"]
