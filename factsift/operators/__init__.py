"""DataFrame operators: filters, extraction, grouping, indexing, search,
request handling, the revision feed and reports."""

from factsift.operators import extraction, feed, filters, grouping, indexing, requests, search

__all__ = ["extraction", "feed", "filters", "grouping", "indexing", "requests", "search"]
