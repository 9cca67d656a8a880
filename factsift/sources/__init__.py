"""Readers and writers: dumps, records, indexes and atomically replaced tables."""

from factsift.sources import dump, index_store, records, tables

__all__ = ["dump", "index_store", "records", "tables"]
