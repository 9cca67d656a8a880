"""factsift: country facts from wiki dumps, indexed and searched with Spark.

The package is organised by role:

* ``functions`` - column expressions (cleaning, numbers, tokens, BM25) that
  run inside the JVM and compose into any DataFrame.
* ``sources`` - readers and writers: dump pages, XML dump files, saved
  records, the index and versioned tables that are replaced atomically.
* ``operators`` - ``DataFrame -> DataFrame`` steps: filters, extraction,
  grouping, indexing, search, request handling, the revision feed, reports.
* ``plans`` - end-to-end jobs that read the project's tables from a folder.
* ``streaming`` - Structured Streaming versions of the refresh jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
