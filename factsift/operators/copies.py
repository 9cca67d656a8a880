"""Removing exact copies without shuffling every row.

Dumps cut into overlapping shards and feeds that redeliver events repeat a
small share of rows exactly. Rows whose key occurs once are passed through
where they are; only rows with a repeated key are shuffled to keep one copy.
Finding the repeated keys shuffles the key column alone, combined on the map
side. They are written, so Catalyst knows their size when it joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from factsift.session import settle


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables where rows with equal keys are exact copies."""
    repeated = settle(df.groupBy(key).count().where(F.col("count") > 1).select(key))
    once = df.join(repeated, key, "left_anti")
    return once.unionByName(df.join(repeated, key, "left_semi").dropDuplicates([key]))
