"""Connected components of a large graph of pairs, by alternating star contractions."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, functions as F

from factsift.session import BROADCAST_ROWS, matched, settle


def components(links: DataFrame, most: int = sys.maxsize) -> DataFrame:
    """Component of each node of ``links`` (a bigint, b bigint): node, root.

    ``links`` has ``most`` rows at most, if that is known. ``root`` is the smallest node
    of the component. Each round hangs every node on the smallest one near it, first over
    larger and then over smaller neighbours, until nothing moves. Both steps turn one link
    into one. The smallest neighbours are sent to every task while they are few; else they
    are written, so joins on a node with very many links can be split. Only a row count and
    checksums reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    links, before = _hung(links, most), None
    # Few links may repeat, so the checksums are sums.
    sums = [F.sum(F.expr(part)) for part in ("xxhash64(node, near) >> 32", "xxhash64(node, near) & 4294967295")]
    while True:
        now = links.agg(F.count(F.lit(1)), *sums).first()
        if now == before:
            return links.select("node", F.col("near").alias("root")).unionByName(
                links.select(F.col("near").alias("node"), F.col("near").alias("root"))
            ).distinct()
        before, most = now, 2 * now[0]
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = both.where("near > node").join(_least(both, most), "node")
        links = _hung(larger.select(F.col("near").alias("node"), F.least("node", "least").alias("near")), most)
        smaller = links.join(_least(links, most), "node")
        moved = F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near"))
        links = _hung(smaller.select(moved.alias("node"), F.col("least").alias("near")), most)


def _least(links: DataFrame, most: int) -> DataFrame:
    """The smallest neighbour of each node."""
    return matched(links.groupBy("node").agg(F.min("near").alias("least")), most)


def _hung(links: DataFrame, most: int) -> DataFrame:
    """The links, written; repeated ones are dropped where that saves more than a shuffle costs."""
    return settle(links if most <= BROADCAST_ROWS else links.distinct())
