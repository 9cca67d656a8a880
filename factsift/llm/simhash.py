"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint takes, for each bit, the majority over the hashes of the
document's word shingles. Distinct fingerprints that may be close are brought
together by the parts they must share: a fingerprint is cut into blocks, and two
that differ in at most ``radius`` bits agree on all but ``radius`` of them. With
the blocks chosen here such a group can't hold more than 65,536 distinct
fingerprints at radius 2, however many copies the corpus has. Inside a group the
bits stand in vertical planes, so one step compares a fingerprint with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.llm.common import row_key, utf8
from factsift.llm.components import components
from factsift.session import read_table, settle

SHINGLE, RADIUS, SEED = 3, 2, 42

#: For each byte, its bits as eight byte-wide counters.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's lower-cased words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:last], ends[min(shingle, len(words)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 255 * 256):  # byte-wide counters hold 255 hashes
        bounds = zip(starts[at : at + 255 * 256].tolist(), ends[at : at + 255 * 256].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], "<u8")
        lanes = COUNTERS[hashes.view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = utf8(batch.column(1))
        prints = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.record_batch([batch.column(0), np.array(prints, np.uint64).view(np.int64)], ["doc_id", "print"])


def _within(planes: list[int], full: int, value: int, rows: int, radius: int) -> int:
    """Which of ``rows`` differ from ``value`` in at most ``radius`` bits, as a bit set.

    Each row's distance is a small counter spread over a few bit sets, started
    so that it overflows at ``radius + 1``; the search ends when all have.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - radius - 1
    counter = [full if start >> k & 1 else 0 for k in range(width)]
    for bit, plane in enumerate(planes):
        carry = plane ^ full if value >> bit & 1 else plane
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        rows &= ~carry
        if not rows:
            return 0
    return rows


def near_links(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``radius`` bits, as pairs of positions.

    Every fingerprint is compared with those not reached yet, so the links form
    a forest: fewer than there are fingerprints, with the same components as all pairs.
    """
    n, values = len(prints), prints.view(np.uint64).tolist()
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]
    full = waiting = (1 << n) - 1
    links = []
    for first in range(n):
        if not waiting >> first & 1:
            continue
        waiting ^= 1 << first
        reached = [first]
        for row in reached:
            if not waiting:
                break
            near = _within(planes, full, values[row], waiting, radius)
            if near:
                waiting ^= near
                found = np.frombuffer(near.to_bytes((n + 7) // 8, "little"), np.uint8)
                new = np.flatnonzero(np.unpackbits(found, bitorder="little")).tolist()
                links += [(row, other) for other in new]
                reached += new
    return links


def _grouped_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each group of rows with equal part and shared bits, which come in order."""
    held = np.zeros((0, 3), np.int64)
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
        new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
        bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
        if batch is not None:  # the last group may go on in the next batch
            held, bounds = rows[bounds[-2] :], bounds[:-1]
        pairs = [
            (prints[a], prints[b])
            for at in np.flatnonzero(np.diff(bounds) > 1)
            for prints in [rows[bounds[at] : bounds[at + 1], 2]]
            for a, b in near_links(prints, radius)
        ]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, print (the fingerprint), component_id.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents are
    linked if their fingerprints differ in at most ``radius`` bits; component_id is the
    smallest doc_id that links reach. Null texts count as empty, and all texts
    without words share fingerprint 0. Rows without doc_id get the component of their fingerprint.
    """
    prints = settle(
        docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle=shingle), _schema(docs))
    )
    firsts = settle(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    blocks = np.array_split(np.arange(64), radius + 6)
    gone = [sum(1 << int(b) for block in some for b in block) for some in combinations(blocks, radius)]
    masks = np.invert(np.array(gone, np.uint64)).view(np.int64).tolist()
    shared = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])
    parts = firsts.select(F.posexplode(shared).alias("part", "shared"), "print")
    parts = parts.select(F.col("part").cast("long"), "shared", "print")
    grouped = parts.repartition("part", "shared").sortWithinPartitions("part", "shared")
    links = grouped.mapInArrow(partial(_grouped_links, radius=radius), "a bigint, b bigint")
    roots = components(links).withColumnRenamed("node", "print")
    rooted = settle(
        firsts.join(roots, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    )
    least = settle(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = settle(rooted.join(least, "root").select("print", "component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print bigint"


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document, the one with the smallest doc_id, of each component.

    Rows are judged one by one, so other texts under the doc_id of a near copy stay. Rows that
    repeat a doc_id and its text are one document.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle, radius)
    dropped = settle(found.where("doc_id <> component_id").select(F.col("doc_id").alias("row")))
    return docs.join(dropped.alias("n"), row_key() == F.col("n.row"), "left_anti")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its near-duplicate component."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
