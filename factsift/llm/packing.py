"""Packing documents into training sequences whose sources keep to their shares.

Sources are queues of tokens. Windows of a few sequences are filled from them by
deficit round-robin: in each window every queue earns its share of the tokens,
pays out the whole ones and carries the fraction, its deficit, into the next.
As a queue's payments up to any window follow from the totals alone, every task can
cut its own documents without waiting for the windows before, and deficits carry across
partitions. Documents are tokenised once, and token ids are never shuffled by source.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from factsift.llm.tokens import byte_ids
from factsift.session import read_table, settle

LENGTH, WINDOW, END = 1024, 64, 0


class Shares:
    """How many tokens each queue has paid by the start of every window.

    Every queue but the largest has paid its share so far, rounded down; the largest fills the
    window up. A window has at least as many tokens as the square of the number of queues, so
    that the largest can always do so. The last window takes what is left.
    """

    def __init__(self, totals: list[int], length: int, window: int) -> None:
        self.totals, self.total = totals, sum(totals)
        self.size = length * max(window, -(-len(totals) ** 2 // length))
        self.windows = max(1, self.total // self.size)
        self.largest = totals.index(max(totals))
        self.paid = lru_cache(maxsize=4096)(self._paid)
        self.layout = lru_cache(maxsize=4096)(self._layout)

    def _paid(self, window: int) -> list[int]:
        if window >= self.windows:
            return self.totals
        paid = [window * self.size * total // self.total for total in self.totals]
        paid[self.largest] += window * self.size - sum(paid)
        return paid

    def _layout(self, window: int) -> list[int]:
        """Where each queue's tokens of a window begin in the packed stream."""
        counts = [b - a for a, b in zip(self.paid(window), self.paid(window + 1))]
        return (window * self.size + np.cumsum([0, *counts[:-1]])).tolist()

    def runs(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """The packed stream's places of a queue's tokens: (first token, place, length)."""
        window = min(start * self.total // (self.size * self.totals[queue]), self.windows - 1)
        while self.paid(window)[queue] > start:
            window -= 1
        while start < end:
            while self.paid(window + 1)[queue] <= start:
                window += 1
            stop = min(end, self.paid(window + 1)[queue])
            yield start, self.layout(window)[queue] + start - self.paid(window)[queue], stop - start
            start = stop


def _tokens(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Token ids of each document, and how many its source has before it in this task."""
    before, part = defaultdict(int), TaskContext.get().partitionId()
    for batch in batches:
        starts, counts, ids = [], [], []
        for source, text in zip(batch.column("source").to_pylist(), batch.column("text")):
            tokens = np.append(byte_ids(text.as_py() or "", folder, special=True), END).astype("<u2")
            starts.append(before[source])
            counts.append(len(tokens))
            ids.append(tokens.tobytes())
            before[source] += len(tokens)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
             pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "source", "part", "before", "doc_tokens", "ids"],
        )


def _pieces(batches: Iterator[pa.RecordBatch], queues: dict, totals: list[int], length: int, window: int) -> Iterator[pa.RecordBatch]:
    shares = Shares(totals, length, window)
    for batch in batches:
        rows, out, ids = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("source", "queued", "doc_tokens")]
        for row, (source, queued, count) in enumerate(zip(*columns)):
            tokens = np.frombuffer(batch.column("ids")[row].as_buffer(), "<u2").astype("<u4").tobytes()
            for at, place, run in shares.runs(queues[source], queued, queued + count):
                while run:
                    size = min(run, length - place % length)
                    start = at - queued
                    rows.append(row)
                    out.append((start, size, count, place // length, place % length))
                    ids.append(tokens[4 * start : 4 * (start + size)])
                    at, place, run = at + size, place + size, run - size
        numbers = np.array(out, np.int64).reshape(-1, 5).T
        yield pa.record_batch(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, numbers), pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, window: int = WINDOW) -> DataFrame:
    """Cut all documents into the pieces of sequences of ``length`` tokens.

    ``docs`` needs doc_id, text and source; other columns are ignored. Each row gives
    its token ids and then id 0; a null text counts as empty, a null source is a source of its own,
    and repeated rows are packed each. Every ``window`` sequences hold the sources in their
    shares of all tokens. Returns doc_id, start (in the document), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit). Only the
    last sequence can be short. There is one mixture share per source on the driver, nothing else.
    """
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    schema = f"doc_id {kinds['doc_id']}, source {kinds['source']}, part int, before bigint, doc_tokens bigint, ids binary"
    tokens = settle(docs.select("doc_id", "source", "text").mapInArrow(partial(_tokens, folder=tokenizer_dir), schema))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = settle(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")))
    starts = settle(sums.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first")))
    totals = sums.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.asc_nulls_last("source")).collect()
    out = f"doc_id {kinds['doc_id']}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    if not totals:
        return docs.sparkSession.createDataFrame([], out)
    queues = {row.source: k for k, row in enumerate(totals)}
    same = F.col("t.source").eqNullSafe(F.col("s.source")) & (F.col("t.part") == F.col("s.part"))
    queued = tokens.alias("t").join(starts.alias("s"), same).select(
        "doc_id", "t.source", (F.col("first") + F.col("before")).alias("queued"), "doc_tokens", "ids"
    )
    cut = partial(_pieces, queues=queues, totals=[row.tokens for row in totals], length=length, window=window)
    return queued.mapInArrow(cut, out)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
