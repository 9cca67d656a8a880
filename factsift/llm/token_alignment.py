"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, so a text is two sorted lists of token ends. These are
merged by merge-path partitioning: binary searches along the diagonals of the merge
cut it into pieces of equal work, whatever the texts' lengths, and each piece is merged by itself.
Every end in a piece closes one overlap of two tokens; ends that both lists have close a group as
well. Groups that go on in the next piece are stitched together by a running count.

A pair of ids is linked as often as such tokens overlap in the corpus. These counts are summed in
each task before they are shuffled. The most frequent pairs are then known to every
task, as a table of bounded size, and only overlaps of rarer pairs are looked up by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from factsift.llm.tokens import byte_ids, ranks
from factsift.session import read_table, settle

#: Ends of both lists that one piece merges.
WORK = 1 << 18
#: Characters aligned at once; longer texts are aligned alone.
BLOCK = 1 << 21
#: Pairs whose counts every task knows (13 bytes each), and pairs a task sums up before it passes them on.
FREQUENT, HELD = 1 << 20, 1 << 22

ALIGNED = "doc_id {}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"


@lru_cache(maxsize=1)
def pieces_model(folder: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The piece tokenizer, and the bytes that each of its ids stands for."""
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return model, [bytes([int(n[3:5], 16)]) if model.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]


@lru_cache(maxsize=1)
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes that each id of the byte-level tokenizer stands for."""
    return sorted(ranks(folder), key=ranks(folder).get)


def cuts(a: np.ndarray, b: np.ndarray, work: int = WORK) -> list[tuple[int, int]]:
    """Where the merge of two sorted lists is cut into pieces of ``work`` ends: (places in a, places in b).

    The search runs on all diagonals at once. An end that both lists have is never cut in two.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while np.any(low < high):
        middle = (low + high) // 2
        open_ = low < high
        first = np.zeros(len(low), bool)
        first[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    ends = diagonals - low
    twin = (low > 0) & (ends < len(b))
    twin[twin] = a[low[twin] - 1] == b[ends[twin]]
    return list(zip(low.tolist(), (ends + twin).tolist()))


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two lists of token ends over the same bytes: (token of a, token of b, group)."""
    places, found, groups = cuts(a, b, work), [], 0
    for (i, j), (i_end, j_end) in zip(places[:-1], places[1:]):
        ends = np.sort(np.concatenate([a[i:i_end], b[j:j_end]]), kind="stable")
        same = ends[1:] == ends[:-1]
        once = np.append(True, ~same)[: len(ends)]
        shut, ends = np.append(same, False)[: len(ends)][once], ends[once]
        group = groups + np.cumsum(shut) - shut
        groups += int(shut.sum())
        found.append((i + np.searchsorted(a[i:i_end], ends), j + np.searchsorted(b[j:j_end], ends), group))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _written(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Decimal ids of at most five digits, each followed by a mark, as rows of bytes with gaps of 0."""
    digits = ids[:, None] // 10 ** np.arange(4, -1, -1)
    text = np.where(digits > 0, digits % 10 + 48, 0)
    text[:, 4] = ids % 10 + 48
    return np.column_stack([text, marks]).astype(np.uint8)


def _groups_text(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2``: the bytes, and where each token of b ends in them.

    ``last`` are the groups at which a document ends, which no semicolon follows.
    """
    closes = lambda group: np.append(group[1:] != group[:-1], True)
    a_marks = np.where(closes(a_group), ord("|"), ord(","))
    b_marks = np.where(closes(b_group), np.where(np.isin(b_group, last), 0, ord(";")), ord(","))
    rows = np.zeros((len(a) + len(b), 6), np.uint8)
    rows[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = _written(a, a_marks)
    at = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
    rows[at] = _written(b, b_marks)
    return rows[rows > 0], np.cumsum((rows > 0).sum(axis=1))[at]


def _tokens(text: str, folder: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Both tokenizers' ids of a space and the text; None if either changes its bytes."""
    if not text:
        return None
    whole = " " + text
    model, pieces = pieces_model(folder)
    a, b = byte_ids(whole, folder), model.encode(text)
    data = whole.encode()
    if b"".join(map(byte_tokens(folder).__getitem__, a.tolist())) != data or b"".join(map(pieces.__getitem__, b)) != data:
        return None
    return a.astype(np.int64), np.array(b, np.int64)


def _block(texts: list[str | None], folder: str, work: int) -> list[pa.Array]:
    """The alignment of some texts, merged as if they were one."""
    both = [_tokens(text, folder) for text in texts]
    rows = np.array([k for k, pair in enumerate(both) if pair], np.int64)
    counts = np.zeros((4, len(texts)), np.int64)
    groups, pairs, times = ([b""] * len(texts) for _ in range(3))
    if len(rows):
        a, b = (np.concatenate([both[k][side] for k in rows]) for side in (0, 1))
        sizes = [np.array([len(t) for t in table]) for table in (byte_tokens(folder), pieces_model(folder)[1])]
        a_link, b_link, group = overlaps(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]), work)
        a_count, b_count = (np.array([len(both[k][side]) for k in rows]) for side in (0, 1))
        first = lambda link: np.flatnonzero(np.append(True, link[1:] != link[:-1]))
        a_group, b_group = group[first(a_link)], group[first(b_link)]
        last = b_group[np.cumsum(b_count) - 1]
        home = np.repeat(np.arange(len(rows)), np.diff(last, prepend=-1))[group]
        counts[:, rows] = a_count, b_count, np.diff(last, prepend=-1), np.bincount(home, minlength=len(rows))
        text, ends = _groups_text(a, b, a_group, b_group, last)
        keys, many = np.unique(home.astype(np.uint64) << np.uint64(32) | (a[a_link] << 16 | b[b_link]).view(np.uint64), return_counts=True)
        bounds = np.searchsorted(keys >> np.uint64(32), np.arange(len(rows) + 1, dtype=np.uint64))
        text_bounds = np.append(0, ends[np.cumsum(b_count) - 1])
        keys, many = keys.astype("<u4"), many.astype("<u4")
        for k, row in enumerate(rows):
            groups[row] = text[text_bounds[k] : text_bounds[k + 1]].tobytes()
            pairs[row], times[row] = (column[bounds[k] : bounds[k + 1]].tobytes() for column in (keys, many))
    return [*map(pa.array, counts), pa.array(groups, pa.binary()).cast(pa.string()), pa.array(pairs, pa.binary()), pa.array(times, pa.binary())]


def _aligned(batches: Iterator[pa.RecordBatch], folder: str, work: int) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in ALIGNED.split(", ")]
    for batch in batches:
        sizes = np.cumsum([len(t) if t else 0 for t in batch.column("text").to_pylist()])
        bounds = np.unique(np.searchsorted(sizes, np.arange(0, (sizes[-1] if len(sizes) else 0) + BLOCK, BLOCK), side="left"))
        for start, end in zip([0, *bounds], [*bounds, batch.num_rows]):
            if start < end:
                part = batch.slice(start, end - start)
                yield pa.record_batch([part.column("doc_id"), *_block(part.column("text").to_pylist(), folder, work)], names)


def align(docs: DataFrame, tokenizer_dir: str, work: int = WORK) -> DataFrame:
    """One row per row of ``docs``: its tokens by both tokenizers, aligned.

    ``docs`` needs doc_id and text; other columns are ignored. Both tokenizers read the text with a space before
    it; names of special tokens are plain text. Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlaps),
    groups (``a1,a2|b1;a3|b2,b3``: ids of the byte-level, then of the piece tokenizer), pairs (the distinct
    linked pairs, a * 65536 + b as unsigned 32-bit numbers, sorted) and times (how often each is linked). Texts that are
    null or empty, or whose bytes a tokenizer changes, have no tokens: zeros and empty columns.
    """
    schema = ALIGNED.format(docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(partial(_aligned, folder=tokenizer_dir, work=work), schema)


def _sums(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, times = np.concatenate([np.zeros(0, "<u4"), *keys]), np.concatenate([np.zeros(0, np.int64), *times])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in this task; passed on early if there are very many pairs."""
    keys, times = _sums([], [])
    for batch in chain(batches, [None]):
        if batch is not None:
            new = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4") for c in ("pairs", "times")]
            keys, times = _sums([keys, new[0]], [times, new[1].astype(np.int64)])
        if batch is None or len(keys) > HELD:
            yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(times)], ["pair", "links"])
            keys, times = _sums([], [])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of the corpus: pair, links and best, whether no other pair of its piece id has more."""
    sums = settle(aligned.select("pairs", "times").mapInArrow(_counted, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links")))
    most = sums.groupBy((F.col("pair") % 65536).alias("b")).agg(F.max("links").alias("most"))
    return settle(sums.join(most, F.col("pair") % 65536 == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best")))


#: Columns that stay when a document's pairs are replaced by their sums.
KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _scored(batches: Iterator[pa.RecordBatch], known: np.ndarray, links: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over each document's known pairs, and the pairs left to look up."""
    for batch in batches:
        n_best, total, rare, often = [], [], [], []
        for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
            pairs, times = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            at = np.searchsorted(known, pairs)
            at[at == len(known)] = 0
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n_best.append(int(times[hit] @ best[at[hit]]))
            total.append(int(times[hit] @ links[at[hit]]))
            rare.append(pairs[~hit].astype(np.int64))
            often.append(times[~hit])
        sums = [pa.array(column, pa.int64()) for column in (n_best, total)]
        lists = [pa.array(column, pa.list_(pa.int64())) for column in (rare, often)]
        yield pa.record_batch([*map(batch.column, KEPT), *sums, *lists], [*KEPT, "n_best", "count_sum", "rare", "times"])


def link_support(docs: DataFrame, tokenizer_dir: str, frequent: int = FREQUENT) -> DataFrame:
    """``align`` with a digest of the groups in their place, and how common each document's links are in the corpus.

    Adds n_best, the links whose pair is the most frequent one of its piece id (ties included), and count_sum, how often
    the pairs of all links are linked in the corpus, summed over the document's links. ``frequent`` bounds the
    table of pairs that every task gets; the results don't depend on it.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align(docs, tokenizer_dir).withColumn("groups_sha256", digest).drop("groups")
    aligned = settle(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = pair_counts(aligned)
    top = counts.orderBy(F.desc("links"), "pair").limit(frequent).toArrow().sort_by("pair")
    known = [top.column(c).to_numpy().astype(t) for c, t in (("pair", np.uint32), ("links", np.int64), ("best", np.int64))]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in KEPT)
    schema = f"{kept}, n_best bigint, count_sum bigint, rare array<bigint>, times array<bigint>"
    scored = aligned.select(*KEPT, "pairs", "times").mapInArrow(partial(_scored, known=known[0], links=known[1], best=known[2]), schema)
    if len(top) < frequent:
        return scored.select(columns)
    scored = settle(scored)  # there may be rarer pairs
    each = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("one")).select("row", F.col("one.rare").alias("pair"), "one.times")
    sums = each.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("links")).alias("more")
    )
    both = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.join(sums, "row", "left").withColumns({"n_best": both("n_best", "more_best"), "count_sum": both("count_sum", "more")}).select(columns)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, aligned between the byte-level and the piece tokenizer."""
    return link_support(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
