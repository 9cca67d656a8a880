"""The trie of conversation prefixes: which beginnings are shared, and what sharing saves.

Every distinct sequence of first turns is a node. Conversations are dealt into ranges of their
paths, so the conversations of a node lie side by side. Every task knows the splitters at
which ranges begin, and so the trie of their prefixes, the skeleton: no other node can reach
over several ranges. A task goes through its sorted ranges once and finishes all
other nodes by itself; for skeleton nodes it hands on partial sums, which are combined
afterwards. A beginning that very many conversations share, and a conversation
that very many repeat, are thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from factsift.llm.common import SPACES, sampled
from factsift.session import settle

#: Bytes that stand for one turn in a path.
TURN = 16
#: Most nodes of the skeleton. With many ranges it knows only the first turns of each splitter.
SKELETON = 1 << 20
#: Ids in one piece of the list of conversations that end at a skeleton node.
PIECE = 4096

#: Finished nodes (part 0), sums of skeleton nodes (1) and pieces of their lists of ends (2).
PARTS = (
    "part int, node bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, words bigint, ends string"
)
NO_ENDS = hashlib.sha256().hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The trie of the splitters' paths, its nodes numbered so that parents come first."""

    def __init__(self, splitters: list[bytes]) -> None:
        self.splitters, self.parents, self.lines = splitters, [-1], []
        before, line = b"", [0]
        for path in splitters:
            line = line[: shared_turns(before, path) + 1]
            while len(line) <= len(path) // TURN:
                self.parents.append(line[-1])
                line.append(len(self.parents) - 1)
            self.lines.append(line)
            before = path

    def line(self, place: int, path: bytes) -> list[int]:
        """The skeleton nodes, root first, that a path of range ``place`` goes through."""
        beside = [k for k in (place - 1, place) if 0 <= k < len(self.splitters)]
        known = [(shared_turns(self.splitters[k], path), k) for k in beside]
        if not known:
            return [0]
        depth, nearest = max(known)
        return self.lines[nearest][: depth + 1]


class Node:
    """An open node: what the conversations read so far add to it."""

    __slots__ = ("bone", "depth", "words", "least", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, bone: int | None, depth: int, words: int) -> None:
        self.bone, self.depth, self.words, self.least = bone, depth, words, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends, self.waiting = [], []

    def meet(self, conv_id: int, n_convs: int) -> None:
        self.least = conv_id if self.least is None else min(self.least, conv_id)
        self.n_convs += n_convs

    def ends_piece(self) -> tuple:
        ids, self.ends = self.ends, []
        return (2, self.bone, ids[0], *[None] * 7, ",".join(map(str, ids)))

    def close(self, parent: Node | None) -> Iterator[tuple]:
        """Rows that are complete once no more conversation comes through this node."""
        if self.bone is not None:
            if self.ends:
                yield self.ends_piece()
            yield (1, self.bone, self.least, self.depth, None, self.n_convs, self.n_children, self.n_leaves, self.saved, self.words, None)
            return
        for row in self.waiting:
            yield (*row[:4], self.least, *row[5:])
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words
        parent.meet(self.least, self.n_convs)
        parent.n_children += 1
        parent.n_leaves += self.n_leaves
        parent.saved += self.saved
        ends = hashlib.sha256(",".join(map(str, self.ends)).encode()).hexdigest() if self.ends else NO_ENDS
        row = (0, parent.bone, self.least, self.depth, None, self.n_convs, self.n_children, self.n_leaves, self.saved, None, ends)
        if parent.bone is None:  # its smallest conversation isn't known yet
            parent.waiting.append(row)
        else:
            yield row


def _ranged(batches: Iterator[pa.RecordBatch], splitters: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """The range of each conversation: how many splitters come before it or are equal."""
    for batch in batches:
        keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
        place = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
        yield pa.record_batch([place, *batch.columns], ["place", *batch.schema.names])


def _nodes(batches: Iterator[pa.RecordBatch], splitters: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Build the trie of sorted conversations, range by range."""
    skeleton, types = Skeleton(splitters), [pa.int32(), *[pa.int64()] * 9, pa.string()]
    names = [column.split()[0] for column in PARTS.split(", ")]
    now, before, line, open_nodes, out = None, b"", [], [], []

    def close_to(depth: int) -> None:
        while len(open_nodes) > depth + 1:
            node = open_nodes.pop()
            out.extend(node.close(open_nodes[-1] if open_nodes else None))

    for batch in chain(batches, [None]):
        for row in batch.to_pylist() if batch else []:
            place, conv_id, path = row["place"], row["conv_id"], row["path"]
            if place != now:
                close_to(-1)
                now, before = place, b""
                open_nodes.append(Node(0, 0, 0))
            depth = shared_turns(before, path)
            close_to(depth)
            if depth * TURN < len(path):
                line = skeleton.line(place, path)
                for k, words in enumerate(row["words"][depth:], depth + 1):
                    open_nodes.append(Node(line[k] if k < len(line) else None, k, words))
            top, before = open_nodes[-1], path
            top.meet(conv_id, 1)
            top.ends.append(conv_id)
            if top.bone is not None and len(top.ends) == PIECE:
                out.append(top.ends_piece())
        if batch is None:
            close_to(-1)
        columns = zip(*out) if out else [[]] * len(types)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)
        out.clear()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its pieces, which come in order."""
    node, digest = None, None
    for batch in chain(batches, [None]):
        done = []
        for row in batch.to_pylist() if batch is not None else []:
            if row["node"] == node:
                digest.update(b"," + row["ends"].encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = row["node"], hashlib.sha256(row["ends"].encode())
        if batch is None and node is not None:
            done.append((node, digest.hexdigest()))
        nodes, digests = zip(*done) if done else ([], [])
        yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["bone", "digest"])


def paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (a digest of role and text for each turn) and words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    words = F.regexp_count(text, F.lit(f"[^{SPACES}]+"))
    steps = turns.select("conv_id", F.struct("turn", F.substring(digest, 1, 2 * TURN).alias("digest"), words.alias("words")).alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    rows = steps.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    path = F.unhex(F.array_join("steps.digest", ""))
    return rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), path.alias("path"), F.col("steps.words").alias("words"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """One row per node of the trie of conversations, the root (depth 0) included.

    ``turns`` needs conv_id (an integer), turn, role and text; other columns are ignored. Turns are in order of
    turn, null first, and of a digest where that is equal; null roles and texts count as empty. Repeated rows are
    turns of their own, rows without conv_id take no part. ``conv_ids`` may name conversations
    without turns, which end at the root. A conversation takes some 50 bytes a turn in its row.

    Returns conv_id (the smallest that begins with the node's turns), depth, parent_conv_id (the parent's conv_id),
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that need not be read again
    if every node of the subtree is read once) and ends_sha256 (over the ids, in order and joined by
    commas, of the conversations that end here). Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    conversations = settle(paths(turns, conv_ids))
    ranges = ranges or 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = max(SKELETON // ranges, 1) * TURN
    start = F.substring("path", 1, most)
    cut = F.when(F.length("path") <= most, F.col("conv_id")).otherwise(F.lit(-(1 << 63)))
    chosen = sorted({(bytes(p), c) for p, c in sampled(conversations, "conv_id", 8 * ranges).select(start, cut).collect()})
    splitters = chosen[8:: 8] if len(chosen) > ranges else chosen[1:]
    schema = "place int, conv_id bigint, path binary, words array<int>"
    ranged = conversations.mapInArrow(partial(_ranged, splitters=splitters), schema)
    ordered = ranged.repartition("place").sortWithinPartitions("place", "path", "conv_id")
    parts = settle(ordered.mapInArrow(partial(_nodes, splitters=[path for path, _ in splitters]), PARTS))

    pieces = parts.where("part = 2").select("node", "conv_id", "ends")
    digests = pieces.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_end_digests, "bone bigint, digest string")
    sums = parts.where("part = 1").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    bones = spark.createDataFrame(
        _finished(sums.toArrow().to_pylist(), Skeleton([path for path, _ in splitters]).parents),
        "bone bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint",
    )
    above = F.broadcast(bones.select("bone", F.col("conv_id").alias("above")))
    finished = parts.where("part = 0").join(above, F.col("node") == F.col("bone"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return finished.select(*columns, F.col("ends").alias("ends_sha256")).unionByName(
        bones.join(digests, "bone", "left").select(*columns, F.coalesce("digest", F.lit(NO_ENDS)).alias("ends_sha256"))
    )


def _finished(sums: list[dict], parents: list[int]) -> list[tuple]:
    """Skeleton nodes with the totals of their subtrees, from the sums that come from outside the skeleton."""
    nodes = {row["node"]: row for row in sums}
    for node in sorted(nodes, reverse=True):  # children come before their parents
        row = nodes[node]
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if node:
            above = nodes[parents[node]]
            above["conv_id"] = row["conv_id"] if above["conv_id"] is None else min(above["conv_id"], row["conv_id"])
            above["n_children"] += 1
            for column in ("n_convs", "n_leaves", "saved_tokens"):
                above[column] += row[column]
    return [
        (node, row["conv_id"], row["depth"], nodes[parents[node]]["conv_id"] if node else None,
         row["n_convs"], row["n_children"], row["n_leaves"], row["saved_tokens"])
        for node, row in sorted(nodes.items())
    ]
