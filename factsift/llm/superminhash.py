"""Near duplicates by the words they share, found with SuperMinHash signatures.

A document is the set of its distinct word shingles. Its signature has one value
per slot: every shingle walks through the slots in a random order of its own, and
brings a value that grows with each step, so a slot keeps the shingle that comes
earliest. As the values of a shingle lie in different steps, signatures vary less than
with independent hashes, and the walk ends as soon as every slot is taken.

Signatures are cut into bands. Documents that agree in a band share a bucket, and are
linked if their whole sets are similar enough. No bucket is compared pair by pair. First
every document is held against one well connected document, its pivot, which joins most
copies to their group. Two documents that share with their pivot too little to be similar can only be so if
they also share a shingle that the pivot lacks. So the rest is looked for among documents with such a
shingle in common, and only where groups differ. Before whole sets are compared, each pair is held against a bound
that never rules out a link: a set's parities say for each of some bins whether an odd number of its shingles fall
there, and two sets differ in at least as many shingles as they do in parities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from factsift.llm.common import utf8
from factsift.llm.components import components
from factsift.session import BROADCAST_ROWS, matched, read_table, settle, sized

#: Words a shingle, and the least share of common shingles (of all of both) in per cent.
SHINGLE, PERCENT = 2, 80
#: With 24 bands of 4 slots, one in 300,000 pairs that share just 80 % agrees in no band.
BANDS, WIDTH = 24, 4
#: Partners that a bucket names at first; each round has as many times more, and from the third on all are named if few are left.
PARTNERS = 16
#: Bins of a set's parities, a multiple of 64.
BINS = 1024
#: Shingles that walk through the slots at once.
BLOCK = 1 << 16

GOLDEN = 0x9E3779B97F4A7C15
_STEP, _RANK = np.uint64(GOLDEN), np.uint64((1 << 40) - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, each input to an output of its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles; none for a text without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle as a whole.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    last = max(len(words) - shingle + 1, 1)
    joined = hashes[:last]
    for k in range(1, min(shingle, len(words))):
        joined = mixed(joined + _STEP) + hashes[k : k + last]
    return np.unique(joined)


def signatures(shingles: np.ndarray, owner: np.ndarray, count: int, slots: int = BANDS * WIDTH) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets: a row of ``slots`` values each.

    ``shingles`` holds the hashes of all sets and ``owner`` the set of each, in order. In
    step k a shingle draws a slot it hasn't been in and a random rank; k and the
    rank make its value there, so later steps can't undercut earlier ones.
    """
    best = np.full((count, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = best.reshape(-1)
    for at in range(0, len(shingles), BLOCK):
        walkers, home = shingles[at : at + BLOCK], owner[at : at + BLOCK]
        order = None
        for step in range(slots):
            draw = mixed(walkers + np.uint64(GOLDEN * (step + 1) % (1 << 64)))
            pick = step + ((draw >> np.uint64(40)) * np.uint64(slots - step) >> np.uint64(24)).view(np.int64)
            slot = pick if order is None else order[np.arange(len(pick)), pick]
            np.minimum.at(flat, home * slots + slot, (draw & _RANK) | np.uint64(step << 40))
            rows = np.unique(home)
            late = rows[best[rows].max(axis=1) >= np.uint64(step + 1 << 40)]
            going = np.isin(home, late)
            if not going.any():
                break
            if order is None:
                order = np.broadcast_to(np.arange(slots, dtype=np.uint8), (len(pick), slots))
            order = order[going]
            order[np.arange(len(order)), pick[going]] = order[:, step]
            walkers, home = walkers[going], home[going]
    return best


def bucket_keys(signature: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """One 64-bit key per band of ``width`` slots; equal only where band and values are."""
    bands = signature.reshape(len(signature), -1, width)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(width):
        keys = mixed(keys + _STEP) + bands[:, :, k]
    return mixed(keys)


def parities(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` sets, the bins that an odd number of its shingles fall in, as the bits of a row of numbers."""
    falls = np.zeros(count * BINS, np.uint8)
    np.add.at(falls, owner * BINS + (shingles % np.uint64(BINS)).view(np.int64), np.uint8(1))
    return np.packbits(falls & 1).view(np.int64).reshape(count, -1)


def _marks(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Size, digest, bucket keys and parities of each document's set."""
    for batch in batches:
        data, ends = utf8(batch.column(2))
        sets = [shingle_set(data[a:b].tobytes(), shingle) for a, b in zip(ends[:-1], ends[1:])]
        sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes), len(sets)
        lists = [
            pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1).view(np.int64))
            for values in (bucket_keys(signatures(*every)), parities(*every))
        ]
        digests = pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary())
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(sizes), digests, *lists],
            ["doc_id", "place", "n_shingles", "digest", "buckets", "parities"],
        )


def _measured(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """What the whole sets of each pair (a, b) have in common, whether that links them, and what only b has.

    The last is left out where b shares less than half of its set.
    """
    recent: dict[int, np.ndarray] = {}

    def set_of(node: int, text: pa.StringScalar) -> np.ndarray:
        found = recent.get(node)
        if found is None:
            found = shingle_set(text.as_py().encode(), shingle)
            if len(found) < 1 << 13:  # at most 128 MB are held
                recent[node] = found
                if len(recent) > 2000:
                    del recent[next(iter(recent))]
        return found

    for batch in batches:
        common, linked, rest = [], [], []
        a, b = batch.column("a_text"), batch.column("b_text")
        for row, pair in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
            known, other = set_of(pair[0], a[row]), set_of(pair[1], b[row])
            both = len(np.intersect1d(known, other, assume_unique=True))
            common.append(both)
            linked.append(100 * both >= percent * (len(known) + len(other) - both))
            rest.append(np.setdiff1d(other, known, assume_unique=True).view(np.int64) if 2 * both >= len(other) else None)
        columns = pa.array(common, pa.int64()), pa.array(linked, pa.bool_()), pa.array(rest, pa.list_(pa.int64()))
        yield pa.record_batch([batch.column("a"), batch.column("b"), *columns], ["a", "b", "common", "linked", "rest"])


def _place() -> Column:
    """Names a row's text: rows with equal places are repeated rows."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles (size of its set), component_id.

    ``docs`` needs doc_id and text; other columns are ignored. Documents are linked if at least
    ``percent`` per cent of the shingles of both are common to both; component_id is the
    smallest doc_id that links reach. Null texts count as empty; texts without words
    are linked with nothing, so each is a component of its own. Rows without doc_id
    take part, and get a null component_id unless a document with an id is linked.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", _place().alias("place"), "text")
    schema = f"doc_id {doc_id}, place string, n_shingles bigint, digest binary, buckets array<bigint>, parities array<bigint>"
    marks = texts.mapInArrow(partial(_marks, shingle=shingle), schema)
    marks = settle(marks.withColumn("node", F.monotonically_increasing_id()))
    # Equal sets are one node from here on.
    sets = settle(
        marks.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )
    most = sets.count()
    alone = marks.drop("digest").join(sized(sets.select("node")), "node")
    roots = groups(alone.select("node", "place", "n_shingles", "buckets", "parities"), texts, most, shingle, percent)
    rooted = settle(_rooted(sets, roots).select("digest", "first_id", "root"))
    least = matched(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), most)
    named = matched(rooted.join(least, "root").select("digest", "component_id"), most)
    return (
        marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.isnull("digest"), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def groups(nodes: DataFrame, texts: DataFrame, most: int, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The component (node, root) of every node that has a similar one in some bucket.

    ``nodes`` has node (bigint), place, n_shingles, buckets and parities, and ``most`` rows at most; ``texts`` has place and text. A
    crowd is how many nodes a bucket holds; a node's weight, its crowds together, is
    large for the original of many copies. In the loop every bucket names some
    partners, the weightiest of each salted part, and drops them once all others of the bucket have been
    held against them. A bucket ends when its nodes are of one component. New links only join
    components, so each round looks at the links between these and not at all links again.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    crowds = settle(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1"))
    members = settle(members.join(sized(crowds), "bucket"))
    weights = matched(members.groupBy("node").agg(F.sum("crowd").alias("weight")), most)
    members = settle(members.drop("crowd").join(weights, "node"))
    wanted = sized(settle(nodes.join(weights, "node").select("node", "place")))
    texts = settle(texts.join(wanted, "place").groupBy("node").agg(F.any_value("text").alias("text")))
    measure = partial(_measure, texts=texts, shingle=shingle, percent=percent)

    best = members.groupBy("bucket").agg(F.max(F.struct("weight", "node", "n_shingles")).alias("partner"))
    first = members.join(matched(best, crowds.count()), "bucket").where("node <> partner.node").groupBy("node").agg(F.max("partner").alias("partner"))
    measured = settle(measure(matched(first.select(F.col("partner.node").alias("a"), F.col("node").alias("b")), most)))
    roots = sized(settle(components(measured.where("linked").select("a", "b"), most)))
    members = settle(_open(settle(_rooted(_pivoted(members, measured, weights, most), roots))).drop("least", "alike"))
    members = _mixed(settle(members.unionByName(_by_rest(members, measured, most))), percent)
    members, parts = settle(nodes.select("node", "parities").join(sized(settle(members)), "node")), PARTNERS
    while held := members.count():
        salted = held > BROADCAST_ROWS or parts <= PARTNERS**2
        part = (F.pmod(F.xxhash64("node", F.lit(parts)), F.lit(parts)) if salted else F.col("node")).alias("part")
        named = members.groupBy("bucket", part).agg(F.max(F.struct("weight", "node", "n_shingles", "root", "pivot", "common", "parities")).alias("partner"))
        named = matched(named.select("bucket", "partner"), held)
        pairs = members.join(named, "bucket").where(F.col("root") != F.col("partner.root")).where(_may_link(percent))
        a, b = F.col("node"), F.col("partner.node")
        pairs = settle(pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
        members = members.join(named.select("bucket", F.col("partner.node").alias("node")), ["bucket", "node"], "left_anti")
        if not pairs.isEmpty():
            new = settle(measure(sized(pairs)).where("linked").select("a", "b"))
            if found := new.count():
                joined = sized(settle(components(_between(new, roots), found)))
                members = _moved(members, joined)
                roots = sized(settle(_moved(roots, joined).unionByName(joined.join(roots, "node", "left_anti"))))
        members = settle(_mixed(settle(members), percent))
        parts *= PARTNERS
    return roots


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Each row with the smallest node of its node's component so far."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _between(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The links (a, b) as links between the roots of both ends."""
    for end in ("a", "b"):
        links = _rooted(links.withColumnRenamed(end, "node"), roots).drop("node").withColumnRenamed("root", end)
    return links


def _moved(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows with the new root of each component that was joined to others."""
    new = joined.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return rows.join(new, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")


def _pivoted(members: DataFrame, measured: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """Each member with its pivot and how much of its set that has.

    A node is its own pivot if its partner weighs less or has less than half of its set.
    """
    own = measured.where(F.isnotnull("rest")).join(weights.select(F.col("node").alias("a"), F.col("weight").alias("heavier")), "a")
    known = members.join(matched(own.select(F.col("b").alias("node"), "a", "common", "heavier"), most), "node", "left")
    led = F.coalesce(F.struct("heavier", "a") > F.struct("weight", "node"), F.lit(False))
    pivot, common = F.when(led, F.col("a")).otherwise(F.col("node")), F.when(led, F.col("common")).otherwise(F.col("n_shingles"))
    return known.select("bucket", "node", "n_shingles", "weight", pivot.alias("pivot"), common.alias("common"), F.lit(False).alias("by_rest"))


def _by_rest(members: DataFrame, measured: DataFrame, most: int) -> DataFrame:
    """The members again, in a bucket for each shingle that their pivot lacks."""
    once = members.drop("bucket", "by_rest").where("node <> pivot").distinct()
    rest = measured.select(F.col("b").alias("node"), F.explode("rest").alias("shingle"))
    return rest.join(matched(once, most), "node").select(
        F.xxhash64("pivot", "shingle").alias("bucket"), *once.columns, F.lit(True).alias("by_rest")
    )


def _open(members: DataFrame) -> DataFrame:
    """Members (a written table) of buckets with more than one component, with the smallest set there and whether all have one pivot."""
    spans = members.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min("n_shingles").alias("least"),
        (F.min("pivot") == F.max("pivot")).alias("alike"),
    )
    return members.join(matched(spans.where("low < high").select("bucket", "least", "alike"), members.count()), "bucket")


def _mixed(members: DataFrame, percent: int) -> DataFrame:
    """Members of open buckets, without those that can't be similar to any other there by what they share with their pivot.

    They may still be by what the pivot lacks, so buckets for that have to be added before.
    """
    enough = (100 + percent) * F.col("common") >= percent * (F.col("n_shingles") + F.col("least"))
    return _open(members).where(enough | ~F.col("alike") | F.col("by_rest")).drop("least", "alike")


def _may_link(percent: int) -> Column:
    """Whether a member and a partner can be similar, by the sizes of their sets, what they share with one pivot, and their parities."""
    mine, other = F.col("n_shingles"), F.col("partner.n_shingles")
    shared = F.least("common", "partner.common")
    besides = F.when(F.col("by_rest"), F.least(mine - F.col("common"), other - F.col("partner.common"))).otherwise(0)
    near = (F.col("pivot") != F.col("partner.pivot")) | ((100 + percent) * (shared + besides) >= percent * (mine + other))
    alike = (F.col("node") != F.col("partner.node")) & (100 * F.least(mine, other) >= percent * F.greatest(mine, other))
    apart = sum(F.bit_count(F.col("parities")[k].bitwiseXOR(F.col("partner.parities")[k])) for k in range(BINS // 64))
    return alike & near & ((100 + percent) * (mine + other - apart) >= 2 * percent * (mine + other))


def _measure(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) with what their whole sets have in common."""
    texts_of = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text"))
    return pairs.join(texts_of("b"), "b").join(texts_of("a"), "a").mapInArrow(
        partial(_measured, shingle=shingle, percent=percent), "a bigint, b bigint, common bigint, linked boolean, rest array<bigint>"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, its component and whether it stays."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
