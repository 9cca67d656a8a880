"""Removing repeated passages: every string of 50 bytes stays only where it occurs first.

A suffix array puts equal strings next to each other. Suffixes that agree in their first
50 bytes are repeated in all documents but the smallest among them, and all bytes of
these strings are removed.

One array over a whole corpus doesn't fit anywhere, so texts are first cut where
equal strings are cut alike. Every 50-byte string has a key, the smallest hash of
the short strings in it. Neighbouring strings mostly share theirs, so a document is a
sequence of runs with one key each, and two documents can only match in runs with equal
keys. Runs whose text an earlier document has too are repeated as a whole. Only runs
that share their key, but not their text, with others need a suffix array:
they are the ones where repeated passages begin and end.

A passage that very many documents share ends differently in each of them, so its
key has very many texts, and the more documents there are, the more keys are like that. Such
runs are taken apart into single strings. These are spread and compared by their hashes, as whole
runs are, so their bytes stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from factsift.llm.common import text_blocks, utf8
from factsift.session import read_table, settle

LEAST = 50
SEED = 20  # bytes that a key is the hash of
BUCKET = 8 << 20  # bytes of text whose runs one task compares
CROWD = 5000  # texts with one key, beyond which its strings are spread
PART = 1 << 18  # bytes of runs in one suffix array, more if they share a key
BLOCK = 1 << 18  # bytes of text that are cut into runs at once

#: A run of strings with one key: its key, a hash of its text, its document, a checksum of the
#: document's text, the first string's place, and how many there are.
RUN = np.dtype([("key", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("sum", "<u4"), ("start", "<i4"), ("count", "<i4")])
ODD = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(ODD)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = np.full(count, ODD, np.uint64)
    inverse = np.full(count, pow(ODD, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


#: The powers for a block of text are kept, as every block needs them.
_block_powers = lru_cache(1)(_powers)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that hash any stretch of ``data``: ``(sums[b] - sums[a]) * inverse[a]``."""
    power, inverse = _block_powers(2 * BLOCK) if len(data) < 2 * BLOCK else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums, inverse[: len(data) + 1]


def runs(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, checksums: np.ndarray, starts: np.ndarray, least: int = LEAST, seed: int = SEED, longest: int = 4096) -> np.ndarray:
    """The runs of all strings of ``least`` bytes in each piece of ``data``.

    ``docs`` and ``checksums`` name the document of each piece, and ``starts`` says where in it the piece begins.
    """
    if len(data) < least:
        return np.zeros(0, RUN)
    sums, inverse = _sums(data)
    key = _mixed((sums[seed:] - sums[:-seed]) * inverse[: len(data) - seed + 1])
    width, have = least - seed + 1, 1
    while have < width:  # the smallest of `width` neighbours
        step = min(have, width - have)
        key = np.minimum(key[:-step], key[step:])
        have += step
    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = piece[: len(key)] == piece[least - 1 :]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (piece[1 : len(key)] != piece[: len(key) - 1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(whole, first, dtype=np.int64)
    first, count = first[count > 0], count[count > 0]
    if count.max(initial=0) > longest:  # long repetitive stretches
        parts = -(-count // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, count = np.repeat(first, parts) + nth * longest, np.minimum(np.repeat(count, parts) - nth * longest, longest)
    end = first + count + least - 1
    out = np.empty(len(first), RUN)
    out["key"] = key[first]
    out["text"] = _mixed((sums[end] - sums[first]) * inverse[first]) + count.astype(np.uint64)
    out["doc"], out["sum"] = docs[piece[first]], checksums[piece[first]]
    out["start"] = first - offsets[piece[first]] + starts[piece[first]]
    out["count"] = count
    return out


def _copies(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that share their key with others, in the order of key and text, and which of these an earlier document has too."""
    order = np.argsort(found["key"])
    key = found["key"][order]
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    shared = (same[1:] | same[:-1])[: len(found)]
    order, key = order[shared], key[shared]
    by_text = np.lexsort((found["text"][order], key))
    order = order[by_text]
    text, doc = found["text"][order], found["doc"][order]
    group = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])]))[: len(order)]
    least = np.minimum.reduceat(doc, group) if len(order) else doc
    return order, doc > np.repeat(least, np.diff(np.append(group, len(order))))


def _bucket(doc: np.ndarray | Column, buckets: int) -> np.ndarray | Column:
    """The bucket of a doc_id, the same for arrays and columns; ids with a common step spread evenly, too."""
    prime = (1 << 31) - 1
    return (doc % prime + prime) % prime * 1103515245 % (prime - 18) % buckets


def _row(doc: np.ndarray, checksum: np.ndarray) -> np.ndarray:
    """Tells texts apart, also those that share a doc_id."""
    return _mixed(_mixed(doc.view(np.uint64)) + checksum)


def _checksums(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter((zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])), np.uint32, len(ends) - 1)


def _packed(found: np.ndarray) -> bytes:
    """Runs as compressed planes of bytes."""
    return zstandard.compress(np.ascontiguousarray(found.view(np.uint8).reshape(-1, RUN.itemsize).T).tobytes(), 1)


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint8).reshape(RUN.itemsize, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(RUN)[:, 0] if parts else np.zeros(0, RUN)


def _dealt(found: np.ndarray, bucket: np.ndarray, buckets: int) -> pa.Table:
    """One row of packed runs for each bucket."""
    order = np.argsort(bucket, kind="stable")
    found, bounds = found[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(bounds))
    packed = [_packed(found[bounds[b] : bounds[b + 1]]) for b in full]
    return pa.table([pa.array(full, pa.int64()), pa.array(packed, pa.binary())], ["bucket", "runs"])


def _known(found: np.ndarray) -> np.ndarray:
    """Runs that are repeated as a whole; only their place matters from here on."""
    found["key"] = found["text"] = 0
    return found


def _cut(batches: Iterator[pa.RecordBatch], buckets: int, least: int) -> Iterator[pa.RecordBatch]:
    """The runs of each batch, dealt by key; those repeated within the batch are settled here and dealt by document."""
    for batch in batches:
        docs, checksums = batch.column(0).to_numpy(), _checksums(*utf8(batch.column(1)))
        parts = [
            runs(data, offsets, docs[rows], checksums[rows], starts, least)
            for rows, starts, data, offsets in text_blocks(batch.column(1), least - 1, BLOCK)
        ]
        found = np.concatenate([np.zeros(0, RUN), *parts])
        # 100 TB have some 6e12 runs, so of 10,000 keys one is another's by chance.
        found["key"] = (found["key"] >> np.uint64(8)) + np.uint64(1)
        found["text"] >>= np.uint64(16)
        order, repeated = _copies(found)
        copies = np.zeros(len(found), bool)
        copies[order] = repeated
        place = np.where(copies, _bucket(found["doc"], buckets), (found["key"] % np.uint64(buckets)).astype(np.int64))
        found[copies] = _known(found[copies])
        yield from _dealt(found, place, buckets).to_batches()


def _compare(rows: pa.Table, buckets: int, crowd: int) -> pa.Table:
    """What is repeated among runs with equal keys, and the runs that need a closer look; dealt by document."""
    found = _unpacked(rows["runs"])
    known, found = found[found["key"] == 0], found[found["key"] > 0]
    order, copies = _copies(found)
    found = found[order]
    known = np.concatenate([known, _known(found[copies])])
    found = found[~copies]
    group = np.flatnonzero(np.concatenate([[True], found["key"][1:] != found["key"][:-1]]))[: len(found)]
    new = np.ones(len(found), bool)
    new[1:] = (found["key"][1:] != found["key"][:-1]) | (found["text"][1:] != found["text"][:-1])
    if len(found):
        texts = np.add.reduceat(new, group, dtype=np.int64)
        texts = np.repeat(texts, np.diff(np.append(group, len(found))))
        found["text"] = texts > crowd  # from here on only this matters
        found = found[texts > 1]
    found = np.concatenate([known, found])
    return _dealt(found, _bucket(found["doc"], buckets), buckets)


def _texts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What names each row, the bytes of all, and where each begins."""
    data, ends = utf8(rows["text"].combine_chunks())
    return _row(rows["doc_id"].to_numpy(), _checksums(data, ends)), data, ends


def _spread(found: np.ndarray, extra: int) -> np.ndarray:
    """The places of all bytes of the given runs, one run after the other."""
    sizes = found["count"].astype(np.int64) + extra
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(found["start"] - first, sizes)


def _single_strings(found: np.ndarray, at: np.ndarray, data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs taken apart into strings with keys of their own: the strings, and which are repeated here."""
    count = found["count"].astype(np.int64)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    places = np.repeat(at, count) + nth
    strings = np.repeat(found, count)
    strings["start"] += nth.astype(np.int32)
    strings["count"] = 1
    sums, inverse = _sums(data)
    strings["text"] = _mixed((sums[places + least] - sums[places]) * inverse[places])
    strings["key"], strings["text"] = strings["text"] | np.uint64(1), strings["key"]
    copies = np.zeros(len(strings), bool)
    order, repeated = _copies(strings)
    copies[order] = repeated
    return strings, copies


def _fetch(docs: pa.Table, rows: pa.Table, buckets: int, least: int) -> pa.Table:
    """The runs that need a closer look with their bytes, and the strings of crowded ones without, dealt by key."""
    found = _unpacked(rows["runs"])
    found = found[found["key"] > 0]
    ids, data, ends = _texts(docs)
    order = np.argsort(ids, kind="stable")
    out = []
    if len(found) and len(ids):
        at = ends[order[np.searchsorted(ids[order], _row(found["doc"], found["sum"]))]] + found["start"]
        crowded = found["text"] > 0
        if crowded.any():
            strings, copies = _single_strings(found[crowded], at[crowded], data, least)
            out.append((int(_bucket(docs["doc_id"][0].as_py(), buckets)), _packed(_known(strings[copies])), None))
            strings = strings[~copies]
            dealt = _dealt(strings, (strings["key"] % np.uint64(buckets)).astype(np.int64), buckets)
            out += [(*row.values(), None) for row in dealt.to_pylist()]
            found, at = found[~crowded], at[~crowded]
        bucket = (found["key"] % np.uint64(buckets)).astype(np.int64)
        for b in np.unique(bucket):
            mine = bucket == b
            moved = found[mine].copy()
            moved["start"] = 0
            places = _spread(moved, least - 1) + np.repeat(at[mine], moved["count"] + least - 1)
            out.append((int(b), _packed(found[mine]), zstandard.compress(data[places].tobytes(), 1)))
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], ["bucket", "runs", "bytes"])


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``values`` in rising order, and their ranks in this order; equal values share a rank."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits < 64:  # values and positions are sorted together
        ordered = np.sort(values << bits | np.arange(len(values)))
        order = ordered & ((1 << bits) - 1)
        ordered >>= bits
    else:
        order = np.argsort(values, kind="stable")
        ordered = values[order]
    rank = np.zeros(len(values), np.int64)
    np.cumsum(ordered[1:] != ordered[:-1], out=rank[1:])
    return order, rank


def suffix_order(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes of ``data`` at ``starts`` by their first ``least`` bytes, and their ranks in this order.

    Equal ones share a rank. Each suffix must have ``least`` bytes.
    """
    if not len(starts):
        return starts, starts
    letters = np.bincount(data, minlength=256) > 0
    base, letter = int(letters.sum()), (np.cumsum(letters) - 1)[data]
    both, have = letter, 1
    while have < least and (base ** (have + 1)).bit_length() + len(data).bit_length() < 64:
        both = both[:-1] * base + letter[have:]
        have += 1
    while True:
        order, ranks = _ranked(both)
        rank = np.empty(len(both), np.int64)
        rank[order] = ranks
        if 2 * have >= least:
            return _ranked(rank[starts] * len(data) + rank[starts + least - have])
        both = rank[:-have] * len(data) + rank[have:]
        have *= 2


def earlier_matches(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, least: int) -> np.ndarray:
    """Which strings of ``least`` bytes at ``starts``, in the documents ``docs``, also start in a smaller document."""
    order, rank = suffix_order(data, starts, least)
    owner = docs[order]
    group = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))[: len(rank)]
    repeated = np.zeros(len(starts), bool)
    if len(starts):
        repeated[order] = owner > np.minimum.reduceat(owner, group)[rank]
    return repeated


def _match(rows: pa.Table, buckets: int, least: int) -> pa.Table:
    """Repeated strings in the runs of one bucket, as runs again, dealt by document."""
    whole = rows["bytes"].is_null()
    strings, rows = _unpacked(rows["runs"].filter(whole)), rows.filter(pc.invert(whole))
    known, strings = strings[strings["key"] == 0], strings[strings["key"] > 0]
    order, copies = _copies(strings)
    known = np.concatenate([known, _known(strings[order[copies]])])
    found = _unpacked(rows["runs"])
    if not len(found):
        return _dealt(known, _bucket(known["doc"], buckets), buckets)
    data = np.frombuffer(b"".join(zstandard.decompress(x.as_buffer()) for x in rows["bytes"]), np.uint8)
    ends = np.cumsum(found["count"].astype(np.int64) + least - 1)
    order = np.argsort(found["key"], kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], found["key"][order][1:] != found["key"][order][:-1]]))
    out = [known]
    # Runs with different keys share no string, so an array may end between any two keys.
    sizes = np.add.reduceat(found["count"][order].astype(np.int64) + least - 1, edges)
    batch = np.cumsum(sizes) // PART
    for part in np.split(order, edges[np.flatnonzero(np.diff(batch)) + 1]):
        own = found[part]
        widths = own["count"].astype(np.int64) + least - 1
        moved = own.copy()
        moved["start"] = 0
        text = data[_spread(moved, least - 1) + np.repeat(ends[part] - widths, widths)]
        run = np.repeat(np.arange(len(own)), widths)
        place = _spread(own, least - 1)
        inside = place - own["start"][run] < own["count"][run]  # other strings run on into the next text
        starts = np.flatnonzero(inside)
        inside[starts] = earlier_matches(text, starts, own["doc"][run[starts]], least)
        edge = np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        repeated = np.zeros(len(first), RUN)
        repeated["doc"], repeated["sum"] = own["doc"][run[first]], own["sum"][run[first]]
        repeated["start"], repeated["count"] = place[first], last - first
        out.append(repeated)
    repeated = np.concatenate(out)
    return _dealt(repeated, _bucket(repeated["doc"], buckets), buckets)


def _remove(docs: pa.Table, rows: pa.Table, least: int) -> pa.Table:
    """Each document without the bytes that its repeated runs cover."""
    found = _unpacked(rows["runs"])
    found = found[found["key"] == 0]
    owner = _row(found["doc"], found["sum"])
    order = np.argsort(owner, kind="stable")
    found, owner = found[order], owner[order]
    ids, data, ends = _texts(docs)
    first, last = (np.searchsorted(owner, ids, side) for side in ("left", "right"))
    count = last - first
    own = found[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
    start = np.repeat(ends[:-1], count) + own["start"]
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + own["count"] + least - 1, -1)
    gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
    begins, stops, full = gone.copy(), gone.copy(), np.diff(ends) > 0
    begins[1:] &= ~gone[:-1]
    stops[:-1] &= ~gone[1:]
    begins[ends[:-1][full]], stops[ends[1:][full] - 1] = gone[ends[:-1][full]], gone[ends[1:][full] - 1]
    begin = np.flatnonzero(begins)
    spans = np.searchsorted(begin, ends)
    removed = np.concatenate([[0], np.cumsum(np.flatnonzero(stops) + 1 - begin)])[spans]
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((ends - removed).astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.table(
        [docs["doc_id"], pa.array(np.diff(ends)), pa.array(np.diff(removed)), pa.array(np.diff(spans)), kept],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeats(docs: DataFrame, least: int = LEAST, crowd: int = CROWD) -> DataFrame:
    """Each row of ``docs`` without repeated passages: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    ``docs`` needs doc_id (whole numbers) and text; other columns are ignored. A byte goes if a string
    of ``least`` bytes that covers it also starts in a document with a smaller doc_id.
    A null text counts as empty. A document without doc_id is compared with none and stays
    whole. Rows that share a doc_id aren't compared with each other; each keeps its own result.
    ``crowd`` sets from how many texts with one key on their strings are spread; it doesn't change the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named, unnamed = docs.where("doc_id is not null"), docs.where("doc_id is null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET + 1
    dealt = _bucket(F.col("doc_id"), buckets).alias("bucket")
    schema = "bucket bigint, runs binary"
    cut = named.mapInArrow(partial(_cut, buckets=buckets, least=least), schema)
    found = settle(cut.groupBy("bucket").applyInArrow(lambda rows: _compare(rows, buckets, crowd), schema))
    texts = named.groupBy(dealt)
    open_runs = texts.cogroup(found.groupBy("bucket")).applyInArrow(
        lambda docs, rows: _fetch(docs, rows, buckets, least), schema + ", bytes binary"
    )
    matched = open_runs.groupBy("bucket").applyInArrow(lambda rows: _match(rows, buckets, least), schema)
    out = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    cleaned = texts.cogroup(found.unionByName(matched).groupBy("bucket")).applyInArrow(lambda docs, rows: _remove(docs, rows, least), out)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    whole = unnamed.select("doc_id", F.octet_length(text).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), text)
    return cleaned.union(whole)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the SHA-256 of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
