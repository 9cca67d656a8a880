"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from factsift.llm import exact_dedup, repeated_text, simhash
from factsift.llm.components import components
from factsift.session import read_table

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def rows_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def with_bad_rows(spark, docs):
    """The odd documents, with a repeated row and a row without doc_id."""
    extra = docs.where("doc_id = 9").unionByName(docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    return docs.unionByName(extra)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 3])
def test_exact_groups_compare_whole_texts(odd_docs, digest):
    texts = {d: SPACE.sub(" ", t) for d, t in rows_of(odd_docs).items()}
    for row in exact_dedup.exact_groups(odd_docs, digest).collect():
        same = [d for d, t in texts.items() if t == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), row.doc_id == min(same))


def test_exact_copies_are_dropped_and_columns_stay(spark, odd_docs, no_docs):
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({SPACE.sub(" ", t) for t in rows_of(odd_docs).values()})
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0
    assert exact_dedup.exact_groups(with_bad_rows(spark, odd_docs)).count() == odd_docs.count() + 2


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def check_near(docs):
    prints = {d: plain_fingerprint(t) for d, t in rows_of(docs).items()}
    ids = sorted(prints)
    linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(ids, linked)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.print % (1 << 64), r.component_id) for r in found} == {d: (prints[d], expected[d]) for d in ids}
    assert len(found) == len(ids)


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, data_dir):
    check_near(odd_docs)
    check_near(read_table(spark, f"{data_dir}/sf0.001", "documents"))
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(with_bad_rows(spark, odd_docs)).count() == odd_docs.count() + 2


def test_rows_that_share_a_key_are_judged_one_by_one(spark):
    a, b, c = (" ".join(f"w{random.Random(seed * 100 + k).randrange(500)}" for k in range(80)) for seed in range(3))
    near = a.upper()
    rows = [(0, a), (1, a), (1, b), (1, b), (None, a), (None, c), (None, c), (2, near), (2, c + " " + b)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, row int").repartition(4)
    left = lambda df: sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())
    assert left(exact_dedup.drop_exact_copies(docs)) == sorted(
        [(False, 0, a), (False, 1, b), (True, 0, c), (False, 2, near), (False, 2, c + " " + b)]
    )
    assert left(simhash.drop_near_duplicates(docs)) == sorted(
        [(False, 0, a), (False, 1, b), (False, 1, b), (True, 0, c), (True, 0, c), (False, 2, c + " " + b)]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_lose_no_link(radius):
    pick = random.Random(radius)
    centres = [pick.getrandbits(64) for _ in range(5)]
    values = list({c ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(4))) for c in centres for _ in range(40)})
    values = [v % (1 << 64) for v in values]
    near = simhash.near_links(np.array(values, np.uint64).view(np.int64), radius)
    pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= radius]
    assert all((values[a] ^ values[b]).bit_count() <= radius for a, b in near)
    assert plain_components(range(len(values)), near) == plain_components(range(len(values)), pairs)
    assert len(near) < len(values)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (300, 200), (-5, 300)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = plain_components({n for p in pairs for n in p}, pairs)
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def check_repeats(docs, least=50, crowd=repeated_text.CROWD):
    texts = {d: t.encode() for d, t in rows_of(docs).items()}
    first: dict[bytes, int] = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - least + 1):
            first.setdefault(texts[d][i : i + least], d)
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs, least, crowd).collect()}
    assert found.keys() == texts.keys()
    for d, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if first[text[i : i + least]] < d:
                gone[i : i + least] = b"\1" * least
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        row = found[d]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(gone), spans, kept), d


def test_repeated_passages_match_brute_force(spark, odd_docs, no_docs, data_dir, monkeypatch):
    check_repeats(odd_docs)
    check_repeats(odd_docs, 30)
    check_repeats(read_table(spark, f"{data_dir}/sf0.001", "documents"))
    monkeypatch.setattr(repeated_text, "BUCKET", 20_000)  # many buckets
    check_repeats(read_table(spark, f"{data_dir}/sf0.001", "documents"))
    for docs in (odd_docs, read_table(spark, f"{data_dir}/sf0.001", "documents")):
        check_repeats(docs, crowd=1)
        check_repeats(docs, crowd=3)
    assert repeated_text.remove_repeats(no_docs).count() == 0
    assert repeated_text.remove_repeats(with_bad_rows(spark, odd_docs)).count() == odd_docs.count() + 2


def test_repeated_passages_of_texts_that_share_a_doc_id(spark, monkeypatch):
    """Invented texts, two under most ids: each loses what smaller ids have, and nothing else."""
    monkeypatch.setattr(repeated_text, "BUCKET", 500)
    parts = [hashlib.sha512(bytes([k])).hexdigest() for k in range(6)]
    rows = [(-64, parts[0]), (0, parts[0] + parts[1]), (0, parts[2] + parts[0]), (64, parts[1] + parts[3] + parts[2]), (64, parts[3]), (128, parts[4])]
    left = [parts[0], parts[1], parts[2], parts[3], parts[3], parts[4]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for crowd in (1, 5000):
        found = repeated_text.remove_repeats(docs, crowd=crowd).collect()
        assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == sorted((d, kept) for (d, _), kept in zip(rows, left))


def test_strings_of_crowded_keys_are_compared_without_their_bytes():
    """Invented texts: one passage that goes on differently in each document."""
    texts = ["the same passage in every text, longer than any string " + hashlib.sha512(bytes([k])).hexdigest() for k in range(40)]
    docs = pa.table({"doc_id": pa.array(range(40), pa.int64()), "text": texts})
    cut = pa.Table.from_batches(repeated_text._cut(iter(docs.to_batches()), 1, 50))
    sent = {}
    for crowd in (5, 5000):
        open_runs = repeated_text._fetch(docs, repeated_text._compare(cut, 1, crowd), 1, 50)
        sent[crowd] = sum(len(x or b"") for x in open_runs["bytes"].to_pylist())
    assert sent[5] < sent[5000] / 2


def test_exact_duplicates_job(spark, data_dir):
    found = exact_dedup.exact_duplicates(spark, f"{data_dir}/sf0.001").collect()
    texts = {d: SPACE.sub(" ", t) for d, t in rows_of(read_table(spark, f"{data_dir}/sf0.001", "documents")).items()}
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)
    assert len(found) == len(texts)
