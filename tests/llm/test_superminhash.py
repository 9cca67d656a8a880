"""Near duplicates by shared words against all pairs, and the accuracy of signatures."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from factsift import session
from factsift.llm import components as graph, superminhash
from factsift.session import read_table, work_root
from test_duplicates import plain_components, rows_of, with_bad_rows


def prose(seed: int, words: int) -> str:
    """Text made up for these tests."""
    pick = random.Random(seed)
    return " ".join(f"p{pick.randrange(10_000)}" for _ in range(words))


def plain_set(text: str, shingle: int = 2) -> frozenset[bytes]:
    words = text.encode().lower().split()
    return frozenset(b" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))) if words else frozenset()


def plain_links(sets, percent=80):
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                yield a, b


def check(docs, shingle=2):
    sets = {d: plain_set(t, shingle) for d, t in rows_of(docs).items()}
    expected = plain_components(sets, plain_links(sets))
    found = superminhash.near_duplicates(docs, shingle).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), expected[d]) for d, s in sets.items()}
    assert len(found) == len(sets)
    return expected


def edited(text: str, changes: int, seed: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def test_components_match_all_pairs(spark, odd_docs, no_docs, data_dir):
    check(odd_docs)
    check(odd_docs, 3)
    check(read_table(spark, f"{data_dir}/sf0.001", "documents"))
    assert superminhash.near_duplicates(no_docs).count() == 0
    assert superminhash.near_duplicates(with_bad_rows(spark, odd_docs)).count() == odd_docs.count() + 2


def test_copies_linked_only_through_their_original_and_crowds_without_links(spark):
    """Copies of one text that are too far from each other, and texts that share much but too little."""
    words = " ".join(f"w{k}" for k in range(200))
    copies = [edited(words, 10, seed) for seed in range(60)]  # 0.82 to the original, 0.67 to each other
    frame = " ".join(f"f{k}" for k in range(170))
    framed = [frame + " " + " ".join(f"s{seed}x{k}" for k in range(40)) for seed in range(40)]
    rows = list(enumerate(copies + [words] + framed + [prose(9, 90)] * 30))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    components = check(docs)
    assert len({components[d] for d in range(61)}) == 1
    assert len({components[d] for d in range(61, 101)}) == 40


def test_copies_that_are_too_far_apart_are_ruled_out_before_whole_sets_are_compared(spark, monkeypatch):
    """Copies of one made-up text with words from a short list put in, so that they share what the text lacks."""
    rows, pick = [], random.Random(5)
    for copy in range(150):
        words = [f"w{k}" for k in range(150)]
        for at in pick.sample(range(150), pick.randrange(1, 40)):
            words[at] = f"new{pick.randrange(3)}"
        rows.append((copy, " ".join(words)))
    compared, measure = [], superminhash._measure

    def counted(pairs, **others):
        compared.append(pairs.count())
        return measure(pairs, **others)

    monkeypatch.setattr(superminhash, "_measure", counted)
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sum(compared) < 5 * len(rows), compared


def crowded(spark):
    """Copies of one made-up text with more and more words changed, two of which link only through others."""
    texts = [edited(" ".join(f"w{k}" for k in range(150)), 1 + seed % 12, seed) for seed in range(90)]
    texts += [" ".join(f"c{k}" for k in range(at, at + 100)) for at in range(0, 120, 6)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_tables_too_large_for_every_task_give_the_same_components(spark, monkeypatch):
    for module in (session, graph, superminhash):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(session, "join_hint", lambda df, most=0: "merge")
    components = check(crowded(spark))
    assert len({components[d] for d in range(90, 110)}) == 1


def test_few_links_are_followed_without_a_file_for_each_partition_in_each_step(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(2000) if k % 100 != 99], "a long, b long").repartition(4)
    folder = Path(work_root(spark).removeprefix("file://")) / "factsift/settled"
    files = lambda: sum(1 for _ in folder.rglob("part-*.parquet"))
    held = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        before = files()
        found = {r.node: r.root for r in graph.components(links, 2000).collect()}
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)
    assert found == {k: k - k % 100 for k in range(2000)}
    assert files() - before < 400


def test_parities_differ_in_no_more_bins_than_sets_in_shingles():
    pick = np.random.default_rng(3)
    for common, own in ((0, 1), (200, 30), (5000, 900), (40, 0)):
        pool = pick.integers(0, 1 << 63, common + 2 * own).astype(np.uint64)
        a, b = pool[: common + own], np.concatenate([pool[:common], pool[common + own :]])
        left, right = superminhash.parities(np.concatenate([a, b]), np.repeat([0, 1], common + own), 2)
        apart = sum(int(x).bit_count() for x in (left ^ right).view(np.uint64))
        assert min(own, 200) <= apart <= 2 * own


def test_rows_without_doc_id_join_their_group(spark):
    text = prose(11, 80)
    docs = spark.createDataFrame([(None, text), (4, text), (4, prose(12, 80)), (None, None)], "doc_id long, text string")
    found = superminhash.near_duplicates(docs)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found.collect()) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert superminhash.near_duplicates(docs.withColumn("node", F.lit("x")).withColumn("digest", F.lit(1))).count() == 4


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_signatures_estimate_the_share_with_less_spread_than_independent_hashes(size):
    pick = np.random.default_rng(size)
    shares = []
    for _ in range(150):
        pool = pick.integers(0, 1 << 63, size * 5 // 3).astype(np.uint64)
        a, b = pool[:size], pool[-size:]
        left, right = superminhash.signatures(np.concatenate([a, b]), np.repeat([0, 1], size), 2)
        shares.append(np.mean(left == right))
    true = (2 * size - len(pool)) / len(pool)
    spread = (true * (1 - true) / 96) ** 0.5
    assert abs(np.mean(shares) - true) < 4 * spread / 150**0.5
    assert np.std(shares) < 1.1 * spread * (0.8 if size < 96 else 1)
