"""Source mixtures and packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factsift.llm import mixing, packing
from factsift.session import read_table


def filled(sizes, weights, share=1.5, passes=2.0):
    """Share out words by weight, refilling as sources reach their limit."""
    left, target, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while left > 1e-6 and open_:
        total = sum(weights[i] for i in open_)
        step = min([left / total, *((passes * sizes[i] - target[i]) / weights[i] for i in open_)])
        for i in open_:
            target[i] += step * weights[i]
        left -= step * total
        open_ = {i for i in open_ if target[i] < passes * sizes[i] - 1e-9}
    return target


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1000, 5, 7, 0, 900, 20], [5], [0, 0], [1, 1, 100_000, 3]])
def test_targets_share_the_excess_by_weight(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    found = [r.target for r in mixing.source_targets(table).orderBy("source").collect()]
    assert found == pytest.approx(filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))]), abs=1e-3)


def test_mixture_meets_its_targets(spark, odd_docs, no_docs, data_dir):
    weights = mixing.label_weights(read_table(spark, f"{data_dir}/sf0.01", "labels"))
    for docs, quality in ((odd_docs, None), (read_table(spark, f"{data_dir}/sf0.01", "documents"), weights)):
        found = mixing.mixture(docs, quality).collect()
        taken, target = defaultdict(int), {}
        for r in found:
            assert 0 <= r.taken <= 2 * r.size
            taken[r.source] += r.taken
            target[r.source] = r.target
        assert len(found) == docs.count() and all(abs(taken[s] - t) <= 1 for s, t in target.items())
        assert sorted(map(str, found)) == sorted(map(str, mixing.mixture(docs.repartition(5), quality).collect()))
    assert mixing.mixture(no_docs).count() == 0


def test_documents_are_drawn_whole_and_as_often_as_taken(odd_docs):
    mix = mixing.mixture(odd_docs)
    drawn = mixing.draw(odd_docs, mix)
    assert drawn.columns == odd_docs.columns
    times = {r.doc_id: int(r.taken / r.size + 0.5) for r in mix.collect() if r.size}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert sorted((r.doc_id, r.text) for r in drawn.collect()) == sorted((d, texts[d]) for d, n in times.items() for _ in range(n))


def test_the_last_document_is_taken_whole_or_not_at_all(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "x y"), (2, "left out"), (3, "too far off")], "doc_id long, text string")
    mix = spark.createDataFrame([(1, 6, 4), (1, 2, 2), (2, 2, 0), (3, 3, 1)], "doc_id long, size long, taken long")
    assert sorted(r.text for r in mixing.draw(docs, mix).collect()) == ["a b c d e f", "x y"]


def test_better_documents_come_first_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    good = docs.where("doc_id % 4 < 2").select("doc_id", F.lit(4.0).alias("weight"))
    light = mixing.mixture(docs, good).where("source = '2'").groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(F.sum("taken").alias("n"))
    taken = {r.good: r.n for r in light.collect()}
    assert taken[True] > 1.05 * taken[False]


def check_packed(docs, length, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.environ["TOKENIZER_DIR"], length, window).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    source = {}
    for row in docs.collect():
        source[row.doc_id] = row.source
        ids = b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0])
        own = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids) // 4}
    assert not by_doc and sorted(by_sequence) == list(range(len(by_sequence)))
    for number, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == length or number == len(by_sequence) - 1
    return pieces, source


def test_packing_is_a_round_trip_and_keeps_the_mixture(spark, odd_docs, no_docs, data_dir):
    check_packed(odd_docs, 64, 2)
    pieces, source = check_packed(read_table(spark, f"{data_dir}/sf0.01", "documents"), 1024, 16)
    totals, windows = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces:
        totals[source[p.doc_id]] += p.length
        windows[p.sequence_id // 16][source[p.doc_id]] += p.length
    share = 1024 * 16 / sum(totals.values())
    for number in range(max(windows) - 1):
        for name, total in totals.items():
            assert abs(windows[number][name] - total * share) <= len(totals)
    assert packing.pack(no_docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_shares_of_many_small_queues():
    shares = packing.Shares([1] * 50 + [3000, 7] + [90] * 30, 16, 1)
    places = sorted((place + k) for queue, total in enumerate(shares.totals) for _, place, n in shares.runs(queue, 0, total) for k in range(n))
    assert places == list(range(shares.total))


def test_very_long_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b", "x"), (2, "short", "y")], "doc_id long, text string, source string")
    check_packed(docs, 1024, 4)


def test_checksums(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packed_documents(spark, f"{data_dir}/sf0.001").collect()}
    pieces = packing.pack(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sums == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}
