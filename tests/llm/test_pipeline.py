"""The corpus pipeline stage by stage: what each stage drops, and that the rest arrives whole."""

from __future__ import annotations

from collections import defaultdict
import re

from pyspark.sql import functions as F

import corpus_pipeline
from factsift.session import read_table, settle


def test_every_stage_takes_effect(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = read_table(spark, tables, "documents")
    columns = docs.columns
    toxic = {r.doc_id: r.toxic for r in read_table(spark, tables, "labels").collect()}
    # Made up for the test: a copy with other white space, one in capitals, and a row without text.
    chosen = docs.where(F.length("text") > 200).orderBy("doc_id").limit(3)
    spaced = chosen.withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.replace("text", F.lit(" "), F.lit(" \n"))})
    capitals = chosen.withColumns({"doc_id": F.col("doc_id") + 2 * 10**9, "text": F.translate("text", "abcdefgh", "ABCDEFGH")})
    empty = chosen.limit(1).withColumns({"doc_id": F.lit(3 * 10**9), "text": F.lit(None).cast("string")})
    docs = settle(docs.unionByName(spaced).unionByName(capitals).unionByName(empty))
    kept, texts = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, settle(stage(spark, docs, tables))
        if name != "pack_sequences":
            assert docs.columns == columns
            kept[name] = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
            texts[name] = {r.doc_id: r.text or "" for r in before.select("doc_id", "text").collect()}
            assert all(texts[name][d] == text for d, text in kept[name])  # no text is cut

    stayed = {d for d, _ in kept["drop_toxic"]}
    clean, rejected = ({d for d in texts["drop_toxic"] if toxic.get(d) == label} for label in (0, 1))
    assert len(clean - stayed) <= 0.02 * len(clean) and len(rejected - stayed) >= 0.7 * len(rejected)
    alike = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text)
    assert len(kept["drop_exact_copies"]) == len({alike(t) for _, t in kept["drop_toxic"]})
    near = [alike(t).lower() for _, t in kept["drop_near_copies"]]
    assert len(near) == len(set(near)) < len(kept["drop_exact_copies"])
    assert {d for d, _ in kept["mix_sources"]} <= {d for d, _ in kept["drop_near_copies"]}

    draws, sequences, sizes, total = defaultdict(int), defaultdict(list), {}, defaultdict(int)
    for d, _ in kept["mix_sources"]:
        draws[d] += 1
    for r in docs.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        sizes[r.doc_id] = r.doc_tokens
        total[r.doc_id] += r.length
    assert total == {d: n * sizes[d] for d, n in draws.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
