"""Two tokenizers aligned, against a plain walk over their tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factsift.llm import token_alignment
from factsift.session import read_table


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()

    def tokens(text):
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            raw = bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()
            right.append((i, raw))
        same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (left, right))
        return (left, right) if text and same else ([], [])

    return tokens


def plain_alignment(left, right):
    """Groups, and the linked pairs of ids."""
    spans = []
    for side in (left, right):
        at, out = 0, []
        for i, data in side:
            out.append((i, at, at + len(data)))
            at += len(data)
        spans.append(out)
    links, i, j = [], 0, 0
    groups, group = [], ([], [])
    while i < len(spans[0]) and j < len(spans[1]):
        (a, _, a_end), (b, _, b_end) = spans[0][i], spans[1][j]
        links.append((a, b))
        if a_end <= b_end:
            group[0].append(a)
            i += 1
        if b_end <= a_end:
            group[1].append(b)
            j += 1
        if a_end == b_end:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
    return groups, links


def check(docs, tokens, frequent=token_alignment.FREQUENT):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    plain = {d: (*tokens(t), *plain_alignment(*tokens(t))) for d, t in texts.items()}
    counts = Counter(pair for *_, links in plain.values() for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = {
        d: (len(left), len(right), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if left else "")
        for d, (left, right, groups, links) in plain.items()
    }
    found = token_alignment.link_support(docs, os.environ["TOKENIZER_DIR"], frequent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_alignment_matches_a_plain_walk(spark, odd_docs, no_docs, data_dir, tokenizers):
    texts = ["▁ own mark", "﻿bom", " a  ", "tabs\t\tand\n\n\nlines", "naïve café 漢字 🙂🙂", "<s> <0x41> <unk>", "12345 67,890.12", "x" * 5000]
    more = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    for frequent in (token_alignment.FREQUENT, 40, 0):
        check(docs, tokenizers, frequent)
    check(read_table(spark, f"{data_dir}/sf0.001", "documents"), tokenizers)
    assert token_alignment.link_support(no_docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_repeated_rows_count_each_and_very_long_texts_pass(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (None, " " * 1_500_000, 6)], "doc_id long, text string, pairs int")
    found = token_alignment.link_support(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found if r.doc_id) == [(1, 2, 4), (1, 2, 4)]
    assert [r.n_a > 1_000_000 and r.n_groups > 0 for r in found if r.doc_id is None] == [True]


@pytest.mark.parametrize("work", [1, 2, 3, 17, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(work):
    pick = np.random.default_rng(work)
    for _ in range(60):
        size = int(pick.integers(1, 120))
        a, b = (np.append(np.flatnonzero(pick.random(size - 1) < share) + 1, size) for share in pick.random(2))
        whole = token_alignment.overlaps(a, b, 10_000)
        for mine, other in zip(token_alignment.overlaps(a, b, work), whole):
            assert mine.tolist() == other.tolist()
        starts = [np.append(0, ends[:-1]) for ends in (a, b)]
        expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        assert list(zip(whole[0].tolist(), whole[1].tolist())) == expected
        steps = np.diff(np.array(token_alignment.cuts(a, b, work)).sum(axis=1))
        assert steps.max() <= work + 1
