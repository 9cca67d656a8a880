"""The trie of conversation prefixes against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from factsift.llm import prefix_trie
from factsift.session import read_table


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = {node: [0, 0, 0] for node in members}  # children, leaves, saved
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        rows[node][1] = rows[node][1] or 1
        rows[node][2] += (len(members[node]) - 1) * words
        if node:
            rows[node[:-1]][0] += 1
            rows[node[:-1]][1] += rows[node][1]
            rows[node[:-1]][2] += rows[node][2]
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), *rows[node],
         hashlib.sha256(",".join(str(c) for c in ids if tuple(conversations[c]) == node).encode()).hexdigest())
        for node, ids in members.items()
    }


def check(turns, conv_ids=None, ranges=None):
    conversations: dict[int, list] = {r.conv_id: [] for r in conv_ids.collect()} if conv_ids else {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        if r.conv_id is not None:
            conversations.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, conv_ids, ranges).collect()]
    assert len(found) == len(set(found)) or len(conversations) == 0
    assert set(found) == plain_trie(conversations)


@pytest.mark.parametrize("ranges", [1, 2, 40])
def test_nodes_match_a_dictionary_of_prefixes(spark, ranges, monkeypatch):
    """Invented turns: few distinct texts, so that many conversations share beginnings or repeat as a whole."""
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    pick = random.Random(ranges)
    rows = [(None, 0, "user", "nobody's"), (500, None, None, None), (500, 1, "user", "after a null"), (501, None, "", "")]
    for conv_id in range(160):
        for turn in range(pick.randrange(6)):
            rows.append((conv_id, turn, pick.choice(["user", "tool"]), pick.choice(["a", "b c", "", "d  e\tf"]) if turn > 1 else "hello there"))
    rows += [(conv_id, turn, "user", f"same {turn}") for conv_id in range(600, 700) for turn in range(3)]
    rows += [(900, turn, "user", "again") for turn in range(300)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, node string, path int")
    check(turns.repartition(3), turns.select("conv_id").where("conv_id is not null").distinct().unionByName(spark.range(2000, 2020).toDF("conv_id")), ranges)
    check(turns.repartition(3), None, ranges)


def test_a_short_skeleton_keeps_results(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SKELETON", 8)
    rows = [(conv_id, turn, "user", f"turn {turn if turn < 5 else conv_id % 9}") for conv_id in range(90) for turn in range(7)]
    check(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), None, 8)


def test_given_conversations_and_none(spark, data_dir):
    turns = read_table(spark, f"{data_dir}/sf0.001", "conversations")
    check(turns)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
