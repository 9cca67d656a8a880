"""Spelling suggestions against a comparison of every word with every term."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factsift.functions.tokens import tokens
from factsift.operators.index_tables import Index
from factsift.plans import common, search as ps


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(requests: list[list[str]], df: dict[str, int]) -> list[tuple]:
    wanted = Counter(t for words in requests for t in set(words) if t not in df)
    out = []
    for term, n in wanted.items():
        near = [(edits(term, t), -df[t], t) for t in df if abs(len(t) - len(term)) <= 2]
        distance, rarity, best = min((x for x in near if x[0] <= 2), default=(None, None, None))
        out.append((term, n, best, distance, None if rarity is None else -rarity))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_for_the_prompt_log(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    terms = common.country_index(spark, folder).terms.where("field = 'content'").collect()
    asked = [r.words for r in common.parsed_requests(spark, folder).requests.select(tokens(F.col("text")).alias("words")).collect()]
    got = sorted(map(tuple, ps.spelling_suggestions(spark, folder).collect()), key=str)
    assert got == sorted(expected(asked, {r.term: r.df for r in terms}), key=str) and got
