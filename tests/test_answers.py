"""Answers to the prompt log against a plain-Python search over the same documents."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from factsift.functions.tokens import TOKEN
from factsift.operators import extraction as ex, grouping as gr, indexing as ix
from factsift.plans import common, indexing as pi, search as ps
from factsift.session import read_table
from factsift.sources import dump, tables


def plain_tokens(text):
    return regex.findall(TOKEN, "".join(c.lower() if len(c.lower()) == 1 else c.lower()[0] for c in text))


class PlainSearch:
    def __init__(self, search_docs):
        self.docs = defaultdict(dict)
        for r in search_docs.collect():
            self.docs[r.doc_id][r.field] = r.value
        self.words = {d: Counter(plain_tokens(v["content"])) for d, v in self.docs.items() if "content" in v}
        self.df = Counter(t for words in self.words.values() for t in words)
        self.mean = sum(sum(w.values()) for w in self.words.values()) / max(len(self.words), 1)

    def hits(self, text):
        """All matches as (doc_id, score), best first."""
        scores = defaultdict(float)
        for term, times in Counter(plain_tokens(text)).items():
            idf = math.log(1 + (len(self.words) - self.df[term] + 0.5) / (self.df[term] + 0.5))
            for d, words in self.words.items():
                if words[term]:
                    norm = 1.2 * (0.25 + 0.75 * sum(words.values()) / self.mean)
                    scores[d] += times * idf * words[term] / (words[term] + norm)
        return sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))

    def answers(self, requests):
        out = []
        for r in requests:
            for rank, (d, score) in enumerate(self.hits(r.text)[:150], 1):
                if self.docs[d].get(r.return_field):
                    out.append((r.request_id, rank, d, round(score, 5), self.docs[d][r.return_field]))
        return sorted(out)


def answered(df):
    return sorted((r.request_id, r.rank, r.doc_id, round(r.score, 5), r.answer) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_prompt_log_answers(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    requests = ps.request_parsing(spark, folder).collect()
    plain = PlainSearch(pi.to_search_docs(spark, folder))
    assert answered(ps.request_answering(spark, folder)) == plain.answers(requests)

    side = tables.current_version(spark, common.folder(spark, "request_answering", folder))
    shown = {r.request_id: r.n_hits for r in spark.read.parquet(f"{side}/hit_counts").collect()}
    counts = {r.request_id: (r.n_matches, r.n_hits) for r in ps.count_hits(spark, folder).collect()}
    found = {r.request_id: len(plain.hits(r.text)) for r in requests}
    assert shown == {k: min(n, 150) for k, n in found.items()}
    assert counts == {k: (n, min(n, 150)) for k, n in found.items()}
    rejected = {r.request_id for r in spark.read.parquet(f"{side}/quarantine").collect()}
    assert rejected == {r.request_id for r in common.parsed_requests(spark, folder).rejected.collect()}

    expected = sorted(
        (r.request_id, t, d, n, w[t]) for r in requests for t, n in Counter(plain_tokens(r.text)).items()
        for d, w in plain.words.items() if w[t]
    )
    assert sorted((r.request_id, r.term, r.doc_id, r.qtf, r.tf) for r in ps.match_terms(spark, folder).collect()) == expected
    stored = sorted(
        (r.request_id, d, field, rank, value) for r in requests for rank, (d, _) in enumerate(plain.hits(r.text)[:150], 1)
        for field, value in plain.docs[d].items()
    )
    assert sorted(map(tuple, ps.fetch_hits(spark, folder).collect())) == stored


def test_answers_from_dump_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = dump.parse_page_chunks(read_table(spark, folder, "dump_xml")).pages
    docs = ix.to_search_docs(gr.first_per_title(ex.extract_countries(dump.articles(pages))))
    plain = PlainSearch(docs)
    assert answered(ps.dump_to_answers(spark, folder)) == plain.answers(ps.request_parsing(spark, folder).collect())
    postings = {(r.doc_id, r.term, r.tf) for r in pi.records_folder_to_index(spark, folder).where("field = 'content'").collect()}
    assert postings == {(d, t, n) for d, words in plain.words.items() for t, n in words.items()} and postings


def test_language_search_finds_capitals(spark, data_dir):
    assert ps.capitals_by_language_search(spark, os.path.join(data_dir, "sf0.01")).count() > 0
