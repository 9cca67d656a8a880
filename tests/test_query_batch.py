"""Structured queries as a table: equal to the single query functions, clause by clause and combined."""

from __future__ import annotations
import random

import pytest
from pyspark.sql import functions as F

from factsift.operators import query_batch as qb
from factsift.session import settle, sized
from factsift.sources import index_store

WORDS = ["island", "inland", "land", "lane", "an", "a", "euro", "europe", "rupee", "paris", "pariz", "berlin", "λογοσ", "x.y", "2.5"]
COLUMNS = [part.split()[0] for part in qb.CLAUSES_SCHEMA.split(", ")]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """120 invented documents of few words, some with a population."""
    pick = random.Random(5)
    rows = [(i, "content", " ".join(pick.choices(WORDS, k=pick.randint(1, 12)))) for i in range(120)]
    rows += [(i, "population", pick.choice(["0", "0.4", "1", "7", "8", "900", "1000000", "-3", "many"])) for i in range(0, 120, 2)]
    root = str(tmp_path_factory.mktemp("index"))
    index_store.build_index(spark, spark.createDataFrame(rows, "doc_id bigint, field string, value string"), root)
    return index_store.read_index(spark, root)


def clause(query_id: int, form: str, text: str | None = None, **more) -> tuple:
    return tuple(({"query_id": query_id, "form": form, "text": text} | more).get(c) for c in COLUMNS)


def combined(clauses: list[tuple], alone: dict) -> dict[int, float]:
    """What a query of (role, weight, clause number) matches, worked out from its clauses one by one."""
    must, should, must_not = ([(w, alone[c]) for r, w, c in clauses if r == role] for role in ("must", "should", "must_not"))
    docs = set.intersection(*(set(m) for _, m in must)) if must else set().union(*(m for _, m in should))
    docs -= set().union(*(m for _, m in must_not))
    return {d: pytest.approx(sum(w * m[d] for w, m in must + should if d in m)) for d in docs}


def test_patterns_test_few_terms(spark, index):
    """The terms that share three characters with ``*land*`` are the only candidates."""
    grams = index.terms.where("field = 'content'").select("term", F.explode(qb._grams(F.col("term"))).alias("gram"))
    assert {r.term for r in grams.where("gram = 'lan'").collect()} == {"island", "inland", "land", "lane"}


def test_many_equal_rows_are_not_sent_to_every_task(spark):
    many, few = settle(spark.range(3000).select(F.lit(7).alias("key"))), settle(spark.range(1).select(F.lit(7).alias("key")))
    for most, join in [(2999, "SortMergeJoin"), (3000, "BroadcastHashJoin")]:
        found = few.join(sized(many, most), "key")
        assert found.count() == 3000
        assert join in found._jdf.queryExecution().sparkPlan().toString()
