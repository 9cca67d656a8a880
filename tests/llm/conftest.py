"""Small documents for the training-data operators, with every odd case the operators define."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

#: Text made up for these tests.
WORDS = "river stone amber lantern quiet meadow copper signal harbour winter orchard candle marble thunder violet saddle".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", ","]) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = prose(1, 4000)
    return [
        None, "", "   \n\t ", "one", "two words", "Same  text\there", "Same text here", "Same text here ", "é ß 漢字 🙂 naïve",
        long, long, long + " end", prose(2, 60), prose(2, 60) + prose(3, 40), prose(3, 40), "a" * 3000, "a" * 3000 + "b",
        prose(4, 200), prose(4, 200).replace("river", "brook", 1), "x <|endoftext|> y", "\x00 null byte \x1f",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """doc_id, text, source and columns whose names the operators use inside."""
    sources = ["b", "a", None, "é", ""]
    rows = [(i * 3 % 23, t, sources[i % 5], "en", i, "size", 1.5) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, digest string, size double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs: DataFrame) -> DataFrame:
    return odd_docs.limit(0)
