"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are folded to lower-case letters and spaces. Every n-gram falls into one
of ``2**BITS`` buckets; a language's score is the sum of the log-probabilities
of a text's buckets. The matrix of these is small and goes to every task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from factsift.llm.common import LETTERS, fold, ngram_buckets, sampled, text_blocks
from factsift.session import read_table

SIZE, BITS, LEARN_FROM = 3, 14, 20_000
FOLDS, HELD_OUT = 4, 2


@dataclass(frozen=True)
class LanguageModel:
    """``logs[language, bucket]`` and the log-probability of each language."""

    languages: list[str]
    logs: np.ndarray
    prior: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each language and bucket; bucket -1 counts texts."""
    totals = defaultdict(lambda: np.zeros(1 << BITS, np.int64))
    texts: dict[str, int] = defaultdict(int)
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in langs:
            texts[lang] += 1
        for rows, _, data, offsets in text_blocks(batch.column(0), SIZE - 1):
            bucket, piece = ngram_buckets(LETTERS[data], offsets, SIZE, BITS)
            of = langs[rows]
            for lang in set(of):
                totals[lang] += np.bincount(bucket[(of == lang)[piece]], minlength=1 << BITS)
    for lang, count in texts.items():
        full = np.flatnonzero(totals[lang])
        numbers = np.concatenate([[-1], full]), np.concatenate([[count], totals[lang][full]])
        yield pa.record_batch([pa.array([lang] * (len(full) + 1)), *map(pa.array, numbers)], ["lang", "bucket", "n"])


def learn(examples: DataFrame, most: int = LEARN_FROM) -> LanguageModel:
    """Learn from text and lang of ``examples``: of about ``most`` rows, chosen by a hash of doc_id.

    Rows with a null text or lang teach nothing. Without any examples the model knows no language.
    """
    known = sampled(examples.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), "doc_id", most)
    counts = known.select("text", "lang").mapInArrow(_counts, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), (1 << BITS) + 1))
    table[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["n"]  # bucket -1 is the last column
    grams, texts = table[:, :-1] + 0.5, table[:, -1]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), np.log(texts / max(texts.sum(), 1)))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = pa.array(["und", *model.languages])
    for batch in batches:
        scores = np.tile(model.prior, (len(batch), 1))
        for rows, _, data, offsets in text_blocks(batch.column(1), SIZE - 1):
            bucket, piece = ngram_buckets(LETTERS[data], offsets, SIZE, BITS)
            for k, logs in enumerate(model.logs):
                np.add.at(scores[:, k], rows, np.bincount(piece, logs[bucket], len(rows)))
        sure = np.exp(scores - scores.max(axis=1, keepdims=True))
        sure = sure.max(axis=1) / sure.sum(axis=1)
        written = batch.column(2).to_numpy(zero_copy_only=False)
        best = np.where(written, scores.argmax(axis=1) + 1, 0)
        yield pa.record_batch(
            [batch.column(0), names.take(pa.array(best)), pa.array(np.where(written, sure, 0.0))], ["doc_id", "lang_pred", "score"]
        )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of each row of ``docs`` and its probability: doc_id, lang_pred, score.

    ``docs`` needs doc_id and text; other columns are ignored. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the model knows no language.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", written.alias("written")).mapInArrow(
        partial(_predict, model=model), f"doc_id {kind}, lang_pred string, score double"
    )


def held_out(key: Column) -> Column:
    return fold(key, FOLDS) == HELD_OUT


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
