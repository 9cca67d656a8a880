"""Toxicity scores from a linear classifier over character n-grams.

Which n-grams a text has, not how often, is what counts. Each is scaled by
its naive Bayes log-count ratio, the logarithm of how much more common it is in toxic
texts than in others, and a logistic regression weighs the scaled features. The
n-grams that tell the two apart most surely are kept, however few the examples.
Less sure ones are scaled down, which makes their weights dearer to the regression's
penalty, so that chance n-grams of long clean texts add up to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from factsift.llm.common import LETTERS, fold, ngram_buckets, sampled, text_blocks
from factsift.session import read_table, settle

SIZE, BITS = 5, 22
LEARN_FROM, FEATURES = 20_000, 4096
SURE, PENALTY = 4, 0.3
FOLDS, HELD_OUT = 5, 0


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of the n-grams in ``buckets``, and the score of a text with none of them before the logistic function."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float


def _present(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct n-grams, or those that are ``wanted``: (row, bucket)."""
    found = [np.zeros(0, np.int64)]
    for rows, _, data, offsets in text_blocks(column, SIZE - 1):
        bucket, piece = ngram_buckets(LETTERS[data], offsets, SIZE, BITS)
        if wanted is not None:
            keep = np.flatnonzero(wanted[bucket])
            bucket, piece = bucket[keep], piece[keep]
        found.append(np.unique(rows[piece] << BITS | bucket))
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each n-gram occurs."""
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        toxic = batch.column(1).to_numpy().astype(np.int64)
        row, bucket = _present(batch.column(0))
        for side in (0, 1):
            counts[side] += np.bincount(bucket[toxic[row] == side], minlength=1 << BITS).astype(np.int32)
    full = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(full), *(pa.array(c[full].astype(np.int64)) for c in counts)], ["bucket", "clean", "toxic"])


def _examples(batches: Iterator[pa.RecordBatch], buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of ``buckets`` each text has."""
    wanted = np.zeros(1 << BITS, bool)
    wanted[buckets] = True
    for batch in batches:
        row, bucket = _present(batch.column(0), wanted)
        ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(buckets, bucket)))
        yield pa.record_batch([batch.column(1), found], ["toxic", "features"])


def _regression(row: np.ndarray, feature: np.ndarray, worth: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on features of the given ``worth``: weights and intercept, by accelerated descent."""
    weights, base = np.zeros(len(worth)), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    value = worth[feature]
    rate = 4 / (1 + np.bincount(row, value**2, len(toxic)).max(initial=0))
    rate = max(rate, 1e-3)
    speed = np.zeros(len(worth))
    slopes = np.full(len(worth), 1e-8)
    for _ in range(400):
        margin = base + np.bincount(row, weights[feature] * value, len(toxic))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.bincount(feature, error[row] * value, len(worth)) / len(toxic) + PENALTY / len(toxic) * weights
        slopes += slope**2
        speed = 0.9 * speed + slope / np.sqrt(slopes)
        weights -= 0.05 * speed
        base -= float(error.mean())
    return weights * worth, base


def learn(examples: DataFrame, most: int = LEARN_FROM, features: int = FEATURES) -> ToxicityModel:
    """Learn from text and toxic (0 or 1) of about ``most`` rows of ``examples``, chosen by a hash of doc_id.

    Rows with a null toxic teach nothing. Without examples of both kinds nothing tells texts apart, so all score next to 0.
    """
    known = settle(examples.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int")))
    counts = known.mapInArrow(_frequencies, "bucket long, clean long, toxic long").groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    texts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    surety = F.abs(F.col("ratio")) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.withColumn("ratio", ratio).withColumn("surety", surety)
    best = best.orderBy(F.desc("surety"), "bucket").limit(features).toPandas().sort_values("bucket")
    buckets = best["bucket"].to_numpy()
    rows = known.mapInArrow(partial(_examples, buckets=buckets), "toxic int, features array<bigint>").toArrow()
    lists = rows["features"].combine_chunks()
    row = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    worth = (best["ratio"] * (best["surety"] / SURE).clip(upper=1) ** 4).to_numpy()
    weights, base = _regression(row, lists.flatten().to_numpy(), worth, rows["toxic"].to_numpy())
    return ToxicityModel(buckets, weights, base)


def _scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    wanted = np.zeros(1 << BITS, bool)
    wanted[model.buckets] = True
    row, bucket = _present(column, wanted)
    margin = model.base + np.bincount(row, model.weights[np.searchsorted(model.buckets, bucket)], len(column))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model))], ["doc_id", "score"])


def _below(batches: Iterator[pa.RecordBatch], model: ToxicityModel, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_scores(batch.column("text"), model) < limit))


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """How likely each row of ``docs`` is toxic, from 0 to 1: doc_id, score.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_score, model=model), f"doc_id {kind}, score double")


def held_out(key: Column) -> Column:
    return fold(key, FOLDS) == HELD_OUT


def labelled(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> DataFrame:
    """Texts with their labels: about ``most`` of the labelled documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(sampled(known, "doc_id", most)), "doc_id")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more.

    Each row is judged by its own text, whatever its doc_id; a null text counts as empty.
    """
    model = learn(labelled(docs, labels))
    return docs.mapInArrow(partial(_below, model=model, limit=limit), docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(labelled(docs, read_table(spark, tables_dir, "labels")))
    held = held_out(F.col("doc_id")).alias("held_out")
    return toxicity(docs, model).select("doc_id", held, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
