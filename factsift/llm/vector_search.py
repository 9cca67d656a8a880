"""Exact top-k search by inner product, with MaxScore pruning.

Every dimension is treated as a term, and its column of values as the term's
postings. Vectors are dealt into shards; queries visit every shard in blocks. In a
shard, the bounds of each term's contribution split a query's terms in two: the
non-essential ones, which together can't lift a vector into the top k, and the
essential ones. Only essential postings are traversed for all vectors; the other
terms are added while a vector can still compete. The shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from factsift.session import read_table

SHARD, QUERIES = 8192, 1024


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors that are null or hold a null, NaN or infinity are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns, short ones filled up with zeros."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width))
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def best_matches(query: np.ndarray, postings: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all vectors that may be among the ``k`` best of a shard."""
    most, least = np.maximum(query * highest, query * lowest), np.minimum(query * highest, query * lowest)
    terms = np.argsort(least - most, kind="stable")  # the widest range first
    seeds = query @ postings[:, : 16 * k]
    bar = np.partition(seeds, -k)[-k] if len(seeds) >= k else -np.inf
    rest = np.concatenate([np.cumsum(most[terms][::-1])[::-1], [0]])  # most that terms from here on add
    # Essential: the fewest terms without which no vector reaches the bar.
    reach = np.concatenate([[0], np.cumsum(least[terms])]) + rest
    essential = max(int(np.argmax(reach < bar)) if (reach < bar).any() else len(terms), 1)
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    alive = np.flatnonzero(scores + rest[essential] >= bar)
    scores = scores[alive]
    for at in range(essential, len(terms), 8):
        step = terms[at : at + 8]
        scores += query[step] @ postings[np.ix_(step, alive)]
        competes = scores + rest[min(at + 8, len(terms))] >= bar
        alive, scores = alive[competes], scores[competes]
    return alive, scores


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if len(vectors) and len(queries):
        width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy())) for t in (vectors, queries))
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        postings, wanted = _matrix(vectors["vector"], width), _matrix(queries["vector"], width).T
        highest, lowest = postings.max(axis=1), postings.min(axis=1)
        ordered = np.sort(ids)
        copies = np.searchsorted(ordered, asked, "right") - np.searchsorted(ordered, asked)
        for query_id, query, own_rows in zip(asked.tolist(), wanted, copies.tolist()):
            at, scores = best_matches(query, postings, highest, lowest, k + own_rows)  # the query's own rows go afterwards
            own = ids[at] != query_id
            at, scores = ids[at][own], scores[own]
            order = np.lexsort((at, -scores))[:k]
            found += [(query_id, int(v), int(s)) for v, s in zip(at[order], scores[order])]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector (whole numbers, with sums under 2**53);
    a query is never its own match. Ties go to the smaller vec_id. Vectors of
    different lengths count as filled up with zeros; rows without vec_id are left out.
    """
    vectors, queries = vectors.where("vec_id is not null"), queries.where("vec_id is not null").distinct()
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, SHARD), (queries, QUERIES)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("vec_id", "vector", deal(shards).alias("shard"), numbers(blocks).alias("block"))
    right = queries.select(F.col("vec_id").alias("query_id"), "vector", deal(blocks).alias("block"), numbers(shards).alias("shard"))
    pairs = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    found = pairs.applyInArrow(lambda left, right: _search(left, right, k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all others, of every vector whose id is divisible by 50."""
    vectors = quantised(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


#: The same matches in plain SQL, by scoring every pair.
NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
  FROM v q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""
