"""Building an inverted index out of country records or any text table.

Documents become long-form ``(doc_id, field, value)`` rows. Each value is
tokenised and inverted where it is read: its sorted tokens with
their positions are cut into one run per term. Postings therefore need no
aggregation, whatever the size of a document or the frequency of a term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from factsift.functions.tokens import bm25_term, tokens
from factsift.operators.index_tables import POSTINGS_SCHEMA

# Stored fields of a country document, in order.
SEARCH_FIELDS = [
    "country_name", "name", "capital", "population", "area", "gdp", "currency", "languages", "content",
]

# Blocks that a term's postings fall into by weight, at most.
LEVELS = 64

# Documents that are inverted together.
DOCUMENTS = 1000

# Fields whose values are numbers.
NUMBER_FIELDS = ["population", "area", "gdp"]


def number_text(x: Column) -> Column:
    """A number as plain decimal text: rounded to 6 places, no exponent, no
    grouping, no trailing fractional zeros or point (900.0 gives "900")."""
    fixed = F.format_string("%.6f", x)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNotNull(), trimmed)


def _field_values(records: DataFrame) -> DataFrame:
    langs = F.nullif(F.array_join(F.col("languages"), ", "), F.lit(""))
    numbers = {f: number_text(F.col(f)) for f in NUMBER_FIELDS}
    parts = [F.col("name"), F.col("capital"), numbers["population"], numbers["area"], numbers["gdp"],
             F.col("currency"), langs]
    content = F.nullif(F.concat_ws(" ", *[F.nullif(p, F.lit("")) for p in parts]), F.lit(""))
    return records.select(
        F.col("page_id").alias("doc_id"),
        F.col("title").alias("country_name"),
        "name",
        "capital",
        numbers["population"].alias("population"),
        numbers["area"].alias("area"),
        numbers["gdp"].alias("gdp"),
        "currency",
        langs.alias("languages"),
        content.alias("content"),
    )


def add_content(records: DataFrame) -> DataFrame:
    """The default search field: all attribute values in record order, title excluded."""
    return _field_values(records).where(F.col("content").isNotNull()).select("doc_id", "content")


def to_search_docs(records: DataFrame) -> DataFrame:
    """Long-form stored fields: one row per (doc_id, field) with a non-empty value."""
    wide = _field_values(records)
    long = wide.select(
        "doc_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in SEARCH_FIELDS])).alias("kv"),
    ).select("doc_id", "kv.field", "kv.value")
    return long.where(F.col("value").isNotNull() & (F.length("value") > 0))


def text_docs(docs: DataFrame, id_col: str, text_col: str, field: str = "content") -> DataFrame:
    """Any table with an id and a text column as one-field search documents."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.lit(field).alias("field"), F.col(text_col).alias("value")
    ).where(F.col("value").isNotNull())


def tokenize(search_docs: DataFrame) -> DataFrame:
    """One row per token: ``doc_id``, ``field``, 0-based ``pos`` and ``term``."""
    return search_docs.select(
        "doc_id", "field", F.posexplode(tokens(F.col("value"))).alias("pos", "term")
    ).select("doc_id", "field", F.col("pos").cast("int").alias("pos"), "term")


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of each batch of doc_id, field and tokens."""
    for batch in batches:
        for part in (batch.slice(at, DOCUMENTS) for at in range(0, batch.num_rows, DOCUMENTS)):
            sizes = part.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            words = part.column(2).flatten().dictionary_encode()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            key = owner * max(len(words.dictionary), 1) + words.indices.to_numpy()
            order = np.argsort(key, kind="stable")  # positions stay in order
            ordered = key[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(key)])
            ends = np.append(first, len(key)).astype(np.int32)
            position = (np.arange(len(key)) - (np.cumsum(sizes) - sizes)[owner]).astype(np.int32)
            rows = owner[order[first]]
            yield pa.record_batch(
                [
                    part.column(1).take(pa.array(rows)), words.dictionary.take(words.indices.take(pa.array(order[first]))),
                    part.column(0).take(pa.array(rows)), pa.array(np.diff(ends)), pa.array(sizes[rows].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(position[order])),
                ],
                ["field", "term", "doc_id", "tf", "dl", "positions"],
            )


def build_postings(search_docs: DataFrame) -> DataFrame:
    """Invert documents into postings: tf, field length and sorted positions.

    All tokens of a (document, field) value are in one row, so a batch of rows is
    inverted by itself: its tokens are sorted by document and term, and each run of
    equal ones becomes one posting. No aggregation or
    shuffle is needed, whatever the size of a document or the frequency of
    a term; the output is partitioned like the input.
    """
    return search_docs.select("doc_id", "field", tokens(F.col("value")).alias("tokens")).mapInArrow(_inverted, POSTINGS_SCHEMA)


def with_levels(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Postings with ``weight``, their BM25 score before idf, and ``level``, the block of similar weights.

    ``stats`` has one row per field, so it is broadcast.
    """
    weight = bm25_term(F.lit(1.0), F.col("tf"), F.col("dl"), F.col("avgdl"))
    weighed = postings.join(F.broadcast(stats.select("field", "avgdl")), "field").withColumn("weight", weight).drop("avgdl")
    return weighed.withColumn("level", F.floor(F.col("weight") * LEVELS).cast("int"))


def score_bounds(levelled: DataFrame) -> DataFrame:
    """Per term and level: postings and the least and most weight among them."""
    return levelled.groupBy("field", "term", "level").agg(
        F.count(F.lit(1)).alias("n"), F.min("weight").alias("least"), F.max("weight").alias("most")
    )


def term_stats(postings: DataFrame) -> DataFrame:
    """Document frequency per (field, term)."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def field_stats(postings: DataFrame) -> DataFrame:
    """Per field: documents with at least one token and their mean length.

    Each (document, field) has exactly one posting whose first position is 0,
    so those rows give one length per document without a distinct count.
    """
    firsts = postings.where(F.col("positions")[0] == 0)
    return firsts.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(F.col("dl").cast("double")).alias("avgdl")
    )


def index_statistics(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``terms`` and ``field_stats`` of a postings table."""
    return term_stats(postings), field_stats(postings)


def vocabulary_size_estimate(tokens_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per field with HyperLogLog++ (relative sd ``rsd``)."""
    return tokens_df.groupBy("field").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est")
    )


def frequent_terms(terms: DataFrame, k: int = 100) -> DataFrame:
    """Per field, the ``k`` terms with the highest df, ties to the lower term."""
    from pyspark.sql import Window

    w = Window.partitionBy("field").orderBy(F.desc("df"), F.asc("term"))
    return terms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "field", "term", "df", F.col("rank").cast("int").alias("rank")
    )


# DuckDB statement stating the postings of the prose-document index.
DOCUMENT_POSTINGS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+(?:[.''][\p{L}\p{M}\p{N}_]+)*') AS toks
           FROM documents WHERE text IS NOT NULL),
x AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term, unnest(range(len(toks))) AS pos
      FROM t WHERE len(toks) > 0)
SELECT 'content' AS field, term, doc_id, CAST(count(*) AS INTEGER) AS tf, CAST(dl AS INTEGER) AS dl,
       list(CAST(pos AS INTEGER) ORDER BY pos) AS positions
FROM x GROUP BY term, doc_id, dl
"""
