"""Mixing sources to target weights, by Efraimidis-Spirakis sampling.

The words of all sources are shared out by weight, up to a number of passes over
each source. A source first gives whole passes (epochs); what its target needs
beyond them comes from the documents with the smallest exponential keys. A key is
drawn from a hash of the document's id and scaled by its quality weight, so better
documents come first more often and reruns agree. Running totals tell where the
target is met; the document there gives only its first words. Totals are summed in two
steps, over slices of a source's key range and inside each slice, so no task
sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from factsift.llm.common import SPACES
from factsift.session import read_table, settle

WEIGHTS, SHARE, PASSES = (5, 2, 1), 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, passes: float = PASSES) -> DataFrame:
    """How many words each source should give: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources in code-point
    order, null last, take the ``weights`` in turn and share ``share`` times all words.
    No target exceeds ``passes`` times its source; the excess goes to the others by weight.
    """
    everywhere = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everywhere.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * passes)
    # A common level gives every source min(cap, level * weight). Sources fill up in the order of
    # cap / weight, so each prefix of them bounds the level from below, and the highest bound is it.
    order = everywhere.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everywhere) * share
    levels = capped.withColumn("bound", (budget - filled) / open_weight)
    level = F.max("bound").over(everywhere)
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, quality: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """What the mix takes of each row of ``docs``: doc_id, source, size, source_size, target, taken.

    ``docs`` needs doc_id, text and source; other columns are ignored. ``quality``
    (doc_id, weight) says how much likelier a document is to come first; weights
    count relative to the least good documents, which have 1, and so do documents
    without a weight. ``taken`` counts words, repeats included: the whole
    document once per pass, and part of it if the source's target ends there. A null
    source is a source of its own, texts without words give nothing, and rows that repeat
    a doc_id are sampled next to each other.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        best = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        rows, weight = rows.join(best, "doc_id", "left"), F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1.0))
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # exp(-key) for the key -ln(even) / weight: it lies between 0 and 1, and the largest come first.
    rows = settle(rows.select("doc_id", "source", "size", (1 - F.pow(even, 1 / weight)).alias("place")))
    slices = int(rows.count() ** 0.5) + 1
    rows = rows.withColumn("slice", F.floor(F.col("place") * slices))
    sums = settle(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", wanted - F.col("passes") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    starts = settle(starts.select("s.source", "slice", "start", "source_size", "target", "passes", "rest"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice"))
    extra = F.greatest(F.least(F.col("rest") - F.col("start") - F.col("inside"), "size"), F.lit(0))
    return placed.alias("d").join(starts.alias("s"), same).select(
        "doc_id", "d.source", "size", "source_size", "target", (F.col("passes") * F.col("size") + extra).alias("taken")
    )


def draw(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each time the mix takes it, always with its whole text.

    Where a source's target ends within a document, that is taken if at least half of it counts: whichever is nearer to
    the target. Rows that repeat a doc_id are drawn alike.
    """
    taken = mix.where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = taken.where(times > 0).select("doc_id", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    rows = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    return rows.select(*[F.col(f"d.`{c}`") for c in docs.columns])


def label_weights(labels: DataFrame) -> DataFrame:
    """Quality weights from labels: good documents weigh 4, unlabelled ones 1 as bad ones do."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 4.0).otherwise(1.0).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the standard mix takes of every document."""
    weights = label_weights(read_table(spark, tables_dir, "labels"))
    return mixture(read_table(spark, tables_dir, "documents"), weights).drop("source")
