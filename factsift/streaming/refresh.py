"""Structured Streaming jobs that keep countries, the index and answers current.

The jobs read a table as a stream and apply each micro-batch with ``foreachBatch``:

* the refresh job finds the pages whose current revision changed (newest
  ``(rev_ts, rev_id)`` wins), extracts facts from them only, and records how
  the countries table and the index change with them;
* the answering job parses prompt lines and answers them against a fixed index.

All tables of the refresh are logs: a batch writes only rows that changed, marked
with its batch id, and readers put the current table together. Writes therefore
grow with the batch, not with the table.

Every micro-batch ends with one commit record that carries its batch id (see
``factsift.sources.tables``). A batch replayed after a restart finds its id
already committed and is skipped, and a batch that stopped half way left no
commit, so it is applied again in full: no loss and no double application.
The merge rule also makes late and redelivered events harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.operators import extraction as ex, feed as fd, grouping as gr, indexing as ix
from factsift.operators import requests as req, search as se
from factsift.operators.index_tables import POSTINGS_SCHEMA, SEARCH_DOCS_SCHEMA, Index
from factsift.session import job_folder, settle
from factsift.sources import tables

UPDATES_SCHEMA = (
    "rev_id bigint, page_id bigint, ns int, title string, action string, rev_ts timestamp, "
    "seen_at timestamp, parent_rev_id bigint, user_name string, user_ip string, minor boolean, "
    "comment string, text string, sha1 string"
)
REQUESTS_SCHEMA = "request_id bigint, session_id bigint, ts timestamp, line string"
ANSWERS_SCHEMA = "request_id bigint, rank int, doc_id bigint, score double, answer string"

# The logs of the refresh. ``state`` has the pages whose revision changed, ``replaced`` the
# documents whose earlier rows no longer count, and the statistics hold changes to be summed.
LOGS = {
    "state": "page_id bigint, rev_ts timestamp, rev_id bigint, batch bigint",
    "countries": f"{ex.COUNTRIES_SCHEMA}, batch bigint",
    "replaced": "doc_id bigint, batch bigint",
    "search_docs": f"{SEARCH_DOCS_SCHEMA}, batch bigint",
    "postings": f"{POSTINGS_SCHEMA}, batch bigint",
    "terms": "field string, term string, df bigint",
    "field_stats": "field string, n_docs bigint, n_tokens bigint",
}
FOLDED = "folded"  # notes a version that doesn't need the ones before it


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The Parquet table ``name`` as a stream, whether it is one file or a folder of them.

    Spark streams folders and patterns but no single file, so the name is given as a pattern.
    """
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")


def _applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    last = tables.latest_commit(spark, root)
    return last is not None and last.batch_id is not None and batch_id <= last.batch_id


# ---------------------------------------------------------------- refresh


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    versions = tables.committed_versions(spark, root, FOLDED)
    return {name: spark.read.schema(schema).parquet(*[f"{v}/{name}" for v in versions]) for name, schema in LOGS.items()}


def _current_state(logs: dict[str, DataFrame]) -> DataFrame:
    """Newest revision of each page; later batches only ever hold newer ones."""
    newest = logs["state"].groupBy("page_id").agg(F.max(F.struct("batch", "rev_ts", "rev_id")).alias("s"))
    return newest.select("page_id", "s.rev_ts", "s.rev_id", "s.batch")


def _current_countries(logs: dict[str, DataFrame]) -> DataFrame:
    """A record counts if it comes from the last batch that changed its page."""
    last = logs["state"].groupBy("page_id").agg(F.max("batch").alias("batch"))
    return logs["countries"].join(last, ["page_id", "batch"], "left_semi").select(logs["countries"].columns)


def _current_rows(logs: dict[str, DataFrame], name: str) -> DataFrame:
    """Documents or postings, without those of documents that a later batch replaced."""
    last = logs["replaced"].groupBy("doc_id").agg(F.max("batch").alias("last"))
    return logs[name].join(last, "doc_id").where("batch = last").select(logs[name].columns)


def _current_statistics(logs: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Terms and field statistics, from the sums of their changes."""
    terms = logs["terms"].groupBy("field", "term").agg(F.sum("df").alias("df")).where("df > 0")
    fields = logs["field_stats"].groupBy("field").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return terms, fields.where("n_docs > 0")


def initialise_refresh(spark: SparkSession, root: str, dump_pages: DataFrame) -> None:
    """Start state, countries and index from the dump unless already started."""
    if tables.latest_commit(spark, root) is None:
        pages = fd.dump_revisions(dump_pages)
        countries = ex.extract_countries(pages.select("page_id", "title", "text"), spread_input=False)
        nothing = spark.createDataFrame([], ex.COUNTRIES_SCHEMA)
        countries = settle(countries)
        _commit_changes(spark, root, -1, pages, countries, nothing, countries, FOLDED)


def apply_revision_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of revision events to state, countries and index.

    Of the tables so far only the rows of pages and titles that the batch touches are used.
    """
    if _applied(spark, root, batch_id):
        return
    logs = _logs(spark, root)
    events = settle(fd.newest_revision(batch.select("page_id", "title", "rev_id", "rev_ts", "text", "action")))
    known = logs["state"].join(events, "page_id", "left_semi").groupBy("page_id").agg(F.max(F.struct("rev_ts", "rev_id")).alias("known"))
    newer = F.col("known").isNull() | (F.struct("rev_ts", "rev_id") > F.col("known"))
    changed = settle(events.join(known, "page_id", "left").where(newer).drop("known"))
    fresh = settle(ex.extract_countries(changed.where("action <> 'delete'").select("page_id", "title", "text")))

    # A title's document is its record with the lowest page id, so all records of the titles
    # that changed pages have or had are looked at, and no others.
    countries = _current_countries(logs).drop("batch")
    titles = countries.join(changed, "page_id", "left_semi").select("title").unionByName(fresh.select("title"))
    before = settle(countries.join(settle(titles.distinct()), "title", "left_semi"))
    after = before.join(changed, "page_id", "left_anti").unionByName(fresh)
    _commit_changes(spark, root, batch_id, changed, fresh, before, after)


def _commit_changes(spark: SparkSession, root: str, batch_id: int, pages: DataFrame, fresh: DataFrame,
                    before: DataFrame, after: DataFrame, note: str | None = None) -> None:
    """Log changed ``pages``, their ``fresh`` records, and the documents of all records ``before`` and ``after``."""
    old, new = gr.first_per_title(before), gr.first_per_title(after)
    documents = settle(ix.to_search_docs(new))
    added, removed = settle(ix.build_postings(documents)), settle(ix.build_postings(ix.to_search_docs(old)))
    replaced = old.select("page_id").unionByName(new.select("page_id")).distinct()
    signed = added.select("field", "term", "dl", "positions", F.lit(1).alias("sign")).unionByName(
        removed.select("field", "term", "dl", "positions", F.lit(-1).alias("sign"))
    )
    firsts = signed.where(F.get("positions", F.lit(0)) == 0)  # one posting per document and field
    changes = {
        "state": pages.select("page_id", "rev_ts", "rev_id"),
        "countries": fresh,
        "replaced": replaced.withColumnRenamed("page_id", "doc_id"),
        "search_docs": documents,
        "postings": added,
    }
    marked = {name: df.withColumn("batch", F.lit(batch_id).cast("bigint")) for name, df in changes.items()}
    statistics = {
        "terms": signed.groupBy("field", "term").agg(F.sum("sign").alias("df")).where("df <> 0"),
        "field_stats": firsts.groupBy("field").agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("dl")).alias("n_tokens")),
    }
    tables.commit_tables(spark, root, marked | statistics, batch_id, note)


def fold_refresh(spark: SparkSession, root: str) -> None:
    """Write the current tables as one version, so that readers have no changes to put together.

    Maintenance, to run between streams: it costs as much as the tables. The content stays the same.
    """
    logs = _logs(spark, root)
    terms, fields = _current_statistics(logs)
    folded = {
        "state": _current_state(logs),
        "countries": _current_countries(logs),
        "replaced": logs["replaced"].groupBy("doc_id").agg(F.max("batch").alias("batch")),
        "search_docs": _current_rows(logs, "search_docs"),
        "postings": _current_rows(logs, "postings"),
        "terms": terms,
        "field_stats": fields,
    }
    tables.commit_tables(spark, root, folded, tables.latest_commit(spark, root).batch_id, FOLDED)


def run_refresh(spark: SparkSession, root: str, dump_pages: DataFrame, updates: DataFrame) -> None:
    """Run the refresh over every file available now, then stop.

    ``updates`` is a streaming DataFrame of revision events; progress is
    checkpointed under ``root`` so a rerun continues where the last one ended.
    """
    initialise_refresh(spark, root, dump_pages)
    query = (
        updates.writeStream.foreachBatch(lambda df, batch_id: apply_revision_batch(spark, root, df, batch_id))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refreshed_countries(spark: SparkSession, root: str) -> DataFrame:
    return _current_countries(_logs(spark, root)).drop("batch")


def refreshed_index(spark: SparkSession, root: str) -> Index:
    """The index as of the last batch, ready for searches."""
    logs = _logs(spark, root)
    terms, fields = _current_statistics(logs)
    return Index(
        _current_rows(logs, "search_docs").drop("batch"),
        _current_rows(logs, "postings").drop("batch"),
        terms,
        fields.select("field", "n_docs", (F.col("n_tokens") / F.col("n_docs")).alias("avgdl")),
    )


# ---------------------------------------------------------------- answering


def answer_batch(spark: SparkSession, root: str, index: Index, flags: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Answer the prompt lines of one micro-batch.

    Each batch writes its own folder (quarantine, hit counts, answers) and commits
    it with its batch id; the answers table is the union of the committed folders.
    """
    if _applied(spark, root, batch_id):
        return
    parsed = req.split_parsed(settle(req.parse_requests(batch, flags).lines))
    keyed = se.keyed_requests(parsed.requests)
    best = se.best_documents(index, keyed)
    answers = se.drop_empty_answers(se.stored_answers(index, keyed, best))
    tables.commit_tables(
        spark, root, {"quarantine": parsed.rejected, "hit_counts": se.shown_hits(keyed, best), "answers": answers}, batch_id
    )


def run_answering(spark: SparkSession, root: str, index: Index, flags: DataFrame, lines: DataFrame) -> None:
    """Answer every prompt line available now against ``index``, then stop.

    Redelivered lines are recognised by their request id, which the stream's own state keeps.
    """
    query = (
        lines.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(lambda df, batch_id: answer_batch(spark, root, index, flags, df, batch_id))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_answers(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_committed(spark, root, "answers", ANSWERS_SCHEMA)


# ---------------------------------------------------------------- jobs


def _refresh_root(spark: SparkSession, tables_dir: str) -> str:
    """The tables after all events so far. A new dump starts tables and stream anew."""
    from factsift.plans.common import input_state, table

    dump = table(spark, tables_dir, "dump_pages")
    root = job_folder(spark, "streaming_refresh", tables_dir, input_state(dump))
    run_refresh(spark, root, dump, table_stream(spark, tables_dir, "page_updates", UPDATES_SCHEMA))
    return root


def streaming_country_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The countries table after the whole revision feed has streamed in."""
    return refreshed_countries(spark, _refresh_root(spark, tables_dir))


def streaming_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index postings kept in step with the streaming countries table."""
    return refreshed_index(spark, _refresh_root(spark, tables_dir)).postings


def streaming_request_answering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prompt line answered as it arrives, against the country index; anew when a new dump changes that."""
    from factsift.plans.common import country_index, input_state, table

    root = job_folder(spark, "streaming_answers", tables_dir, input_state(table(spark, tables_dir, "dump_pages")))
    stream = table_stream(spark, tables_dir, "search_requests", REQUESTS_SCHEMA)
    run_answering(spark, root, country_index(spark, tables_dir), table(spark, tables_dir, "answer_flags"), stream)
    return streamed_answers(spark, root)
