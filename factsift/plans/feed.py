"""Revision-feed jobs: validation, newest events and merges into the articles.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from factsift.operators import extraction as ex, feed as fd
from factsift.plans.common import countries, folder, table, write_quarantine
from factsift.session import settle
from factsift.sources import tables

# Moment of the default past view: the middle of the feed's month.
AS_OF = "2025-12-16 00:00:00"

_STATE_SCHEMA = fd.ARTICLES_SCHEMA + ", action string"


def latest_revision_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event per page of the feed, whatever its arrival order."""
    return fd.latest_revision_per_page(table(spark, tables_dir, "page_updates"))


def validate_update_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good feed events; bad ones go to quarantine with a reason."""
    checked = fd.validate_update_feed(table(spark, tables_dir, "page_updates"))
    write_quarantine(checked.quarantine, folder(spark, "feed_quarantine", tables_dir))
    return checked.good.select("rev_id", "page_id", "action", "rev_ts")


# The articles table is a log: a version noted FULL_TABLE holds every page,
# later versions only the pages whose current revision an application of the
# feed changed.
FULL_TABLE = "full table"


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Newest revision of every page (deletes included as tombstones).

    The full table is read in place: pages changed later are removed with an
    anti join on their ids (written first, so Catalyst knows how many there
    are) and replaced by their newest logged revision.
    """
    versions = tables.committed_versions(spark, root, FULL_TABLE)
    full = spark.read.schema(_STATE_SCHEMA).parquet(f"{versions[0]}/articles")
    if len(versions) == 1:
        return full
    logged = spark.read.schema(_STATE_SCHEMA).parquet(*[f"{v}/articles" for v in versions[1:]])
    newest = fd.newest_revision(logged)
    changed = settle(newest.select("page_id"))
    return full.join(changed, "page_id", "left_anti").unionByName(newest.select(*full.columns))


def apply_feed(spark: SparkSession, root: str, base: DataFrame, events: DataFrame) -> str:
    """Merge feed events into the articles table under ``root``; returns the new version.

    Only pages the events touch are compared with their current revision,
    and only pages whose revision changed are written, so an application
    costs about the size of its events, not of the table. Deletes are kept as
    tombstones, so a late older event can never bring a deleted page back.
    Events whose rev_id was applied before are skipped (the applied ids are
    logged with each version), so rerunning after a stop applies none twice.
    """
    if tables.latest_commit(spark, root) is None:
        # First load: pages with events get their newest revision, all others the dump's.
        columns = [*fd.ARTICLE_COLUMNS, "action"]
        touched = settle(events.select("page_id").distinct())
        changed = base.join(touched, "page_id", "left_semi").select(*columns)
        newest = fd.newest_revision(changed.unionByName(events.select(*columns)))
        merged = base.join(touched, "page_id", "left_anti").select(*columns).unionByName(newest)
        return tables.commit_tables(
            spark, root, {"articles": merged, "applied": events.select("rev_id")},
            note=FULL_TABLE,
        )
    current = current_state(spark, root)
    applied = tables.read_committed(spark, root, "applied", "rev_id bigint")
    new = fd.feed_events(events).join(applied, "rev_id", "left_anti")
    # A newer dump may hold revisions that the table lacks; they merge as events do.
    known = current.select("page_id", F.struct("rev_ts", "rev_id").alias("known"))
    keys = base.select("page_id", F.struct("rev_ts", "rev_id").alias("dumped")).join(known, "page_id", "left")
    newer = settle(keys.where("known is null or dumped > known").select("page_id").distinct())
    dumped = base.join(newer, "page_id", "left_semi").select(*fd.ARTICLE_COLUMNS, "action")
    ev = new.select(*fd.ARTICLE_COLUMNS, "action").unionByName(dumped)
    touched = settle(ev.select("page_id").distinct())
    old = current.join(touched, "page_id", "left_semi")
    # On equal (rev_ts, rev_id) the stored revision wins, so nothing is rewritten for it.
    best = fd.newest_revision(
        old.withColumn("src", F.lit(1)).unionByName(ev.withColumn("src", F.lit(0))),
        ["rev_ts", "rev_id", "src"],
    )
    won = best.where(F.col("src") == 0).select(*fd.ARTICLE_COLUMNS, "action")
    return tables.commit_tables(spark, root, {"articles": won, "applied": new.select("rev_id")})


def fold_articles(spark: SparkSession, root: str) -> str:
    """Write the merged articles table as one full version again; returns it.

    Maintenance, for the quiet hours: it costs as much as the table, and readers
    then have no changed pages to put together. The content stays the same.
    """
    none_applied = spark.createDataFrame([], "rev_id bigint")
    return tables.commit_tables(spark, root, {"articles": current_state(spark, root), "applied": none_applied}, note=FULL_TABLE)


def current_articles(spark: SparkSession, root: str) -> DataFrame:
    """Current articles of a merged table: newest revision per page, deleted pages left out."""
    return current_state(spark, root).where(F.col("action") != "delete").select(*fd.ARTICLE_COLUMNS)


def dump_update_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles table after upserting the whole feed into the dump."""
    root = folder(spark, "articles", tables_dir)
    base = fd.dump_revisions(table(spark, tables_dir, "dump_pages"))
    apply_feed(spark, root, base, table(spark, tables_dir, "page_updates"))
    return current_articles(spark, root)


def articles_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles table as it stood at the default past moment."""
    return fd.articles_as_of(table(spark, tables_dir, "dump_pages"), table(spark, tables_dir, "page_updates"), AS_OF)


def feed_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: feed events, their lateness and re-imported old revisions."""
    return fd.lag_report(table(spark, tables_dir, "page_updates"), table(spark, tables_dir, "dump_pages"))


def merged_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country records extracted from the merged (current) articles."""
    merged = fd.dump_update_merge(table(spark, tables_dir, "dump_pages"), table(spark, tables_dir, "page_updates"))
    return ex.extract_countries(merged.select("page_id", "title", "text"), spread_input=False)


def country_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country records inserted, changed or removed by the feed."""
    return fd.country_changes(countries(spark, tables_dir), merged_countries(spark, tables_dir))


def country_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each country's record with the period in which it held."""
    return fd.fact_history(table(spark, tables_dir, "dump_pages"), table(spark, tables_dir, "page_updates"))


# DuckDB statements stating the merged articles table, now and at AS_OF.
_MERGE_SQL = """
WITH base AS (
  SELECT DISTINCT ON (id) id AS page_id, ns, title, revision.id AS rev_id, revision.timestamp AS rev_ts,
         revision.text._VALUE AS text, 'dump' AS action FROM dump_pages),
ev AS (SELECT DISTINCT ON (rev_id) page_id, ns, title, rev_id, rev_ts, text, action FROM page_updates EVENT_FILTER),
u AS (SELECT * FROM base UNION ALL SELECT * FROM ev),
r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn FROM u)
SELECT page_id, ns, title, rev_id, rev_ts, text FROM r WHERE rn = 1 AND action <> 'delete'
"""

DUMP_UPDATE_MERGE_SQL = _MERGE_SQL.replace("EVENT_FILTER", "")

ARTICLES_AS_OF_SQL = _MERGE_SQL.replace("EVENT_FILTER", f"WHERE rev_ts <= TIMESTAMPTZ '{AS_OF}+00'")

LATEST_REVISION_PER_PAGE_SQL = """
WITH e AS (SELECT DISTINCT ON (rev_id) rev_id, page_id, rev_ts, action, title FROM page_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn,
             count(*) OVER (PARTITION BY page_id) AS n_events FROM e)
SELECT page_id, rev_id, rev_ts, action, title, n_events FROM r WHERE rn = 1
"""
