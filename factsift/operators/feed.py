"""The incremental revision feed: checks, newest revision per page, merges.

The merge rule is "greatest (rev_ts, rev_id) wins", an associative,
commutative and idempotent maximum. Late events, re-imported old revisions,
redelivered copies and any batching of the feed therefore give the same
table. The maximum is taken over these two columns alone, combined on the map
side, so a page edited very often costs one short row per task; texts are
fetched for the winning revisions only.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from factsift.operators.copies import drop_copies
from factsift.operators.extraction import COUNTRY_COLUMNS, FACT_COLUMNS, extract_countries
from factsift.session import settle

ACTIONS = ["edit", "create", "delete", "move"]
ARTICLE_COLUMNS = ["page_id", "ns", "title", "rev_id", "rev_ts", "text"]
ARTICLES_SCHEMA = "page_id bigint, ns int, title string, rev_id bigint, rev_ts timestamp, text string"


class CheckedFeed(NamedTuple):
    good: DataFrame  # rev_id, page_id, action, rev_ts (plus the event columns)
    quarantine: DataFrame  # rev_id, reason


def dump_revisions(pages: DataFrame, keep_copies: bool = False) -> DataFrame:
    """The dump's revision per page id, as merge input.

    Copies count once. A caller that merges by newest revision next may keep
    them (``keep_copies``): the maximum collapses exact copies by itself.
    """
    revisions = pages.select(
        F.col("id").alias("page_id"),
        "ns",
        "title",
        F.col("revision.id").alias("rev_id"),
        F.col("revision.timestamp").alias("rev_ts"),
        F.col("revision.text._VALUE").alias("text"),
        F.lit("dump").alias("action"),
    )
    return revisions if keep_copies else drop_copies(revisions, "page_id")


def feed_events(updates: DataFrame) -> DataFrame:
    """Feed events without redelivered copies (equal rev_id)."""
    return drop_copies(updates, "rev_id")


def newest_revision(revisions: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Per page, the row with the greatest ``order`` (default rev_ts, then rev_id), whatever the row order.

    The winners are found from these columns alone; texts are read only for them.
    """
    order = ["rev_ts", "rev_id"] if order is None else order
    best = settle(revisions.groupBy("page_id").agg(F.max(F.struct(*order)).alias("best")))
    won = revisions.join(best, "page_id").where(F.struct(*order).eqNullSafe(F.col("best")))
    return won.select(*revisions.columns).dropDuplicates(["page_id"])


def merge_revisions(base: DataFrame, events: DataFrame) -> DataFrame:
    """Current articles: per page the newest of base and events; deleted pages drop out.

    ``base`` has one row per page. Pages without events pass through where they are.
    """
    ev = events.select("page_id", "ns", "title", "rev_id", "rev_ts", "text", "action")
    touched = settle(ev.select("page_id").distinct())
    base = base.select(*ev.columns)
    newest = newest_revision(base.join(touched, "page_id", "left_semi").unionByName(ev))
    merged = base.join(touched, "page_id", "left_anti").unionByName(newest)
    return merged.where(F.col("action") != "delete").select(*ARTICLE_COLUMNS)


def dump_update_merge(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the whole feed into the dump's articles."""
    return merge_revisions(dump_revisions(pages), updates)


def utc_instant(moment) -> _dt.datetime:
    """A moment as an aware datetime; text or naive values are read as UTC."""
    if isinstance(moment, str):
        moment = _dt.datetime.fromisoformat(moment)
    return moment if moment.tzinfo is not None else moment.replace(tzinfo=_dt.timezone.utc)


def articles_as_of(pages: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Current articles as they stood at ``as_of`` (UTC unless it carries a zone):
    only events saved by then count, whatever the session time zone."""
    events = updates.where(F.col("rev_ts") <= F.lit(utc_instant(as_of)))
    return merge_revisions(dump_revisions(pages), events)


def latest_revision_per_page(updates: DataFrame) -> DataFrame:
    """Newest event per page (greatest rev_ts, then rev_id) and its distinct event count."""
    events = feed_events(updates)
    order = F.struct("rev_ts", "rev_id")
    best = events.groupBy("page_id").agg(
        F.max_by(F.struct("rev_id", "rev_ts", "action", "title"), order).alias("r"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return best.select("page_id", "r.rev_id", "r.rev_ts", "r.action", "r.title", "n_events")


@F.pandas_udf(T.StringType())
def base36_sha1(hex_digest: pd.Series) -> pd.Series:
    """A hexadecimal SHA-1 digest in base 36, zero-padded to 31 lower-case characters.

    All digests of a batch are converted together, 32 bits at a time, into seven parts of five digits each.
    """
    known = hex_digest.dropna()
    words = np.frombuffer(bytes.fromhex("".join(known)), ">u4").reshape(-1, 5).astype(np.int64)
    parts = np.zeros((7, len(known)), np.int64)
    for word in words.T:
        carry = word
        for k in range(7):
            carry, parts[k] = np.divmod((parts[k] << 32) + carry, 36**5)
    places = np.stack([parts[k // 5] // 36 ** (k % 5) % 36 for k in reversed(range(31))], axis=1)
    digits = np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)[places]
    text = digits.tobytes().decode()
    return pd.Series([text[at : at + 31] for at in range(0, len(text), 31)], known.index, object).reindex(hex_digest.index)


def validate_update_feed(updates: DataFrame) -> CheckedFeed:
    """Split feed events into good ones and quarantined ones with a reason.

    Bad: an unknown action; no text for anything but a delete; a ``sha1``
    that is not the base-36 SHA-1 of the UTF-8 text (no text needs no sha1).
    The digest is computed in the JVM; only its base conversion is Python.
    """
    events = feed_events(updates)
    expected = base36_sha1(F.sha1(F.encode(F.col("text"), "UTF-8")))
    checked = events.withColumn(
        "reason",
        F.when(~F.col("action").isin(ACTIONS), F.lit("unknown action"))
        .when(F.col("text").isNull() & (F.col("action") != "delete"), F.lit("missing text"))
        .when(F.col("text").isNull() & F.col("sha1").isNotNull(), F.lit("sha1 without text"))
        .when(F.col("text").isNotNull() & ~F.col("sha1").eqNullSafe(expected), F.lit("sha1 mismatch")),
    )
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select("rev_id", "reason")
    return CheckedFeed(good, bad)


def fact_history(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each page's country record, with the period in which it held.

    A version lasts while consecutive revisions give an equal record. Of revisions
    saved at the same moment the one with the greatest rev_id counts. Records are
    extracted revision by revision; only they, not the texts, are put in order per page.
    """
    columns = ["page_id", "title", "rev_id", "rev_ts", "text", "action"]
    revisions = dump_revisions(pages).select(*columns).unionByName(feed_events(updates).select(*columns))
    moments = revisions.groupBy("page_id", "rev_ts").agg(F.max("rev_id").alias("rev_id"))
    live = revisions.where(F.col("action") != "delete")
    keyed = live.select(F.struct("page_id", "rev_id").alias("page_id"), "title", "text")
    records = extract_countries(keyed, spread_input=False).select(
        F.col("page_id.page_id").alias("page_id"), F.col("page_id.rev_id").alias("rev_id"),
        F.struct("title", *FACT_COLUMNS).alias("record"),
    )
    in_page = Window.partitionBy("page_id").orderBy(F.asc_nulls_first("rev_ts"))
    known = moments.join(records, ["page_id", "rev_id"], "left")
    same = (F.row_number().over(in_page) > 1) & F.lag("record").over(in_page).eqNullSafe(F.col("record"))
    versions = known.withColumn("same", same).where("not same")
    dated = versions.select("page_id", F.col("rev_ts").alias("valid_from"), F.lead("rev_ts").over(in_page).alias("valid_to"), "record")
    return dated.where("record is not null").select("page_id", "valid_from", "valid_to", "record.*")


def country_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which country records were inserted, deleted or updated, and in which columns.

    Columns compare null-safely (NULL equals NULL, arrays element by element).
    """
    compared = ["title", *FACT_COLUMNS]
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in COUNTRY_COLUMNS])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in COUNTRY_COLUMNS])
    j = b.join(a, F.col("b_page_id") == F.col("a_page_id"), "full_outer")
    differs = F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in compared])
    changed = F.filter(differs, lambda x: x.isNotNull())
    change = (
        F.when(F.col("b_page_id").isNull(), F.lit("insert"))
        .when(F.col("a_page_id").isNull(), F.lit("delete"))
        .when(F.size(changed) > 0, F.lit("update"))
    )
    out = j.select(
        F.coalesce("b_page_id", "a_page_id").alias("page_id"),
        change.alias("change"),
        F.when(change == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed"),
    )
    return out.where(F.col("change").isNotNull())


def lag_report(updates: DataFrame, pages: DataFrame) -> DataFrame:
    """Per arrival day (UTC): events, how late they arrived and how many are re-imports.

    Lag is seen_at minus rev_ts in seconds; its median and 99th percentile are
    approximate (percentile_approx), its maximum exact. A re-import is an
    event older than the dump's revision of its page. Sizes the watermark and
    trigger interval of the streaming refresh.
    """
    events = feed_events(updates)
    dump_ts = dump_revisions(pages, keep_copies=True).select("page_id", F.col("rev_ts").alias("dump_ts")).dropDuplicates(["page_id"])
    lag = F.col("seen_at").cast("double") - F.col("rev_ts").cast("double")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("seen_at") / F.lit(86400)).cast("int"))
    joined = events.join(dump_ts, "page_id", "left").select(
        utc_day.alias("day"), lag.alias("lag_s"),
        (F.col("dump_ts").isNotNull() & (F.col("rev_ts") < F.col("dump_ts"))).alias("reimported"),
    )
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx("lag_s", 0.5).alias("p50_lag_s"),
        F.percentile_approx("lag_s", 0.99).alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.sum(F.col("reimported").cast("long")).alias("n_reimported"),
    )
