"""Prompt-line parsing, popularity reports and the revision feed, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from factsift.operators import feed as fd, requests as rq

FLAGS = [("-country", "country_name"), ("-curr", "currency"), ("-cap", "capital"), ("-lang", "languages"),
         ("-gdp", "gdp"), ("-area", "area"), ("-pop", "population"), ("-all", "content")]


def flags(spark):
    return spark.createDataFrame(FLAGS, "flag string, field string")


def lines(spark, rows):
    ts = dt.datetime(2025, 12, 1)
    return spark.createDataFrame(
        [(i, 1, ts + dt.timedelta(minutes=i), line) for i, line in rows],
        "request_id bigint, session_id bigint, ts timestamp, line string",
    )


def test_parse_requests_edge_cases(spark):
    raw = lines(spark, [
        (1, "-cap stoundfia"), (1, "-cap stoundfia"), (2, "-cap"), (3, ""), (4, "-exit"),
        (5, " naelemic peso"), (6, "-CAP x"), (7, "-cap\tx"), (8, "-all  two  spaces "),
        (9, "molfiaian"), (10, "-exit "),
    ])
    parsed = rq.parse_requests(raw, flags(spark))
    got = {r.request_id: (r.text, r.return_field) for r in parsed.requests.collect()}
    assert got == {
        1: ("stoundfia", "capital"), 2: ("", "capital"), 3: ("", "country_name"),
        5: ("naelemic peso", "country_name"), 8: (" two  spaces ", "content"),
    }
    rejected = {r.request_id for r in parsed.rejected.collect()}
    assert rejected == {6, 7, 9, 10}


def test_popular_queries_brute_force(spark):
    rnd = random.Random(7)
    words = ["stoundfia", "rupee", "Krona", "peso", "isles"]
    rows = []
    for i in range(400):
        text = " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 2)))
        rows.append((i, f"{rnd.choice(['-cap', '-all', '-lang'])} {text}"))
    parsed = rq.parse_requests(lines(spark, rows), flags(spark)).requests
    got = [(r.rank, r.return_field, r.terms, r.n_requests) for r in rq.popular_queries(parsed, 5).collect()]
    counts = Counter()
    field = dict(FLAGS)
    for _, line in rows:
        flag, text = line.split(" ", 1)
        terms = " ".join(text.lower().split())
        if terms:
            counts[(field[flag], terms)] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(g[1], g[2], g[3]) for g in sorted(got)] == [(k[0], k[1], n) for k, n in expected]
    assert [g[0] for g in sorted(got)] == [1, 2, 3, 4, 5]


def test_approx_popular_queries_guarantees(spark):
    rnd = random.Random(3)
    rows = []
    # One hot line, a few warm ones and a long tail of rare queries.
    for i in range(6000):
        r = rnd.random()
        if r < 0.2:
            line = "-cap stoundfia"
        elif r < 0.26:
            line = f"-all warm{rnd.randint(0, 3)}"
        else:
            line = f"-all rare{rnd.randint(0, 5000)}"
        rows.append((i, line))
    req = rq.parse_requests(lines(spark, rows), flags(spark)).requests.repartition(6)
    exact = {(r.return_field, r.terms): r.n_requests for r in rq.query_counts(req).collect()}
    n = sum(exact.values())
    est = {(r.return_field, r.terms): r.n_est for r in rq.approx_popular_queries(req, capacity=200).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in est
        if count < 0.005 * n:
            assert key not in est
    for key, value in est.items():
        assert abs(value - exact[key]) <= max(0.001 * n, 0.1 * exact[key]) + n / 201


def _event(rev_id, page_id, ts_hours, action="edit", text="t", title="P"):
    ts = dt.datetime(2025, 12, 1) + dt.timedelta(hours=ts_hours)
    return (rev_id, page_id, 0, title, action, ts, ts, None, "u", None, False, "", text, None)


EVENT_SCHEMA = (
    "rev_id bigint, page_id bigint, ns int, title string, action string, rev_ts timestamp, "
    "seen_at timestamp, parent_rev_id bigint, user_name string, user_ip string, minor boolean, "
    "comment string, text string, sha1 string"
)


def _base(spark):
    rows = [(1, 0, "A", 100, dt.datetime(2025, 11, 1), "base a"), (2, 0, "B", 200, dt.datetime(2025, 11, 1), "base b")]
    return spark.createDataFrame(rows, "page_id bigint, ns int, title string, rev_id bigint, rev_ts timestamp, text string") \
        .withColumn("action", F.lit("dump"))


def test_merge_is_order_and_batch_independent(spark):
    events = [
        _event(10, 1, 5, text="a2"), _event(11, 1, 3, text="late older"), _event(12, 2, 4, "delete", None),
        _event(13, 3, 1, "create", "new page"), _event(10, 1, 5, text="a2"),  # a redelivered copy
        _event(14, 2, 2, text="older than the delete"),
    ]
    base = _base(spark)

    def merged(evs):
        df = spark.createDataFrame(evs, EVENT_SCHEMA)
        return sorted((r.page_id, r.rev_id, r.text) for r in fd.merge_revisions(base, fd.feed_events(df)).collect())

    expected = [(1, 10, "a2"), (3, 13, "new page")]
    assert merged(events) == expected
    assert merged(list(reversed(events))) == expected
    shuffled = events[:]
    random.Random(1).shuffle(shuffled)
    assert merged(shuffled) == expected


def test_latest_revision_per_page(spark):
    df = spark.createDataFrame([_event(1, 7, 1), _event(2, 7, 3), _event(3, 7, 3), _event(3, 7, 3)], EVENT_SCHEMA)
    r = fd.latest_revision_per_page(df).collect()[0]
    assert (r.page_id, r.rev_id, r.n_events) == (7, 3, 3)


def _b36(text: str) -> str:
    n = int(hashlib.sha1(text.encode("utf-8")).hexdigest(), 16)
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while n:
        n, r = divmod(n, 36)
        out = digits[r] + out
    return out.rjust(31, "0")


def test_validate_update_feed(spark):
    ok = list(_event(1, 1, 1, text="héllo"))
    ok[13] = _b36("héllo")
    bad_sha = list(_event(2, 1, 2, text="x"))
    bad_sha[13] = _b36("y")
    no_text = _event(3, 1, 3, "edit", None)
    delete = _event(4, 1, 4, "delete", None)
    weird = list(_event(5, 1, 5, "vandalise", "z"))
    weird[13] = _b36("z")
    df = spark.createDataFrame([tuple(ok), tuple(bad_sha), no_text, delete, tuple(weird)], EVENT_SCHEMA)
    checked = fd.validate_update_feed(df)
    assert sorted(r.rev_id for r in checked.good.collect()) == [1, 4]
    reasons = {r.rev_id: r.reason for r in checked.quarantine.collect()}
    assert reasons == {2: "sha1 mismatch", 3: "missing text", 5: "unknown action"}


def test_country_changes(spark):
    from factsift.operators.extraction import COUNTRIES_SCHEMA

    before = spark.createDataFrame([
        (1, "A", "n", "c", 1.0, None, None, None, ["X language"]),
        (2, "B", "n", "c", None, None, None, None, None),
        (3, "C", None, None, None, None, None, None, None),
    ], COUNTRIES_SCHEMA)
    after = spark.createDataFrame([
        (1, "A", "n", "c2", 1.0, None, None, None, ["X language", "Y language"]),
        (2, "B", "n", "c", None, None, None, None, None),
        (4, "D", None, None, None, None, None, None, None),
    ], COUNTRIES_SCHEMA)
    got = {r.page_id: (r.change, list(r.changed)) for r in fd.country_changes(before, after).collect()}
    assert got == {1: ("update", ["capital", "languages"]), 3: ("delete", []), 4: ("insert", [])}


def test_lag_report(spark):
    day = dt.datetime(2025, 12, 2)
    events = []
    for rev_id, page_id, lag_s, rev_ts in [(1, 1, 60, day), (2, 1, 120, day), (3, 2, 3600, day),
                                           (4, 2, 30, dt.datetime(2025, 10, 1))]:
        e = list(_event(rev_id, page_id, 0))
        e[5] = rev_ts
        e[6] = rev_ts + dt.timedelta(seconds=lag_s) if rev_id != 4 else day
        events.append(tuple(e))
    updates = spark.createDataFrame(events + events[:1], EVENT_SCHEMA)  # one redelivered copy
    pages = spark.createDataFrame(
        [(1, 0, "A", (100, dt.datetime(2025, 11, 1), ("a",))), (2, 0, "B", (200, dt.datetime(2025, 11, 1), ("b",)))],
        "id bigint, ns int, title string, revision struct<id: bigint, timestamp: timestamp, text: struct<_VALUE: string>>",
    )
    rows = fd.lag_report(updates, pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.day, r.n_events, r.n_reimported) == (dt.date(2025, 12, 2), 4, 1)
    assert r.max_lag_s == (day - dt.datetime(2025, 10, 1)).total_seconds()
    assert r.p50_lag_s == 120.0


def test_apply_feed_in_batches(spark, work):
    from factsift.plans import feed as pf

    events = [
        _event(10, 1, 5, text="a2"), _event(11, 1, 3, text="late older"), _event(12, 2, 4, "delete", None),
        _event(13, 3, 1, "create", "new page"), _event(14, 2, 2, text="older than the delete"),
        _event(15, 3, 6, "move", "moved", title="C2"),
    ]
    base = _base(spark)
    expected = sorted(
        (r.page_id, r.rev_id, r.title, r.text)
        for r in fd.merge_revisions(base, fd.feed_events(spark.createDataFrame(events, EVENT_SCHEMA))).collect()
    )
    for folded in (False, True):
        root = f"{work}/articles{folded}"
        for part in (events[:3], events[3:], events[3:]):  # the last batch is delivered twice
            pf.apply_feed(spark, root, base, spark.createDataFrame(part, EVENT_SCHEMA))
            if folded:
                pf.fold_articles(spark, root)
                assert len(pf.tables.committed_versions(spark, root, pf.FULL_TABLE)) == 1
        got = sorted((r.page_id, r.rev_id, r.title, r.text) for r in pf.current_articles(spark, root).collect())
        assert got == expected
        applied = [r.rev_id for r in pf.tables.read_committed(spark, root, "applied", "rev_id bigint").collect()]
        assert sorted(applied) == [10, 11, 12, 13, 14, 15]
