"""Change feed, quarantine, erasure, histories and superseded versions against plain-Python versions."""

import json
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, EVENTS, SESSIONS, TICKETS
from docmart.functions import messages_json
from docmart.jobs import changes, loads, stores
from docmart.jobs.common import open_warehouse, read_table, table_path
from docmart.operators import sketches
from docmart.operators.changes import row_changes
from docmart.operators.history import value_stretches
from docmart.plans import quarantine
from docmart.plans.erase import erase_users


def rows(df):
    return Counter(str(r) for r in df.collect())


def first_rows(inbox, key, by_run=False):
    kept = {}
    for r in sorted(inbox, key=lambda r: r["seq"]):
        kept.setdefault((r["batch_id"] if by_run else None, r[key]), r)
    return kept


def too_long(value):
    return value is not None and len(value.rstrip(" ")) > 50


def breaks_a_rule(spec, r):
    return r[spec.key] is None or (spec.time_col and r[spec.time_col] is None) or any(too_long(r[c]) for c in spec.load_checked)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_change_feed(spark, data, request):
    folder = request.getfixturevalue(data)
    expected = set()
    for spec in ALL_ENTITIES:
        inbox = read_table(spark, folder, spec.inbox)
        if spec is TICKETS:
            inbox = inbox.withColumn("messages", messages_json("messages"))
        kept = [r for _, r in first_rows(inbox.collect(), spec.key).items()]
        if any(breaks_a_rule(spec, r) for r in kept):
            break
        stored = {r[spec.key]: r for r in read_table(spark, folder, spec.store).collect()}

        def plain(r, c):
            v = r[c]
            if c in spec.repaired_arrays:
                return v or []
            if c in spec.json_columns and v is not None:
                try:
                    return json.loads(v)
                except ValueError:
                    return v
            return v[:50] if c in spec.load_checked and v is not None and len(v) > 50 else v

        for r in kept:
            old = stored.get(r[spec.key])
            changed = sorted(c for c in spec.column_names if old and plain(old, c) != plain(r, c))
            if not old or changed:
                expected.add((spec.name, r[spec.key], "updated" if old else "inserted", tuple(changed)))
    got = changes.load_change_feed(spark, folder).collect()
    assert {(r.table_name, r.key_value, r.change, tuple(r.changed_columns)) for r in got} == expected
    assert len(got) == len(expected)


def test_change_feed_compares_values_not_their_spelling(spark):
    columns = "ticket_id string, user_id string, status string, issue_type string, messages string, created_at timestamp_ntz, updated_at timestamp_ntz"
    old = spark.createDataFrame([("a", None, "x", "y", '[{"b": "é", "a": 1}]', None, None), ("b", None, "x", "y", "[1] 2", None, None)], columns)
    new = spark.createDataFrame([("a", None, "x", "y", '[{"a":1,"b":"\\u00e9"}]', None, None), ("b", "u", "x ", "y", "[1]", None, None)], columns)
    assert [tuple(r) for r in row_changes(TICKETS, old, new).collect()] == [(TICKETS.name, "b", "updated", ["messages", "status", "user_id"])]
    assert row_changes(TICKETS, new, new).count() == 0


def test_erased_users_are_gone_everywhere(spark, odd):
    wh, _ = open_warehouse(spark, odd, "test")
    wh.define(quarantine.raw_inbox(table_path(odd, "raw_docs")))
    users = ["user_1", "user_2", "nobody", None]

    def named(r):
        if "body" not in r.asDict():
            return r["user_id"]
        try:
            body = json.loads(r["body"])
        except ValueError:
            return None
        return body.get("user_id") if isinstance(body, dict) else None

    tables = [t for t in wh.tables if t[1] not in (EVENTS.name, EVENTS.inbox)]
    before = {t: wh.read(*t).collect() for t in tables}
    found = erase_users(wh, spark.createDataFrame([(u,) for u in users], "user_id string"))
    expected = {t: [r for r in old if named(r) not in ("user_1", "user_2")] for t, old in before.items()}
    assert {(a, b): (n, gone) for a, b, n, gone in found} == {t: (len(old), len(old) - len(expected[t])) for t, old in before.items()}
    assert all(Counter(map(str, wh.read(*t).collect())) == Counter(map(str, left)) for t, left in expected.items())
    assert wh.read("dm", "user_activity_mart").where("user_id in ('user_1', 'user_2')").count() == 0
    assert all(gone == 0 for *_, gone in erase_users(wh, spark.createDataFrame([("user_1",)], "user_id string")))


def test_status_history(spark, odd):
    versions = defaultdict(list)
    for r in read_table(spark, odd, TICKETS.store).collect():
        versions[r.ticket_id].append((r.status, None))
    for r in sorted(read_table(spark, odd, TICKETS.inbox).collect(), key=lambda r: r.seq):
        versions[r.ticket_id].append((r.status, r.arrived_at))
    expected = set()
    for ticket, found in versions.items():
        starts = [i for i in range(len(found)) if i == 0 or found[i][0] != found[i - 1][0]]
        for no, (i, j) in enumerate(zip(starts, [*starts[1:], len(found)]), 1):
            if ticket is not None:
                expected.add((ticket, no, found[i][0], j - i, found[i][1], found[j][1] if j < len(found) else None))
    got = changes.ticket_status_history(spark, odd)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    # A made-up status that returns, and NULL as a status of its own.
    docs = spark.createDataFrame([("a", s, i) for i, s in enumerate(["open", "open", None, None, "open"])], "ticket_id string, status string, seq long")
    docs = docs.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))
    again = value_stretches(docs.limit(0), docs, "ticket_id", "status").orderBy("stretch_no").collect()
    assert [(r.status, r.versions) for r in again] == [("open", 2), (None, 2), ("open", 1)]


def test_runs_versions_and_refusals(spark, odd):
    inbox = read_table(spark, odd, SESSIONS.inbox).collect()
    kept = first_rows(inbox, SESSIONS.key, by_run=True)
    bad = {run for (run, _), r in kept.items() if breaks_a_rule(SESSIONS, r)}
    table, expected = {r.session_id for r in read_table(spark, odd, SESSIONS.store).collect()}, []
    expected.append((0, None, len(table)))
    for run in sorted({r.batch_id for r in inbox} - bad):
        table |= {key for r, key in kept if r == run}
        expected.append((len(expected), run, len(table)))
    assert [tuple(r) for r in changes.expirable_versions(spark, odd).orderBy("version").collect()] == expected[:-1]
    report = changes.refused_runs_report(spark, odd).where("table_name = 'session_docs'").collect()
    assert {r.batch_id for r in report if r.refused} == bad and sum(r.documents for r in report) == len(inbox)
    assert all(bool(r.reasons) == r.refused == (r.bad_documents > 0) for r in report)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_incremental_mart_equals_rebuild(spark, data, request):
    folder = request.getfixturevalue(data)
    got = loads.incremental_user_activity_mart(spark, folder)
    assert rows(got.drop("refreshed")) == rows(loads.load_sessions_then_user_mart(spark, folder))
    expected = {r.user_id for r in read_table(spark, folder, SESSIONS.inbox).collect()}
    loaded = changes.load_change_feed(spark, folder).count() > 0
    assert not loaded or {r.user_id for r in got.where("refreshed").collect()} <= expected | {r.user_id for r in read_table(spark, folder, SESSIONS.store).collect()}
    assert got.where("refreshed").isEmpty() != loaded


def test_rolling_users_are_close_to_exact(spark, sf001):
    active = defaultdict(set)
    sessions = read_table(spark, sf001, SESSIONS.store).collect()
    for r in sessions:
        active[r.start_time.date()].add(r.user_id)
    started = Counter(r.start_time.date() for r in sessions)
    within = lambda day, n: [d for d in active if 0 <= (day - d).days < n]
    got = stores.rolling_active_users(spark, sf001).collect()
    assert {r.activity_date for r in got} == set(active)
    for r in got:
        for n in (1, 7, 30):
            exact = len(set().union(*(active[d] for d in within(r.activity_date, n))) - {None})
            assert abs(r[f"users_{n}d"] - exact) <= max(1, 0.05 * exact)
        assert r.sessions_30d == sum(started[d] for d in within(r.activity_date, 30))
    daily = sketches.daily_summaries(read_table(spark, sf001, SESSIONS.store))
    everyone = {r.user_id for r in sessions} - {None}
    assert abs(sketches.users_between(daily, "2000-01-01", "2100-01-01") - len(everyone)) <= 0.05 * len(everyone)
    assert sketches.users_between(daily, "1999-01-01", "1999-12-31") == 0


def test_preview_of_a_mart(spark, sf001):
    mart = rows(stores.build_user_activity_mart(spark, sf001))
    shown = rows(stores.preview_mart(spark, sf001, 7))
    assert shown.total() == 7 and shown <= mart
    assert rows(stores.preview_mart(spark, sf001)).total() == min(1000, mart.total())
