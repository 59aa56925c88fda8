"""A load run taken back, counts by day, busiest moments and the full cycle, against plain-Python versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docmart.entities import ALL_ENTITIES, SESSIONS, TICKETS
from docmart.jobs import changes, cycle
from docmart.jobs.common import read_table
from docmart.operators.activity import peak_concurrent_sessions


def rows(df):
    return Counter(str(r) for r in df.collect())


def test_revert_report(spark, sf001):
    report = changes.revert_load_run(spark, sf001).collect()
    keys = {(r.table_name, r.key_value) for r in report}
    assert len(keys) == len(report) > 0
    for spec in ALL_ENTITIES:
        docs = read_table(spark, sf001, spec.inbox)
        runs = {}
        for r in docs.select("batch_id", F.col(spec.key).alias("key")).distinct().collect():
            runs.setdefault(r.key, set()).add(r.batch_id)
        for r in (r for r in report if r.table_name == spec.inbox):
            assert 20 in runs[r.key_value]
            assert r.restored_batch_id is None or r.restored_batch_id in runs[r.key_value] and r.restored_batch_id < 20
            assert r.action == "restored" or r.restored_batch_id is None


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_support_mart_by_day(spark, data, request):
    folder = request.getfixturevalue(data)
    docs = [r for r in read_table(spark, folder, TICKETS.inbox).collect() if r.arrived_at]
    counted = {r.ticket_id: (-1, None, r.issue_type, r.status) for r in read_table(spark, folder, TICKETS.store).collect() if r.ticket_id is not None}
    day, last, expected = min(r.arrived_at for r in docs).date(), max(r.arrived_at for r in docs).date(), {}
    while day <= last:
        for r in docs:
            if r.arrived_at.date() == day and r.ticket_id is not None and r.seq > counted.get(r.ticket_id, (-2,))[0]:
                counted[r.ticket_id] = (r.seq, day, r.issue_type, r.status)
        for _, since, issue, status in counted.values():
            n = expected.setdefault((day, issue, status), [0, 0])
            n[0] += 1
            n[1] += since == day
        day += dt.timedelta(days=1)
    got = changes.support_mart_by_day(spark, folder)
    assert got.columns == ["day", "issue_type", "status", "tickets", "changed"]
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == expected


def test_busiest_moments(spark):
    columns = "start_time timestamp_ntz, end_time timestamp_ntz"
    at = lambda day, hour, minute=0, micros=0: dt.datetime(2025, 1, day, hour, minute, 0, micros)
    found = [
        (at(1, 10), at(1, 11)), (at(1, 11), at(1, 12)),  # one ends when the other starts
        (at(2, 9, 30, 1), at(2, 9, 30, 9)), (at(2, 9, 30, 5), at(2, 9, 31)),  # both inside one minute
        (at(3, 23), at(6, 0)),  # over two midnights, up to a third
        (at(5, 8), at(5, 8)), (at(7, 8), at(7, 7)), (at(8, 8), None), (None, at(8, 8)),  # never open
    ]
    got = {r.activity_date.day: (r.peak_sessions, r.peak_at) for r in peak_concurrent_sessions(spark.createDataFrame(found, columns)).collect()}
    assert got == {1: (1, at(1, 10)), 2: (2, at(2, 9, 30, 5)), 3: (1, at(3, 23)), 4: (1, at(4, 0)), 5: (1, at(5, 0))}
    assert peak_concurrent_sessions(spark.createDataFrame([], columns)).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_full_cycle(spark, data, request):
    folder = request.getfixturevalue(data)
    got = cycle.full_warehouse_run(spark, folder, multiple=2).collect()
    assert [r.table_name for r in got] == [s.name for s in ALL_ENTITIES] + ["user_activity_mart", "support_efficiency_mart"]
    tables, stopped = {r.table_name: r for r in got}, False
    for spec in ALL_ENTITIES:
        r, stored = tables[spec.name], read_table(spark, folder, spec.store).count()
        if r.status == "loaded":
            made = {"UserSessions": 200, "EventLogs": 400, "SupportTickets": 100, "UserRecommendations": 100, "ModerationQueue": 120}
            assert not stopped and r.loaded_keys >= made[spec.collection] and r.records >= max(stored, r.loaded_keys)
        else:
            assert r.status == ("skipped" if stopped else "rejected") and (r.loaded_keys, r.records) == (0, stored)
            stopped = True
    assert tables["user_activity_mart"].records == tables[SESSIONS.name].records
    assert tables["support_efficiency_mart"].records == tables[TICKETS.name].records
