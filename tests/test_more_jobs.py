"""Jobs without a SQL statement, checked against plain Python or exact round trips."""

import datetime as dt
import json
import math

import pytest

from docmart.entities import ALL_ENTITIES
from docmart.jobs import loads, stores
from docmart.jobs.common import read_table


def _strict_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preview_returns_distinct_table_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    table = read_table(spark, folder, "session_store")
    rows = stores.preview_table(spark, folder).collect()
    assert len(rows) == min(1000, table.count())
    assert len({r["session_id"] for r in rows}) == len(rows)
    stored = {r["session_id"]: r for r in table.collect()}
    assert all(stored[r["session_id"]] == r for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_invalid_ticket_messages_match_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["ticket_id"] for r in stores.invalid_ticket_messages_json(spark, folder).collect()}
    want = {r["ticket_id"] for r in read_table(spark, folder, "ticket_store").collect()
            if r["messages"] is not None and not _strict_json(r["messages"])}
    assert got == want


def test_resolution_percentiles_are_close_ranks(spark, sf001):
    groups = {}
    for r in read_table(spark, sf001, "ticket_store").collect():
        if r["created_at"] and r["updated_at"]:
            hours = (r["updated_at"] - r["created_at"]) / dt.timedelta(microseconds=1) / 3.6e9
            groups.setdefault((r["issue_type"], r["status"]), []).append(hours)
    for r in stores.approx_resolution_percentiles(spark, sf001).collect():
        values = sorted(groups[(r["issue_type"], r["status"])])
        assert r["tickets"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[name], rel_tol=1e-12)]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(values))


def test_init_warehouse_describes_every_column(spark, sf001):
    rows = loads.init_warehouse(spark, sf001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    for spec in ALL_ENTITIES:
        cols = sorted(by_table[spec.name], key=lambda r: r["position"])
        assert [c["column_name"] for c in cols] == spec.column_names
        assert [c["data_type"] for c in cols] == [t for _, t in spec.columns]
        assert {c["column_name"] for c in cols if c["in_primary_key"]} == set(spec.primary_key)
        assert {c["partition_column"] for c in cols} == {spec.time_col}
    assert spark.table("ods.user_sessions").count() == read_table(spark, sf001, "session_store").count()
    assert "dm" in [d.name for d in spark.catalog.listDatabases()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_append_documents_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    got, want = loads.append_documents(spark, folder), read_table(spark, folder, "session_docs")
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _expected_thread(messages):
    def text(t):
        if t is None:
            return None
        s = t.strftime("%Y-%m-%d %H:%M:%S.%f")
        return s[:-7] if s.endswith(".000000") else s

    if messages is None:
        return None
    return [{"sender": m["sender"], "message": m["message"], "timestamp": text(m["timestamp"])} for m in messages]


def _thread_value(messages):
    """A thread as comparable Python data: inbox lists converted, stored JSON text parsed."""
    if messages is None:
        return None
    if isinstance(messages, list):
        return _expected_thread(messages)
    return json.loads(messages) if _strict_json(messages) else messages
