"""Keyed loads, drains, marts and the warehouse on small hand-written rows."""

import datetime as dt
import os
import tempfile

import pytest

from docmart.entities import SESSIONS
from docmart.functions import messages_json
from docmart.operators.keyed import drained_inbox, replace_by_key, upsert_fields
from docmart.operators.reports import resolution_by_issue, ticket_status_share, top_users

T = dt.datetime


def sessions_frame(spark, rows):
    return spark.createDataFrame(rows, SESSIONS.schema())


def inbox_frame(spark, rows):
    return spark.createDataFrame(rows, SESSIONS.inbox_schema())


STORED = [
    ("s1", "u1", T(2024, 12, 31, 23), T(2024, 12, 31, 23, 30), ["/a"], "mobile", ["login"]),
    ("s2", "u1", T(2025, 2, 1, 10), T(2025, 2, 1, 10, 10), [], "desktop", []),
]
BATCH = [
    (1, 1, T(2025, 1, 1), "s1", "u1", T(2025, 1, 1), T(2025, 1, 1, 0, 20), None, "tablet", ["login"]),
    (2, 1, T(2025, 1, 1), "s1", "u9", T(2025, 6, 1), T(2025, 6, 1, 5), ["/x"], "tablet", []),
    (3, 1, T(2025, 1, 1), "s3", "u1", T(2026, 3, 1, 8), None, ["/b", "/b"], "mobile", None),
    (4, 1, T(2025, 1, 1), "s4", "u2", T(2026, 3, 2, 8), None, [], "mobile", []),
    (5, 1, T(2025, 1, 1), "s5", None, T(2026, 3, 3, 8), T(2026, 3, 3, 7, 55), [], "mobile", []),
    (6, 1, T(2025, 1, 1), "s6", "u3", T(2026, 12, 31, 23, 59, 59), T(2027, 1, 1, 0, 0, 0, 500000), [], "mobile", []),
]


def test_drain_keeps_documents_landing_after_the_read(spark):
    inbox = inbox_frame(spark, [(1, 1, None, "k", None, T(2025, 1, 1), None, [], None, []),
                                (2, 1, None, "k", None, T(2025, 1, 1), None, [], None, []),
                                (3, 2, None, "k", None, T(2025, 1, 1), None, [], None, [])])
    left = drained_inbox(inbox, inbox.where("seq <= 2"), "session_id", 2)
    assert [r["seq"] for r in left.collect()] == [3]


def test_batch_row_older_than_stored_still_wins(spark):
    store = sessions_frame(spark, [("k", "old", T(2026, 1, 1), None, [], None, [])])
    batch = sessions_frame(spark, [("k", "new", T(2024, 1, 1), None, [], None, [])])
    assert [r["user_id"] for r in replace_by_key(store, batch, "session_id").collect()] == ["new"]


def test_field_upsert(spark):
    target = spark.createDataFrame([("k", 1, 2)], "key string, a int, b int")
    patches = spark.createDataFrame(
        [(1, "k", None, True, None, False), (2, "j", 3, True, None, False)],
        "seq bigint, key string, a int, has_a boolean, b int, has_b boolean",
    )
    out = upsert_fields(target, patches, "key", ["a", "b"], supplied={"a": "has_a", "b": "has_b"})
    assert sorted(tuple(r) for r in out.collect()) == [("j", 3, None), ("k", None, 2)]


def test_messages_json_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame(
        [([(None, "hi", T(2025, 1, 1, 0, 1, 30, 500000)), ("support", "ok", T(2025, 1, 1))],), ([],), (None,)],
        "messages array<struct<sender:string,message:string,timestamp:timestamp_ntz>>",
    )
    got = [r[0] for r in df.select(messages_json("messages")).collect()]
    assert got[0] == (
        '[{"sender":null,"message":"hi","timestamp":"2025-01-01 00:01:30.500000"},'
        '{"sender":"support","message":"ok","timestamp":"2025-01-01 00:00:00"}]'
    )
    assert got[1] == "[]" and got[2] is None
