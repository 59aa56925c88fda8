"""Raw JSON documents: the Spark parser against a plain-Python reading of the same rules."""

import json
import re

import pytest

from docmart.entities import ALL_ENTITIES

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _time_ok(v):
    import datetime as dt

    if not isinstance(v, str) or not TIME.match(v):
        return False
    try:
        dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _rating_ok(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            float(v.strip())
            return v.strip().lower() not in ("nan", "inf", "-inf", "infinity", "-infinity")
        except ValueError:
            return False
    return False


def expected_reasons(collection, body):
    spec = {s.collection: s for s in ALL_ENTITIES}[collection]
    try:
        doc = json.loads(body)
    except ValueError:
        return ["invalid_json"]
    if not isinstance(doc, dict):
        return ["invalid_json"]
    reasons = set()
    if set(doc) - set(spec.column_names):
        reasons.add("unknown_field")
    if doc.get(spec.key) is None or (spec.time_col and doc.get(spec.time_col) is None):
        reasons.add("missing_key")
    for c, kind in spec.columns:
        v = doc.get(c)
        if v is None:
            continue
        if kind.startswith("timestamp") and not _time_ok(v):
            reasons.add("bad_value")
        if c == "rating" and not _rating_ok(v):
            reasons.add("bad_value")
        if c in ("recommended_products", "flags") and not (isinstance(v, list) and all(isinstance(x, str) or x is None for x in v)):
            reasons.add("bad_value")
    for c in spec.short_text:
        v = doc.get(c)
        if v is None:
            continue
        text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        if len(text.rstrip(" ")) > 50:
            reasons.add("too_long")
    return sorted(reasons)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticket_threads_as_json_text(spark, request, which):
    from docmart.jobs import inbox

    folder = request.getfixturevalue(which)

    def text(t):
        if t is None:
            return None
        s = t.strftime("%Y-%m-%d %H:%M:%S.%f")
        return s[:-7] if s.endswith(".000000") else s

    got = {r["seq"]: r["messages_json"] for r in inbox.ticket_messages_json(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/ticket_docs.parquet").collect():
        if row["messages"] is None:
            assert got[row["seq"]] is None
            continue
        want = [{"sender": m["sender"], "message": m["message"], "timestamp": text(m["timestamp"])} for m in row["messages"]]
        assert json.loads(got[row["seq"]]) == want
