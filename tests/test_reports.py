"""Reports without a SQL statement: approximations within bounds, brute-force inbox reports."""

import math

import pytest

from docmart.entities import ALL_ENTITIES
from docmart.jobs import inbox, moderation, stores
from docmart.jobs.common import read_table
from docmart.operators import moderation as model_ops


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_users_estimate_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {}
    for r in read_table(spark, folder, "session_store").collect():
        if r["user_id"] is not None:
            exact.setdefault(r["start_time"].date(), set()).add(r["user_id"])
    for r in stores.approx_distinct_users_per_day(spark, folder).collect():
        n = len(exact.get(r["activity_date"], set()))
        assert abs(r["approx_users"] - n) <= (1 if n <= 100 else 0.05 * n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duration_quantiles_are_close_ranks(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = {}
    for r in read_table(spark, folder, "session_store").collect():
        if r["start_time"] and r["end_time"]:
            us = (r["end_time"] - r["start_time"]) // __import__("datetime").timedelta(microseconds=1)
            groups.setdefault(r["device"], []).append(us / 6e7)
    for r in stores.approx_session_duration_quantiles(spark, folder).collect():
        values = sorted(groups[r["device"]])
        assert r["sessions"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[name], rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(values))


def test_duplicate_versions_brute_force(spark, odd):
    got = {r["table_name"]: r for r in inbox.duplicate_versions_report(spark, odd).collect()}
    for spec in ALL_ENTITIES:
        df = read_table(spark, odd, spec.inbox)
        cols = [c for c in df.columns if c not in ("seq", "batch_id", "arrived_at")]
        seen, keys, resent, changed, per_key = {}, set(), 0, 0, {}
        for r in sorted(df.collect(), key=lambda r: r["seq"]):
            k = r[spec.key]
            if k is None:
                continue
            content = repr(tuple(r[c] for c in cols))
            per_key[k] = per_key.get(k, 0) + 1
            if k not in keys:
                keys.add(k)
                seen[k] = {content}
            elif content in seen[k]:
                resent += 1
            else:
                changed += 1
                seen[k].add(content)
        row = got[spec.inbox]
        assert row["distinct_keys"] == len(keys)
        assert row["resent_rows"] == resent and row["changed_rows"] == changed
        assert row["repeated_keys"] == sum(1 for v in per_key.values() if v > 1)
        assert row["rows"] == sum(per_key.values())


def test_primary_key_clashes_brute_force(spark, odd):
    got = {(r["table_name"], r["key_value"], r["key_time"]): (r["rows"], r["versions"])
           for r in inbox.check_primary_key_unique(spark, odd).collect()}
    want = {}
    for spec in ALL_ENTITIES:
        groups = {}
        for r in read_table(spark, odd, spec.inbox).collect():
            pk = (spec.inbox, r[spec.key], r[spec.time_col] if spec.time_col else None)
            content = repr(tuple(r[c] for c in spec.column_names))
            groups.setdefault(pk, []).append(content)
        for pk, contents in groups.items():
            if len(contents) > 1:
                want[pk] = (len(contents), len(set(contents)))
    assert got == want


def test_classifier_beats_the_bar_on_held_out_reviews(spark, sf001):
    store = read_table(spark, sf001, "review_store")
    model = model_ops.train(model_ops.labelled(store))
    held_out = moderation.held_out_reviews(spark, sf001)
    scored = model_ops.predict(model, held_out).join(held_out.select("review_id", "truth"), "review_id")
    assert model_ops.balanced_accuracy(scored) >= 0.85
    pending = moderation.moderation_status_classifier(spark, sf001).collect()
    assert len(pending) == store.where("moderation_status = 'pending'").count()
    assert all((r["predicted_status"] == "rejected") == (r["p_rejected"] >= 0.5) for r in pending)
