"""Properties of keyed loads checked on random small tables against a plain-Python model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docmart.entities import SESSIONS
from docmart.operators.dedupe import first_per_key
from docmart.operators.keyed import replace_by_key

KEYS = st.sampled_from(["a", "b", "c", "d", None])
USERS = st.sampled_from(["u1", "u2", " u1", None])
TIMES = st.integers(min_value=0, max_value=10**6).map(lambda s: dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s))

stored_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "x", "y"]), USERS, TIMES), max_size=6, unique_by=lambda r: r[0])
batch_rows = st.lists(st.tuples(KEYS, USERS, TIMES), max_size=8)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_sessions(spark, rows):
    return spark.createDataFrame([(k, u, t, None, [], None, []) for k, u, t in rows], SESSIONS.schema())


def to_inbox(spark, rows):
    data = [(i * 7 % 11 + 100 * i, 1, None, k, u, t, None, [], None, []) for i, (k, u, t) in enumerate(rows)]
    return spark.createDataFrame(data, SESSIONS.inbox_schema())


def model_load(stored, batch_with_seq):
    first = {}
    for seq, k, u, t in sorted(batch_with_seq):
        if k is not None and k not in first:
            first[k] = (k, u, t)
    kept = [r for r in stored if r[0] not in first]
    return sorted(kept + list(first.values()), key=repr)


@SETTINGS
@given(stored=stored_rows, batch=batch_rows, partitions=st.integers(min_value=1, max_value=5))
def test_load_matches_model_and_is_idempotent(spark, stored, batch, partitions):
    store = to_sessions(spark, stored)
    inbox = to_inbox(spark, batch).repartition(partitions)
    kept = first_per_key(inbox.where("session_id IS NOT NULL"), "session_id").drop("seq", "batch_id", "arrived_at")
    once = replace_by_key(store, kept, "session_id")
    twice = replace_by_key(once, kept, "session_id")
    got = sorted(((r[0], r[1], r[2]) for r in once.collect()), key=repr)
    with_seq = [(i * 7 % 11 + 100 * i, k, u, t) for i, (k, u, t) in enumerate(batch)]
    assert got == model_load(stored, with_seq)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    keys = [r[0] for r in got]
    assert len(keys) == len(set(keys))
