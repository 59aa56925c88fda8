"""Incremental loads equal batch loads; checkpoints make reruns see only new documents."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docmart.entities import EVENTS
from docmart.jobs.common import read_table
from docmart.operators.dedupe import first_per_key
from docmart.plans.marts import SUPPORT_EFFICIENCY_MART, build_support_efficiency_mart
from docmart.plans.warehouse import Warehouse
from docmart.sources.landing import land_runs
from docmart.streaming.hourly import hour_counts


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_counts_stay_exact_across_micro_batches(spark, odd):
    from docmart.streaming.hourly import HOURLY_COUNTS, start_hourly_event_counts

    root = tempfile.mkdtemp(prefix="stream-hourly-")
    wh = Warehouse(spark, f"{root}/wh", view_layers=())
    docs = read_table(spark, odd, EVENTS.inbox)
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    for first, last in ((1, 3), (4, 20), (21, 36)):
        land_runs(docs.where(F.col("batch_id").between(first, last)), landing)
        start_hourly_event_counts(spark, landing, wh, ckpt).awaitTermination()
    valid = docs.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
    assert same(wh.read(HOURLY_COUNTS.layer, HOURLY_COUNTS.name), hour_counts(first_per_key(valid, "event_id")))


def test_hourly_counts_are_whole_after_a_stop_between_state_and_counts(spark, odd, monkeypatch):
    from docmart.streaming.hourly import HOURLY_COUNTS, start_hourly_event_counts

    root = tempfile.mkdtemp(prefix="stream-hourly-stop-")
    wh = Warehouse(spark, f"{root}/wh", view_layers=())
    docs = read_table(spark, odd, EVENTS.inbox)
    land_runs(docs, f"{root}/landing")
    publish = wh.publish

    def stop_before_counts(layer, name, rows):
        if name == HOURLY_COUNTS.name:
            raise RuntimeError("stopped for the test")
        return publish(layer, name, rows)

    monkeypatch.setattr(wh, "publish", stop_before_counts)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        start_hourly_event_counts(spark, f"{root}/landing", wh, f"{root}/ckpt").awaitTermination()
    monkeypatch.setattr(wh, "publish", publish)
    start_hourly_event_counts(spark, f"{root}/landing", wh, f"{root}/ckpt").awaitTermination()
    valid = docs.where(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull())
    assert same(wh.read(HOURLY_COUNTS.layer, HOURLY_COUNTS.name), hour_counts(first_per_key(valid, "event_id")))
