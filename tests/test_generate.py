"""Generated documents: sizes, domains, ordering and repeatability."""

import re

from pyspark.sql import functions as F

from docmart.plans import generate as gen

AS_OF = "2026-06-30 00:00:00"
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def test_sessions_follow_their_rules(spark):
    df = gen.generate_sessions(spark, 3000, 7, AS_OF, first_seq=100)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("ids"),
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.min("start_time").alias("first"),
        F.max("end_time").alias("last"),
        F.sum((F.col("end_time") < F.col("start_time")).cast("int")).alias("backwards"),
        F.min(F.size("pages_visited")).alias("min_pages"),
        F.max(F.size("pages_visited")).alias("max_pages"),
        F.min(F.size("actions")).alias("min_actions"),
        F.max(F.size("actions")).alias("max_actions"),
    ).first()
    assert stats["n"] == stats["ids"] == 3000 and (stats["lo"], stats["hi"]) == (100, 3099)
    assert str(stats["first"]) >= "2026-05-31" and str(stats["last"]) <= "2026-06-30 00:00:00"
    assert stats["backwards"] == 0
    assert (stats["min_pages"], stats["max_pages"], stats["min_actions"], stats["max_actions"]) == (1, 10, 2, 8)
    rows = df.collect()
    assert all(re.fullmatch("sess_" + UUID, r["session_id"]) for r in rows)
    assert {r["device"] for r in rows} == set(gen.DEVICES)
    assert {a for r in rows for a in r["actions"]} == set(gen.ACTIONS)
    assert all(p.startswith("/") for r in rows for p in r["pages_visited"])
    assert all(1 <= int(r["user_id"][5:]) <= 1000 for r in rows)


def test_same_parameters_same_rows_whatever_the_partitioning(spark):
    a = gen.generate_reviews(spark, 500, 7, AS_OF).repartition(7)
    b = gen.generate_reviews(spark, 500, 7, AS_OF).coalesce(1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = gen.generate_reviews(spark, 500, 8, AS_OF)
    assert a.select("review_id").intersect(c.select("review_id")).count() == 0


def test_tickets_and_reviews_domains(spark):
    t = gen.generate_tickets(spark, 1000, 7, AS_OF).collect()
    assert all(len(r["messages"]) == 2 and r["messages"][0]["sender"] == "user" for r in t)
    assert all(r["messages"][0]["timestamp"] == r["created_at"] <= r["updated_at"] for r in t)
    assert all(r["created_at"] <= r["messages"][1]["timestamp"] for r in t)
    r = gen.generate_reviews(spark, 2000, 7, AS_OF).collect()
    assert {x["rating"] for x in r} == {1, 2, 3, 4, 5}
    assert {len(x["flags"]) for x in r} == {0, 1, 2}
    assert {x["moderation_status"] for x in r} == set(gen.MODERATION_STATUSES)
    e = gen.generate_events(spark, 1000, 7, AS_OF).collect()
    assert all(x["details"].endswith(".") for x in e)


def test_recommendations_cover_each_user_once(spark):
    df = gen.generate_recommendations(spark, 500, 7, AS_OF)
    rows = df.collect()
    assert sorted(int(r["user_id"][5:]) for r in rows) == list(range(1, 501))
    assert all(1 <= len(r["recommended_products"]) <= 5 for r in rows)
    assert all(1 <= int(p[5:]) <= 500 for r in rows for p in r["recommended_products"])
