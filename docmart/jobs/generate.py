"""Generation jobs: append synthetic documents to the landing inboxes, upsert recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS
from docmart.jobs.common import open_warehouse, read_table
from docmart.operators.keyed import upsert_fields
from docmart.plans import generate as gen
from docmart.plans.load import STORE_LAYER
from docmart.session import run_dir
from docmart.sources.landing import append_documents

AS_OF = "2026-06-30 00:00:00"
SEED = 7

# Documents per collection in one run of the source application, multiplied by a scale.
RUN_SIZES = {"UserSessions": 100, "EventLogs": 200, "SupportTickets": 50, "UserRecommendations": 50, "ModerationQueue": 60}


def next_seq(spark: SparkSession, folder: str, inbox: str) -> int:
    """The first free arrival number of an inbox: one past its largest seq."""
    largest = read_table(spark, folder, inbox).agg(F.max("seq")).first()[0]
    return 0 if largest is None else int(largest) + 1


def arrived(spark: SparkSession, df: DataFrame, folder: str, inbox: str, as_of: str) -> DataFrame:
    """Generated documents with the columns every landed document has: a load run after the last, and the arrival time."""
    last = read_table(spark, folder, inbox).agg(F.max("batch_id")).first()[0]
    return df.withColumns({"batch_id": F.lit((last or 0) + 1).cast("int"), "arrived_at": F.lit(as_of).cast("timestamp_ntz")})


def _append_and_read(spark, df: DataFrame, landing: str, folder: str, as_of: str) -> DataFrame:
    append_documents(arrived(spark, df, folder, landing.rpartition("/")[2], as_of), landing, fmt="parquet")
    return spark.read.parquet(landing).select(*df.columns)


def generate_sessions(spark: SparkSession, folder: str, n: int = 100_000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Append n generated sessions to the session landing inbox, numbered after its last document."""
    df = gen.generate_sessions(spark, n, seed, as_of, next_seq(spark, folder, SESSIONS.inbox))
    return _append_and_read(spark, df, f"{run_dir(spark, 'generate-sessions')}/landing/{SESSIONS.inbox}", folder, as_of)


def generate_events(spark: SparkSession, folder: str, n: int = 200_000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Append n generated events to the event landing inbox."""
    df = gen.generate_events(spark, n, seed, as_of, next_seq(spark, folder, EVENTS.inbox))
    return _append_and_read(spark, df, f"{run_dir(spark, 'generate-events')}/landing/{EVENTS.inbox}", folder, as_of)


def generate_tickets(spark: SparkSession, folder: str, n: int = 50_000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Append n generated tickets to the ticket landing inbox."""
    df = gen.generate_tickets(spark, n, seed, as_of, next_seq(spark, folder, TICKETS.inbox))
    return _append_and_read(spark, df, f"{run_dir(spark, 'generate-tickets')}/landing/{TICKETS.inbox}", folder, as_of)


def generate_reviews(spark: SparkSession, folder: str, n: int = 60_000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """Append n generated reviews to the moderation landing inbox."""
    df = gen.generate_reviews(spark, n, seed, as_of, next_seq(spark, folder, REVIEWS.inbox))
    return _append_and_read(spark, df, f"{run_dir(spark, 'generate-reviews')}/landing/{REVIEWS.inbox}", folder, as_of)


def upsert_generated_recommendations(wh, spark: SparkSession, n_users: int, seeds, as_of: str) -> None:
    """Upsert one generated run per seed, in order, into the recommendation table by user_id."""
    fields = ["recommended_products", "last_updated"]
    for i, seed in enumerate(seeds):
        run = gen.generate_recommendations(spark, n_users, seed, as_of).withColumn("seq", F.lit(i).cast("bigint"))
        table = upsert_fields(wh.read(STORE_LAYER, RECOMMENDATIONS.name), run, "user_id", fields)
        wh.publish(STORE_LAYER, RECOMMENDATIONS.name, table)


def generate_recommendations(spark: SparkSession, folder: str, n: int = 50_000, seeds=(7, 8), as_of: str = AS_OF) -> DataFrame:
    """Two generation runs of lists for users 1 to n, each upserted by user_id; reruns overwrite keys."""
    wh, _ = open_warehouse(spark, folder, "generate-recommendations", with_inboxes=False)
    upsert_generated_recommendations(wh, spark, n, seeds, as_of)
    return wh.read(STORE_LAYER, RECOMMENDATIONS.name)


def generate_source_documents(spark: SparkSession, folder: str, multiple: int = 1000, seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """One generation run at a multiple of the source sizes: four inbox appends and a recommendation upsert.

    Reports the documents written per collection and their distinct keys, read back from what
    was written.
    """
    wh, run = open_warehouse(spark, folder, "generate-sources", with_inboxes=False)
    sizes = {k: v * multiple for k, v in RUN_SIZES.items()}
    plans = [
        ("UserSessions", SESSIONS, gen.generate_sessions),
        ("EventLogs", EVENTS, gen.generate_events),
        ("SupportTickets", TICKETS, gen.generate_tickets),
        ("ModerationQueue", REVIEWS, gen.generate_reviews),
    ]
    counts = []
    for collection, spec, make in plans:
        landing = f"{run}/landing/{spec.inbox}"
        made = make(spark, sizes[collection], seed, as_of, next_seq(spark, folder, spec.inbox))
        append_documents(arrived(spark, made, folder, spec.inbox, as_of), landing, fmt="parquet")
        written = spark.read.parquet(landing)
        counts.append(written.agg(F.count(F.lit(1)).alias("documents"), F.count_distinct(spec.key).alias("distinct_keys"))
                      .select(F.lit(collection).alias("collection"), "documents", "distinct_keys"))
    upsert_generated_recommendations(wh, spark, sizes["UserRecommendations"], [seed], as_of)
    table = wh.read(STORE_LAYER, RECOMMENDATIONS.name)
    in_run = F.regexp_extract("user_id", r"^user_([0-9]+)$", 1)
    generated = table.where((F.length(in_run) > 0) & (in_run.try_cast("bigint").between(1, sizes["UserRecommendations"])))
    counts.append(generated.agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("user_id").alias("distinct_keys"))
                  .select(F.lit("UserRecommendations").alias("collection"), "documents", "distinct_keys"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
