"""Repeatable synthetic documents of any size, generated on the executors.

Every random draw is a 64-bit hash of (seed, entity, field, row id[, element index]), so the
same parameters give the same rows whatever the cluster size or partitioning, another seed
gives other rows, and no draw depends on another. Rows come from spark.range, so nothing is
built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions import prefixed_id

# Domains of the generated fields.
DEVICES = ("mobile", "desktop", "tablet")
ACTIONS = ("login", "view_product", "add_to_cart", "logout", "purchase")
EVENT_TYPES = ("click", "scroll", "hover", "input", "submit")
TICKET_STATUSES = ("open", "closed", "in_progress", "resolved")
ISSUE_TYPES = ("payment", "delivery", "account", "product", "other")
MODERATION_STATUSES = ("pending", "approved", "rejected")
FLAGS = ("contains_images", "spam", "profanity")

# Filler vocabulary for generated sentences and URL paths.
WORDS = (
    "amber", "basket", "cedar", "delta", "ember", "fable", "garden", "harbor", "island", "jasper",
    "kettle", "lantern", "meadow", "nectar", "orbit", "pepper", "quartz", "river", "saddle", "timber",
    "umber", "velvet", "willow", "yonder", "zephyr", "anchor", "bramble", "canyon", "drift", "echo",
    "falcon", "glacier", "hollow", "ivory", "juniper", "kiln", "lumen", "mosaic", "nimbus", "oasis",
    "prairie", "quill", "ripple", "summit", "thicket", "upland", "vista", "wander", "yarrow", "zenith",
)

SECONDS_30_DAYS = 30 * 24 * 3600


class Draws:
    """Hash-based draws for one entity and seed; `row` is the row id column."""

    def __init__(self, seed: int, entity: str, row: Column):
        self.seed = seed
        self.entity = entity
        self.row = row

    def hash(self, field: str, *extra: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.entity), F.lit(field), self.row, *extra)

    def integer(self, field: str, lo: int, hi: int, *extra: Column) -> Column:
        """Uniform integer in [lo, hi], both ends included."""
        return (F.lit(lo) + F.pmod(self.hash(field, *extra), F.lit(hi - lo + 1))).cast("int")

    def choice(self, field: str, values, *extra: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), self.integer(field, 1, len(values), *extra))

    def uuid(self, field: str = "id") -> Column:
        """Lower-case hex UUID text 8-4-4-4-12 from an MD5 of seed, entity and row."""
        h = F.md5(F.concat_ws(":", F.lit(str(self.seed)), F.lit(self.entity), F.lit(field), self.row.cast("string")))
        return F.concat_ws(
            "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
        )

    def time_between(self, field: str, lo: Column, hi: Column, *extra: Column) -> Column:
        """Uniform time in [lo, hi] to the microsecond."""
        span = F.timestamp_diff("MICROSECOND", lo, hi)
        return F.timestamp_add("MICROSECOND", F.pmod(self.hash(field, *extra), span + F.lit(1)), lo)

    def array(self, field: str, lo: int, hi: int, element) -> Column:
        """A list of lo..hi elements; element(i) builds element i from its index column."""
        n = self.integer(f"{field}#len", lo, hi)
        return F.transform(F.array_repeat(F.lit(0), n), lambda _, i: element(i))

    def words(self, field: str, lo: int, hi: int, sep: str, *extra: Column) -> Column:
        n = self.integer(f"{field}#len", lo, hi, *extra)
        picked = F.transform(
            F.array_repeat(F.lit(0), n), lambda _, i: self.choice(f"{field}#word", WORDS, *extra, i)
        )
        return F.array_join(picked, sep)

    def sentence(self, field: str, *extra: Column) -> Column:
        """A filler sentence of 4 to 12 words, capitalised, ending with a full stop."""
        s = self.words(field, 4, 12, " ", *extra)
        return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 20), F.lit("."))

    def paragraph(self, field: str) -> Column:
        """Two to five filler sentences."""
        n = self.integer(f"{field}#sentences", 2, 5)
        sentences = F.transform(F.array_repeat(F.lit(0), n), lambda _, i: self.sentence(field, i))
        return F.array_join(sentences, " ")

    def url_path(self, field: str, i: Column) -> Column:
        return F.concat(F.lit("/"), self.words(field, 1, 3, "/", i))


def _window(as_of: str) -> tuple[Column, Column]:
    hi = F.lit(as_of).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.lit(-SECONDS_30_DAYS), hi), hi


def _rows(spark: SparkSession, n: int, first_seq: int) -> DataFrame:
    return spark.range(n).select(F.col("id"), (F.lit(first_seq) + F.col("id")).alias("seq"))


def generate_sessions(spark: SparkSession, n: int, seed: int, as_of: str, first_seq: int = 0) -> DataFrame:
    """Sessions: 1-10 pages, 2-8 actions, a device, times within the 30 days before as_of."""
    d = Draws(seed, "sessions", F.col("id"))
    lo, hi = _window(as_of)
    start = d.time_between("start_time", lo, hi)
    return (
        _rows(spark, n, first_seq)
        .withColumn("start_time", start)
        .select(
            "seq",
            prefixed_id("sess_", d.uuid()).alias("session_id"),
            prefixed_id("user_", d.integer("user", 1, 1000)).alias("user_id"),
            "start_time",
            d.time_between("end_time", F.col("start_time"), hi).alias("end_time"),
            d.array("pages", 1, 10, lambda i: d.url_path("page", i)).alias("pages_visited"),
            d.choice("device", DEVICES).alias("device"),
            d.array("actions", 2, 8, lambda i: d.choice("action", ACTIONS, i)).alias("actions"),
        )
    )


def generate_events(spark: SparkSession, n: int, seed: int, as_of: str, first_seq: int = 0) -> DataFrame:
    """Events of five types with one filler sentence of details."""
    d = Draws(seed, "events", F.col("id"))
    lo, hi = _window(as_of)
    return _rows(spark, n, first_seq).select(
        "seq",
        prefixed_id("evt_", d.uuid()).alias("event_id"),
        d.time_between("timestamp", lo, hi).alias("timestamp"),
        d.choice("event_type", EVENT_TYPES).alias("event_type"),
        d.sentence("details").alias("details"),
    )


def generate_tickets(spark: SparkSession, n: int, seed: int, as_of: str, first_seq: int = 0) -> DataFrame:
    """Tickets with a user message at creation and a support reply before as_of."""
    d = Draws(seed, "tickets", F.col("id"))
    lo, hi = _window(as_of)
    created = F.col("created_at")
    messages = F.array(
        F.struct(F.lit("user").alias("sender"), d.sentence("user_message").alias("message"), created.alias("timestamp")),
        F.struct(
            F.lit("support").alias("sender"),
            d.sentence("support_message").alias("message"),
            d.time_between("reply_time", created, hi).alias("timestamp"),
        ),
    )
    return (
        _rows(spark, n, first_seq)
        .withColumn("created_at", d.time_between("created_at", lo, hi))
        .select(
            "seq",
            prefixed_id("ticket_", d.uuid()).alias("ticket_id"),
            prefixed_id("user_", d.integer("user", 1, 1000)).alias("user_id"),
            d.choice("status", TICKET_STATUSES).alias("status"),
            d.choice("issue_type", ISSUE_TYPES).alias("issue_type"),
            messages.alias("messages"),
            "created_at",
            d.time_between("updated_at", created, hi).alias("updated_at"),
        )
    )


def generate_recommendations(spark: SparkSession, n_users: int, seed: int, as_of: str) -> DataFrame:
    """One list of 1-5 products (with replacement) for each of users 1 to n_users."""
    d = Draws(seed, "recommendations", F.col("id"))
    lo, hi = _window(as_of)
    return spark.range(1, n_users + 1).select(
        prefixed_id("user_", F.col("id")).alias("user_id"),
        d.array("products", 1, 5, lambda i: prefixed_id("prod_", d.integer("product", 1, 500, i))).alias(
            "recommended_products"
        ),
        d.time_between("last_updated", lo, hi).alias("last_updated"),
    )


def generate_reviews(spark: SparkSession, n: int, seed: int, as_of: str, first_seq: int = 0) -> DataFrame:
    """Reviews with text, a 1-5 rating, a moderation status and 0-2 flags."""
    d = Draws(seed, "reviews", F.col("id"))
    lo, hi = _window(as_of)
    return _rows(spark, n, first_seq).select(
        "seq",
        prefixed_id("rev_", d.uuid()).alias("review_id"),
        prefixed_id("user_", d.integer("user", 1, 1000)).alias("user_id"),
        prefixed_id("prod_", d.integer("product", 1, 500)).alias("product_id"),
        d.paragraph("review_text").alias("review_text"),
        d.integer("rating", 1, 5).alias("rating"),
        d.choice("moderation_status", MODERATION_STATUSES).alias("moderation_status"),
        d.array("flags", 0, 2, lambda i: d.choice("flag", FLAGS, i)).alias("flags"),
        d.time_between("submitted_at", lo, hi).alias("submitted_at"),
    )
