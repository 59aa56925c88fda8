"""Declarations of the five warehouse entities.

Each entity names its document collection, its landing inbox and store tables, its load key,
the time column that chooses its year partition, its typed columns and its clean-up. All loads,
checks and parsers are driven by these specifications rather than by per-entity code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from docmart.types import struct_of

# Longest value accepted by the short text columns (ids and labels).
SHORT_TEXT_LIMIT = 50

# Columns every landing inbox adds to an entity's own columns.
LANDING_COLUMNS = (("seq", "bigint"), ("batch_id", "int"), ("arrived_at", "timestamp_ntz"))

MESSAGE_TYPE = "array<struct<sender:string,message:string,timestamp:timestamp_ntz>>"


@dataclass(frozen=True)
class EntitySpec:
    """How one collection maps to one warehouse table."""

    name: str  # table name in the store layer
    collection: str  # document collection name
    inbox: str  # landing inbox table name
    store: str  # stored table name as shipped with the data
    key: str  # load key: de-duplication and replacement use it alone
    time_col: str | None  # partition time; part of the primary key
    columns: tuple[tuple[str, str], ...]  # stored columns and types, in table order
    short_text: tuple[str, ...]  # columns limited to SHORT_TEXT_LIMIT characters
    load_checked: tuple[str, ...]  # short text columns a typed load checks and cuts
    repaired_arrays: tuple[str, ...] = ()  # NULL lists become empty lists
    json_columns: tuple[str, ...] = ()  # nested values stored as JSON text
    inbox_types: dict = field(default_factory=dict)  # inbox types that differ from stored ones

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def primary_key(self) -> list[str]:
        return [self.key] + ([self.time_col] if self.time_col else [])

    @property
    def partitioned(self) -> bool:
        return self.time_col is not None

    def schema(self) -> T.StructType:
        return struct_of(self.columns)

    def inbox_schema(self) -> T.StructType:
        cols = list(LANDING_COLUMNS) + [(c, self.inbox_types.get(c, t)) for c, t in self.columns]
        return struct_of(cols)


SESSIONS = EntitySpec(
    name="user_sessions",
    collection="UserSessions",
    inbox="session_docs",
    store="session_store",
    key="session_id",
    time_col="start_time",
    columns=(
        ("session_id", "string"),
        ("user_id", "string"),
        ("start_time", "timestamp_ntz"),
        ("end_time", "timestamp_ntz"),
        ("pages_visited", "array<string>"),
        ("device", "string"),
        ("actions", "array<string>"),
    ),
    short_text=("session_id", "user_id", "device"),
    load_checked=("session_id", "user_id", "device"),
    repaired_arrays=("pages_visited", "actions"),
)

EVENTS = EntitySpec(
    name="event_logs",
    collection="EventLogs",
    inbox="event_docs",
    store="event_store",
    key="event_id",
    time_col="timestamp",
    columns=(
        ("event_id", "string"),
        ("timestamp", "timestamp_ntz"),
        ("event_type", "string"),
        ("details", "string"),
    ),
    short_text=("event_id", "event_type"),
    load_checked=("event_id", "event_type",),
)

TICKETS = EntitySpec(
    name="support_tickets",
    collection="SupportTickets",
    inbox="ticket_docs",
    store="ticket_store",
    key="ticket_id",
    time_col="created_at",
    columns=(
        ("ticket_id", "string"),
        ("user_id", "string"),
        ("status", "string"),
        ("issue_type", "string"),
        ("messages", "string"),
        ("created_at", "timestamp_ntz"),
        ("updated_at", "timestamp_ntz"),
    ),
    short_text=("ticket_id", "user_id", "status", "issue_type"),
    load_checked=("ticket_id", "user_id", "status", "issue_type"),
    json_columns=("messages",),
    inbox_types={"messages": MESSAGE_TYPE},
)

RECOMMENDATIONS = EntitySpec(
    name="user_recommendations",
    collection="UserRecommendations",
    inbox="recommendation_docs",
    store="recommendation_store",
    key="user_id",
    time_col=None,
    columns=(
        ("user_id", "string"),
        ("recommended_products", "array<string>"),
        ("last_updated", "timestamp_ntz"),
    ),
    short_text=("user_id",),
    load_checked=("user_id",),
)

REVIEWS = EntitySpec(
    name="moderation_queue",
    collection="ModerationQueue",
    inbox="review_docs",
    store="review_store",
    key="review_id",
    time_col="submitted_at",
    columns=(
        ("review_id", "string"),
        ("user_id", "string"),
        ("product_id", "string"),
        ("review_text", "string"),
        ("rating", "int"),
        ("moderation_status", "string"),
        ("flags", "array<string>"),
        ("submitted_at", "timestamp_ntz"),
    ),
    short_text=("review_id", "user_id", "product_id", "moderation_status"),
    load_checked=("review_id", "user_id", "product_id", "moderation_status"),
)

# Load order of a full replication run.
ALL_ENTITIES = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)

BY_COLLECTION = {e.collection: e for e in ALL_ENTITIES}
BY_NAME = {e.name: e for e in ALL_ENTITIES}
