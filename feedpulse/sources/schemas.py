"""Declared schemas of the stored tables, as column names mapped to Spark SQL types."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# User attributes present on every event. The first three are the activity cube's dimensions.
ATTRIBUTE_TYPES = {
    "os": "string",
    "gender": "int",
    "age": "int",
    "country": "string",
    "source": "string",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
PROFILE = ("os", "gender", "age")

FEED_EVENT = {
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "post_id": "bigint",
    "action": "string",
    **ATTRIBUTE_TYPES,
    "exp_group": "int",
}
MESSAGE_EVENT = {
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "receiver_id": "bigint",
    **ATTRIBUTE_TYPES,
}

# Column aliases used by source systems.
MISSPELLED_RECEIVER = "reciever_id"
COLUMN_ALIASES = {"time": "ts", MISSPELLED_RECEIVER: "receiver_id"}

COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
CUBE_KEY = ("event_date", "dimension", "dimension_value")
CUBE = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
    **dict.fromkeys(COUNTERS, "bigint"),
}

EXPERIMENTS = {
    "experiment_id": "bigint",
    "title": "string",
    "start_date": "date",
    "end_date": "date",
    "control_group": "int",
    "treatment_group": "int",
}

EXPORT_LINES = {"line_id": "bigint", "line": "string"}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
