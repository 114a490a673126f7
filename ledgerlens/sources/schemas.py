"""Declared schemas of the ledger, request and telemetry tables.

Tables are always read with these schemas, never inferred. Money is ``decimal(15,2)``; times are
``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)
MONEY_SUM = DecimalType(25, 2)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


USERS = _struct(
    ("id", LongType(), False),
    ("username", StringType(), False),
    ("email", StringType(), False),
    ("full_name", StringType(), False),
    ("created_at", TS, False),
    ("updated_at", TS, False),
)

ACCOUNT_TYPES = _struct(
    ("id", IntegerType(), False),
    ("type_name", StringType(), False),
    ("min_balance", MONEY, False),
    ("description", StringType(), True),
    ("created_at", TS, False),
)

ACCOUNTS = _struct(
    ("id", LongType(), False),
    ("user_id", LongType(), False),
    ("account_type_id", IntegerType(), False),
    ("account_number", StringType(), True),
    ("balance", MONEY, False),
    ("version", LongType(), False),
    ("status", StringType(), False),
    ("created_at", TS, False),
    ("updated_at", TS, False),
)

TRANSACTIONS = _struct(
    ("id", LongType(), False),
    ("from_account_id", LongType(), True),
    ("to_account_id", LongType(), True),
    ("amount", MONEY, False),
    ("transaction_type", StringType(), False),
    ("status", StringType(), False),
    ("correlation_id", StringType(), False),
    ("error_message", StringType(), True),
    ("created_at", TS, False),
    ("completed_at", TS, True),
)

TRANSFER_LOGS = _struct(
    ("id", LongType(), False),
    ("transaction_id", LongType(), False),
    ("from_account_id", LongType(), False),
    ("to_account_id", LongType(), False),
    ("amount", MONEY, False),
    ("status", StringType(), False),
    ("correlation_id", StringType(), False),
    ("logged_at", TS, False),
)

SESSIONS = _struct(
    ("id", LongType(), False),
    ("user_id", LongType(), False),
    ("session_token", StringType(), False),
    ("created_at", TS, False),
    ("expires_at", TS, False),
    ("last_accessed_at", TS, False),
)

SESSION_EVENTS = _struct(
    ("seq", LongType(), False),
    ("session_token", StringType(), False),
    ("user_id", LongType(), False),
    ("kind", StringType(), False),
    ("seconds", LongType(), True),
    ("event_ts", TS, False),
)

LEDGER_REQUESTS = _struct(
    ("seq", LongType(), False),
    ("kind", StringType(), False),
    ("account_id", LongType(), True),
    ("counter_account_id", LongType(), True),
    ("amount", MONEY, True),
    ("new_balance", MONEY, True),
    ("new_status", StringType(), True),
    ("expected_version", LongType(), True),
    ("user_id", LongType(), True),
    ("account_type_id", IntegerType(), True),
    ("correlation_id", StringType(), True),
    ("requested_at", TS, False),
)

CALLS = _struct(
    ("call_id", LongType(), False),
    ("event_ts", TS, False),
    ("service", StringType(), False),
    ("operation", StringType(), False),
    ("variant", StringType(), True),
    ("account_id", LongType(), True),
    ("outcome", StringType(), False),
    ("duration_us", LongType(), False),
    ("attempts", IntegerType(), False),
    ("conflicts", IntegerType(), False),
    ("deadlocks", IntegerType(), False),
    ("fallback", BooleanType(), False),
    ("lock_wait_ms", LongType(), True),
    ("cache", StringType(), True),
    ("cache_hit", BooleanType(), True),
    ("batch_size", IntegerType(), True),
    ("records", IntegerType(), True),
    ("error_type", StringType(), True),
    ("severity", StringType(), True),
    ("sql_state", StringType(), True),
    ("correlation_id", StringType(), False),
)

APP_LOGS = _struct(
    ("file", StringType(), False),
    ("line_no", LongType(), False),
    ("line", StringType(), False),
)

SPANS = _struct(
    ("trace_id", StringType(), False),
    ("span_id", StringType(), False),
    ("parent_span_id", StringType(), True),
    ("service", StringType(), False),
    ("operation", StringType(), False),
    ("started_at", TS, False),
    ("duration_us", LongType(), False),
    ("error", BooleanType(), False),
    ("tags", MapType(StringType(), StringType(), True), False),
)

METRIC_SAMPLES = _struct(
    ("metric", StringType(), False),
    ("labels", MapType(StringType(), StringType(), True), False),
    ("event_ts", TS, False),
    ("value", DoubleType(), False),
)

LOCK_SNAPSHOTS = _struct(
    ("event_ts", TS, False),
    ("pid", LongType(), False),
    ("locktype", StringType(), False),
    ("database", StringType(), True),
    ("relation", StringType(), True),
    ("granted", BooleanType(), False),
    ("query", StringType(), False),
)

SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "account_types": ACCOUNT_TYPES,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "transfer_logs": TRANSFER_LOGS,
    "sessions": SESSIONS,
    "session_events": SESSION_EVENTS,
    "ledger_requests": LEDGER_REQUESTS,
    "calls": CALLS,
    "app_logs": APP_LOGS,
    "spans": SPANS,
    "metric_samples": METRIC_SAMPLES,
    "lock_snapshots": LOCK_SNAPSHOTS,
}

LEDGER_TABLES = ("users", "account_types", "accounts", "transactions", "transfer_logs", "sessions")

# Text length limits of the schema, in characters.
TEXT_LIMITS = {
    "users": {"username": 50, "email": 255, "full_name": 255},
    "account_types": {"type_name": 50},
    "accounts": {"status": 20},
    "transactions": {"transaction_type": 20, "status": 20},
    "transfer_logs": {"status": 20},
    "sessions": {},
}

# Columns the schema allows to be null; every other ledger column is NOT NULL.
NULLABLE = {
    "account_types": {"description"},
    "accounts": {"account_number"},
    "transactions": {"from_account_id", "to_account_id", "error_message", "completed_at"},
}


def nullable_schema(schema: StructType) -> StructType:
    """The same columns, all nullable: raw exports are read this way so that rule breaks can be seen."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
