"""Ledger read jobs: each takes a session and the folder holding the table exports, and returns the
result DataFrame, with the documented default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ledger_reads as R
from ledgerlens.operators.legs import store_legs
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import Tables


def account_transaction_stats(spark: SparkSession, root: str, min_count: int = 0) -> DataFrame:
    t = Tables(spark, root)
    return R.account_transaction_stats(t.accounts, t.users, t.account_types, t.transactions, min_count)


def account_stats_from_buckets(spark: SparkSession, root: str, buckets: int = 32) -> DataFrame:
    """The same statistics from transaction sides that are stored by account once and serve many later jobs."""
    t, folder = Tables(spark, root), scratch_path(spark, "account_legs")
    legs = store_legs(t.transactions, folder.rsplit("/", 1)[1].replace("-", "_"), folder, buckets)
    return R.account_transaction_stats(t.accounts, t.users, t.account_types, t.transactions, legs=legs)


def accounts_with_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.accounts_with_users(t.accounts, t.users)


def high_value_accounts(spark: SparkSession, root: str, min_balance: str = "1000.00") -> DataFrame:
    t = Tables(spark, root)
    return R.high_value_accounts(t.accounts, t.users, t.account_types, min_balance)


def search_accounts(spark: SparkSession, root: str, **filters) -> DataFrame:
    t = Tables(spark, root)
    return R.search_accounts(t.accounts, t.users, **filters)


def accounts_full(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.accounts_full(t.accounts, t.users, t.account_types)


def user_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.user_with_accounts(t.users, t.accounts)


def transaction_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.transaction_with_accounts(t.transactions, t.accounts)


def opposing_transfers(spark: SparkSession, root: str, tolerance_seconds: float = 1.0) -> DataFrame:
    return R.opposing_transfers(Tables(spark, root).transactions, tolerance_seconds)


def active_account_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.active_account_counts(t.users, t.accounts)


def account_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.account_status_counts(Tables(spark, root).accounts)


def transaction_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.transaction_status_counts(Tables(spark, root).transactions)


def log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.log_status_counts(Tables(spark, root).transfer_logs)


def active_session_counts(spark: SparkSession, root: str, now: str = "2026-06-15 12:00:00") -> DataFrame:
    return R.active_session_counts(Tables(spark, root).sessions, now)


def range_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.range_summary(Tables(spark, root).transactions)


def daily_volume(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Also written by day to ``out``, where days without transactions here stay as they are."""
    volume = R.daily_volume(Tables(spark, root).transactions)
    path = out or scratch_path(spark, "daily-volume")
    R.write_daily_volume(volume, path)
    return volume


def top_accounts_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.top_accounts_by_type(t.accounts, t.account_types)


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.balance_history(t.accounts, t.transactions)


def list_accounts_page(spark: SparkSession, root: str, **params) -> DataFrame:
    return R.list_accounts_page(Tables(spark, root).accounts, **params)


def latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_transactions(Tables(spark, root).transactions)


def failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.failed_transactions(Tables(spark, root).transactions)


def completed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.completed_transactions(Tables(spark, root).transactions)


def pending_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_transactions(Tables(spark, root).transactions)


def recent_completed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_completed_transactions(Tables(spark, root).transactions)


def transactions_in_range(spark: SparkSession, root: str) -> DataFrame:
    return R.transactions_in_range(Tables(spark, root).transactions)


def transactions_for_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.transactions_for_accounts(t.transactions, t.accounts.select("id"))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return R.audit_trail(Tables(spark, root).transfer_logs)


def expired_sessions(spark: SparkSession, root: str) -> DataFrame:
    return R.expired_sessions(Tables(spark, root).sessions)


def idle_sessions(spark: SparkSession, root: str) -> DataFrame:
    return R.idle_sessions(Tables(spark, root).sessions)


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    return R.active_sessions(Tables(spark, root).sessions)


def validate_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.validate_sessions(R.touch_probes(t.session_events), t.sessions)


def accounts_above_balance(spark: SparkSession, root: str, min_balance: str = "10000.00") -> DataFrame:
    return R.accounts_above_balance(Tables(spark, root).accounts, min_balance)


def usernames_exist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.usernames_exist(t.users, R.username_probes(t.users, t.ledger_requests))


def accounts_by_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.accounts_by_user(t.accounts, t.users, t.ledger_requests.select("user_id"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ("users", "account_types", "accounts", "transactions", "transfer_logs", "sessions")
    return R.table_row_counts({n: t.table(n) for n in names})


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ("users", "accounts", "transactions", "transfer_logs", "sessions")
    return R.column_profile({n: t.table(n) for n in names})


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Accounts before and after the absolute balance and status requests are applied."""
    from ledgerlens.operators import changes as C

    t = Tables(spark, root)
    after = C.next_accounts_after_overwrites(t.accounts, t.ledger_requests)
    return R.snapshot_diff(t.accounts, after, F.col("balance") > F.lit(10000).cast("decimal(15,2)"))
