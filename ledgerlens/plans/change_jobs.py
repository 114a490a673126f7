"""Ledger change jobs over a folder of table exports.

Each returns the decisions on its requests or the result per account, and publishes the tables as they are afterwards
in ``out`` (by default a fresh scratch folder), with rejected requests where there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import changes as C
from ledgerlens.operators import generate as G
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import publish, written


def apply_withdrawal_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "withdrawals")
    decisions = written(C.apply_withdrawal_requests(t.ledger_requests, t.accounts, t.account_types), "withdrawal-decisions")
    publish(folder, {"accounts": C.next_accounts_after_withdrawals(decisions, t.ledger_requests, t.accounts)})
    return decisions


def apply_credit_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "credits")
    credits = written(C.apply_credit_requests(t.ledger_requests, t.accounts), "credited-accounts")
    publish(folder, {"accounts": C.next_accounts_after_credits(credits, t.ledger_requests, t.accounts)})
    return credits


def apply_versioned_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "versioned-updates")
    decisions = written(C.apply_versioned_updates(t.ledger_requests, t.accounts), "update-decisions")
    publish(folder, {"accounts": C.next_accounts_after_versioned_updates(decisions, t.ledger_requests, t.accounts)})
    return decisions


def set_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "balances")
    asked = t.ledger_requests.where("kind = 'SET_BALANCE'")
    publish(folder, {"accounts": C.next_accounts_after_overwrites(t.accounts, asked), "rejected": C.rejected_balance_requests(asked, t.accounts)})
    return C.set_balances(asked, t.accounts)


def set_account_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "statuses")
    asked = t.ledger_requests.where("kind = 'SET_STATUS'")
    publish(folder, {"accounts": C.next_accounts_after_overwrites(t.accounts, asked), "rejected": C.rejected_status_requests(asked, t.accounts)})
    return C.set_account_status(asked, t.accounts)


def open_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t, folder = Tables(spark, root), out or scratch_path(spark, "opened-accounts")
    decisions = written(C.open_accounts(t.ledger_requests, t.users, t.account_types, t.accounts), "opening-decisions")
    publish(folder, {"accounts": t.accounts.unionByName(C.new_account_rows(decisions, t.ledger_requests))})
    return decisions


def provision_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.provision_accounts(t.users, t.account_types, t.accounts)


def deletable_accounts(spark: SparkSession, root: str, out: str | None = None, requested: DataFrame | None = None) -> DataFrame:
    """Which accounts could be deleted. If some are ``requested`` (``account_id``), accounts are published without them."""
    t = Tables(spark, root)
    decisions = C.deletable_accounts(t.accounts, t.transactions, t.transfer_logs)
    if requested is not None:
        publish(out or scratch_path(spark, "kept-accounts"), {"accounts": C.accounts_after_deletion(t.accounts, decisions, requested.select(F.col("account_id").alias("id")))})
    return decisions


def deletable_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.deletable_users(t.users, t.accounts, t.sessions)


def delete_logs_by_correlation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Removes the audit rows of rolled-back requests and reports the count per correlation id."""
    t = Tables(spark, root)
    remaining, removed = C.delete_logs_by_correlation(t.transfer_logs, t.transactions.where("status = 'ROLLED_BACK'").select("correlation_id"))
    publish(out or scratch_path(spark, "kept-logs"), {"transfer_logs": remaining})
    return removed


def finalize_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pending transactions finalised from the outcome of their transfer-service call."""
    t = Tables(spark, root)
    final = written(C.finalize_transactions(t.transactions, t.calls), "final-statuses")
    publish(out or scratch_path(spark, "finalized"), {"transactions": C.next_transactions(t.transactions, final)})
    return final


def apply_session_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    publish(out or scratch_path(spark, "sessions"), {"sessions": C.next_sessions(t.session_events, t.sessions), "ignored": C.ignored_session_events(t.session_events, t.sessions)})
    return C.session_state(t.session_events, t.sessions)


def purge_expired_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sessions that stay; how many were removed is published beside them."""
    sessions = Tables(spark, root).sessions
    gone = F.count("*") - F.lit(C.purge_expired_sessions(sessions).count())
    kept = publish(out or scratch_path(spark, "live-sessions"), {"sessions": C.purge_expired_sessions(sessions), "removed": sessions.agg(gone.alias("removed"))})["sessions"]
    return kept.select(F.col("id").alias("session_id"), "user_id", "session_token", "expires_at")


def load_users_if_absent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    inserted, skipped = C.load_users_if_absent(Tables(spark, root).users)
    return publish(out or scratch_path(spark, "loaded-users"), {"users": inserted, "skipped": skipped})["users"]


def generate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Bulk load-test ledger sized from the given transactions table: a summary per generated table."""
    n = Tables(spark, root).transactions.count()
    return G.ledger_summary(G.generate_ledger(spark, n))
