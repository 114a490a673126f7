"""Jobs that publish a changed ledger, recover it after an outage, and look into incidents and locks.

Each takes the folder of table exports and publishes what it writes in ``out``, by default a fresh scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import incidents, locks, publishing, reconcile, recovery
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import current_version, read_version


def ledger(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.table(name) for name in (*publishing.PUBLISHED, "users", "account_types", "ledger_requests")}


def publish_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all waiting requests and publish the ledger; returns control totals per table."""
    return publishing.publish_requests(spark, ledger(spark, root), out or scratch_path(spark, "ledger")).totals


def apply_ledger_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same run as ``publish_ledger``; returns the decision on each request."""
    return publishing.publish_requests(spark, ledger(spark, root), out or scratch_path(spark, "ledger")).decisions


def reconcile_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settle the transfer requests, then compare the accounts as published with the stored ones and the transactions
    that the published ledger has in addition."""
    folder, stored = out or scratch_path(spark, "reconciled"), ledger(spark, root)
    transfers = stored["ledger_requests"].where(F.col("kind") == "TRANSFER")
    publishing.publish_requests(spark, stored | {"ledger_requests": transfers}, folder)
    version = current_version(spark, folder)
    new = read_version(spark, version, "transactions").join(stored["transactions"].select("id"), "id", "left_anti")
    return reconcile.reconcile_balances(stored["accounts"], read_version(spark, version, "accounts"), new)


def rerun_failed_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return recovery.rerun_failed_transfers(t.transactions, t.accounts, t.account_types, t.transfer_logs, out or scratch_path(spark, "rerun"))


def restore_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return recovery.restore_ledger(t.accounts, t.transactions, t.transfer_logs, out or scratch_path(spark, "restored"))


def incident_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return incidents.incident_impact(t.calls, t.transactions, t.accounts, out or scratch_path(spark, "incidents"))


def blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    return locks.blocking_pairs(Tables(spark, root).lock_snapshots)


def lock_wait_chains(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_wait_chains(Tables(spark, root).lock_snapshots)
