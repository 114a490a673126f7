"""Integrity and reconciliation jobs over a folder of table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import constraints as Q
from ledgerlens.operators import reconcile as RC
from ledgerlens.session import scratch_path
from ledgerlens.sources.schemas import LEDGER_TABLES
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import publish


def _ledger(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.table(name) for name in LEDGER_TABLES}


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_rows(_ledger(spark, root))


def conform_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.conform_rows(_ledger(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(_ledger(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys(_ledger(spark, root))


def check_minimum_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.check_minimum_balance(t.accounts, t.account_types)


def classify_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.classify_violations(Tables(spark, root).transactions)


def integrity_report(spark: SparkSession, root: str, out: str | None = None, required: tuple[str, ...] = ()) -> DataFrame:
    """Violations per constraint; each offending row is published. Fails if one of the ``required`` constraints is broken."""
    rows = publish(out or scratch_path(spark, "integrity"), {"violations": Q.integrity_violations(_ledger(spark, root))})["violations"]
    report = Q.integrity_report(rows)
    if required:
        Q.enforce(report, list(required))
    return report


def verify_durable(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RC.verify_durable(RC.correlation_probes(t.ledger_requests, t.transactions), t.transactions, t.transfer_logs)


def verify_committed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RC.verify_committed(t.transactions, t.transfer_logs)


def audit_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RC.audit_completeness(t.transactions, t.transfer_logs)


def closed_account_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RC.closed_account_activity(t.transactions, t.accounts)
