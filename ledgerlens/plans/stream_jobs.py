"""Streaming jobs run over a folder of table exports read as file streams until the input is
exhausted. Checkpoints and outputs go to a fresh folder under spark.checkpoint.dir."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import jobs as Z


def stream_call_metrics(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-call-metrics")
    return Z.stream_call_metrics(spark, f"{root}/calls.parquet", f"{base}/checkpoint", f"{base}/output")


def stream_balances(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-balances")
    return Z.stream_balances(spark, f"{root}/transactions.parquet", Tables(spark, root).accounts, f"{base}/checkpoint", f"{base}/output")


def stream_settlement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = scratch_path(spark, "stream-settlement")
    return Z.stream_settlement(spark, f"{root}/ledger_requests.parquet", t.accounts, t.account_types, t.transactions, t.transfer_logs,
                               f"{base}/checkpoint", f"{base}/output")


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-alerts")
    return Z.stream_alerts(spark, f"{root}/metric_samples.parquet", f"{base}/checkpoint", f"{base}/output")


def stream_session_expiry(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-session-expiry")
    return Z.stream_session_expiry(spark, f"{root}/session_events.parquet", Tables(spark, root).sessions,
                                   f"{base}/checkpoint", f"{base}/output")
