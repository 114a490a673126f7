"""Reconciliation of balances and of the audit trail against the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, distinct_by, is_completed, zero_money
from ledgerlens.operators.legs import signed_legs
from ledgerlens.sources.schemas import MONEY_SUM


def reconcile_balances(opening: DataFrame, closing: DataFrame, txns: DataFrame) -> DataFrame:
    """Per account of either snapshot: opening and closing balance and version, the successful
    movements between them (completed legs of ``txns``), and whether closing = opening + movements
    and the version rose by exactly the number of movements. A mismatch flags a lost update."""
    moves = (
        signed_legs(distinct_by(txns.where(is_completed()), "id"))
        .groupBy("account_id")
        .agg(F.sum("delta").alias("movement"), F.count(F.lit(1)).alias("movements"))
    )
    o = opening.select(F.col("id").alias("account_id"), F.col("balance").alias("opening_balance"), F.col("version").alias("opening_version"))
    c = closing.select(F.col("id").alias("account_id"), F.col("balance").alias("closing_balance"), F.col("version").alias("closing_version"))
    j = o.join(c, "account_id", "full_outer").join(moves, "account_id", "left")
    movement = F.coalesce(F.col("movement"), zero_money())
    movements = F.coalesce(F.col("movements"), F.lit(0)).cast("long")
    expected = (F.coalesce(F.col("opening_balance"), zero_money()) + movement).cast(MONEY_SUM)
    return j.select(
        "account_id", "opening_balance", "closing_balance", movement.cast(MONEY_SUM).alias("movement"),
        movements.alias("movements"), expected.alias("expected_balance"),
        (F.col("closing_balance") == expected).alias("balance_ok"),
        ((F.col("closing_version") - F.coalesce(F.col("opening_version"), F.lit(0))) == movements).alias("version_ok"),
    )


def _log_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("logs"))


def _txn_counts(txns: DataFrame) -> DataFrame:
    return distinct_by(txns, "id").groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("transactions"), count_if(is_completed()).alias("completed")
    )


def verify_durable(probes: DataFrame, txns: DataFrame, logs: DataFrame) -> DataFrame:
    """For each probed correlation id: transactions, completed ones and audit rows; durable when it
    has a completed transaction and an audit row. Unknown ids give zeros and false."""
    p = probes.select("correlation_id").where(F.col("correlation_id").isNotNull()).distinct()
    j = p.join(_txn_counts(txns), "correlation_id", "left").join(_log_counts(logs), "correlation_id", "left")
    t, c, lg = (F.coalesce(F.col(x), F.lit(0)).cast("long") for x in ("transactions", "completed", "logs"))
    return j.select("correlation_id", t.alias("transactions"), c.alias("completed"), lg.alias("logs"), ((c > 0) & (lg > 0)).alias("durable"))


def correlation_probes(requests: DataFrame, txns: DataFrame) -> DataFrame:
    return requests.select("correlation_id").unionByName(txns.select("correlation_id"))


def verify_committed(txns: DataFrame, logs: DataFrame) -> DataFrame:
    """Per correlation id of the transactions: verified when all its transactions committed and the
    audit rows number exactly the transactions (the literal rule; a normal transfer has two)."""
    j = _txn_counts(txns).join(_log_counts(logs), "correlation_id", "left")
    lg = F.coalesce(F.col("logs"), F.lit(0)).cast("long")
    return j.select(
        "correlation_id", "transactions", F.col("completed").alias("committed"), lg.alias("logs"),
        ((F.col("transactions") > 0) & (F.col("completed") == F.col("transactions")) & (lg == F.col("transactions"))).alias("verified"),
    )


def audit_completeness(txns: DataFrame, logs: DataFrame) -> DataFrame:
    """Each completed transfer with its INITIATED and COMPLETED audit rows (matched by transaction
    id) and how many of those disagree on amount or accounts."""
    transfers = distinct_by(txns.where((F.col("transaction_type") == "TRANSFER") & is_completed()), "id").select(
        F.col("id").alias("transaction_id"), F.col("amount").alias("_amt"), F.col("from_account_id").alias("_from"),
        F.col("to_account_id").alias("_to"),
    )
    l2 = logs.where(F.col("status").isin("INITIATED", "COMPLETED"))
    j = transfers.join(l2, "transaction_id", "left")
    agrees = (F.col("amount") == F.col("_amt")) & (F.col("from_account_id") == F.col("_from")) & (F.col("to_account_id") == F.col("_to"))
    out = j.groupBy("transaction_id").agg(
        count_if(F.col("status") == "INITIATED").alias("initiated"),
        count_if(F.col("status") == "COMPLETED").alias("completed_logs"),
        count_if(F.col("status").isNotNull() & ~F.coalesce(agrees, F.lit(False))).alias("mismatched"),
    )
    return out.withColumn(
        "complete", (F.col("initiated") == 1) & (F.col("completed_logs") == 1) & (F.col("mismatched") == 0)
    )


def closed_account_activity(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions naming a CLOSED account, one row per (transaction, side)."""
    closed = accounts.where(F.col("status") == "CLOSED").select(F.col("id").alias("account_id")).distinct()
    t = distinct_by(txns, "id")
    cols = ["transaction_type", "status", "amount", "created_at"]
    sides = t.select(F.col("id").alias("transaction_id"), F.col("from_account_id").alias("account_id"), F.lit("from").alias("side"), *cols).unionByName(
        t.select(F.col("id").alias("transaction_id"), F.col("to_account_id").alias("account_id"), F.lit("to").alias("side"), *cols)
    )
    return sides.where(F.col("account_id").isNotNull()).join(closed, "account_id", "left_semi").select(
        "transaction_id", "account_id", "side", *cols
    )
