"""Recovering the ledger after an outage: running failed transfers again, and going back to a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import distinct_by, is_completed
from ledgerlens.operators.ledger_pass import next_accounts
from ledgerlens.operators.legs import signed_legs
from ledgerlens.operators.settlement import largest_id, new_transactions, new_transfer_logs, settle, transfer_decisions
from ledgerlens.session import scratch_path
from ledgerlens.sources.schemas import LEDGER_REQUESTS, MONEY, MONEY_SUM
from ledgerlens.sources.versions import publish

PASSING_FAULTS = ("deadlock", "concurrent update", "timeout", "timed out")


def open_payments(transactions: DataFrame) -> DataFrame:
    """Payments of which every attempt failed, with their last attempt and whether only a passing fault stopped it.

    Transfers with the same correlation id (in any case), sides and amount are attempts at one payment.
    """
    last = F.max_by(F.struct("correlation_id", "error_message", "created_at"), "id").alias("last")
    payments = distinct_by(transactions.where("transaction_type = 'TRANSFER'"), "id").groupBy(
        F.lower("correlation_id").alias("payment"), "from_account_id", "to_account_id", "amount").agg(
        F.max("id").alias("transaction_id"), F.count("*").alias("attempts"), last, F.every(F.col("status").isin("FAILED", "ROLLED_BACK")).alias("open"))
    message = F.lower("last.error_message")
    passing = F.coalesce(F.greatest(*[F.contains(message, F.lit(fault)) for fault in PASSING_FAULTS]), F.lit(False))
    return payments.where("open").select("transaction_id", "attempts", "from_account_id", "to_account_id", "amount", "last.correlation_id", "last.created_at", passing.alias("passing"))


def rerun_failed_transfers(transactions: DataFrame, accounts: DataFrame, account_types: DataFrame, logs: DataFrame, folder: str) -> DataFrame:
    """Run open payments again that a passing fault stopped, and publish the ledger that results in ``folder``.

    They apply in order of their last attempt's id, by the rules of settlement. The published accounts, transactions and
    audit rows are whole tables. An accepted payment leaves a completed transaction with its own correlation id there, by
    which a second run knows that it is no longer open.
    """
    spark = transactions.sparkSession
    path = scratch_path(spark, "open-payments")
    open_payments(transactions).write.parquet(path)
    payments = spark.read.parquet(path)
    request = {"seq": "transaction_id", "account_id": "from_account_id", "counter_account_id": "to_account_id", "amount": "amount", "correlation_id": "correlation_id", "requested_at": "created_at"}
    requests = payments.where("passing").select(*[
        F.lit("TRANSFER").alias("kind") if f.name == "kind" else (F.col(request[f.name]) if f.name in request else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LEDGER_REQUESTS.fields])
    result = settle(requests, accounts, account_types)
    decisions = transfer_decisions(result)
    new = new_transactions(decisions.where("accepted"), requests, largest_id(transactions), any_correlation_id=True)
    written = publish(folder, {
        "decisions": decisions, "accounts": next_accounts(accounts, result.touched), "transactions": transactions.unionByName(new),
        "transfer_logs": logs.unionByName(new_transfer_logs(new, largest_id(logs)))})
    decided = payments.join(written["decisions"].withColumnRenamed("seq", "transaction_id"), "transaction_id", "left")
    decision = F.when(~F.col("passing"), "permanent").when(F.col("accepted"), "accepted").otherwise("rejected")
    return decided.select("transaction_id", "attempts", decision.alias("decision"), "reason", "from_balance_after", "to_balance_after")


def restore_ledger(accounts: DataFrame, transactions: DataFrame, logs: DataFrame, folder: str, moment: str = "2026-06-15 00:00:00") -> DataFrame:
    """Undo every movement of money that took effect after ``moment``, and publish the ledger of then in ``folder``.

    A movement takes effect when its transaction was created or completed, whichever is later. Published are the accounts
    with their balances of then (a changed account gets a new version, as versions never go back), the transactions and
    audit rows of then, with transactions that finished later pending again, and the undone ones for re-entry.
    """
    then = F.lit(moment).cast("timestamp_ntz")
    undone = distinct_by(transactions.where(is_completed() & (F.greatest("created_at", "completed_at") > then)), "id")
    back = signed_legs(undone).groupBy("account_id").agg(F.count("*").alias("legs_undone"), F.sum("delta").alias("moved"))
    restored = accounts.where(F.col("created_at") <= then).join(back.withColumnRenamed("account_id", "id"), "id", "left").withColumn(
        "restored_balance", (F.col("balance") - F.coalesce("moved", F.lit(0).cast(MONEY))).cast(MONEY_SUM)).withColumn("legs_undone", F.coalesce("legs_undone", F.lit(0)).cast("long"))
    now = {"balance": F.col("restored_balance"), "version": F.col("version") + F.when(F.col("legs_undone") > 0, 1).otherwise(0), "updated_at": F.least("updated_at", then)}
    later = F.coalesce(F.col("completed_at") > then, F.lit(False))
    pending = {"status": F.when(later, "PENDING").otherwise(F.col("status")), "completed_at": F.when(~later, F.col("completed_at")), "error_message": F.when(~later, F.col("error_message"))}
    publish(folder, {
        "accounts": restored.select(*[now.get(c, F.col(c)).alias(c) for c in accounts.columns]),
        "transactions": transactions.where(F.col("created_at") <= then).select(*[pending.get(c, F.col(c)).alias(c) for c in transactions.columns]),
        "transfer_logs": logs.where(F.col("logged_at") <= then), "undone": undone})
    return restored.select(F.col("id").alias("account_id"), "balance", "legs_undone", "restored_balance")
