"""Bulk settlement of transfer requests, and what an accepted one leaves behind.

Transfers are applied in ``seq`` order by the pass over all request kinds (``ledger_pass``), so earlier credits fund
later debits. Each accepted one becomes a COMPLETED transaction with an INITIATED and a COMPLETED audit row. New ids
follow from the request's ``seq``, so a repeated run makes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import uuid_from_key, valid_uuid
from ledgerlens.operators.ledger_pass import DEFAULT_CAP, LedgerPass, apply_requests, next_accounts
from ledgerlens.sources.versions import publish, written


def settle(requests: DataFrame, accounts: DataFrame, account_types: DataFrame, cap: str = DEFAULT_CAP) -> LedgerPass:
    """Apply the requests of kind TRANSFER alone."""
    return apply_requests(requests.where(F.col("kind") == "TRANSFER"), accounts, account_types, cap)


def transfer_decisions(result: LedgerPass) -> DataFrame:
    return result.decisions.where(F.col("kind") == "TRANSFER").select(
        "seq", "accepted", "reason", F.col("balance_after").alias("from_balance_after"), F.col("other_balance_after").alias("to_balance_after"))


def settle_transfer_requests(requests: DataFrame, accounts: DataFrame, account_types: DataFrame, cap: str = DEFAULT_CAP) -> DataFrame:
    return transfer_decisions(settle(requests, accounts, account_types, cap))


def largest_id(table: DataFrame) -> int:
    return table.agg(F.max("id")).first()[0] or 0


def new_transactions(accepted: DataFrame, requests: DataFrame, first_id: int, any_correlation_id: bool = False) -> DataFrame:
    """One COMPLETED transfer for each ``seq`` of ``accepted``, with ids from ``first_id`` on.

    A request without a valid correlation id gets one derived from its ``seq``, unless ``any_correlation_id`` is set.
    """
    correlation = F.when(F.lit(any_correlation_id) | F.coalesce(valid_uuid("correlation_id"), F.lit(False)), F.col("correlation_id")).otherwise(uuid_from_key(F.col("seq")))
    return requests.where(F.col("kind") == "TRANSFER").join(accepted.select("seq"), "seq").select(
        (F.lit(first_id) + F.col("seq")).cast("long").alias("id"), F.col("account_id").alias("from_account_id"), F.col("counter_account_id").alias("to_account_id"),
        "amount", F.lit("TRANSFER").alias("transaction_type"), F.lit("COMPLETED").alias("status"), correlation.alias("correlation_id"),
        F.lit(None).cast("string").alias("error_message"), F.col("requested_at").alias("created_at"), F.col("requested_at").alias("completed_at"))


def new_transfer_logs(transactions: DataFrame, first_id: int) -> DataFrame:
    """An INITIATED and a COMPLETED audit row for each new transaction, with its correlation id."""
    steps = F.posexplode(F.array(F.lit("INITIATED"), F.lit("COMPLETED"))).alias("step", "log_status")
    return transactions.select("*", steps).select(
        (F.lit(first_id) + F.col("id") * 2 + F.col("step")).cast("long").alias("id"), F.col("id").alias("transaction_id"), "from_account_id", "to_account_id",
        "amount", F.col("log_status").alias("status"), "correlation_id", F.col("created_at").alias("logged_at"))


def write_settlement(result: LedgerPass, requests: DataFrame, accounts: DataFrame, transactions: DataFrame, logs: DataFrame, folder: str) -> DataFrame:
    """Publish the next accounts, the new transactions, audit rows and rejects; returns the decisions as written."""
    decisions = written(transfer_decisions(result), "transfer-decisions")
    new = new_transactions(decisions.where("accepted"), requests, largest_id(transactions))
    publish(folder, {
        "accounts": next_accounts(accounts, result.touched), "transactions": new, "transfer_logs": new_transfer_logs(new, largest_id(logs)),
        "rejected": decisions.where("not accepted").select("seq", "reason")})
    return decisions
