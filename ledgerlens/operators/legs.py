"""Legs: each transaction as one row per account it names.

A transaction becomes up to two rows ``(transaction_id, account_id, debit, credit, direction)``: one
for the source and one for the destination. A transaction whose source equals its destination gives
a single ``self`` leg carrying both amounts, so it counts once per account. Legs turn every
"source OR destination" join into an equi-join on ``account_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transaction_legs(txns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    src = F.col("from_account_id")
    dst = F.col("to_account_id")
    amount = F.col("amount")
    same = src.isNotNull() & dst.isNotNull() & (src == dst)
    out_legs = txns.where(src.isNotNull()).select(
        F.col("id").alias("transaction_id"),
        src.alias("account_id"),
        amount.alias("debit"),
        F.when(same, amount).alias("credit"),
        F.when(same, F.lit("self")).otherwise(F.lit("out")).alias("direction"),
        *keep,
    )
    in_legs = txns.where(dst.isNotNull() & (src.isNull() | (src != dst))).select(
        F.col("id").alias("transaction_id"),
        dst.alias("account_id"),
        F.lit(None).cast("decimal(15,2)").alias("debit"),
        amount.alias("credit"),
        F.lit("in").alias("direction"),
        *keep,
    )
    return out_legs.unionByName(in_legs)


def signed_legs(txns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Money movements: ``delta`` = -amount for the source and +amount for the destination, one row
    per side (a self-transfer gives two rows that cancel). ``leg_order`` puts the debit first."""
    src = txns.where(F.col("from_account_id").isNotNull()).select(
        F.col("id").alias("transaction_id"),
        F.col("from_account_id").alias("account_id"),
        (-F.col("amount")).cast("decimal(16,2)").alias("delta"),
        F.lit(0).alias("leg_order"),
        *keep,
    )
    dst = txns.where(F.col("to_account_id").isNotNull()).select(
        F.col("id").alias("transaction_id"),
        F.col("to_account_id").alias("account_id"),
        F.col("amount").cast("decimal(16,2)").alias("delta"),
        F.lit(1).alias("leg_order"),
        *keep,
    )
    return src.unionByName(dst)


def store_legs(txns: DataFrame, table: str, folder: str, buckets: int) -> DataFrame:
    """Keep the legs of ``txns`` as a table in ``buckets`` by account, its files in ``folder``.

    Later jobs that group or join it by ``account_id`` read each bucket in one task instead of shuffling. Choose enough
    buckets for one to fit in a task's memory; a table of accounts in as many buckets joins without any shuffle.
    """
    legs = transaction_legs(txns.dropDuplicates(["id"]))
    legs.repartition(buckets, "account_id").write.bucketBy(buckets, "account_id").sortBy("account_id").option("path", folder).mode("overwrite").saveAsTable(table)
    return txns.sparkSession.table(table)
