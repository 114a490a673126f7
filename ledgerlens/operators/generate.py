"""Bulk ledger generation for load tests.

Tables come from ``spark.range`` and every column is a hash of (seed, table, id), so the result
does not depend on partitioning and a recomputed partition gives the same rows. Proportions follow
the seeding script: n/10 users, n/5 accounts, n transactions and n/2 audit rows; balances up to
100,000.00, amounts from 10.00 to 10,010.00 over 365 days, about 1% each pending and failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import account_number, uuid_from_key
from ledgerlens.sources.schemas import MONEY

START = "2025-06-01 00:00:00"


def _h(seed: int, table: str, salt: str, id_col: str = "id") -> Column:
    """A non-negative pseudo-random long from (seed, table, salt, id)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(table), F.lit(salt), F.col(id_col)))


def _uniform(seed: int, table: str, salt: str, n: int) -> Column:
    return F.pmod(_h(seed, table, salt), F.lit(n))


def generate_ledger(spark: SparkSession, n: int, seed: int = 42, base_column: Column | None = None) -> dict[str, DataFrame]:
    if n < 10:
        raise ValueError("n must be at least 10")
    n_users, n_accounts, n_logs = n // 10, n // 5, n // 2
    start = F.lit(START).cast("timestamp_ntz")
    users = spark.range(1, n_users + 1).select(
        F.col("id"),
        F.concat(F.lit("user"), F.col("id").cast("string")).alias("username"),
        F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("User "), F.col("id").cast("string")).alias("full_name"),
        (start + F.make_dt_interval(secs=_uniform(seed, "users", "t", 365 * 86400))).alias("created_at"),
    ).withColumn("updated_at", F.col("created_at"))
    accounts = spark.range(1, n_accounts + 1).select(
        F.col("id"),
        (_uniform(seed, "accounts", "u", n_users) + 1).alias("user_id"),
        (_uniform(seed, "accounts", "t", 4) + 1).cast("int").alias("account_type_id"),
        account_number("id").alias("account_number"),
        (_uniform(seed, "accounts", "b", 10_000_000).cast("decimal(17,0)") / 100).cast(MONEY).alias("balance"),
        F.lit(0).cast("long").alias("version"),
        F.lit("ACTIVE").alias("status"),
        (start + F.make_dt_interval(secs=_uniform(seed, "accounts", "c", 365 * 86400))).alias("created_at"),
    ).withColumn("updated_at", F.col("created_at"))
    roll = _uniform(seed, "transactions", "s", 100)
    status = F.when(roll == 0, F.lit("PENDING")).when(roll == 1, F.lit("FAILED")).otherwise(F.lit("COMPLETED"))
    src = _uniform(seed, "transactions", "f", n_accounts) + 1
    dst_raw = _uniform(seed, "transactions", "d", n_accounts - 1) + 1
    created = start + F.make_dt_interval(secs=_uniform(seed, "transactions", "c", 365 * 86400))
    txns = spark.range(1, n + 1).select(
        F.col("id"),
        src.alias("from_account_id"),
        F.when(dst_raw >= src, dst_raw + 1).otherwise(dst_raw).alias("to_account_id"),
        ((_uniform(seed, "transactions", "a", 1_000_000) + 1000).cast("decimal(17,0)") / 100).cast(MONEY).alias("amount"),
        F.lit("TRANSFER").alias("transaction_type"),
        status.alias("status"),
        uuid_from_key(F.col("id"), "generated-transaction").alias("correlation_id"),
        F.when(status == "FAILED", F.lit("Insufficient funds")).alias("error_message"),
        created.alias("created_at"),
    ).withColumn("completed_at", F.when(F.col("status") != "PENDING", F.col("created_at") + F.expr("INTERVAL 1 SECOND")))
    logs = spark.range(1, n_logs + 1).select(F.col("id"), (F.col("id") * 2 - 1).alias("transaction_id")).join(
        txns.select(F.col("id").alias("transaction_id"), "from_account_id", "to_account_id", "amount", "status", "correlation_id",
                    F.col("created_at").alias("logged_at")),
        "transaction_id",
    ).withColumn("status", F.when(F.col("status") == "FAILED", F.lit("FAILED")).when(F.col("status") == "PENDING", F.lit("INITIATED")).otherwise(F.lit("COMPLETED")))
    return {"users": users, "accounts": accounts, "transactions": txns, "transfer_logs": logs}


def ledger_summary(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        amount = F.sum("amount") if "amount" in df.columns else F.sum("balance") if "balance" in df.columns else F.lit(None)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"),
                            amount.cast("decimal(25,2)").alias("total_money")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
