"""Ledger lookups, joins, grouped reports, rankings and pages.

Every function takes the ledger tables as DataFrames and returns a DataFrame. Transactions may hold
identical repeated exports, so they are made distinct by id first. ``account_types`` is a fixed,
four-row dimension and is the only side broadcast explicitly; every other join is left to Catalyst
and adaptive execution, whose broadcast threshold is a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import (
    count_if,
    distinct_by,
    is_completed,
    money_sum,
    seconds_between,
    zero_money,
)
from ledgerlens.functions.sequences import sliced_running
from ledgerlens.operators.legs import signed_legs, transaction_legs
from ledgerlens.sources.schemas import MONEY, MONEY_SUM


def ntz(value: str) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return F.lit(value).cast("timestamp_ntz")


def _active(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("status") == "ACTIVE")


# ---------------------------------------------------------------- key lookups and filters


def accounts_by_id(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """Accounts whose id is in a DataFrame of probe ids (column ``id``)."""
    return accounts.join(ids.select("id").distinct(), "id", "left_semi")


def accounts_by_status(accounts: DataFrame, status: str) -> DataFrame:
    return accounts.where(F.col("status") == status)


def active_accounts_by_user(accounts: DataFrame, user_ids: DataFrame) -> DataFrame:
    return _active(accounts).join(user_ids.select(F.col("user_id")).distinct(), "user_id", "left_semi")


def accounts_above_balance(accounts: DataFrame, min_balance: str = "10000.00") -> DataFrame:
    """Accounts of any status with balance strictly above ``min_balance``, richest first, with the
    count of all such accounts on every row."""
    hits = accounts.where(F.col("balance") > F.lit(min_balance).cast(MONEY))
    total = hits.select(F.count(F.lit(1))).scalar()
    return hits.select(
        F.col("id").alias("account_id"), "balance", "status", total.cast("long").alias("matching")
    ).orderBy(F.col("balance").desc(), F.col("account_id"))


def count_above_balance(accounts: DataFrame, min_balance: str = "10000.00") -> DataFrame:
    return accounts.where(F.col("balance") > F.lit(min_balance).cast(MONEY)).agg(F.count(F.lit(1)).alias("accounts"))


def users_by_key(users: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Exact, case-sensitive lookup of users by username or email."""
    return users.join(values.select(F.col(values.columns[0]).alias(column)).distinct(), column, "left_semi")


def usernames_exist(users: DataFrame, probes: DataFrame) -> DataFrame:
    """For each distinct probed username: whether a user has exactly that name, and how many."""
    counts = users.groupBy("username").agg(F.count(F.lit(1)).alias("users"))
    return (
        probes.select("username").distinct()
        .join(counts, "username", "left")
        .select("username", F.col("users").isNotNull().alias("exists"), F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def username_probes(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Probe names built from the data: each username, the same upper-cased, and 'user<id>' for
    each user id named by an OPEN request."""
    return (
        users.select("username")
        .unionByName(users.select(F.upper("username").alias("username")))
        .unionByName(
            requests.where((F.col("kind") == "OPEN") & F.col("user_id").isNotNull())
            .select(F.concat(F.lit("user"), F.col("user_id").cast("string")).alias("username"))
        )
    )


def transactions_by_status(txns: DataFrame, status: str) -> DataFrame:
    return distinct_by(txns.where(F.col("status") == status), "id")


def transactions_by_correlation(txns: DataFrame, ids: DataFrame) -> DataFrame:
    return distinct_by(txns, "id").join(ids.select("correlation_id").distinct(), "correlation_id", "left_semi")


def failed_transactions(txns: DataFrame) -> DataFrame:
    return (
        distinct_by(txns.where((F.col("status") == "FAILED") & F.col("error_message").isNotNull()), "id")
        .select(F.col("id").alias("transaction_id"), "amount", "error_message", "created_at")
        .orderBy(F.col("created_at").desc(), F.col("transaction_id"))
    )


def completed_transactions(txns: DataFrame) -> DataFrame:
    return (
        distinct_by(txns.where(is_completed()), "id")
        .select(F.col("id").alias("transaction_id"), "transaction_type", "amount", "created_at", "completed_at")
        .orderBy(F.col("completed_at").desc_nulls_first(), F.col("transaction_id"))
    )


def pending_transactions(txns: DataFrame, now: str = "2026-06-29 00:00:00") -> DataFrame:
    return (
        distinct_by(txns.where(F.col("status") == "PENDING"), "id")
        .select(
            F.col("id").alias("transaction_id"), "transaction_type", "from_account_id", "to_account_id", "amount",
            "created_at", (seconds_between(ntz(now), F.col("created_at")) / F.lit(3600.0)).alias("age_hours"),
        )
        .orderBy(F.col("created_at").desc(), F.col("transaction_id"))
    )


def recent_completed_transactions(txns: DataFrame, now: str = "2026-06-28 18:00:00", minutes: int = 60) -> DataFrame:
    """Completed transactions created within the last ``minutes`` before ``now`` (by creation time)."""
    start = ntz(now) - F.make_dt_interval(mins=F.lit(minutes))
    return (
        distinct_by(txns.where(is_completed() & (F.col("created_at") >= start) & (F.col("created_at") <= ntz(now))), "id")
        .select(F.col("id").alias("transaction_id"), "from_account_id", "to_account_id", "amount", "created_at")
    )


def recent_transactions(txns: DataFrame, since: str) -> DataFrame:
    return distinct_by(txns.where(F.col("created_at") >= ntz(since)), "id").orderBy(F.col("created_at").desc(), "id")


def transactions_in_range(
    txns: DataFrame, t0: str = "2026-06-10 00:00:00", t1: str = "2026-06-10 23:59:59.999999"
) -> DataFrame:
    return (
        distinct_by(txns.where(F.col("created_at").between(ntz(t0), ntz(t1))), "id")
        .select(F.col("id").alias("transaction_id"), "transaction_type", "status", "amount", "created_at")
        .orderBy("created_at", "transaction_id")
    )


def transactions_for_accounts(txns: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Every (account, transaction) where the account is source ('out'), destination ('in') or
    both ('self'). ``account_ids`` holds the probe ids in column ``id``."""
    legs = transaction_legs(distinct_by(txns, "id"), keep=["amount", "status", "created_at"])
    probes = account_ids.select(F.col("id").alias("account_id")).distinct()
    return legs.join(probes, "account_id", "left_semi").select(
        "account_id", "transaction_id", "direction", "amount", "status", "created_at"
    )


def audit_trail(logs: DataFrame) -> DataFrame:
    """Each audit row with its step within its correlation id (by logged_at, then id)."""
    w = Window.partitionBy("correlation_id").orderBy("logged_at", "id")
    return logs.select(
        "correlation_id", F.col("id").alias("log_id"), "transaction_id", "status", "amount", "logged_at",
        F.row_number().over(w).cast("int").alias("step"),
    )


def logs_for_account(logs: DataFrame, account_id: int) -> DataFrame:
    return logs.where((F.col("from_account_id") == account_id) | (F.col("to_account_id") == account_id))


def logs_in_range(logs: DataFrame, t0: str, t1: str) -> DataFrame:
    return logs.where(F.col("logged_at").between(ntz(t0), ntz(t1))).orderBy("logged_at", "id")


def active_sessions(sessions: DataFrame, now: str = "2026-06-15 12:00:00") -> DataFrame:
    """Sessions live at ``now`` (expires_at strictly after it)."""
    return sessions.where(F.col("expires_at") > ntz(now)).select(
        F.col("id").alias("session_id"), "user_id", "session_token", "expires_at", "last_accessed_at"
    )


def expired_sessions(sessions: DataFrame, now: str = "2026-06-15 12:00:00") -> DataFrame:
    """Sessions expired at ``now``, including those expiring exactly then."""
    return sessions.where(F.col("expires_at") <= ntz(now)).select(
        F.col("id").alias("session_id"), "user_id", "session_token", "expires_at"
    )


def idle_sessions(sessions: DataFrame, threshold: str = "2026-06-15 00:00:00") -> DataFrame:
    return sessions.where(F.col("last_accessed_at") < ntz(threshold)).select(
        F.col("id").alias("session_id"), "user_id", "last_accessed_at", "expires_at"
    )


def validate_sessions(probes: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each probe (seq, session_token, event_ts): valid when some session has exactly that token
    and expires after the probe's time. Sessions are reduced to one row per token first."""
    latest = sessions.groupBy("session_token").agg(F.max("expires_at").alias("_exp"))
    return probes.join(latest, "session_token", "left").select(
        "seq", "session_token", F.coalesce(F.col("_exp") > F.col("event_ts"), F.lit(False)).alias("valid")
    )


def touch_probes(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == "TOUCH").select("seq", "session_token", "event_ts")


# ---------------------------------------------------------------- joins


def accounts_with_users(accounts: DataFrame, users: DataFrame) -> DataFrame:
    return (
        _active(accounts)
        .join(users.select(F.col("id").alias("user_id"), "username", "email", "full_name"), "user_id")
        .select(F.col("id").alias("account_id"), "account_number", "balance", "username", "email", "full_name")
        .orderBy(F.col("balance").desc(), F.col("account_id"))
    )


def account_transaction_stats(
    accounts: DataFrame, users: DataFrame, account_types: DataFrame, txns: DataFrame, min_count: int = 0,
    legs: DataFrame | None = None,
) -> DataFrame:
    """Active accounts with owner and type, their transaction count (every status, a self-transfer
    once) and the amounts sent and received. The "source OR destination" join is rewritten as
    legs, aggregated per account before the join. Given ``legs`` stored in buckets by account (see
    ``legs.store_legs``), they are neither made anew nor shuffled."""
    stats = (
        (transaction_legs(distinct_by(txns, "id")) if legs is None else legs)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("debit").alias("total_debited"),
            F.sum("credit").alias("total_credited"),
        )
    )
    base = (
        _active(accounts)
        .join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
        .join(F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "type_name")), "account_type_id")
        .select(F.col("id").alias("account_id"), "account_number", "balance", "username", "type_name")
    )
    out = base.join(stats, "account_id", "left").select(
        "account_id", "account_number", "balance", "username", "type_name",
        F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce("total_debited", zero_money()).cast(MONEY_SUM).alias("total_debited"),
        F.coalesce("total_credited", zero_money()).cast(MONEY_SUM).alias("total_credited"),
    )
    if min_count > 0:
        out = out.where(F.col("tx_count") >= min_count)
    return out


def high_value_accounts(
    accounts: DataFrame, users: DataFrame, account_types: DataFrame, min_balance: str = "1000.00"
) -> DataFrame:
    rich = _active(accounts).where(F.col("balance") >= F.lit(min_balance).cast(MONEY))
    return (
        rich.join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
        .join(F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "type_name")), "account_type_id")
        .select(F.col("id").alias("account_id"), "balance", "username", "type_name")
        .orderBy(F.col("balance").desc(), F.col("account_id"))
    )


def search_accounts(
    accounts: DataFrame,
    users: DataFrame,
    min_balance: str | None = None,
    max_balance: str | None = None,
    status: str | None = None,
    username: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Optional filters ANDed; absent ones do not filter. The username fragment is a case-sensitive
    LIKE '%fragment%' in which % and _ keep their wildcard meaning."""
    acc = accounts
    if min_balance is not None:
        acc = acc.where(F.col("balance") >= F.lit(min_balance).cast(MONEY))
    if max_balance is not None:
        acc = acc.where(F.col("balance") <= F.lit(max_balance).cast(MONEY))
    if status is not None:
        acc = acc.where(F.col("status") == status)
    u = users.select(F.col("id").alias("user_id"), "username")
    if username is not None:
        u = u.where(F.col("username").like(f"%{username}%"))
    return (
        acc.join(u, "user_id")
        .select(F.col("id").alias("account_id"), "balance", "status", "username")
        .orderBy(F.col("balance").desc(), F.col("account_id"))
        .limit(limit)
    )


def accounts_full(accounts: DataFrame, users: DataFrame, account_types: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` active accounts by id, with user and account type nested."""
    return (
        _active(accounts)
        .join(users.select(F.col("id").alias("user_id"), F.struct(F.col("id"), "username", "email").alias("user")), "user_id")
        .join(
            F.broadcast(account_types.select(
                F.col("id").alias("account_type_id"),
                F.struct(F.col("id"), "type_name", "min_balance").alias("account_type"),
            )),
            "account_type_id",
        )
        .select(F.col("id").alias("account_id"), "balance", "user", "account_type")
        .orderBy("account_id")
        .limit(limit)
    )


def account_details(accounts: DataFrame, users: DataFrame, account_types: DataFrame) -> DataFrame:
    return (
        accounts.join(users.select(F.col("id").alias("user_id"), "username", "email"), "user_id", "left")
        .join(F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "type_name", "min_balance")),
              "account_type_id", "left")
    )


def user_with_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every user with the array of their accounts (id, balance, status) sorted by id; empty when
    they have none."""
    per_user = accounts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id"), F.col("balance"), F.col("status")))).alias("accounts")
    )
    empty = F.array().cast("array<struct<id:bigint,balance:decimal(15,2),status:string>>")
    return users.select(F.col("id").alias("user_id"), "username").join(per_user, "user_id", "left").select(
        "user_id", "username", F.coalesce(F.col("accounts"), empty).alias("accounts")
    )


def transaction_with_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct transaction with its source and destination account records, either null when
    the side is null or names no account. A hot account on the big side is split by AQE's skew join."""

    def side(prefix: str) -> DataFrame:
        return accounts.select(
            F.col("id").alias(f"{prefix}_id"),
            F.struct(F.col("id"), "account_number", "balance", "status").alias(f"{prefix}_account"),
        )

    t = distinct_by(txns, "id")
    return (
        t.join(side("from"), t["from_account_id"] == F.col("from_id"), "left")
        .join(side("to"), t["to_account_id"] == F.col("to_id"), "left")
        .select(F.col("id").alias("transaction_id"), "transaction_type", "amount", "status", "from_account", "to_account")
    )


def opposing_transfers(txns: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Account pairs with transfers in both directions whose creation times differ by at most the
    tolerance (inclusive). The band join is an equi-join on (pair, time bucket of the tolerance's
    width) against the three neighbouring buckets, so no pair emits all its combinations."""
    tol_us = max(int(round(tolerance_seconds * 1_000_000)), 1)
    t = distinct_by(txns.where(
        (F.col("transaction_type") == "TRANSFER")
        & F.col("from_account_id").isNotNull()
        & F.col("to_account_id").isNotNull()
        & (F.col("from_account_id") != F.col("to_account_id"))
    ), "id")
    t = t.select(
        F.least("from_account_id", "to_account_id").alias("account_low"),
        F.greatest("from_account_id", "to_account_id").alias("account_high"),
        (F.col("from_account_id") < F.col("to_account_id")).alias("up"),
        "created_at",
        F.unix_micros(F.col("created_at").cast("timestamp")).alias("_us"),
    ).withColumn("_b", F.floor(F.col("_us") / F.lit(tol_us)))
    ups = t.where("up").select("account_low", "account_high", "_b", F.col("_us").alias("_us_u"), F.col("created_at").alias("_at_u"))
    downs = t.where(~F.col("up")).select(
        "account_low", "account_high", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"),
        F.col("_us").alias("_us_d"), F.col("created_at").alias("_at_d"),
    )
    pairs = ups.join(downs, ["account_low", "account_high", "_b"]).where(
        F.abs(F.col("_us_u") - F.col("_us_d")) <= F.lit(int(tolerance_seconds * 1_000_000))
    )
    return pairs.groupBy("account_low", "account_high").agg(
        F.count(F.lit(1)).alias("opposing_pairs"),
        F.least(F.min("_at_u"), F.min("_at_d")).alias("first_at"),
    )


# ---------------------------------------------------------------- aggregations


def active_account_counts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    per_user = accounts.groupBy("user_id").agg(
        count_if(F.col("status") == "ACTIVE").alias("active_accounts"), F.count(F.lit(1)).alias("all_accounts")
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("active_accounts", F.lit(0)).cast("long").alias("active_accounts"),
        F.coalesce("all_accounts", F.lit(0)).cast("long").alias("all_accounts"),
    )


def account_status_counts(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("status").agg(F.count(F.lit(1)).alias("accounts"), money_sum("balance").alias("total_balance"))


def transaction_status_counts(txns: DataFrame) -> DataFrame:
    return distinct_by(txns, "id").groupBy("status", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("amount")
    )


def log_status_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy("status").agg(F.count(F.lit(1)).alias("logs"), money_sum("amount").alias("amount"))


def active_session_counts(sessions: DataFrame, now: str = "2026-06-15 12:00:00") -> DataFrame:
    return sessions.groupBy("user_id").agg(
        count_if(F.col("expires_at") > ntz(now)).alias("live_sessions"), F.count(F.lit(1)).alias("sessions")
    )


def range_summary(
    txns: DataFrame, t0: str = "2026-06-01 00:00:00", t1: str = "2026-06-30 23:59:59.999999"
) -> DataFrame:
    """One row: transactions created in [t0, t1], how many succeeded, and their amount (0.00 if none)."""
    return (
        distinct_by(txns.where(F.col("created_at").between(ntz(t0), ntz(t1))), "id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            count_if(is_completed()).alias("successful"),
            money_sum(F.when(is_completed(), F.col("amount"))).alias("successful_amount"),
        )
    )


def daily_volume(txns: DataFrame) -> DataFrame:
    return (
        distinct_by(txns, "id")
        .withColumn("day", F.to_date("created_at"))
        .groupBy("day", "transaction_type", "status")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("amount"))
    )


def write_daily_volume(volume: DataFrame, path: str) -> None:
    """Write partitioned by day, replacing only the days present in ``volume``."""
    (
        volume.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


# ---------------------------------------------------------------- windows, sorts, pages


def top_accounts_by_type(accounts: DataFrame, account_types: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` active balances per type (row number; ties broken by id). The rank filter lets
    Spark cut each partition to k rows before the shuffle."""
    w = Window.partitionBy("type_name").orderBy(F.col("balance").desc(), F.col("account_id"))
    return (
        _active(accounts)
        .join(F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "type_name")), "account_type_id")
        .select("type_name", F.col("id").alias("account_id"), "balance")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("type_name", F.col("rank").cast("int").alias("rank"), "account_id", "balance")
    )


def latest_transactions(txns: DataFrame, k: int = 20) -> DataFrame:
    """Each source account's ``k`` newest outgoing transactions."""
    w = Window.partitionBy("account_id").orderBy(F.col("created_at").desc(), F.col("transaction_id").desc())
    return (
        distinct_by(txns.where(F.col("from_account_id").isNotNull()), "id")
        .select(F.col("from_account_id").alias("account_id"), F.col("id").alias("transaction_id"), "amount", "created_at")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", F.col("rank").cast("int").alias("rank"), "transaction_id", "amount", "created_at")
    )


def balance_history(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Running balance of every account after each completed leg, worked back from the current
    balance. Legs are ordered by created_at, transaction id, debit first. Running sums are computed
    per (account, day) and stitched with the totals of earlier days, so a hot account is spread
    over many tasks."""
    legs = signed_legs(distinct_by(txns.where(is_completed()), "id"), keep=["created_at"]).join(
        accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi"
    )
    legs = legs.withColumn("_day", F.to_date("created_at"))
    run = sliced_running(
        legs, ["account_id"], "_day", [F.col("created_at"), F.col("transaction_id"), F.col("leg_order")], sum_cols=["delta"]
    )
    totals = legs.groupBy("account_id").agg(F.sum("delta").alias("_total"))
    opening = accounts.select(F.col("id").alias("account_id"), F.col("balance")).join(totals, "account_id").select(
        "account_id", (F.col("balance") - F.col("_total")).alias("_opening")
    )
    return run.join(opening, "account_id").select(
        "account_id", "transaction_id", F.col("_pos").cast("long").alias("seq"), "delta",
        (F.col("_opening") + F.col("_cum_delta")).cast(MONEY_SUM).alias("balance_after"),
    )


def list_accounts_page(
    accounts: DataFrame,
    user_id: int | None = None,
    account_type_id: int | None = None,
    status: str | None = None,
    page: int = 0,
    size: int = 20,
    sort: str = "id",
) -> DataFrame:
    """One page of accounts, sorted descending by ``sort`` then id, with paging totals."""
    if not 1 <= size <= 100:
        raise ValueError("size must be between 1 and 100")
    if page < 0:
        raise ValueError("page must be >= 0")
    acc = accounts
    if user_id is not None:
        acc = acc.where(F.col("user_id") == user_id)
    if account_type_id is not None:
        acc = acc.where(F.col("account_type_id") == account_type_id)
    if status is not None:
        acc = acc.where(F.col("status") == status)
    total = acc.select(F.count(F.lit(1))).scalar()
    order = [F.col(sort).desc()] + ([F.col("id").desc()] if sort != "id" else [])
    pages = F.ceil(total / F.lit(size)).cast("long")
    return (
        acc.orderBy(*order)
        .offset(page * size)
        .limit(size)
        .select(
            F.col("id").alias("account_id"), "user_id", "account_type_id", "balance", "status",
            total.cast("long").alias("total_elements"), pages.alias("total_pages"),
            F.lit(page == 0).alias("is_first"), (F.lit(page) >= pages - 1).alias("is_last"),
        )
    )


def accounts_by_user(accounts: DataFrame, users: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Accounts of each requested user (all statuses); a requested user with no users row gives one
    row of nulls with user_exists false; a known user without accounts gives no row."""
    req = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = req.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    unknown = req.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    found = known.join(accounts.select("user_id", F.col("id").alias("account_id"), "status", "balance"), "user_id").select(
        "user_id", "account_id", "status", "balance", F.lit(True).alias("user_exists")
    )
    missing = unknown.select(
        "user_id", F.lit(None).cast("long").alias("account_id"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast(MONEY).alias("balance"), F.lit(False).alias("user_exists"),
    )
    return found.unionByName(missing)


# ---------------------------------------------------------------- table-level reads


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stacked_values(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("_p")).select("table_name", "_p.*")


def column_profile(tables: dict[str, DataFrame], min_distinct: int = 100) -> DataFrame:
    """Exact distinct non-null values and null count of every column, keeping columns with more than
    ``min_distinct`` distinct values. Each table is unpivoted to (column, value) and deduplicated
    with one shuffle, instead of one distinct aggregate per column."""
    stacked = None
    for name, df in tables.items():
        s = _stacked_values(name, df, df.columns)
        stacked = s if stacked is None else stacked.unionByName(s)
    per_value = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("table_name", "column_name")
        .agg(
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        )
        .where(F.col("distinct_values") > min_distinct)
        .orderBy(F.col("distinct_values").desc(), "table_name", "column_name")
    )


def snapshot_diff(before: DataFrame, after: DataFrame, predicate: Column, key: str = "id") -> DataFrame:
    """Compare two reads of a table keyed by ``key``: rows changed, added and removed, and the count of
    rows meeting ``predicate`` in each read. One row."""
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"), predicate.alias("_pb"))
    a = after.select(key, F.struct(*cols).alias("_a"), predicate.alias("_pa"))
    j = b.join(a, key, "full_outer")
    return j.agg(
        count_if(F.col("_b").isNotNull() & F.col("_a").isNotNull() & ~F.col("_b").eqNullSafe(F.col("_a"))).alias("rows_changed"),
        count_if(F.col("_b").isNull()).alias("rows_added"),
        count_if(F.col("_a").isNull()).alias("rows_removed"),
        count_if(F.col("_b").isNotNull() & F.col("_a").isNotNull() & F.col("_b").eqNullSafe(F.col("_a"))).alias("rows_unchanged"),
        count_if(F.col("_pb")).alias("predicate_before"),
        count_if(F.col("_pa")).alias("predicate_after"),
    ).withColumn("predicate_change", F.col("predicate_after") - F.col("predicate_before"))
