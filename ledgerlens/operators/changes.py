"""Ledger changes applied as sets of requests: withdrawals, credits, compare-and-set updates,
absolute overwrites, status changes, new accounts, deletions, finalisation, session upkeep and
idempotent loads. Each returns the per-request decisions; ``next_*`` functions give the next table
state, and times come from the requests, never from the clock."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import account_number, count_if, distinct_by, zero_money
from ledgerlens.functions.folds import fold_sorted, from_cents, to_cents
from ledgerlens.functions.sequences import dense_ids
from ledgerlens.sources.schemas import MONEY, MONEY_SUM

ACCOUNT_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")


def _requests(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)


def _with_type_minimum(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    """Accounts with the minimum balance of their type (0.00 for an unknown type)."""
    types = F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "min_balance"))
    return accounts.join(types, "account_type_id", "left").withColumn(
        "min_balance", F.coalesce(F.col("min_balance"), F.lit(0).cast(MONEY))
    )


# ---------------------------------------------------------------- withdrawals (ordered fold)


def _withdrawal_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cur, bal = None, 0
    for pdf in batches:
        n = len(pdf)
        acc = pdf["account_id"].to_numpy()
        amt = pdf["amount_c"].fillna(0).to_numpy(dtype="int64")
        start = pdf["start_c"].to_numpy(dtype="int64")
        minb = pdf["min_c"].to_numpy(dtype="int64")
        static = pdf["static_reason"].to_numpy(dtype=object)
        accepted = np.zeros(n, dtype=bool)
        reason = np.empty(n, dtype=object)
        after = np.zeros(n, dtype="int64")
        for i in range(n):
            if acc[i] != cur:
                cur, bal = acc[i], int(start[i])
            if isinstance(static[i], str):
                reason[i] = static[i]
            elif bal - amt[i] < minb[i]:
                reason[i] = "below_minimum"
            else:
                bal -= int(amt[i])
                accepted[i] = True
            after[i] = bal
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "account_id": acc, "accepted": accepted, "reason": reason, "after_c": after})


def apply_withdrawal_requests(requests: DataFrame, accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    """Withdrawals per account in seq order: accepted only if the balance stays at or above the
    type's minimum; a rejected one changes nothing, so a later smaller one may pass."""
    w = _requests(requests, "WITHDRAWAL").select("seq", "account_id", "amount", "requested_at")
    acc = _with_type_minimum(accounts, account_types).select(
        F.col("id").alias("account_id"), to_cents("balance").alias("start_c"), to_cents("min_balance").alias("min_c")
    )
    j = w.join(acc, "account_id", "left")
    static = F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("invalid_amount")).when(
        F.col("account_id").isNull() | F.col("start_c").isNull(), F.lit("no_account")
    )
    j = j.withColumn("static_reason", static)
    unknown = j.where(F.col("start_c").isNull()).select(
        "seq", F.lit(False).alias("accepted"), "static_reason", F.lit(None).cast(MONEY).alias("balance_after")
    ).withColumnRenamed("static_reason", "reason")
    known = j.where(F.col("start_c").isNotNull()).select(
        "seq", "account_id", to_cents("amount").alias("amount_c"), "start_c", "min_c", "static_reason"
    )
    folded = fold_sorted(
        known, "account_id", ["seq"], _withdrawal_step,
        "seq long, account_id long, accepted boolean, reason string, after_c long",
    )
    decided = folded.select("seq", "accepted", "reason", from_cents("after_c").alias("balance_after"))
    return decided.unionByName(unknown)


def next_accounts_after_withdrawals(decisions: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with the new balance, version + 1 per accepted withdrawal and updated_at of the last."""
    acc = decisions.where("accepted").join(requests.select("seq", "account_id", "requested_at"), "seq")
    last = acc.groupBy("account_id").agg(
        F.max_by("balance_after", "seq").alias("_bal"), F.count(F.lit(1)).alias("_n"), F.max("requested_at").alias("_at")
    )
    return _merge_account_updates(accounts, last, version_delta=F.col("_n"))


def _merge_account_updates(accounts: DataFrame, upd: DataFrame, version_delta: Column | None = None,
                           status: Column | None = None) -> DataFrame:
    j = accounts.join(upd.withColumnRenamed("account_id", "id"), "id", "left")
    changed = F.col("_at").isNotNull()
    out = j
    if "_bal" in upd.columns:
        out = out.withColumn("balance", F.when(changed, F.col("_bal")).otherwise(F.col("balance")).cast(MONEY))
    if version_delta is not None:
        out = out.withColumn("version", F.when(changed, F.col("version") + version_delta).otherwise(F.col("version")).cast("long"))
    if status is not None:
        out = out.withColumn("status", F.when(changed, status).otherwise(F.col("status")))
    out = out.withColumn("updated_at", F.when(changed, F.col("_at")).otherwise(F.col("updated_at")))
    return out.select(*accounts.columns)


# ---------------------------------------------------------------- credits (order-free)


def apply_credit_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Positive credits to known accounts, none lost: per account the count and sum of credits,
    balance and version before and after. Order and grouping of requests do not matter."""
    c = _requests(requests, "CREDIT").where(F.col("amount") > 0)
    acc = accounts.select(F.col("id").alias("account_id"), F.col("balance").alias("balance_before"), F.col("version").alias("version_before"))
    per = c.groupBy("account_id").agg(F.count(F.lit(1)).alias("credits"), F.sum("amount").cast(MONEY_SUM).alias("credited"))
    return per.join(acc, "account_id").select(
        "account_id", "credits", "credited", "balance_before",
        (F.col("balance_before") + F.col("credited")).cast(MONEY_SUM).alias("balance_after"),
        "version_before", (F.col("version_before") + F.col("credits")).alias("version_after"),
    )


def next_accounts_after_credits(credits: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    last_at = _requests(requests, "CREDIT").where(F.col("amount") > 0).groupBy("account_id").agg(F.max("requested_at").alias("_at"))
    upd = credits.join(last_at, "account_id").select(
        "account_id", F.col("balance_after").cast(MONEY).alias("_bal"), F.col("credits").alias("_n"), "_at"
    )
    return _merge_account_updates(accounts, upd, version_delta=F.col("_n"))


# ---------------------------------------------------------------- compare-and-set (ordered fold)


def _cas_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cur, ver, bal = None, 0, None
    for pdf in batches:
        n = len(pdf)
        acc = pdf["account_id"].to_numpy()
        start_v = pdf["start_version"].to_numpy(dtype="int64")
        exp = pdf["expected_version"].fillna(-1).to_numpy(dtype="int64")
        nb = pdf["new_c"].fillna(0).to_numpy(dtype="int64")
        static = pdf["static_reason"].to_numpy(dtype=object)
        applied = np.zeros(n, dtype=bool)
        reason = np.empty(n, dtype=object)
        ver_after = np.zeros(n, dtype="int64")
        for i in range(n):
            if acc[i] != cur:
                cur, ver = acc[i], int(start_v[i])
            if isinstance(static[i], str):
                reason[i] = static[i]
            elif exp[i] != ver:
                reason[i] = "conflict"
            elif nb[i] < 0:
                reason[i] = "negative_balance"
            else:
                ver += 1
                applied[i] = True
            ver_after[i] = ver
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "account_id": acc, "applied": applied, "reason": reason, "version_after": ver_after})


def apply_versioned_updates(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare-and-set balance updates per account in seq order: a request applies only when it
    carries the account's current version, which it then raises by one."""
    r = _requests(requests, "CAS").select("seq", "account_id", "new_balance", "expected_version")
    acc = accounts.select(F.col("id").alias("account_id"), F.col("version").alias("start_version"))
    j = r.join(acc, "account_id", "left").withColumn(
        "static_reason",
        F.when(F.col("new_balance").isNull() | F.col("expected_version").isNull(), F.lit("invalid")).when(
            F.col("account_id").isNull() | F.col("start_version").isNull(), F.lit("no_account")
        ),
    )
    unknown = j.where(F.col("start_version").isNull()).select(
        "seq", F.lit(False).alias("applied"), F.col("static_reason").alias("reason"), F.lit(None).cast("long").alias("version_after")
    )
    known = j.where(F.col("start_version").isNotNull()).select(
        "seq", "account_id", "start_version", "expected_version", to_cents("new_balance").alias("new_c"), "static_reason"
    )
    folded = fold_sorted(known, "account_id", ["seq"], _cas_step,
                         "seq long, account_id long, applied boolean, reason string, version_after long")
    return folded.select("seq", "applied", "reason", "version_after").unionByName(unknown)


def next_accounts_after_versioned_updates(decisions: DataFrame, requests: DataFrame, accounts: DataFrame) -> DataFrame:
    won = decisions.where("applied").join(requests.select("seq", "account_id", "new_balance", "requested_at"), "seq")
    last = won.groupBy("account_id").agg(
        F.max_by("new_balance", "seq").alias("_bal"), F.max("version_after").alias("_ver"), F.max_by("requested_at", "seq").alias("_at")
    )
    out = _merge_account_updates(accounts, last.drop("_ver"))
    return out.join(last.select(F.col("account_id").alias("id"), "_ver"), "id", "left").withColumn(
        "version", F.coalesce(F.col("_ver"), F.col("version"))
    ).select(*accounts.columns)


# ---------------------------------------------------------------- last-writer-wins overwrites


def _balance_rejects(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    r = _requests(requests, "SET_BALANCE")
    known = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known"))
    return r.join(known, "account_id", "left").withColumn(
        "reason",
        F.when(F.col("new_balance").isNull(), F.lit("missing_balance"))
        .when(F.col("new_balance") < 0, F.lit("negative_balance"))
        .when(F.col("_known").isNull(), F.lit("no_account")),
    )


def set_balances(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Absolute balance overwrites: per account the valid request with the highest seq wins;
    version is left unchanged."""
    valid = _balance_rejects(requests, accounts).where(F.col("reason").isNull())
    per = valid.groupBy("account_id").agg(
        F.max_by("new_balance", "seq").alias("balance"), F.count(F.lit(1)).alias("updates"), F.max_by("requested_at", "seq").alias("_at")
    )
    return per.join(accounts.select(F.col("id").alias("account_id"), "version"), "account_id").select(
        "account_id", F.col("balance").cast(MONEY).alias("balance"), "updates", "version"
    )


def rejected_balance_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    return _balance_rejects(requests, accounts).where(F.col("reason").isNotNull()).select("seq", "account_id", "new_balance", "reason")


def _status_rejects(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    r = _requests(requests, "SET_STATUS")
    known = accounts.select(F.col("id").alias("account_id"), F.col("status").alias("old_status"))
    return r.join(known, "account_id", "left").withColumn(
        "reason",
        F.when(F.col("old_status").isNull(), F.lit("no_account")).when(
            ~F.coalesce(F.col("new_status").isin(*ACCOUNT_STATUSES), F.lit(False)), F.lit("illegal_status")
        ),
    )


def set_account_status(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status changes: the valid request with the highest seq wins per account; any legal status may
    follow any other."""
    valid = _status_rejects(requests, accounts).where(F.col("reason").isNull())
    return valid.groupBy("account_id").agg(
        F.first("old_status").alias("old_status"), F.max_by("new_status", "seq").alias("status"), F.count(F.lit(1)).alias("changes")
    )


def rejected_status_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    return _status_rejects(requests, accounts).where(F.col("reason").isNotNull()).select("seq", "account_id", "new_status", "reason")


def next_accounts_after_overwrites(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts after the absolute balance and status requests (balance keeps its version)."""
    bal_valid = _balance_rejects(requests, accounts).where(F.col("reason").isNull())
    bal = bal_valid.groupBy("account_id").agg(F.max_by("new_balance", "seq").alias("_bal"), F.max_by("requested_at", "seq").alias("_at"))
    out = _merge_account_updates(accounts, bal)
    st_valid = _status_rejects(requests, accounts).where(F.col("reason").isNull())
    st = st_valid.groupBy("account_id").agg(F.max_by("new_status", "seq").alias("_st"), F.max_by("requested_at", "seq").alias("_at2"))
    j = out.join(st.withColumnRenamed("account_id", "id"), "id", "left")
    return j.withColumn("status", F.coalesce(F.col("_st"), F.col("status"))).withColumn(
        "updated_at", F.greatest(F.col("updated_at"), F.col("_at2"))
    ).select(*accounts.columns)


# ---------------------------------------------------------------- new accounts


def open_accounts(requests: DataFrame, users: DataFrame, account_types: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validates OPEN requests and gives each accepted one a new id above every existing id, in seq
    order, with its generated account number."""
    r = _requests(requests, "OPEN").withColumn("opening", F.coalesce(F.col("new_balance"), F.lit(0).cast(MONEY)))
    u = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")).distinct()
    t = F.broadcast(account_types.select(F.col("id").alias("account_type_id"), F.col("min_balance").alias("_min")))
    j = r.join(u, "user_id", "left").join(t, "account_type_id", "left")
    reason = (
        F.when(F.col("_user").isNull(), F.lit("no_user"))
        .when(F.col("_min").isNull(), F.lit("no_type"))
        .when(F.col("opening") < 0, F.lit("negative_balance"))
        .when(F.col("opening") < F.col("_min"), F.lit("below_minimum"))
    )
    j = j.withColumn("reason", reason)
    base = accounts.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    accepted = dense_ids(j.where(F.col("reason").isNull()), "seq", base).select(
        "seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        F.col("new_id").alias("account_id"), account_number("new_id").alias("account_number"),
    )
    rejected = j.where(F.col("reason").isNotNull()).select(
        "seq", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("long").alias("account_id"),
        F.lit(None).cast("string").alias("account_number"),
    )
    return accepted.unionByName(rejected)


def new_account_rows(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows to append to the accounts table for the accepted OPEN requests."""
    r = requests.select("seq", "user_id", "account_type_id", "new_balance", "requested_at")
    return decisions.where("accepted").join(r, "seq").select(
        F.col("account_id").alias("id"), "user_id", "account_type_id", "account_number",
        F.coalesce(F.col("new_balance"), F.lit(0).cast(MONEY)).alias("balance"), F.lit(0).cast("long").alias("version"),
        F.lit("ACTIVE").alias("status"), F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
    )


def provision_accounts(
    users: DataFrame, account_types: DataFrame, accounts: DataFrame,
    opening: dict[str, str] | None = None,
) -> DataFrame:
    """One new ACTIVE account per user and chosen account type, with the opening balance set per
    type. The chosen types are a short literal list, so each user row is expanded in place rather
    than cross-joined."""
    opening = opening or {"CHECKING": "1000.00", "SAVINGS": "5000.00"}
    chosen = account_types.where(F.col("type_name").isin(*opening.keys())).select(
        F.col("id").alias("account_type_id"), "type_name", "created_at"
    )
    names = F.array(*[F.lit(n) for n in opening])
    balance = F.coalesce(*[F.when(F.col("type_name") == n, F.lit(v).cast(MONEY)) for n, v in opening.items()])
    rows = users.select(F.col("id").alias("user_id"), F.explode(names).alias("type_name")).join(
        F.broadcast(chosen), "type_name"
    ).withColumn("_ord", F.col("user_id") * F.lit(16) + F.col("account_type_id"))
    base = accounts.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return dense_ids(rows, "_ord", base).select(
        F.col("new_id").alias("id"), "user_id", "account_type_id", account_number("new_id").alias("account_number"),
        balance.alias("balance"), F.lit(0).cast("long").alias("version"), F.lit("ACTIVE").alias("status"),
        "created_at", F.col("created_at").alias("updated_at"),
    )


# ---------------------------------------------------------------- deletions


def deletable_accounts(accounts: DataFrame, txns: DataFrame, logs: DataFrame) -> DataFrame:
    """Whether each account could be deleted: blocked by any transaction, then any audit row."""
    in_txn = txns.select(F.col("from_account_id").alias("id")).unionByName(txns.select(F.col("to_account_id").alias("id"))).where(
        F.col("id").isNotNull()).distinct().withColumn("_t", F.lit(True))
    in_log = logs.select(F.col("from_account_id").alias("id")).unionByName(logs.select(F.col("to_account_id").alias("id"))).where(
        F.col("id").isNotNull()).distinct().withColumn("_l", F.lit(True))
    j = accounts.select("id").join(in_txn, "id", "left").join(in_log, "id", "left")
    reason = F.when(F.col("_t"), F.lit("has_transactions")).when(F.col("_l"), F.lit("has_logs"))
    return j.select(F.col("id").alias("account_id"), reason.isNull().alias("deletable"), reason.alias("reason"))


def accounts_after_deletion(accounts: DataFrame, decisions: DataFrame, requested: DataFrame) -> DataFrame:
    """The accounts table without the requested accounts that are deletable."""
    gone = decisions.where("deletable").join(requested.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    return accounts.join(gone.select(F.col("account_id").alias("id")), "id", "left_anti")


def deletable_users(users: DataFrame, accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Whether each user may be deleted (no accounts) and how many sessions deletion removes."""
    a = accounts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_a"))
    s = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_s"))
    j = users.select(F.col("id").alias("user_id")).join(a, "user_id", "left").join(s, "user_id", "left")
    n = F.coalesce(F.col("_a"), F.lit(0)).cast("long")
    return j.select(
        "user_id", n.alias("accounts"), (n == 0).alias("deletable"),
        F.when(n == 0, F.coalesce(F.col("_s"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("sessions_removed"),
    )


def delete_logs_by_correlation(logs: DataFrame, correlation_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the audit rows of the given correlation ids. Returns (remaining rows, removed count per id)."""
    ids = correlation_ids.select("correlation_id").where(F.col("correlation_id").isNotNull()).distinct()
    remaining = logs.join(ids, "correlation_id", "left_anti").select(*logs.columns)
    counts = logs.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("_n"))
    removed = ids.join(counts, "correlation_id", "left").select(
        "correlation_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("removed")
    )
    return remaining, removed


# ---------------------------------------------------------------- finalisation


def finalize_transactions(txns: DataFrame, calls: DataFrame) -> DataFrame:
    """Each pending transaction with its final status, completion time and message.

    The last transfer-service call with its correlation id (in any case) decides: success completes the transaction,
    failure fails it with the error type as message, a rejected call rolls it back. Without one it stays pending.
    """
    pending = distinct_by(txns.where(F.col("status") == "PENDING"), "id").withColumn("_request", F.lower("correlation_id"))
    last = F.max_by(F.struct("outcome", "event_ts", "error_type"), F.struct("event_ts", "call_id")).alias("_c")
    calls = calls.where(F.col("service") == "transfer-service").groupBy(F.lower("correlation_id").alias("_request")).agg(last)
    final = F.create_map(*[F.lit(x) for x in ("success", "COMPLETED", "failure", "FAILED", "rejected", "ROLLED_BACK")])
    found = pending.join(calls, "_request", "left").withColumn("_final", F.try_element_at(final, F.coalesce("_c.outcome", F.lit(""))))
    return found.select(
        F.col("id").alias("transaction_id"), F.coalesce("_final", F.lit("PENDING")).alias("status"),
        F.when(F.col("_final").isNotNull(), F.greatest("_c.event_ts", "created_at")).alias("completed_at"),
        F.when(F.col("_final") == "FAILED", F.col("_c.error_type")).otherwise(F.col("error_message")).alias("error_message"))


def next_transactions(txns: DataFrame, final: DataFrame) -> DataFrame:
    """Transactions with the final states of ``finalize_transactions``; all other rows stay as they are."""
    new = final.select(F.col("transaction_id").alias("id"), F.struct("status", "completed_at", "error_message").alias("_new"))
    after = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ("status", "completed_at", "error_message")}
    return txns.join(new, "id", "left").select(*[after.get(c, F.col(c)) for c in txns.columns])


# ---------------------------------------------------------------- sessions


def _session_effects(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """What OPEN, TOUCH and EXTEND events, applied in (event_ts, seq) order, set per token.

    Because an event's effect depends only on whether the token exists before it, the fold reduces
    to per-token aggregates: the creation point (the sessions row, else the first OPEN), the last
    TOUCH and the last EXTEND with seconds after that point, and the count of applied events."""
    base = sessions.groupBy("session_token").agg(
        F.min_by(F.struct("user_id", "created_at", "expires_at", "last_accessed_at"), "id").alias("_row")
    )
    e = events.select("seq", "session_token", "user_id", "kind", "seconds", "event_ts").join(base, "session_token", "left")
    order = F.struct("event_ts", "seq")
    first_open = F.min_by(F.struct("event_ts", "seq", "user_id"), F.when(F.col("kind") == "OPEN", order))
    w = Window.partitionBy("session_token")
    created = F.when(F.col("_row").isNotNull(), F.lit(None)).otherwise(
        F.min(F.when(F.col("kind") == "OPEN", order)).over(w)
    )
    e = e.withColumn("_created", created)
    exists = F.col("_row").isNotNull() | (F.col("_created").isNotNull() & (order > F.col("_created")))
    e = e.withColumn(
        "_applied_as",
        F.when(F.col("_row").isNull() & (order == F.col("_created")), F.lit("CREATE"))
        .when(exists & (F.col("kind") == "TOUCH"), F.lit("TOUCH"))
        .when(exists & (F.col("kind") == "EXTEND") & F.col("seconds").isNotNull(), F.lit("EXTEND")),
    )
    agg = e.groupBy("session_token").agg(
        F.first("_row", ignorenulls=True).alias("_row"),
        first_open.alias("_open"),
        F.max(F.when(F.col("_applied_as") == "TOUCH", F.col("event_ts"))).alias("_touch"),
        F.max_by(F.col("event_ts") + F.make_dt_interval(secs=F.col("seconds")), F.when(F.col("_applied_as") == "EXTEND", order)).alias("_extend"),
        count_if(F.col("_applied_as").isNotNull()).alias("events_applied"),
        F.max(F.col("_applied_as") == "CREATE").alias("_made"),
    )
    return agg.where(F.col("events_applied") > 0)


def session_state(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions with at least one applied event, after all events. A token on several rows is shown by
    the row with the smallest id."""
    made = F.coalesce(F.col("_made"), F.lit(False))
    created_at = F.when(made, F.col("_open.event_ts")).otherwise(F.col("_row.created_at"))
    return _session_effects(events, sessions).select(
        "session_token",
        F.when(made, F.col("_open.user_id")).otherwise(F.col("_row.user_id")).alias("user_id"),
        created_at.alias("created_at"),
        F.coalesce(F.col("_extend"), F.when(made, F.col("_open.event_ts") + F.expr("INTERVAL 24 HOURS")).otherwise(F.col("_row.expires_at"))).alias("expires_at"),
        F.coalesce(F.col("_touch"), F.when(made, F.col("_open.event_ts")).otherwise(F.col("_row.last_accessed_at"))).alias("last_accessed_at"),
        "events_applied",
    )


def ignored_session_events(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events that change nothing, with the reason."""
    known = sessions.select("session_token").distinct().withColumn("_known", F.lit(True))
    order = F.struct("event_ts", "seq")
    w = Window.partitionBy("session_token")
    e = events.join(known, "session_token", "left").withColumn(
        "_created", F.when(F.col("_known").isNull(), F.min(F.when(F.col("kind") == "OPEN", order)).over(w))
    )
    exists_before = F.col("_known").isNotNull() | (F.col("_created").isNotNull() & (order > F.col("_created")))
    reason = (
        F.when((F.col("kind") == "OPEN") & exists_before, F.lit("already_open"))
        .when((F.col("kind") != "OPEN") & ~exists_before, F.lit("unknown_session"))
        .when((F.col("kind") == "EXTEND") & F.col("seconds").isNull(), F.lit("missing_seconds"))
        .when(~F.col("kind").isin("OPEN", "TOUCH", "EXTEND"), F.lit("unknown_kind"))
    )
    return e.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*events.columns, "reason")


def next_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The sessions table after the events: every row of a token takes the expiry and last access that
    events set and keeps the rest; opened sessions get new ids."""
    changes = _session_effects(events, sessions).select("session_token", "_extend", "_touch")
    merged = sessions.join(changes, "session_token", "left").select(
        "id", "user_id", "session_token", "created_at",
        F.coalesce("_extend", "expires_at").alias("expires_at"), F.coalesce("_touch", "last_accessed_at").alias("last_accessed_at"),
    )
    opened = session_state(events, sessions).join(sessions.select("session_token"), "session_token", "left_anti").withColumn(
        "_ord", F.unix_micros(F.col("created_at").cast("timestamp"))
    )
    base = sessions.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_rows = dense_ids(opened, "_ord", base, block=3_600_000_000).select(
        F.col("new_id").alias("id"), "user_id", "session_token", "created_at", "expires_at", "last_accessed_at"
    )
    return merged.unionByName(new_rows)


def purge_expired_sessions(sessions: DataFrame, now: str = "2026-06-15 12:00:00", grace_seconds: int = 0) -> DataFrame:
    """Sessions kept after removing those with expires_at <= now - grace."""
    cutoff = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(grace_seconds))
    return sessions.where(F.col("expires_at") > cutoff)


# ---------------------------------------------------------------- idempotent user load


def load_users_if_absent(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert users in ascending id into an empty table with unique id, username and email, skipping
    a row when an already inserted row holds any of its keys. Returns (inserted, skipped with the
    conflicting key).

    A row's fate depends only on rows with smaller ids, so the sequential result is the unique fixed
    point of: a row is inserted when, for each key, it is the smallest-id row among the inserted
    rows holding that key value. Starting from "all inserted" and iterating reaches it in as many
    rounds as the longest chain of conflicts; each round is three grouped minimums and joins, so a
    hot key value never sends its rows to one task together."""
    keys = ["id", "username", "email"]
    spark = users.sparkSession
    state = users.withColumn("_in", F.lit(True))
    while True:
        cur = state
        nxt = cur
        for k in keys:
            mins = cur.where("_in").groupBy(k).agg(F.min("id").alias(f"_min_{k}"))
            nxt = nxt.join(mins, k, "left")
        inserted = F.lit(True)
        for k in keys:
            inserted = inserted & (F.col(f"_min_{k}").isNull() | (F.col(f"_min_{k}") >= F.col("id")))
        nxt = nxt.withColumn("_in_next", inserted)
        nxt = nxt.checkpoint() if spark.sparkContext.getCheckpointDir() else nxt.cache()
        changed = nxt.where(F.col("_in") != F.col("_in_next")).limit(1).count()
        conflict = F.coalesce(*[F.when(F.col(f"_min_{k}") < F.col("id"), F.lit(k)) for k in keys])
        state = nxt.withColumn("_in", F.col("_in_next")).withColumn("_conflict", conflict).select(*users.columns, "_in", "_conflict")
        if changed == 0:
            ins = state.where("_in").select(*users.columns)
            skipped = state.where(~F.col("_in")).select(*users.columns, F.col("_conflict").alias("conflicting_key"))
            return ins, skipped
