"""Stored transaction sides and plain lookups against filters over collected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.functions import exprs
from ledgerlens.operators import ledger_reads as R
from ledgerlens.operators.legs import store_legs
from ledgerlens.plans import ledger_jobs
from ledgerlens.sources.tables import Tables


def test_stored_sides_give_the_same_statistics_without_a_shuffle(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    stats = lambda df: sorted(df.collect())
    assert stats(ledger_jobs.account_stats_from_buckets(spark, small_dir, 4)) == stats(ledger_jobs.account_transaction_stats(spark, small_dir))
    legs = store_legs(t.transactions, "stored_sides", f"{scratch}/legs", 4)
    plan = legs.groupBy("account_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_lookups_equal_filters_over_all_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    ids = lambda df: sorted(r.id for r in df.collect())
    rows = {name: {r.id: r for r in t.table(name).collect()}.values() for name in ("accounts", "users", "transactions", "transfer_logs")}
    where = lambda name, test: sorted(r.id for r in rows[name] if test(r))
    asked = spark.createDataFrame([(3,), (5,), (5,), (10**9,)], "id long")
    assert ids(R.accounts_by_id(t.accounts, asked)) == [3, 5]
    assert ids(R.active_accounts_by_user(t.accounts, asked.withColumnRenamed("id", "user_id"))) == where("accounts", lambda r: r.user_id in (3, 5) and r.status == "ACTIVE")
    assert ids(R.accounts_by_status(t.accounts, "CLOSED")) == where("accounts", lambda r: r.status == "CLOSED")
    name = next(iter(rows["users"])).username
    assert ids(R.users_by_key(t.users, "username", spark.createDataFrame([(name,), (name.upper() + "!",)], "value string"))) == where("users", lambda r: r.username == name)
    request = next(iter(rows["transactions"])).correlation_id
    assert ids(R.transactions_by_correlation(t.transactions, spark.createDataFrame([(request,)], "correlation_id string"))) == where("transactions", lambda r: r.correlation_id == request)
    assert ids(R.transactions_by_status(t.transactions, "FAILED")) == where("transactions", lambda r: r.status == "FAILED")
    since, until = dt.datetime(2026, 6, 20), dt.datetime(2026, 6, 21)
    assert ids(R.recent_transactions(t.transactions, str(since))) == where("transactions", lambda r: r.created_at >= since)
    assert ids(R.logs_for_account(t.transfer_logs, 1)) == where("transfer_logs", lambda r: 1 in (r.from_account_id, r.to_account_id))
    assert ids(R.logs_in_range(t.transfer_logs, str(since), str(until))) == where("transfer_logs", lambda r: since <= r.logged_at <= until)
    owner = {u.id: u.username for u in rows["users"]}
    assert {r.id: r.username for r in R.account_details(t.accounts, t.users, t.account_types).collect()} == {a.id: owner.get(a.user_id) for a in rows["accounts"]}


def test_statements_and_parameters_for_logs(spark):
    many = ["x" * 60, None, *map(str, range(9))]
    df = spark.createDataFrame([("select\n  1 ", ["a"]), (None, None), ("s" * 501, many)], "sql string, params array<string>")
    shown = [tuple(r) for r in df.select(exprs.sanitize_sql("sql"), exprs.sanitize_parameters("params")).collect()]
    assert shown == [("select 1", "['a']"), ("null", "[]"), ("s" * 497 + "...", "['" + "x" * 47 + "...', null, " + ", ".join(f"'{i}'" for i in range(8)) + "] (1 more)")]
