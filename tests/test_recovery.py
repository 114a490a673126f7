"""Recovery, incident and lock jobs against plain loops. Planted rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import incidents, locks, reconcile, recovery
from ledgerlens.sources.schemas import TRANSACTIONS
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import current_version, read_version

FOLDERS = ["odd"]
DONE = ("COMPLETED", "SUCCESS")
NOW = dt.datetime(2026, 6, 10, 12)


def by_id(table):
    return {r.id: r for r in table.collect()}


def published(spark, folder, name):
    return read_version(spark, current_version(spark, folder), name)


def transaction(i, status="FAILED", message="Deadlock found", source=2, target=3, amount="5.00", request="r"):
    return (i, source, target, Decimal(amount), "TRANSFER", status, request, message, NOW, None)


def expected_reruns(transactions, accounts, minimum):
    payments = defaultdict(list)
    for t in sorted(transactions, key=lambda t: t.id):
        if t.transaction_type == "TRANSFER":
            payments[t.correlation_id.lower(), t.from_account_id, t.to_account_id, t.amount].append(t)
    balance = {a.id: a.balance for a in accounts}
    least = {a.id: minimum.get(a.account_type_id, Decimal(0)) for a in accounts}
    out = {}
    for tries in sorted(payments.values(), key=lambda tries: tries[-1].id):
        t = tries[-1]
        if any(x.status not in ("FAILED", "ROLLED_BACK") for x in tries):
            continue
        source, target, amount = t.from_account_id, t.to_account_id, t.amount
        if not any(f in (t.error_message or "").lower() for f in ("deadlock", "concurrent update", "timeout", "timed out")):
            out[t.id] = (len(tries), "permanent", None, None, None)
            continue
        why = ("invalid_amount" if amount <= 0 else "no_source" if source not in balance else "no_destination" if target not in balance else "same_account" if source == target
               else "over_cap" if amount > 1_000_000 else "insufficient_funds" if balance[source] < amount else "below_minimum" if balance[source] - amount < least[source] else None)
        if why is None:
            balance[source] -= amount
            balance[target] += amount
        out[t.id] = (len(tries), "rejected", why, None, None) if why else (len(tries), "accepted", None, balance[source], balance[target])
    return out, balance


@pytest.mark.parametrize("folder", FOLDERS)
def test_reruns_equal_a_serial_loop_and_happen_once(spark, data_root, folder, scratch):
    t = Tables(spark, os.path.join(data_root, folder))
    planted = [transaction(10**9), transaction(10**9 + 1, request="R", message="Lock wait TIMEOUT"), transaction(10**9 + 2, request="s"), transaction(10**9 + 3, "COMPLETED", None, request="S"),
               transaction(10**9 + 4, source=None, request="t"), transaction(10**9 + 5, message=None, request="u")]
    transactions = t.transactions.union(spark.createDataFrame(planted, TRANSACTIONS))
    rows = recovery.rerun_failed_transfers(transactions, t.accounts, t.account_types, t.transfer_logs, scratch).collect()
    want, balance = expected_reruns(by_id(transactions).values(), t.accounts.collect(), {x.id: x.min_balance for x in t.account_types.collect()})
    assert {r.transaction_id: (r.attempts, r.decision, r.reason, r.from_balance_after, r.to_balance_after) for r in rows} == want
    accounts, after = published(spark, scratch, "accounts"), published(spark, scratch, "transactions")
    assert {a.id: a.balance for a in accounts.collect()} == balance
    accepted = sum(r.decision == "accepted" for r in rows)
    assert accepted and after.count() == transactions.count() + accepted and published(spark, scratch, "transfer_logs").count() == t.transfer_logs.count() + 2 * accepted
    again = recovery.rerun_failed_transfers(after, accounts, t.account_types, published(spark, scratch, "transfer_logs"), f"{scratch}/again").collect()
    assert {r.transaction_id for r in again} == {r.transaction_id for r in rows if r.decision != "accepted"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_restored_ledger_equals_a_plain_loop(spark, data_root, folder, scratch):
    t = Tables(spark, os.path.join(data_root, folder))
    then = dt.datetime(2026, 6, 15)
    legs = defaultdict(list)
    undone = set()
    for x in by_id(t.transactions).values():
        if x.status in DONE and max(x.created_at, x.completed_at or x.created_at) > then:
            undone.add(x.id)
            for account, sign in ((x.from_account_id, -1), (x.to_account_id, 1)):
                legs[account].append(sign * x.amount)
    rows = recovery.restore_ledger(t.accounts, t.transactions, t.transfer_logs, scratch).collect()
    assert {r.account_id: (r.balance, r.legs_undone, r.restored_balance) for r in rows} == {
        a.id: (a.balance, len(legs[a.id]), a.balance - sum(legs[a.id])) for a in t.accounts.collect() if a.created_at <= then}
    assert {r.id for r in published(spark, scratch, "undone").collect()} == undone
    assert {r.id: r.balance for r in published(spark, scratch, "accounts").collect()} == {r.account_id: r.restored_balance for r in rows}
    before = published(spark, scratch, "transactions")
    assert before.where(F.greatest("created_at", "completed_at") > F.lit(then).cast("timestamp_ntz")).isEmpty()
    assert before.count() == t.transactions.where(F.col("created_at") <= F.lit(then).cast("timestamp_ntz")).count()
    late = recovery.restore_ledger(t.accounts, t.transactions, t.transfer_logs, f"{scratch}/late", "2030-01-01 00:00:00")
    assert late.where("restored_balance <> balance or legs_undone > 0").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_incidents_equal_a_plain_loop(spark, data_root, folder, scratch):
    t = Tables(spark, os.path.join(data_root, folder))
    hours, owner = defaultdict(list), {a.id: a.user_id for a in t.accounts.collect()}
    for c in t.calls.collect():
        hours[c.service, c.event_ts.replace(minute=0, second=0, microsecond=0)].append(c)
    bad = {k for k, calls in hours.items() if len(calls) >= 5 and 100 * sum(c.outcome == "success" for c in calls) < 95 * len(calls)}
    want, told = {}, set()
    hour = dt.timedelta(hours=1)
    for service, start in bad:
        if (service, start - hour) in bad:
            continue
        end, calls = start, []
        while (service, end) in bad:
            calls += hours[service, end]
            end += hour
        failed = [c for c in calls if c.outcome != "success"]
        requests = {c.correlation_id for c in failed}
        hit = [x for x in by_id(t.transactions).values() if x.correlation_id in requests]
        users = {owner[a] for x in hit for a in (x.from_account_id, x.to_account_id) if a in owner}
        told |= {(service, start, u) for u in users}
        want[service, start] = (end, len(calls), len(failed), len(hit), sum(x.status not in DONE for x in hit), sum((x.amount for x in hit), Decimal(0)), len(users))
    rows = incidents.incident_impact(t.calls, t.transactions, t.accounts, scratch).collect()
    assert want and {(r.service, r.started_at): tuple(r)[2:] for r in rows} == want
    assert {tuple(r) for r in published(spark, f"{scratch}/users", "notify").collect()} == told


def lock_rows(pairs, at=NOW):
    """A snapshot in which each process of ``pairs`` waits for the other, on a resource of the pair's own."""
    rows = []
    for i, (waiting, holding) in enumerate(pairs):
        rows += [(at, waiting, "relation", "ledger", f"t{i}", False, "q"), (at, holding, "relation", "ledger", f"t{i}", True, "q")]
    return rows


def expected_chains(pairs):
    graph = defaultdict(set)
    for waiting, holding in pairs:
        graph[waiting].add(holding)
    out = {}
    for pid in list(graph):
        seen, todo = set(), list(graph[pid])
        while todo:
            p = todo.pop()
            if p not in seen:
                seen.add(p)
                todo += graph.get(p, ())
        out[pid] = (len(graph[pid]), len(seen - {pid}), sorted(p for p in seen if p not in graph), pid in seen)
    return out


def test_lock_chains_and_circles(spark):
    pairs = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 202), (202, 200), (203, 200), (300, 301), (300, 302), (301, 303), (302, 303)]
    later = NOW + dt.timedelta(seconds=1)
    rows = lock_rows(pairs) * 2 + lock_rows([(1, 2), (2, 1)], later)
    rows += [(later, 50, "relation", "ledger", "gone", False, "q"), (later, 60, "tuple", "ledger", "x", False, "q"), (later, 60, "tuple", "ledger", "x", True, "q"),
             (later, 70, "transactionid", None, None, False, "q"), (later, 71, "transactionid", None, None, True, "q")]
    table = spark.createDataFrame(rows, "event_ts timestamp_ntz, pid long, locktype string, database string, relation string, granted boolean, query string")
    got = {(r.event_ts, r.pid): tuple(r)[2:] for r in locks.lock_wait_chains(table.repartition(5)).collect()}
    assert got == {(NOW, p): v for p, v in expected_chains(pairs).items()} | {(later, p): v for p, v in expected_chains([(1, 2), (2, 1), (70, 71)]).items()}
    assert locks.lock_wait_chains(table.limit(0)).collect() == []


def test_more_lock_snapshots_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(locks, "SHARE", 20)
    pairs, times = [(1, 2), (2, 3), (4, 5), (5, 4)], [NOW + dt.timedelta(seconds=i) for i in range(30)]
    rows = [r for at in times for r in lock_rows(pairs, at)]
    table = spark.createDataFrame(rows, "event_ts timestamp_ntz, pid long, locktype string, database string, relation string, granted boolean, query string")
    assert locks.by_snapshot(table, len(rows)).rdd.getNumPartitions() == 1 + len(rows) // 20
    got = {(r.event_ts, r.pid): tuple(r)[2:] for r in locks.lock_wait_chains(table).collect()}
    assert got == {(at, p): v for at in times for p, v in expected_chains(pairs).items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_lock_snapshots_equal_a_plain_loop(spark, data_root, folder):
    table = Tables(spark, os.path.join(data_root, folder)).lock_snapshots
    held, pairs = defaultdict(set), defaultdict(set)
    rows = table.collect()
    for r in rows:
        if r.granted:
            held[r.event_ts, r.locktype, r.database, r.relation].add(r.pid)
    for r in rows:
        if not r.granted:
            pairs[r.event_ts] |= {(r.pid, p) for p in held[r.event_ts, r.locktype, r.database, r.relation] if p != r.pid}
    assert {(r.event_ts, r.blocked_pid, r.blocking_pid) for r in locks.blocking_pairs(table).collect()} == {(at, *p) for at, own in pairs.items() for p in own}
    got = {(r.event_ts, r.pid): tuple(r)[2:] for r in locks.lock_wait_chains(table).collect()}
    assert got == {(at, p): v for at, own in pairs.items() for p, v in expected_chains(own).items()}
    assert any(v[3] for v in got.values())


def test_a_lost_update_is_reported(spark, small_dir):
    t = Tables(spark, small_dir)
    moved = spark.createDataFrame([transaction(10**9, "COMPLETED", None), transaction(10**9 + 1, "COMPLETED", None, request="s")], TRANSACTIONS)
    # Both payments took 5.00 from account 2, but only one of them is in its balance and version.
    closing = t.accounts.withColumn("balance", F.expr("balance + case id when 2 then -5.00 when 3 then 10.00 else 0 end").cast("decimal(15,2)")).withColumn(
        "version", F.expr("version + case id when 2 then 1 when 3 then 2 else 0 end"))
    found = {r.account_id: (r.balance_ok, r.version_ok) for r in reconcile.reconcile_balances(t.accounts, closing, moved).collect()}
    assert found.pop(2) == (False, False) and set(found.values()) == {(True, True)}
