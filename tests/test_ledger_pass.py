"""The ordered pass over all kinds of requests against a serial loop, and what publishing it leaves."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ledger_pass, publishing
from ledgerlens.sources import versions
from ledgerlens.sources.tables import Tables

STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")


def serial(requests, accounts, minimum):
    """Decisions and final accounts (balance, version, status) of requests applied in a plain loop."""
    state = {a.id: [a.balance, a.version, a.status, minimum.get(a.account_type_id, Decimal(0))] for a in accounts}
    out = {}
    for r in sorted(requests, key=lambda r: r.seq):
        own, other = state.get(r.account_id), state.get(r.counter_account_id)
        bad = r.amount is None or r.amount <= 0
        if r.kind == "TRANSFER":
            why = ("invalid_amount" if bad else "no_source" if own is None else "no_destination" if other is None else "same_account" if own is other
                   else "over_cap" if r.amount > 1_000_000 else "insufficient_funds" if own[0] < r.amount else "below_minimum" if own[0] - r.amount < own[3] else None)
        elif r.kind == "WITHDRAWAL":
            why = "invalid_amount" if bad else "no_account" if own is None else "below_minimum" if own[0] - r.amount < own[3] else None
        elif r.kind == "CREDIT":
            why = "invalid_amount" if bad else "no_account" if own is None else None
        elif r.kind == "CAS":
            why = ("invalid" if r.new_balance is None or r.expected_version is None else "no_account" if own is None
                   else "conflict" if r.expected_version != own[1] else "negative_balance" if r.new_balance < 0 else None)
        elif r.kind == "SET_BALANCE":
            why = "missing_balance" if r.new_balance is None else "negative_balance" if r.new_balance < 0 else "no_account" if own is None else None
        elif r.kind == "SET_STATUS":
            why = "no_account" if own is None else "illegal_status" if r.new_status not in STATUSES else None
        else:
            why = "unknown_kind"
        if why is None:
            if r.kind in ("TRANSFER", "WITHDRAWAL"):
                own[0] -= r.amount
                own[1] += 1
            if r.kind in ("TRANSFER", "CREDIT"):
                gets = other if r.kind == "TRANSFER" else own
                gets[0] += r.amount
                gets[1] += 1
            if r.kind in ("CAS", "SET_BALANCE"):
                own[0] = r.new_balance
                own[1] += r.kind == "CAS"
            if r.kind == "SET_STATUS":
                own[2] = r.new_status
        out[r.seq] = (r.kind, why is None, why, own[0] if why is None else None, other[0] if why is None and r.kind == "TRANSFER" else None)
    return out, {i: tuple(s[:3]) for i, s in state.items()}


def check(requests, accounts, types):
    result = ledger_pass.apply_requests(requests, accounts, types)
    want, state = serial(requests.collect(), accounts.collect(), {t.id: t.min_balance for t in types.collect()})
    assert {r.seq: (r.kind, r.accepted, r.reason, r.balance_after, r.other_balance_after) for r in result.decisions.collect()} == want
    assert {a.id: (a.balance, a.version, a.status) for a in ledger_pass.next_accounts(accounts, result.touched).collect()} == state
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_requests_equal_a_serial_loop(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    check(t.ledger_requests.where("kind <> 'OPEN'"), t.accounts, t.account_types)


def test_long_funding_chains_and_a_hot_account(spark, small_dir):
    """Accounts that can only pay on what they were paid just before, and one account in most requests."""
    t = Tables(spark, small_dir)
    rng = random.Random(5)
    accounts = [(i, 1, 1, None, Decimal("5000.00" if i == 1 else "0.00"), 0, "ACTIVE", None, None) for i in range(1, 40)]
    rows = [(i, "TRANSFER", i, i + 1, Decimal("50.00")) for i in range(1, 30)]
    for seq in range(100, 3000):
        kind = rng.choices(["TRANSFER", "WITHDRAWAL", "CREDIT", "CAS", "SET_BALANCE", "SET_STATUS", "OTHER"], [60, 20, 15, 2, 1, 1, 1])[0]
        pair = rng.sample(range(1, 42), 2)
        if rng.random() < 0.7:
            pair[rng.randrange(2)] = 1
        rows.append((seq, kind, *pair, Decimal(rng.randint(-5, 9000)) / 100))
    made = [(s, k, a, b, m if k != "SET_BALANCE" else None, m if k in ("CAS", "SET_BALANCE") else None, "CLOSED" if s % 2 else "closed",
             s % 300 if k == "CAS" else None, None, None, None, None) for s, k, a, b, m in rows]
    requests = spark.createDataFrame(made, t.ledger_requests.schema).withColumn("requested_at", F.lit("2026-06-20 10:00:00").cast("timestamp_ntz"))
    stored = spark.createDataFrame(accounts, t.accounts.schema).withColumn("updated_at", F.lit("2026-06-01 10:00:00").cast("timestamp_ntz"))
    assert check(requests.repartition(3), stored, t.account_types).rounds > 2
    assert ledger_pass.apply_requests(requests.limit(0), stored, t.account_types).decisions.collect() == []


def stored_tables(spark, root):
    t = Tables(spark, root)
    return {name: t.table(name) for name in (*publishing.PUBLISHED, "users", "account_types", "ledger_requests")}


def test_published_ledger_is_whole_and_repeatable(spark, small_dir, scratch):
    stored = stored_tables(spark, small_dir)
    half = stored["ledger_requests"].agg(F.percentile("seq", 0.5)).first()[0]
    early = stored | {"ledger_requests": stored["ledger_requests"].where(F.col("seq") <= half)}
    publishing.publish_requests(spark, early, f"{scratch}/steps")
    publishing.publish_requests(spark, stored, f"{scratch}/steps")
    run = publishing.publish_requests(spark, stored, f"{scratch}/once")
    totals = {r.table_name: r for r in run.totals.collect()}
    version = versions.current_version(spark, f"{scratch}/once")
    steps = versions.current_version(spark, f"{scratch}/steps")
    assert (version.version, steps.version) == (1, 2)
    balances = lambda v: {r.account_number or r.id: (r.balance, r.version, r.status) for r in versions.read_version(spark, v, "accounts").collect()}
    assert balances(version) == balances(steps)
    decisions = run.decisions.collect()
    transfers = sum(r.accepted and r.kind == "TRANSFER" for r in decisions)
    assert len(decisions) == stored["ledger_requests"].count() and transfers
    assert (totals["transactions"].added, totals["transfer_logs"].added) == (transfers, 2 * transfers)
    for name, r in totals.items():
        written = versions.read_version(spark, version, name)
        assert (r.rows_before, r.rows_after) == (stored[name].count(), written.count()) and r.rows_before + r.added - r.removed == r.rows_after
        if name in ("accounts", "transactions", "transfer_logs"):
            assert r.removed == 0 and written.agg(F.count_distinct("id")).first()[0] == stored[name].agg(F.count_distinct("id")).first()[0] + r.added
    rejected = versions.read_version(spark, version, "rejected")
    assert rejected.count() == sum(not r.accepted for r in decisions) and rejected.where("reason is null").isEmpty()
    again = {r.table_name: r for r in publishing.publish_requests(spark, stored, f"{scratch}/once").totals.collect()}
    assert versions.current_version(spark, f"{scratch}/once") == version
    assert all((r.added, r.changed, r.removed, r.total_after) == (0, 0, 0, totals[name].total_after) for name, r in again.items())


def test_a_stop_before_the_last_step_keeps_the_old_version(spark, scratch):
    table = spark.range(3)
    versions.publish(scratch, {"a": table, "b": table})
    broken = spark.range(3).select((F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish(scratch, {"a": spark.range(9), "b": broken})
    now = versions.current_version(spark, scratch)
    assert now.version == 1 and versions.read_version(spark, now, "a").count() == 3
    assert versions.publish(scratch, {"a": spark.range(9)})["a"].count() == 9
    assert versions.current_version(spark, scratch).version == 2
