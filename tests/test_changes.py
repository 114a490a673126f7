"""Ledger changes against plain serial loops over the same rows, and SQL where the change is a
set operation."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlens.operators import changes as C
from ledgerlens.plans import change_jobs as J
from ledgerlens.sources.tables import Tables
from tests.compare import assert_same, duckdb_over


def _pq(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _dec(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else Decimal(str(x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawals_equal_serial_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    req, acc, types = _pq(root, "ledger_requests"), _pq(root, "accounts"), _pq(root, "account_types")
    mins = dict(zip(types.id, types.min_balance))
    bal = {r.id: _dec(r.balance) for r in acc.itertuples()}
    minb = {r.id: _dec(mins.get(r.account_type_id, Decimal("0.00"))) for r in acc.itertuples()}
    expected = {}
    for r in req[req.kind == "WITHDRAWAL"].sort_values("seq").itertuples():
        amt = _dec(r.amount)
        a = None if pd.isna(r.account_id) else int(r.account_id)
        if amt is None or amt <= 0:
            expected[r.seq] = (False, "invalid_amount", bal.get(a))
        elif a not in bal:
            expected[r.seq] = (False, "no_account", None)
        elif bal[a] - amt < minb[a]:
            expected[r.seq] = (False, "below_minimum", bal[a])
        else:
            bal[a] -= amt
            expected[r.seq] = (True, None, bal[a])
    got = {r.seq: (r.accepted, r.reason, r.balance_after) for r in J.apply_withdrawal_requests(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versioned_updates_equal_serial_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    req, acc = _pq(root, "ledger_requests"), _pq(root, "accounts")
    ver = dict(zip(acc.id, acc.version))
    expected = {}
    for r in req[req.kind == "CAS"].sort_values("seq").itertuples():
        a = None if pd.isna(r.account_id) else int(r.account_id)
        if pd.isna(r.new_balance) or pd.isna(r.expected_version):
            expected[r.seq] = (False, "invalid", ver.get(a))
        elif a not in ver:
            expected[r.seq] = (False, "no_account", None)
        elif int(r.expected_version) != ver[a]:
            expected[r.seq] = (False, "conflict", ver[a])
        elif _dec(r.new_balance) < 0:
            expected[r.seq] = (False, "negative_balance", ver[a])
        else:
            ver[a] += 1
            expected[r.seq] = (True, None, ver[a])
    got = {r.seq: (r.applied, r.reason, r.version_after) for r in J.apply_versioned_updates(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_load_equals_serial_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    users = _pq(root, "users").sort_values("id")
    seen_id, seen_name, seen_mail, kept = set(), set(), set(), set()
    for r in users.itertuples():
        if r.id in seen_id or r.username in seen_name or r.email in seen_mail:
            continue
        seen_id.add(r.id), seen_name.add(r.username), seen_mail.add(r.email), kept.add(r.id)
    got = {r.id for r in J.load_users_if_absent(spark, root).select("id").collect()}
    assert got == kept


CREDITS_SQL = """
SELECT r.account_id, COUNT(*) AS credits, SUM(r.amount) AS credited, a.balance AS balance_before,
       a.balance + SUM(r.amount) AS balance_after, a.version AS version_before, a.version + COUNT(*) AS version_after
FROM ledger_requests r JOIN accounts a ON a.id = r.account_id
WHERE r.kind = 'CREDIT' AND r.amount > 0
GROUP BY r.account_id, a.balance, a.version
"""

SET_BALANCES_SQL = """
SELECT r.account_id, arg_max(r.new_balance, r.seq) AS balance, COUNT(*) AS updates, any_value(a.version) AS version
FROM ledger_requests r JOIN accounts a ON a.id = r.account_id
WHERE r.kind = 'SET_BALANCE' AND r.new_balance >= 0
GROUP BY r.account_id
"""

SET_STATUS_SQL = """
SELECT r.account_id, any_value(a.status) AS old_status, arg_max(r.new_status, r.seq) AS status, COUNT(*) AS changes
FROM ledger_requests r JOIN accounts a ON a.id = r.account_id
WHERE r.kind = 'SET_STATUS' AND r.new_status IN ('ACTIVE', 'SUSPENDED', 'CLOSED')
GROUP BY r.account_id
"""

DELETABLE_USERS_SQL = """
SELECT u.id AS user_id, (SELECT COUNT(*) FROM accounts a WHERE a.user_id = u.id) AS accounts,
       (SELECT COUNT(*) FROM accounts a WHERE a.user_id = u.id) = 0 AS deletable,
       CASE WHEN (SELECT COUNT(*) FROM accounts a WHERE a.user_id = u.id) = 0
            THEN (SELECT COUNT(*) FROM sessions s WHERE s.user_id = u.id) ELSE 0 END AS sessions_removed
FROM users u
"""

DELETABLE_ACCOUNTS_SQL = """
SELECT a.id AS account_id,
       NOT EXISTS (SELECT 1 FROM transactions t WHERE t.from_account_id = a.id OR t.to_account_id = a.id)
       AND NOT EXISTS (SELECT 1 FROM transfer_logs l WHERE l.from_account_id = a.id OR l.to_account_id = a.id) AS deletable,
       CASE WHEN EXISTS (SELECT 1 FROM transactions t WHERE t.from_account_id = a.id OR t.to_account_id = a.id) THEN 'has_transactions'
            WHEN EXISTS (SELECT 1 FROM transfer_logs l WHERE l.from_account_id = a.id OR l.to_account_id = a.id) THEN 'has_logs' END AS reason
FROM accounts a
"""

PURGE_SQL = """
SELECT id AS session_id, user_id, session_token, expires_at FROM sessions
WHERE expires_at > TIMESTAMP '2026-06-15 12:00:00'
"""

SQL_CASES = [
    (J.apply_credit_requests, CREDITS_SQL),
    (J.set_balances, SET_BALANCES_SQL),
    (J.set_account_status, SET_STATUS_SQL),
    (J.deletable_users, DELETABLE_USERS_SQL),
    (J.deletable_accounts, DELETABLE_ACCOUNTS_SQL),
    (J.purge_expired_sessions, PURGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql)


def test_open_accounts_ids_dense_and_new(spark, sf_dir):
    rows = J.open_accounts(spark, sf_dir).collect()
    max_id = _pq(sf_dir, "accounts").id.max()
    ids = sorted(r.account_id for r in rows if r.accepted)
    assert ids == list(range(max_id + 1, max_id + 1 + len(ids)))
    acc = sorted((r.seq, r.account_id) for r in rows if r.accepted)
    assert [a for _, a in acc] == ids
    assert all(r.account_number == f"ACC{r.account_id:012d}" for r in rows if r.accepted)


def test_session_events_change_only_what_they_set(spark):
    """Session rows and events are made up for the test."""
    def at(hour):
        return dt.datetime(2026, 1, 1, hour)

    sessions = spark.createDataFrame(
        [(1, 7, "shared", at(0), at(10), at(1)), (2, 8, "shared", at(0), at(20), at(2)), (3, 9, "quiet", at(0), at(9), at(3))],
        "id long, user_id long, session_token string, created_at timestamp_ntz, expires_at timestamp_ntz, last_accessed_at timestamp_ntz")
    events = spark.createDataFrame(
        [(1, "shared", 7, "TOUCH", None, at(5)), (2, "new", 5, "TOUCH", None, at(3)), (3, "new", 5, "OPEN", None, at(4)),
         (4, "new", 5, "EXTEND", 3600, at(6)), (5, "quiet", 9, "EXTEND", None, at(6))],
        "seq long, session_token string, user_id long, kind string, seconds long, event_ts timestamp_ntz")
    rows = {r.id: tuple(r)[1:] for r in C.next_sessions(events, sessions).collect()}
    assert rows == {
        1: (7, "shared", at(0), at(10), at(5)), 2: (8, "shared", at(0), at(20), at(5)), 3: (9, "quiet", at(0), at(9), at(3)),
        4: (5, "new", at(4), at(7), at(4)),
    }
    ignored = {r.seq: r.reason for r in C.ignored_session_events(events, sessions).collect()}
    assert ignored == {2: "unknown_session", 5: "missing_seconds"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_accounts_carry_the_accepted_requests(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = Tables(spark, root)
    before = {r.id: r for r in t.accounts.collect()}
    requests = {r.seq: r for r in t.ledger_requests.collect()}
    accepted = [r for r in J.apply_withdrawal_requests(spark, root).collect() if r.accepted]
    balance, version = {i: r.balance for i, r in before.items()}, {i: r.version for i, r in before.items()}
    for r in accepted:
        balance[requests[r.seq].account_id] -= requests[r.seq].amount
        version[requests[r.seq].account_id] += 1
    after = C.next_accounts_after_withdrawals(J.apply_withdrawal_requests(spark, root), t.ledger_requests, t.accounts).collect()
    assert {r.id: (r.balance, r.version) for r in after} == {i: (balance[i], version[i]) for i in before}

    credited = C.next_accounts_after_credits(J.apply_credit_requests(spark, root), t.ledger_requests, t.accounts).collect()
    balance, version = {i: r.balance for i, r in before.items()}, {i: r.version for i, r in before.items()}
    for r in requests.values():
        if r.kind == "CREDIT" and r.amount and r.amount > 0 and r.account_id in before:
            balance[r.account_id] += r.amount
            version[r.account_id] += 1
    assert {r.id: (r.balance, r.version) for r in credited} == {i: (balance[i], version[i]) for i in before}
