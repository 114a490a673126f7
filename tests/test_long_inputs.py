"""Inputs that are long, late, large or stored as folders. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlens.functions.exprs import account_number
from ledgerlens.operators import changes, ledger_reads, settlement
from ledgerlens.sources.schemas import SCHEMAS, nullable_schema
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import jobs
from tests.test_streaming import _rows, _split_copy


def rows(spark, table, records):
    schema = nullable_schema(SCHEMAS[table])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)


def test_a_long_funding_chain_settles_as_in_order(spark, small_dir):
    """Account 0 can't pay, so no account after it gets the money that it needs to pay the next."""
    n = 60
    accounts = rows(spark, "accounts", [{"id": i, "account_type_id": 1, "balance": Decimal("0.00"), "status": "ACTIVE"} for i in range(n + 1)])
    requests = rows(spark, "ledger_requests", [{"seq": i, "kind": "TRANSFER", "account_id": i, "counter_account_id": i + 1, "amount": Decimal("5.00")} for i in range(n)])
    found = settlement.settle_transfer_requests(requests, accounts, Tables(spark, small_dir).account_types).collect()
    assert len(found) == n and not any(r.accepted for r in found)


def test_a_long_chain_of_users_in_conflict(spark):
    """Each user shares a name with the one before or an e-mail with the one after; every second one loads."""
    users = rows(spark, "users", [{"id": i, "username": f"u{(i + 1) // 2}", "email": f"e{i // 2}"} for i in range(80)])
    inserted, skipped = changes.load_users_if_absent(users)
    assert sorted(r.id for r in inserted.collect()) == list(range(0, 80, 2)) and skipped.count() == 40


@pytest.mark.parametrize("stream, table, order", [("calls", "calls", "event_ts"), ("balances", "transactions", "created_at")])
def test_streams_read_folders_as_they_read_files(spark, small_dir, scratch, stream, table, order):
    folder, file = os.path.join(scratch, f"{table}.parquet"), os.path.join(small_dir, f"{table}.parquet")
    _split_copy(file, folder, order)
    newest_first = sorted(os.listdir(folder), reverse=True)
    for age, name in enumerate(newest_first):
        os.utime(os.path.join(folder, name), (1_700_000_000 + age, 1_700_000_000 + age))
    accounts = Tables(spark, small_dir).accounts
    found = []
    for i, source in enumerate((file, folder)):
        at = (f"{scratch}/checkpoint-{i}", f"{scratch}/out-{i}")
        found.append(_rows(jobs.stream_call_metrics(spark, source, *at) if stream == "calls" else jobs.stream_balances(spark, source, accounts, *at, files_per_trigger=1)))
    assert found[0] and found[0] == found[1]


def test_filters_reach_the_scan(spark, small_dir):
    transactions = Tables(spark, small_dir).transactions
    for df in (ledger_reads.transactions_in_range(transactions), ledger_reads.failed_transactions(transactions)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [Is" in plan or "PushedFilters: [Eq" in plan, plan


def test_account_numbers_keep_long_ids(spark):
    found = spark.createDataFrame([(7,), (1234567890123,)], "id long").select(account_number("id")).collect()
    assert [r[0] for r in found] == ["ACC000000000007", "ACC1234567890123"]
