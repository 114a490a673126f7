"""What the change jobs leave behind: next tables and rejects, against plain loops over the requests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import change_jobs, integrity_jobs, ledger_jobs, log_trace_jobs, pipeline_jobs
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import current_version, read_version
from tests.test_ledger_pass import serial

FOLDERS = ["odd"]
ACCOUNT_JOBS = {
    "TRANSFER": pipeline_jobs.settle_transfer_requests, "WITHDRAWAL": change_jobs.apply_withdrawal_requests, "CREDIT": change_jobs.apply_credit_requests,
    "CAS": change_jobs.apply_versioned_updates, "SET_BALANCE": change_jobs.set_balances, "SET_STATUS": change_jobs.set_account_status,
}


def published(spark, folder, name):
    return read_version(spark, current_version(spark, folder), name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind", ACCOUNT_JOBS)
def test_next_accounts_and_rejects(spark, data_root, scratch, folder, kind):
    root = os.path.join(data_root, folder)
    t = Tables(spark, root)
    ACCOUNT_JOBS[kind](spark, root, scratch)
    requests = t.ledger_requests.where(F.col("kind") == kind).collect()
    decided, state = serial(requests, t.accounts.collect(), {x.id: x.min_balance for x in t.account_types.collect()})
    after = published(spark, scratch, "accounts")
    assert after.columns == t.accounts.columns
    assert {a.id: (a.balance, a.version, a.status) for a in after.collect()} == state
    if kind in ("TRANSFER", "SET_BALANCE", "SET_STATUS"):
        assert {r.seq: r.reason for r in published(spark, scratch, "rejected").collect()} == {seq: d[2] for seq, d in decided.items() if d[2]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_final_transactions(spark, data_root, scratch, folder):
    root = os.path.join(data_root, folder)
    t = Tables(spark, root)
    last = {}
    for c in sorted(t.calls.where("service = 'transfer-service'").collect(), key=lambda c: (c.event_ts, c.call_id)):
        last[c.correlation_id.lower()] = c
    names = {"success": "COMPLETED", "failure": "FAILED", "rejected": "ROLLED_BACK"}
    want = {}
    for x in t.transactions.where("status = 'PENDING'").collect():
        c = last.get(x.correlation_id.lower())
        status = names.get(c.outcome, "PENDING") if c else "PENDING"
        want[x.id] = (status, max(c.event_ts, x.created_at) if status != "PENDING" else None, c.error_type if status == "FAILED" else x.error_message)
    got = {r.transaction_id: tuple(r)[1:] for r in change_jobs.finalize_transactions(spark, root, scratch).collect()}
    assert want and got == want
    after = {(r.id, r.status, r.completed_at, r.error_message) for r in published(spark, scratch, "transactions").collect()}
    assert after == {(x.id, *want[x.id]) if x.id in want else (x.id, x.status, x.completed_at, x.error_message) for x in t.transactions.collect()}


def test_other_jobs_leave_their_tables(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    opened = change_jobs.open_accounts(spark, sf_dir, f"{scratch}/opened").where("accepted")
    ids = {r.account_id for r in opened.collect()}
    assert ids == {r.id for r in published(spark, f"{scratch}/opened", "accounts").join(t.accounts, "id", "left_anti").collect()}

    kept = change_jobs.purge_expired_sessions(spark, sf_dir, f"{scratch}/live")
    assert published(spark, f"{scratch}/live", "removed").first().removed == t.sessions.count() - kept.count() > 0

    touched = change_jobs.apply_session_events(spark, sf_dir, f"{scratch}/sessions")
    sessions = published(spark, f"{scratch}/sessions", "sessions")
    assert touched.join(sessions, ["session_token", "expires_at", "last_accessed_at"], "left_anti").isEmpty()
    assert not published(spark, f"{scratch}/sessions", "ignored").isEmpty()

    loaded = change_jobs.load_users_if_absent(spark, sf_dir, f"{scratch}/users")
    skipped = published(spark, f"{scratch}/users", "skipped")
    assert loaded.count() + skipped.count() == t.users.count() and skipped.where("conflicting_key is null").isEmpty()

    removed = change_jobs.delete_logs_by_correlation(spark, sf_dir, f"{scratch}/logs")
    assert published(spark, f"{scratch}/logs", "transfer_logs").count() == t.transfer_logs.count() - (removed.agg(F.sum("removed")).first()[0] or 0)

    free = t.accounts.where("id % 2 = 0").select(F.col("id").alias("account_id"))
    decisions = change_jobs.deletable_accounts(spark, sf_dir, f"{scratch}/accounts", free)
    gone = decisions.where("deletable and account_id % 2 = 0").count()
    assert published(spark, f"{scratch}/accounts", "accounts").count() == t.accounts.count() - gone

    for _ in range(2):
        volume = ledger_jobs.daily_volume(spark, sf_dir, f"{scratch}/volume")
        assert spark.read.parquet(f"{scratch}/volume").count() == volume.count()

    records = log_trace_jobs.parse_app_logs(spark, sf_dir, f"{scratch}/parsed")
    counts = {r.layout: r.rows for r in spark.read.parquet(f"{scratch}/parsed/counts").collect()}
    assert counts.pop("junk") == spark.read.parquet(f"{scratch}/parsed/junk").count() and sum(counts.values()) == records.count()

    traces = log_trace_jobs.sample_traces(spark, sf_dir, f"{scratch}/traces")
    spans = published(spark, f"{scratch}/traces", "spans")
    assert spans.select("trace_id").distinct().count() == traces.count() and spans.groupBy("trace_id", "span_id").count().where("count > 1").isEmpty()

    report = {(r.table_name, r.constraint_name): r.violations for r in integrity_jobs.integrity_report(spark, sf_dir, f"{scratch}/integrity").collect()}
    rows = published(spark, f"{scratch}/integrity", "violations").select("table_name", "constraint_name").distinct().collect()
    assert report.keys() == {tuple(r) for r in rows}
    with pytest.raises(ValueError, match=next(iter(report))[1]):
        integrity_jobs.integrity_report(spark, sf_dir, f"{scratch}/strict", required=(next(iter(report))[1],))
