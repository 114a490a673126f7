"""Streams equal their batch twins over inputs split into several files, also after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import settlement as M
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import current_version, read_version
from ledgerlens.streaming import jobs as Z
from tests.compare import _norm


def _split_copy(src: str, dest: str, sort_col: str, parts: int = 3) -> None:
    """Writes the table in ``parts`` files in ``sort_col`` order, as a stream would deliver it."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    order = pa.compute.sort_indices(table, sort_keys=[(sort_col, "ascending")])
    table = table.take(order)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def test_stream_settlement_equals_batch_after_restart(spark, sf_dir, scratch):
    src = os.path.join(scratch, "requests")
    _split_copy(os.path.join(sf_dir, "ledger_requests.parquet"), src, "seq")
    t = Tables(spark, sf_dir)
    first = Z.stream_settlement(spark, src, t.accounts, t.account_types, t.transactions, t.transfer_logs, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1)
    expected = _rows(M.settle_transfer_requests(t.ledger_requests, t.accounts, t.account_types))
    assert _rows(first) == expected
    again = Z.stream_settlement(spark, src, t.accounts, t.account_types, t.transactions, t.transfer_logs, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1)
    assert _rows(again) == expected


def test_settlement_stream_survives_a_stop_between_two_writes(spark, small_dir, scratch, monkeypatch):
    src = os.path.join(scratch, "requests")
    _split_copy(os.path.join(small_dir, "ledger_requests.parquet"), src, "seq")
    t = Tables(spark, small_dir)
    run = lambda: Z.stream_settlement(spark, src, t.accounts, t.account_types, t.transactions, t.transfer_logs, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1)
    make_logs, made = M.new_transfer_logs, []

    def stop_once(*args):
        made.append(1)
        if len(made) == 2:
            raise RuntimeError("stopped")
        return make_logs(*args)

    monkeypatch.setattr(M, "new_transfer_logs", stop_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    accepted = {r.seq for r in run().where("accepted").collect()}
    M.write_settlement(M.settle(t.ledger_requests, t.accounts, t.account_types), t.ledger_requests, t.accounts, t.transactions, t.transfer_logs, f"{scratch}/batch")
    batch = current_version(spark, f"{scratch}/batch")
    for name in ("transactions", "transfer_logs"):
        assert _rows(Z.settled_table(spark, f"{scratch}/out", name).drop("batch_id")) == _rows(read_version(spark, batch, name))
    assert accepted and Z.settled_table(spark, f"{scratch}/out", "transactions").count() == len(accepted)


def pool_samples():
    """Made-up scrapes every 15 seconds of three pools, some critical, some late, with a heartbeat of another metric."""
    start, rows = dt.datetime(2026, 6, 1), []
    for i in range(120):
        at = start + dt.timedelta(seconds=15 * i)
        for name, critical in (("a", 10 <= i < 40 or 50 <= i < 53), ("b", i % 7 > 0), ("c", i >= 100)):
            for metric, value in (("db_pool_active", 19.0 if critical else 5.0), ("db_pool_total", 20.0)):
                # The scrape that ends each run of pool b comes 45 seconds late, one of pool a ten minutes.
                late = 45 if name == "b" and not critical else 600 if name == "a" and i == 20 else 0
                rows.append((at + dt.timedelta(seconds=late), late, metric, {"instance": name}, at, value))
    rows.sort(key=lambda r: (r[0], r[1]))
    return [r[2:] for r in rows]


def test_stream_balances_count_each_transaction_once(spark, sf_dir, scratch):
    src = os.path.join(scratch, "txns")
    _split_copy(os.path.join(sf_dir, "transactions.parquet"), src, "created_at")
    t = Tables(spark, sf_dir)
    got = {r.account_id: (r.legs, r.balance) for r in Z.stream_balances(spark, src, t.accounts, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1).collect()}
    txns = pd.read_parquet(os.path.join(sf_dir, "transactions.parquet")).drop_duplicates("id")
    done = txns[txns.status.isin(["COMPLETED", "SUCCESS"])]
    acc = pd.read_parquet(os.path.join(sf_dir, "accounts.parquet")).set_index("id")
    legs = pd.concat([
        pd.DataFrame({"a": done.from_account_id, "d": -done.amount.astype(object)}),
        pd.DataFrame({"a": done.to_account_id, "d": done.amount.astype(object)}),
    ]).dropna(subset=["a"])
    legs = legs[legs.a.isin(acc.index)]
    expected = {int(a): (len(g), acc.balance[int(a)] + sum(g.d)) for a, g in legs.groupby("a")}
    assert got == expected


def test_stream_call_metrics_equal_batch(spark, sf_dir, scratch):
    src = os.path.join(scratch, "calls")
    _split_copy(os.path.join(sf_dir, "calls.parquet"), src, "event_ts")
    got = Z.stream_call_metrics(spark, src, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1)
    calls = Tables(spark, sf_dir).calls
    batch = Z._window_metrics(calls.withColumn("_ts", F.col("event_ts").cast("timestamp")))
    assert _rows(got) == _rows(batch)


def test_stream_session_expiry_matches_batch_state(spark, sf_dir, scratch):
    from ledgerlens.operators.changes import session_state

    src = os.path.join(scratch, "events")
    _split_copy(os.path.join(sf_dir, "session_events.parquet"), src, "seq")
    t = Tables(spark, sf_dir)
    got = Z.stream_session_expiry(spark, src, t.sessions, f"{scratch}/ck", f"{scratch}/out", files_per_trigger=1)
    last = t.session_events.select(F.max("event_ts")).first()[0]
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr("INTERVAL 3 HOURS")
    batch = session_state(t.session_events, t.sessions).where(F.col("expires_at") <= cutoff).select(
        "session_token", "user_id", "expires_at")
    assert _rows(got) == _rows(batch)


def test_sessions_are_emitted_once_across_restarts(spark, scratch):
    start = dt.datetime(2026, 6, 1)
    at = lambda hours, us=0: start + dt.timedelta(hours=hours, microseconds=us)
    parts = [
        [(1, "a", 7, "OPEN", None, at(0, 500)), (2, "b", 8, "OPEN", None, at(1)), (3, "c", 9, "TOUCH", None, at(27, 500))],
        [(4, "a", 7, "TOUCH", None, at(27, 501)), (5, "b", 8, "EXTEND", 3600, at(26)), (6, "z", 1, "OPEN", None, at(29))],
        [(7, "a", 7, "EXTEND", 36000, at(28)), (8, "z", 1, "TOUCH", None, at(31))],
    ]
    schema = "seq long, session_token string, user_id long, kind string, seconds long, event_ts timestamp_ntz"
    sessions = spark.createDataFrame([], "id long, user_id long, session_token string, expires_at timestamp_ntz")
    results = []
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        got = Z.stream_session_expiry(spark, f"{scratch}/events", sessions, f"{scratch}/ck", f"{scratch}/out")
        results.append(_rows(got))
    a, b = ("a", 7, at(24, 500)), ("b", 8, at(27))
    assert results == [_rows(spark.createDataFrame(r, "t string, u long, e timestamp_ntz")) for r in ([a], [a], [b])]
    told = spark.read.parquet(f"{scratch}/out/expired").select("batch_id", "session_token", "expires_at").collect()
    assert sorted(map(tuple, told)) == [(0, "a", a[2]), (2, "a", None), (2, "b", b[2])]
