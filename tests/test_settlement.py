"""Settlement equals a plain serial loop over the requests, conserves money and writes its outputs."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlens.operators import settlement as M
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import current_version, read_version

CAP = Decimal("1000000.00")


def serial_settlement(root):
    req = pd.read_parquet(os.path.join(root, "ledger_requests.parquet"))
    acc = pd.read_parquet(os.path.join(root, "accounts.parquet"))
    types = pd.read_parquet(os.path.join(root, "account_types.parquet"))
    mins = {int(k): Decimal(str(v)) for k, v in zip(types.id, types.min_balance)}
    bal = {int(r.id): Decimal(str(r.balance)) for r in acc.itertuples()}
    minb = {int(r.id): mins.get(int(r.account_type_id), Decimal("0.00")) for r in acc.itertuples()}
    out = {}
    for r in req[req.kind == "TRANSFER"].sort_values("seq").itertuples():
        amt = None if r.amount is None or pd.isna(r.amount) else Decimal(str(r.amount))
        s = None if pd.isna(r.account_id) else int(r.account_id)
        d = None if pd.isna(r.counter_account_id) else int(r.counter_account_id)
        if amt is None or amt <= 0:
            reason = "invalid_amount"
        elif s not in bal:
            reason = "no_source"
        elif d not in bal:
            reason = "no_destination"
        elif s == d:
            reason = "same_account"
        elif amt > CAP:
            reason = "over_cap"
        elif bal[s] < amt:
            reason = "insufficient_funds"
        elif bal[s] - amt < minb[s]:
            reason = "below_minimum"
        else:
            bal[s] -= amt
            bal[d] += amt
            out[r.seq] = (True, None, bal[s], bal[d])
            continue
        out[r.seq] = (False, reason, None, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settlement_equals_serial_loop(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = Tables(spark, root)
    got = {r.seq: (r.accepted, r.reason, r.from_balance_after, r.to_balance_after)
           for r in M.settle_transfer_requests(t.ledger_requests, t.accounts, t.account_types).collect()}
    assert got == serial_settlement(root)


def test_outputs_conserve_money(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    result = M.settle(t.ledger_requests, t.accounts, t.account_types)
    decisions = M.write_settlement(result, t.ledger_requests, t.accounts, t.transactions, t.transfer_logs, scratch)
    accepted = result.decisions.where("accepted").count()
    assert decisions.where("accepted").count() == accepted
    written = current_version(spark, scratch)
    assert read_version(spark, written, "transfer_logs").count() == 2 * accepted
    before = t.accounts.groupBy().sum("balance").collect()[0][0]
    after = read_version(spark, written, "accounts").groupBy().sum("balance").collect()[0][0]
    assert before == after
    assert read_version(spark, written, "transactions").count() == accepted
