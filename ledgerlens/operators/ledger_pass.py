"""All kinds of ledger requests applied one at a time in ``seq`` order, as a set-based job.

Requests of one account are folded in order by one task, so a credit funds a later withdrawal and a compare-and-set
sees the version that earlier movements left. Only transfers tie accounts together: the destination needs to know what
the source decided. That is solved in rounds. At first all transfers count as accepted. After each round, only accounts
whose incoming transfers were decided otherwise than assumed are folded again. A decision depends on smaller ``seq``
alone, so at least one more request is settled for good in every round, and the end equals serial execution.

Each round is written to the shared scratch folder: later rounds are small, and a lost executor costs no finished one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.folds import fold_sorted, from_cents, to_cents
from ledgerlens.session import scratch_path
from ledgerlens.sources.schemas import MONEY

DEFAULT_CAP = "1000000.00"
ACCOUNT_STATUSES = ("ACTIVE", "SUSPENDED", "CLOSED")

# What a leg does to its account.
PAY, TAKE, RECEIVE, ADD, SWAP, SET, MARK = range(7)
OF_KIND = {"TRANSFER": PAY, "WITHDRAWAL": TAKE, "CREDIT": ADD, "CAS": SWAP, "SET_BALANCE": SET, "SET_STATUS": MARK}

LEGS = "seq long, account_id long, other_id long, does int, cents long, expected long, mark int, at long, start_cents long, start_version long, floor_cents long"
FOLDED = "seq long, account_id long, other_id long, does int, assumed boolean, accepted boolean, reason string, cents_after long, version_after long, mark_after int, touched_at long"
UNSET = -1
LONG_RUN, SHORT_RUN = 256, 64


def refused(transfers_cap: str) -> Column:
    """The first reason against a request that doesn't depend on balances or versions, or null."""
    kind, bad_amount = F.col("kind"), F.col("amount").isNull() | (F.col("amount") <= 0)
    no_account = F.col("_known").isNull()
    of = {
        "TRANSFER": F.when(bad_amount, "invalid_amount").when(no_account, "no_source").when(F.col("_other_known").isNull(), "no_destination")
        .when(F.col("account_id") == F.col("counter_account_id"), "same_account").when(F.col("amount") > F.lit(transfers_cap).cast(MONEY), "over_cap"),
        "WITHDRAWAL": F.when(bad_amount, "invalid_amount").when(no_account, "no_account"),
        "CREDIT": F.when(bad_amount, "invalid_amount").when(no_account, "no_account"),
        "CAS": F.when(F.col("new_balance").isNull() | F.col("expected_version").isNull(), "invalid").when(no_account, "no_account"),
        "SET_BALANCE": F.when(F.col("new_balance").isNull(), "missing_balance").when(F.col("new_balance") < 0, "negative_balance").when(no_account, "no_account"),
        "SET_STATUS": F.when(no_account, "no_account").when(~F.coalesce(F.col("new_status").isin(*ACCOUNT_STATUSES), F.lit(False)), "illegal_status"),
    }
    return reduce(lambda so_far, k: so_far.when(kind == k, of[k]), of, F.when(~kind.isin(*of), "unknown_kind"))


class Account:
    """The state that one account's requests pass on, in cents."""

    def __init__(self, cents: int, version: int):
        self.cents, self.version, self.mark, self.at = cents, version, UNSET, UNSET

    def movement(self, change: int, at: int) -> None:
        self.cents += change
        self.version += 1
        self.at = max(self.at, at)

    def apply(self, does: int, cents: int, expected: int, mark: int, at: int, floor: int, assumed: bool) -> str | None:
        """Apply one request; the reason if it is rejected."""
        if does in (PAY, TAKE):
            if does == PAY and self.cents < cents:
                return "insufficient_funds"
            if self.cents - cents < floor:
                return "below_minimum"
            self.movement(-cents, at)
        elif does == RECEIVE:
            if not assumed:
                return "not_sent"
            self.movement(cents, at)
        elif does == ADD:
            self.movement(cents, at)
        elif does == SWAP:
            if expected != self.version:
                return "conflict"
            if cents < 0:
                return "negative_balance"
            self.movement(cents - self.cents, at)
        else:
            if does == SET:
                self.cents = cents
            else:
                self.mark = mark
            self.at = max(self.at, at)
        return None


def fold_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold legs sorted by account and seq. Long runs of movements that all succeed are summed up as arrays."""
    state, owner = Account(0, 0), None
    for pdf in batches:
        accounts = pdf["account_id"].to_numpy()
        does, cents, at, floor = (pdf[c].to_numpy() for c in ("does", "cents", "at", "floor_cents"))
        assumed = pdf["assumed"].to_numpy(dtype=bool)
        plain = does < SWAP
        moved = np.where(does < RECEIVE, -cents, np.where((does == RECEIVE) & ~assumed, 0, cents))
        counts = (does != RECEIVE) | assumed
        least = np.where(does == PAY, np.maximum(floor, 0), np.where(does == TAKE, floor, np.iinfo(np.int64).min))
        rows = list(zip(does.tolist(), cents.tolist(), pdf["expected"].tolist(), pdf["mark"].tolist(), at.tolist(), floor.tolist(), assumed.tolist()))
        n = len(pdf)
        reasons: list[str | None] = [None] * n
        after = {name: np.empty(n, np.int64) for name in ("cents", "version", "mark", "at")}
        stops = np.append(np.flatnonzero((accounts[1:] != accounts[:-1]) | (plain[1:] != plain[:-1])) + 1, n)
        i = 0
        for stop in stops.tolist() if n else []:
            if accounts[i] != owner:
                owner, state = accounts[i], Account(int(pdf["start_cents"].iat[i]), int(pdf["start_version"].iat[i]))
            slow_until = i
            while i < stop:
                if stop - i >= LONG_RUN and plain[i] and i >= slow_until:
                    run = slice(i, stop)
                    total = state.cents + np.cumsum(moved[run])
                    short = total < least[run]
                    good = int(short.argmax()) if short.any() else stop - i
                    if good:
                        run = slice(i, i + good)
                        after["cents"][run] = total[:good]
                        after["version"][run] = state.version + np.cumsum(counts[run])
                        after["mark"][run] = state.mark
                        after["at"][run] = np.maximum.accumulate(np.maximum(np.where(counts[run], at[run], UNSET), state.at))
                        for k in np.flatnonzero(~counts[run]).tolist():
                            reasons[i + k] = "not_sent"
                        last = i + good - 1
                        state.cents, state.version, state.at = int(after["cents"][last]), int(after["version"][last]), int(after["at"][last])
                        i += good
                    slow_until = i + SHORT_RUN
                    continue
                reasons[i] = state.apply(*rows[i])
                after["cents"][i], after["version"][i], after["mark"][i], after["at"][i] = state.cents, state.version, state.mark, state.at
                i += 1
        yield pd.DataFrame({
            "seq": pdf["seq"], "account_id": accounts, "other_id": pdf["other_id"], "does": does, "assumed": assumed,
            "accepted": [r is None for r in reasons], "reason": pd.Series(reasons, dtype=object, index=pdf.index),
            "cents_after": after["cents"], "version_after": after["version"], "mark_after": after["mark"], "touched_at": after["at"]})


@dataclass
class LedgerPass:
    """What became of the requests.

    ``decisions``: seq, kind, accepted, reason, balance_after (of account_id) and other_balance_after (of a transfer's
    destination), both null if rejected. ``touched``: each account with an accepted request, with its balance, version,
    status (null if unchanged), number of requests and time of the latest.
    """

    decisions: DataFrame
    touched: DataFrame
    rounds: int


def request_legs(judged: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per request and account it may change, with where the account starts."""
    kind = F.col("kind")
    does = reduce(lambda c, k: c.when(kind == k, OF_KIND[k]), OF_KIND, F.when(F.lit(False), 0))
    mark = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in ACCOUNT_STATUSES]), F.col("new_status")) - 1, F.lit(UNSET)).cast("int")
    cents = F.when(kind.isin("CAS", "SET_BALANCE"), to_cents("new_balance")).otherwise(F.coalesce(to_cents("amount"), F.lit(0)))
    own = judged.select("seq", "account_id", F.coalesce("counter_account_id", F.lit(UNSET)).alias("other_id"), does.alias("does"), cents.alias("cents"),
                        F.coalesce("expected_version", F.lit(UNSET)).alias("expected"), mark.alias("mark"), F.coalesce(F.unix_micros(F.col("requested_at").cast("timestamp")), F.lit(UNSET)).alias("at"))
    income = own.where(F.col("does") == PAY).select("seq", F.col("other_id").alias("account_id"), F.col("account_id").alias("other_id"), F.lit(RECEIVE).alias("does"),
                                                    "cents", "expected", "mark", "at")
    start = accounts.select(F.col("id").alias("account_id"), F.coalesce(to_cents("balance"), F.lit(0)).alias("start_cents"), F.coalesce("version", F.lit(0)).alias("start_version"), "floor_cents")
    return own.union(income).join(start, "account_id").select(*[f.split()[0] for f in LEGS.split(", ")])


def apply_requests(requests: DataFrame, accounts: DataFrame, account_types: DataFrame, cap: str = DEFAULT_CAP) -> LedgerPass:
    """Apply all ``requests`` in ascending ``seq`` to ``accounts``; kinds other than those of ``OF_KIND`` are rejected.

    Transfers and withdrawals keep to the minimum balance of the account's type (0 if the type is unknown). A missing
    balance or version counts as 0, and a request without a time leaves ``updated_at`` as it is. Requests for
    new accounts need users and ids, and so are left to ``changes.open_accounts``.
    """
    spark = requests.sparkSession
    folder = scratch_path(spark, "ledger-pass")
    types = F.broadcast(account_types.select(F.col("id").alias("account_type_id"), to_cents("min_balance").alias("floor_cents")))
    known = accounts.dropDuplicates(["id"]).join(types, "account_type_id", "left").withColumn("floor_cents", F.coalesce("floor_cents", F.lit(0)))
    side = lambda name, flag: known.select(F.col("id").alias(name), F.lit(True).alias(flag))
    judged = (requests.join(side("account_id", "_known"), "account_id", "left")
              .join(side("counter_account_id", "_other_known"), "counter_account_id", "left").withColumn("refused", refused(cap)))
    judged.select(*requests.columns, "refused").write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    request_legs(judged.where("refused is null"), known).write.parquet(f"{folder}/legs")
    legs = spark.read.schema(LEGS).parquet(f"{folder}/legs")
    folded = lambda: spark.read.schema(f"{FOLDED}, round int").parquet(f"{folder}/rounds")
    # A transfer whose decision differs from what its destination assumed last.
    flips = lambda: folded().where((F.col("does") == PAY) & (F.col("accepted") != F.col("assumed")))
    now = legs.withColumn("assumed", F.lit(True))
    for turn in count():
        fold_sorted(now, "account_id", ["seq"], fold_requests, FOLDED).write.parquet(f"{folder}/rounds/round={turn}")
        wrong = flips().where(F.col("round") == turn)
        if wrong.isEmpty():
            break
        latest = flips().groupBy("seq").agg(F.max_by("accepted", "round").alias("assumed"))
        again = legs.join(wrong.select(F.col("other_id").alias("account_id")).distinct(), "account_id", "left_semi")
        now = again.join(latest, "seq", "left").withColumn("assumed", F.coalesce("assumed", F.lit(True)))
    repeated = folded().where("round > 0").groupBy("account_id").agg(F.max("round").alias("last_round"))
    final = folded().join(repeated, "account_id", "left").where(F.col("round") == F.coalesce("last_round", F.lit(0)))
    return LedgerPass(decided(judged, final), touched_accounts(final), turn + 1)


def decided(judged: DataFrame, final: DataFrame) -> DataFrame:
    paid = final.where(F.col("does") != RECEIVE).select("seq", "accepted", "reason", "cents_after")
    got = final.where((F.col("does") == RECEIVE) & F.col("accepted")).select("seq", F.col("cents_after").alias("other_cents"))
    return judged.select("seq", "kind", "refused").join(paid, "seq", "left").join(got, "seq", "left").select(
        "seq", "kind", F.coalesce("accepted", F.lit(False)).alias("accepted"), F.coalesce("refused", "reason").alias("reason"),
        F.when(F.col("accepted"), from_cents("cents_after")).alias("balance_after"), from_cents("other_cents").alias("other_balance_after"))


def touched_accounts(final: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("cents_after", "version_after", "mark_after", "touched_at"), "seq").alias("last")
    status = F.get(F.array(*[F.lit(s) for s in ACCOUNT_STATUSES]), F.when(F.col("last.mark_after") >= 0, F.col("last.mark_after")))
    return final.where("accepted").groupBy("account_id").agg(last, F.count("*").alias("requests")).select(
        "account_id", from_cents("last.cents_after").alias("balance"), F.col("last.version_after").alias("version"), status.alias("status"), "requests",
        F.timestamp_micros(F.nullif("last.touched_at", F.lit(UNSET))).cast("timestamp_ntz").alias("updated_at"))


def next_accounts(accounts: DataFrame, touched: DataFrame) -> DataFrame:
    """Accounts as the requests left them; a new ``updated_at`` is never before the stored one."""
    new = touched.select(F.col("account_id").alias("id"), *[F.col(c).alias(f"_{c}") for c in ("balance", "version", "status", "updated_at")])
    after = {c: F.coalesce(f"_{c}", c).alias(c) for c in ("balance", "version", "status")}
    after["updated_at"] = F.greatest("_updated_at", "updated_at").alias("updated_at")
    return accounts.join(new, "id", "left").select(*[after.get(c, F.col(c)) for c in accounts.columns])
