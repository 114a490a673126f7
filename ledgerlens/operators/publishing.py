"""Apply all waiting requests to the ledger and publish the changed tables as one new version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import account_number
from ledgerlens.operators import changes
from ledgerlens.operators.ledger_pass import apply_requests, next_accounts
from ledgerlens.operators.settlement import largest_id, new_transactions, new_transfer_logs
from ledgerlens.session import scratch_path
from ledgerlens.sources.schemas import MONEY, MONEY_SUM
from ledgerlens.sources.versions import current_version, publish, read_version

PUBLISHED = {"accounts": "balance", "transactions": "amount", "transfer_logs": "amount", "sessions": None}


@dataclass
class LedgerRun:
    """``decisions`` on the requests of this run (seq, kind, accepted, reason, balance_after, account_id of an opened
    account) and control ``totals`` for every published table."""

    decisions: DataFrame
    totals: DataFrame


def decide(requests: DataFrame, users: DataFrame, account_types: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions on requests of all kinds, and the stored accounts that accepted ones touched, both written."""
    spark = requests.sparkSession
    folder = scratch_path(spark, "decisions")
    moved = apply_requests(requests.where("kind <> 'OPEN'"), accounts, account_types)
    opened = changes.open_accounts(requests, users, account_types, accounts)
    columns = ["seq", "kind", "accepted", "reason", "balance_after", "account_id"]
    decisions = moved.decisions.withColumn("account_id", F.lit(None).cast("long")).select(columns).union(
        opened.withColumn("kind", F.lit("OPEN")).withColumn("balance_after", F.lit(None).cast(MONEY)).select(columns))
    decisions.write.parquet(f"{folder}/decisions")
    moved.touched.write.parquet(f"{folder}/touched")
    return spark.read.schema(decisions.schema).parquet(f"{folder}/decisions"), spark.read.schema(moved.touched.schema).parquet(f"{folder}/touched")


def control_totals(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], added: Mapping[str, int], changed: int) -> DataFrame:
    """One row per table: its rows before and after, how they came about, and the new total of its money."""
    spark = after["accounts"].sparkSession
    rows = []
    for name, money in PUBLISHED.items():
        n, new = before[name].count(), added.get(name, 0)
        count, total = after[name].agg(F.count("*"), F.sum(money).cast(MONEY_SUM) if money else F.lit(None).cast(MONEY_SUM)).first()
        rows.append((name, n, new, changed if name == "accounts" else 0, n + new - count, count, total))
    return spark.createDataFrame(rows, "table_name string, rows_before long, added long, changed long, removed long, rows_after long, total_after decimal(25,2)")


def publish_requests(spark: SparkSession, stored: Mapping[str, DataFrame], root: str, now: str = "2026-06-15 12:00:00") -> LedgerRun:
    """Apply the requests of ``stored`` that no version of ``root`` has seen yet, and publish the next version.

    The first version starts from the tables in ``stored``, each later one from the version before. A version names the
    highest ``seq`` applied to it, so that a repeated run finds nothing to do and publishes nothing. Accepted transfers
    add a transaction and two audit rows, sessions expired at ``now`` leave, and rejects are kept with their reason.
    """
    last = current_version(spark, root)
    before = {name: read_version(spark, last, name) if last else stored[name] for name in PUBLISHED}
    waiting = stored["ledger_requests"].where(F.col("seq") > last.applied_seq) if last else stored["ledger_requests"]
    decisions, touched = decide(waiting, stored["users"], stored["account_types"], before["accounts"])
    highest = waiting.agg(F.max("seq")).first()[0]
    if last and highest is None:
        return LedgerRun(decisions, control_totals(before, before, {}, 0))
    accepted = decisions.where("accepted")
    transactions = new_transactions(accepted, waiting, largest_id(before["transactions"]))
    logs = new_transfer_logs(transactions, largest_id(before["transfer_logs"]))
    opened = changes.new_account_rows(accepted.where("kind = 'OPEN'").withColumn("account_number", account_number("account_id")), waiting)
    after = publish(root, {
        "accounts": next_accounts(before["accounts"], touched).unionByName(opened),
        "transactions": before["transactions"].unionByName(transactions),
        "transfer_logs": before["transfer_logs"].unionByName(logs),
        "sessions": changes.purge_expired_sessions(before["sessions"], now),
        "rejected": decisions.where("not accepted").select("seq", "kind", "reason"),
    }, applied_seq=highest or 0)
    n = {r.kind: r["count"] for r in accepted.where("kind in ('OPEN', 'TRANSFER')").groupBy("kind").count().collect()}
    transfers = n.get("TRANSFER", 0)
    return LedgerRun(decisions, control_totals(before, after, {"accounts": n.get("OPEN", 0), "transactions": transfers, "transfer_logs": 2 * transfers}, touched.count()))
