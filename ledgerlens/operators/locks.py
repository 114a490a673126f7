"""Who waits for whom in exported lock snapshots of the ledger database.

All rows of a snapshot share their ``event_ts``, and a snapshot holds no more processes than the database has
connections, so tables grow with the number of snapshots. Tasks get whole snapshots, and more of them never make a task's share
larger: files of locks and waits pack so well that tasks cut by file size would hold tens of millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

RESOURCE = ("locktype", "database", "relation")
SHARE = 1 << 18  # rows of a task, about


def blocking_pairs(locks: DataFrame) -> DataFrame:
    """Each process that waits for a lock with each other process that holds one on the same resource.

    One row per snapshot, resource and pair, with the statements of both. Missing names are equal to each other, as
    advisory and transaction locks have none. A waiting process whose holder is gone has no row.
    """
    side = lambda granted, role: locks.where(F.col("granted") == granted).groupBy("event_ts", *RESOURCE, F.col("pid").alias(f"{role}_pid")).agg(F.min("query").alias(f"{role}_query"))
    waiting, holding = side(False, "blocked").alias("w"), side(True, "blocking").alias("h")
    same = F.col("w.event_ts") == F.col("h.event_ts")
    for name in RESOURCE:
        same = same & F.col(f"w.{name}").eqNullSafe(F.col(f"h.{name}"))
    return waiting.join(holding, same & (F.col("blocked_pid") != F.col("blocking_pid"))).select(
        "w.event_ts", *[f"w.{name}" for name in RESOURCE], "blocked_pid", "blocked_query", "blocking_pid", "blocking_query")


def by_snapshot(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` dealt to tasks by snapshot, as many as ``count`` rows need."""
    return rows.repartition(1 + count // SHARE, "event_ts")


def reached(waits: DataFrame) -> DataFrame:
    """``event_ts, pid, blocker`` for every process that ``waits`` lead to in one or more steps.

    Every round joins the ways found so far with each other, which doubles their length, until none is new.
    """
    spark, folder = waits.sparkSession, scratch_path(waits.sparkSession, "lock-waits")
    now, known, turn = waits, -1, 0
    while (count := now.count()) != known:
        known, turn, ways = count, turn + 1, by_snapshot(now, count)
        onward = ways.select("event_ts", F.col("pid").alias("blocker"), F.col("blocker").alias("next"))
        both = F.explode(F.array_compact(F.array("blocker", "next"))).alias("blocker")
        ways.join(onward, ["event_ts", "blocker"], "left").select("event_ts", "pid", both).distinct().write.parquet(f"{folder}/{turn}")
        now = spark.read.schema(waits.schema).parquet(f"{folder}/{turn}")
    return by_snapshot(now, known)


def lock_wait_chains(locks: DataFrame) -> DataFrame:
    """Every waiting process with all that it waits for, directly or through others.

    ``root_pids`` are the processes at the end of its chains, which wait for nobody. A process is ``deadlocked`` if its
    waits lead back to itself.
    """
    pairs = blocking_pairs(by_snapshot(locks, locks.count())).select("event_ts", F.col("blocked_pid").alias("pid"), F.col("blocking_pid").alias("blocker"))
    folder = scratch_path(locks.sparkSession, "direct-waits")
    pairs.distinct().write.parquet(folder)
    waits = locks.sparkSession.read.schema(pairs.schema).parquet(folder)
    ways = reached(waits)
    waiting = ways.select("event_ts", F.col("pid").alias("blocker"), F.lit(True).alias("waits")).distinct()
    direct = by_snapshot(waits, waits.count()).groupBy("event_ts", "pid").agg(F.count("*").alias("blockers"))
    itself = F.col("blocker") == F.col("pid")
    chains = ways.join(waiting, ["event_ts", "blocker"], "left").groupBy("event_ts", "pid").agg(
        F.count_if(~itself).alias("all_blockers"), F.array_sort(F.collect_set(F.when(F.col("waits").isNull(), F.col("blocker")))).alias("root_pids"),
        F.max(itself).alias("deadlocked"))
    return direct.join(chains, ["event_ts", "pid"]).select("event_ts", "pid", "blockers", "all_blockers", "root_pids", "deadlocked")
