"""Incidents of services and what they did to customers and their money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import distinct_by, is_completed, money_sum
from ledgerlens.sources.versions import publish

FEWEST_CALLS, LEAST_SUCCESS_PERCENT = 5, 95


def bad_hours(calls: DataFrame) -> DataFrame:
    """Clock hours in which too many of a service's calls failed, with the start of the unbroken run they belong to."""
    hour = F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour")
    hours = calls.groupBy("service", hour).agg(F.count("*").alias("calls"), F.count_if(~F.col("outcome").eqNullSafe("success")).alias("failed_calls"))
    bad = hours.where((F.col("calls") >= FEWEST_CALLS) & (100 * (F.col("calls") - F.col("failed_calls")) < LEAST_SUCCESS_PERCENT * F.col("calls")))
    # One row per hour and service is left; hours of one run are as far apart as their places are.
    place = F.row_number().over(Window.partitionBy("service").orderBy("hour"))
    run = F.col("hour") - F.make_dt_interval(hours=place)
    return bad.withColumn("run", run).withColumn("started_at", F.min("hour").over(Window.partitionBy("service", "run"))).drop("run")


def incident_impact(calls: DataFrame, transactions: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """One row per incident: failed calls, the transactions they carried, the money in them and the customers concerned.

    The users to notify are published in ``folder`` as ``notify``, one row per incident and user.
    """
    incident = ["service", "started_at"]
    hours = bad_hours(calls)
    failed = calls.where(~F.col("outcome").eqNullSafe("success")).withColumn("hour", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
    requests = failed.join(hours.select("service", "hour", "started_at"), ["service", "hour"]).select(*incident, "correlation_id").distinct()
    columns = ["id", "correlation_id", "status", "amount", "from_account_id", "to_account_id"]
    hit = distinct_by(transactions, "id").select(columns).join(requests, "correlation_id")
    written = publish(f"{folder}/transactions", {"hit": hit})["hit"]
    side = lambda name: written.select(*incident, F.col(name).alias("id"))
    users = side("from_account_id").union(side("to_account_id")).distinct().join(accounts.select("id", "user_id"), "id").select(*incident, "user_id").distinct()
    notify = publish(f"{folder}/users", {"notify": users})["notify"]
    money = written.groupBy(incident).agg(F.count("*").alias("transactions"), F.count_if(~is_completed()).alias("unfinished"), money_sum("amount").alias("amount"))
    told = notify.groupBy(incident).agg(F.count("*").alias("users"))
    whole = hours.groupBy(incident).agg((F.max("hour") + F.make_dt_interval(hours=F.lit(1))).alias("ended_at"), F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return whole.join(money, incident, "left").join(told, incident, "left").select(
        *incident, "ended_at", "calls", "failed_calls", none("transactions"), none("unfinished"), F.coalesce("amount", F.lit(0)).cast("decimal(25,2)").alias("amount"), none("users"))
