"""Structured Streaming jobs over file sources: per-minute call metrics, running balances from completed
transactions, settlement of transfer requests, pool-pressure alerts and session expiry.

Each job keeps its progress in a checkpoint folder and writes each micro-batch's output under its
batch id (overwriting that batch's path), so a restart continues from the last committed batch and
a replayed batch writes the same rows again instead of adding them twice. Event times are
timestamp_ntz in UTC and are cast to timestamp for watermarks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import is_completed
from ledgerlens.functions.sequences import sliced_running
from ledgerlens.operators import settlement as M
from ledgerlens.operators.ledger_pass import next_accounts
from ledgerlens.operators.legs import signed_legs
from ledgerlens.operators.metrics import pool_pressure, sustained_alerts
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.schemas import CALLS, LEDGER_REQUESTS, METRIC_SAMPLES, MONEY_SUM, SESSION_EVENTS, TRANSACTIONS, nullable_schema


def _pattern(source: str) -> str:
    """A path pattern that matches the source alone. File streams read a pattern's matches whether they
    are single files or folders of part files; without one they take folders only."""
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def _stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(nullable_schema(schema))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_pattern(source))


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Per-batch outputs written under ``path`` as batch_id=N folders, read as one partitioned table
    (any file system Spark can read), or None before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _latest_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """The output of the latest batch before ``batch_id`` (or of the latest batch)."""
    df = _committed(spark, path)
    if df is None:
        return None
    if batch_id is not None:
        df = df.where(F.col("batch_id") < batch_id)
    last = df.agg(F.max("batch_id")).first()[0]
    return None if last is None else df.where(F.col("batch_id") == last).drop("batch_id")


def _finish_batch(spark: SparkSession, output: str, batch_id: int, seen: int = 0) -> None:
    """Mark all tables of a batch as whole; a batch does so as its last step. ``seen`` is passed on to the next."""
    spark.createDataFrame([(seen,)], "seen long").write.mode("overwrite").parquet(f"{output}/done/batch_id={batch_id}")


def _last_finished(spark: SparkSession, output: str, before: int | None = None):
    """``batch_id, seen`` of the last finished batch (before a given one), or None."""
    done = _committed(spark, f"{output}/done")
    if done is not None and before is not None:
        done = done.where(F.col("batch_id") < before)
    return None if done is None else done.orderBy(F.desc("batch_id")).first()


def _left_by(spark: SparkSession, output: str, name: str, last) -> DataFrame | None:
    """The table ``name`` as the batch ``last`` wrote it; None if it wrote no file."""
    table = _committed(spark, f"{output}/{name}") if last is not None else None
    return None if table is None else table.where(F.col("batch_id") == last.batch_id).drop("batch_id")


# ---------------------------------------------------------------- per-minute call metrics


def _window_metrics(calls: DataFrame) -> DataFrame:
    return calls.groupBy("service", F.window("_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("outcome") == "failure", 1)).alias("failures"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
        F.avg("duration_us").alias("mean_duration_us"), F.max("duration_us").alias("max_duration_us"),
    ).select(
        "service", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "calls", "failures", "rejected",
        "mean_duration_us", "max_duration_us",
    )


def stream_call_metrics(spark: SparkSession, source: str, checkpoint: str, output: str, delay: str = "1 minute",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Append each (service, one-minute window) once the watermark closes it; when the bounded
    source is exhausted, the windows still open are computed from the tail of the input only
    (rows at or after the last window the watermark could not close). Returns all windows."""
    calls = _stream(spark, source, CALLS, files_per_trigger).withColumn("_ts", F.col("event_ts").cast("timestamp"))
    query = (
        _window_metrics(calls.withWatermark("_ts", delay))
        .writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    closed = spark.read.schema(
        "service string, window_start timestamp_ntz, calls bigint, failures bigint, rejected bigint, "
        "mean_duration_us double, max_duration_us bigint"
    ).parquet(output)
    static = spark.read.schema(nullable_schema(CALLS)).parquet(_pattern(source))
    edge = closed.select(F.max("window_start")).scalar()
    tail = static.where(F.col("event_ts") >= F.coalesce(edge + F.expr("INTERVAL 1 MINUTE"), F.lit("0001-01-01").cast("timestamp_ntz")))
    open_windows = _window_metrics(tail.withColumn("_ts", F.col("event_ts").cast("timestamp"))).join(
        closed.select("service", "window_start"), ["service", "window_start"], "left_anti"
    )
    return closed.unionByName(open_windows)


# ---------------------------------------------------------------- running balances


def stream_balances(spark: SparkSession, source: str, accounts: DataFrame, checkpoint: str, output: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Running balance per account from a stream of transactions, each id counted once, however late it
    comes. Each batch keeps the ids it counted, by day; copies share their day, so a batch reads only
    the ids of its own days. It adds its completed legs to the previous batch's totals and writes the
    new totals under its batch id."""
    txns = _stream(spark, source, TRANSACTIONS, files_per_trigger)
    ensure_checkpoint_dir(spark)
    totals_path, counted_path = f"{output}/totals", f"{output}/counted"

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = batch.where(is_completed()).withColumn("day", F.to_date("created_at")).dropDuplicates(["id"])
        earlier = _committed(spark, counted_path)
        if earlier is not None:
            days = [r.day for r in done.select("day").distinct().collect()]
            done = done.join(earlier.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)), "id", "left_anti")
        done = done.checkpoint()
        done.select("id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{counted_path}/batch_id={batch_id}")
        legs = signed_legs(done).groupBy("account_id").agg(
            F.count(F.lit(1)).alias("legs"), F.sum("delta").cast(MONEY_SUM).alias("net_change")
        )
        prev = _latest_before(spark, totals_path, batch_id)
        if prev is not None:
            legs = prev.unionByName(legs).groupBy("account_id").agg(
                F.sum("legs").alias("legs"), F.sum("net_change").cast(MONEY_SUM).alias("net_change")
            )
        legs.write.mode("overwrite").parquet(f"{totals_path}/batch_id={batch_id}")

    query = (
        txns.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    totals = _latest_before(spark, totals_path)
    if totals is None:
        return spark.createDataFrame([], "account_id bigint, legs bigint, net_change decimal(25,2), balance decimal(25,2)")
    return totals.join(accounts.select(F.col("id").alias("account_id"), "balance"), "account_id").select(
        "account_id", "legs", "net_change", (F.col("balance") + F.col("net_change")).cast(MONEY_SUM).alias("balance")
    )


# ---------------------------------------------------------------- settlement per micro-batch


def settled_table(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    """``results``, ``transactions`` or ``transfer_logs`` of all batches that are settled completely."""
    last, table = _last_finished(spark, output), _committed(spark, f"{output}/{name}")
    return None if last is None or table is None else table.where(F.col("batch_id") <= last.batch_id)


def stream_settlement(spark: SparkSession, source: str, accounts: DataFrame, account_types: DataFrame, transactions: DataFrame,
                      logs: DataFrame, checkpoint: str, output: str, files_per_trigger: int | None = None) -> DataFrame:
    """Settle transfer requests micro-batch by micro-batch, so that the end equals settling the whole table at once.

    Each batch starts from the accounts that the one before left. It writes its decisions, the transactions and audit rows
    of accepted requests, and the accounts changed so far, each under its batch id. Ids follow from ``seq``, so a
    batch that is repeated after a stop writes the same rows in the same place. Returns the decisions.
    """
    requests = _stream(spark, source, LEDGER_REQUESTS, files_per_trigger)
    first_transaction, first_log = M.largest_id(transactions), M.largest_id(logs)

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = lambda name: f"{output}/{name}/batch_id={batch_id}"
        carried = _left_by(spark, output, "accounts", _last_finished(spark, output, batch_id))
        result = M.settle(batch, accounts if carried is None else next_accounts(accounts, carried), account_types)
        decisions = M.transfer_decisions(result)
        decisions.write.mode("overwrite").parquet(own("results"))
        new = M.new_transactions(spark.read.schema(decisions.schema).parquet(own("results")).where("accepted"), batch, first_transaction)
        new.write.mode("overwrite").parquet(own("transactions"))
        M.new_transfer_logs(new, first_log).write.mode("overwrite").parquet(own("transfer_logs"))
        touched = result.touched
        if carried is not None:
            touched = carried.join(touched, "account_id", "left_anti").unionByName(touched)
        touched.write.mode("overwrite").parquet(own("accounts"))
        _finish_batch(spark, output, batch_id)

    query = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    out = settled_table(spark, output, "results")
    if out is None:
        return spark.createDataFrame([], "seq bigint, accepted boolean, reason string, from_balance_after decimal(15,2), to_balance_after decimal(15,2)")
    return out.drop("batch_id")


# ---------------------------------------------------------------- pool-pressure alerts


BLOCK = 1 << 16  # rows of a file whose running maximum one task computes


def _in_time(samples: DataFrame, seen: int, delay_seconds: int) -> DataFrame:
    """Samples that are no more than the delay older than the latest one before them, in file order."""
    placed = samples.withColumn("_us", F.unix_micros(F.col("event_ts").cast("timestamp"))).withColumn(
        "_slice", F.struct("file_path", F.floor(F.col("row_index") / BLOCK).alias("block")))
    latest = F.greatest("_runmax__us", F.lit(seen))
    ordered = sliced_running(placed, [], "_slice", [F.col("row_index")], max_cols=["_us"])
    return ordered.where(F.col("_us") >= latest - delay_seconds * 1_000_000).drop("_slice", "_pos", "_runmax__us")


def _open_run(pressure: DataFrame, alerts: DataFrame) -> DataFrame:
    """What is left to remember of judged scrapes: those that start, fire and end the run that an instance is still in.

    Further scrapes give the same alerts with these three as with the whole run.
    """
    critical = F.col("level") == "critical"
    broken = pressure.groupBy("instance").agg(F.max(F.when(~critical, F.col("event_ts"))).alias("broken"))
    run = pressure.join(broken, "instance").where(F.col("broken").isNull() | (F.col("event_ts") > F.col("broken")))
    ends = run.groupBy("instance").agg(F.min("event_ts").alias("started_at"), F.max("event_ts").alias("last"))
    kept = ends.join(alerts.select("instance", "started_at", "fired_at"), ["instance", "started_at"], "left")
    times = F.array_distinct(F.array_compact(F.array("started_at", "fired_at", "last")))
    return kept.select("instance", F.explode(times).alias("event_ts"), F.lit("critical").alias("level"))


def stream_alerts(spark: SparkSession, source: str, checkpoint: str, output: str, delay_seconds: int = 60, hold_seconds: int = 60,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for connection pools that stay under critical pressure, from a stream of metric samples.

    Samples more than the delay older than the latest one before them are ignored. A scrape is judged once no sample of
    its time can come any more, so late ones fall into their place first. An alert appears under ``fired`` in the
    batch in which its run has held long enough, and only there. Each batch leaves what the next needs under its id: scrapes
    not judged yet, and up to three of each run that goes on. Returns all episodes with their ends, those of scrapes at the
    end of the input included.
    """
    samples = _stream(spark, source, METRIC_SAMPLES, files_per_trigger).select("*", "_metadata.file_path", "_metadata.row_index")
    pool = F.col("metric").isin("db_pool_active", "db_pool_total", "db_pool_pending")
    episode = ["instance", "started_at", "fired_at", "ended_at"]
    at = lambda us: F.timestamp_micros(F.lit(us)).cast("timestamp_ntz")

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = lambda name: f"{output}/{name}/batch_id={batch_id}"
        last = _last_finished(spark, output, batch_id)
        unjudged, known, seen = _left_by(spark, output, "waiting", last), _left_by(spark, output, "runs", last), last.seen if last else 0
        fresh = _in_time(batch, seen, delay_seconds).where(pool).select("metric", "labels", "event_ts", "value")
        latest = max(seen, batch.agg(F.max(F.unix_micros(F.col("event_ts").cast("timestamp")))).first()[0] or 0)
        waiting = fresh if unjudged is None else unjudged.unionByName(fresh)
        final = F.col("event_ts") < at(latest - delay_seconds * 1_000_000)
        waiting.where(~final).write.mode("overwrite").parquet(own("waiting"))
        pressure = pool_pressure(waiting.where(final)).select("instance", "event_ts", "level")
        judged = (pressure if known is None else pressure.unionByName(known)).checkpoint()
        alerts = sustained_alerts(judged, hold_seconds=hold_seconds).select(episode).checkpoint()
        alerts.write.mode("overwrite").parquet(own("episodes"))
        told = alerts if known is None else alerts.join(known.select("instance", F.col("event_ts").alias("fired_at")), ["instance", "fired_at"], "left_anti")
        told.select("instance", "started_at", "fired_at").write.mode("overwrite").parquet(own("fired"))
        _open_run(judged, alerts).write.mode("overwrite").parquet(own("runs"))
        _finish_batch(spark, output, batch_id, latest)

    ensure_checkpoint_dir(spark)
    query = samples.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    episodes = settled_table(spark, output, "episodes")
    if episodes is None:
        return spark.createDataFrame([], "instance string, started_at timestamp_ntz, fired_at timestamp_ntz, ended_at timestamp_ntz")
    last = _last_finished(spark, output)
    scrapes, runs = pool_pressure(_left_by(spark, output, "waiting", last)).select("instance", "event_ts", "level"), _left_by(spark, output, "runs", last)
    open_end = scrapes if runs is None else scrapes.unionByName(runs)
    every = episodes.select(episode).union(sustained_alerts(open_end, hold_seconds=hold_seconds).select(episode))
    return every.groupBy("instance", "started_at").agg(F.min("fired_at").alias("fired_at"), F.max("ended_at").alias("ended_at"))


# ---------------------------------------------------------------- session expiry


def _event_summary(events: DataFrame) -> DataFrame:
    """What decides a token's expiry, whatever order its events come in: the first OPEN, the last EXTEND with
    seconds, and whether there was a TOUCH."""
    order = F.struct("event_ts", "seq")
    until = F.col("event_ts") + F.make_dt_interval(secs=F.col("seconds"))
    extends = (F.col("kind") == "EXTEND") & F.col("seconds").isNotNull()
    return events.groupBy("session_token").agg(
        F.min(F.when(F.col("kind") == "OPEN", F.struct("event_ts", "seq", "user_id"))).alias("opened"),
        F.max(F.when(extends, F.struct("event_ts", "seq", until.alias("until")))).alias("extended"),
        F.max(F.col("kind") == "TOUCH").alias("touched"))


def _with_expiry(known: DataFrame, sessions: DataFrame) -> DataFrame:
    """``known`` with ``user_id, expires_at`` of each session; null for tokens without an applied event."""
    base = sessions.groupBy("session_token").agg(F.min_by(F.struct("user_id", "expires_at"), "id").alias("_row"))
    stored, place = F.col("_row").isNotNull(), lambda c: F.struct(f"{c}.event_ts", f"{c}.seq")
    extended = F.col("extended").isNotNull() & (stored | (F.col("opened").isNotNull() & (place("extended") > place("opened"))))
    applied = F.when(stored, F.col("touched") | extended).otherwise(F.col("opened").isNotNull())
    expires = F.when(extended, F.col("extended.until")).when(stored, F.col("_row.expires_at")).otherwise(F.col("opened.event_ts") + F.expr("INTERVAL 24 HOURS"))
    user = F.when(stored, F.col("_row.user_id")).otherwise(F.col("opened.user_id"))
    return known.join(base, "session_token", "left").select(*known.columns, user.alias("user_id"), F.when(applied, expires).alias("expires_at"))


def stream_session_expiry(spark: SparkSession, source: str, sessions: DataFrame, checkpoint: str, output: str,
                          delay: str = "3 hours", files_per_trigger: int | None = None) -> DataFrame:
    """Emit each session once it has expired by the watermark, the latest event time so far less the delay.

    Each batch adds its events to what the one before it left under ``known``: a summary of each token's events, and the
    expiry it was last emitted with. Sessions that expire appear under ``expired`` in that batch, and only there. One that
    is extended later appears again, without an expiry if it is live again. Returns the last emission per token that
    still holds.
    """
    events = _stream(spark, source, SESSION_EVENTS, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = lambda name: f"{output}/{name}/batch_id={batch_id}"
        last = _last_finished(spark, output, batch_id)
        before = _left_by(spark, output, "known", last)
        latest = max(last.seen if last else 0, batch.agg(F.max(F.unix_micros(F.col("event_ts").cast("timestamp")))).first()[0] or 0)
        watermark = F.timestamp_micros(F.lit(latest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
        known = _event_summary(batch).withColumn("told", F.lit(None).cast("timestamp_ntz"))
        if before is not None:
            known = known.unionByName(before.select(known.columns)).groupBy("session_token").agg(
                F.min("opened").alias("opened"), F.max("extended").alias("extended"), F.max("touched").alias("touched"), F.max("told").alias("told"))
        now = _with_expiry(known.withColumnRenamed("told", "told_before"), sessions)
        now = now.withColumn("told", F.when(F.col("expires_at") <= watermark, F.col("expires_at"))).drop("expires_at")
        now.write.mode("overwrite").parquet(own("known"))
        changed = spark.read.schema(now.schema).parquet(own("known")).where(~F.col("told").eqNullSafe(F.col("told_before")))
        changed.select("session_token", "user_id", F.col("told").alias("expires_at")).write.mode("overwrite").parquet(own("expired"))
        _finish_batch(spark, output, batch_id, latest)

    query = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    told = settled_table(spark, output, "expired")
    if told is None:
        return spark.createDataFrame([], "session_token string, user_id bigint, expires_at timestamp_ntz")
    final = told.groupBy("session_token").agg(F.max_by(F.struct("user_id", "expires_at"), "batch_id").alias("last"))
    return final.where("last.expires_at is not null").select("session_token", "last.user_id", "last.expires_at")
