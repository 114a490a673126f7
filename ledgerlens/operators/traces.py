"""Trace analytics over spans: search, self time, service dependencies, repeated statements,
sampling, and the per-request views that join traces with logs, calls and transactions.

Spans exported twice are identical rows sharing (trace_id, span_id), so deduplicating on that
pair removes them (a map column cannot take part in a plain ``distinct``). Parent lookups are
equi-joins on (trace_id, span_id); per-parent sums are aggregated before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, distinct_by

CORRELATION_TAG = "correlation.id"


def _dedup(spans: DataFrame) -> DataFrame:
    return spans.dropDuplicates(["trace_id", "span_id"])


def _roots(spans: DataFrame) -> DataFrame:
    """One root per trace (the earliest-started span with no parent), with the number of roots."""
    r = spans.where(F.col("parent_span_id").isNull())
    return r.groupBy("trace_id").agg(
        F.min_by(F.struct("service", "operation", "duration_us"), F.struct("started_at", "span_id")).alias("_root"),
        F.count(F.lit(1)).alias("_roots"),
    )


def search_traces(
    spans: DataFrame,
    service: str | None = None,
    operation: str | None = None,
    tag_key: str | None = None,
    tag_value: str | None = None,
    min_duration_us: int | None = None,
) -> DataFrame:
    """Traces with a span meeting every given filter, longest root first."""
    s = _dedup(spans)
    cond = F.lit(True)
    if service is not None:
        cond = cond & (F.col("service") == service)
    if operation is not None:
        cond = cond & (F.col("operation") == operation)
    if tag_key is not None:
        cond = cond & (F.col("tags")[tag_key] == tag_value if tag_value is not None else F.col("tags")[tag_key].isNotNull())
    if min_duration_us is not None:
        cond = cond & (F.col("duration_us") >= min_duration_us)
    matching = s.where(cond).select("trace_id").distinct()
    stats = s.join(matching, "trace_id", "left_semi").groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"), count_if(F.col("error")).alias("errors")
    )
    return (
        stats.join(_roots(s), "trace_id")
        .select(
            "trace_id", F.col("_root.service").alias("root_service"), F.col("_root.operation").alias("root_operation"),
            F.col("_root.duration_us").alias("duration_us"), "spans", "errors",
        )
        .orderBy(F.col("duration_us").desc(), "trace_id")
    )


def span_breakdown(spans: DataFrame) -> DataFrame:
    """Each span's self time (its duration minus its children's, not below 0) and its share of the
    trace's root duration (null without exactly one root of positive duration)."""
    s = _dedup(spans)
    children = s.where(F.col("parent_span_id").isNotNull()).groupBy("trace_id", F.col("parent_span_id").alias("span_id")).agg(
        F.sum("duration_us").alias("_child_us")
    )
    roots = _roots(s).select("trace_id", F.when(F.col("_roots") == 1, F.col("_root.duration_us")).alias("_root_us"))
    self_us = F.greatest(F.col("duration_us") - F.coalesce(F.col("_child_us"), F.lit(0)), F.lit(0)).cast("long")
    j = s.join(children, ["trace_id", "span_id"], "left").join(roots, "trace_id", "left")
    return j.select(
        "trace_id", "span_id", "service", "operation", self_us.alias("self_us"),
        F.when(F.col("_root_us") > 0, self_us / F.col("_root_us")).alias("share"),
    )


def service_dependencies(spans: DataFrame) -> DataFrame:
    """Caller and callee services from parent-child span pairs across services."""
    s = _dedup(spans)
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    edges = s.where(F.col("parent_span_id").isNotNull()).join(parents, ["trace_id", "parent_span_id"]).where(
        F.col("caller") != F.col("service")
    )
    agg = edges.groupBy("caller", F.col("service").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("error")).alias("errors"), F.avg("duration_us").alias("mean_us")
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("calls")).select(
        "caller", "callee", "calls", "errors", "error_rate", "mean_us"
    )


def repeated_queries(spans: DataFrame, min_repeats: int = 5, db_service: str = "postgres") -> DataFrame:
    """The same database statement issued at least ``min_repeats`` times under one parent span."""
    s = _dedup(spans.where((F.col("service") == db_service) & F.col("parent_span_id").isNotNull()))
    return (
        s.groupBy("trace_id", "parent_span_id", "operation")
        .agg(F.count(F.lit(1)).alias("executions"), F.sum("duration_us").alias("total_us"))
        .where(F.col("executions") >= min_repeats)
    )


def sample_decisions(spans: DataFrame, fraction: float = 0.1, slow_us: int = 100_000) -> DataFrame:
    """Keep every trace with an error, then every trace slower than ``slow_us``, then a fixed subset
    of the rest chosen by a hash of the trace id alone (the same in every run and partition)."""
    s = _dedup(spans)
    per = s.groupBy("trace_id").agg(
        F.max(F.col("error").cast("int")).alias("_err"),
        F.coalesce(F.max(F.when(F.col("parent_span_id").isNull(), F.col("duration_us"))), F.lit(0)).alias("_dur"),
    )
    buckets = 1_000_000
    sampled = F.pmod(F.xxhash64(F.lit("trace-sample"), F.col("trace_id")), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    reason = F.when(F.col("_err") == 1, F.lit("error")).when(F.col("_dur") > slow_us, F.lit("slow")).when(sampled, F.lit("sampled"))
    return per.select("trace_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def sampled_spans(spans: DataFrame, decisions: DataFrame) -> DataFrame:
    """All spans of the kept traces, deduplicated, for long-term storage."""
    return _dedup(spans).join(decisions.select("trace_id"), "trace_id", "left_semi")


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def _telemetry_by_correlation(records: DataFrame, calls: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    logs = records.where(F.col("correlation_id").isNotNull()).groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("log_records"), count_if(F.col("level") == "ERROR").alias("error_records"),
        F.min("ts").alias("first_log_ts"), F.max("ts").alias("last_log_ts"),
    )
    c = calls.groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("outcome") != "success").alias("failed_calls"),
        F.max("duration_us").alias("max_call_us"),
    )
    s = _dedup(spans)
    tagged = s.where(F.col("tags")[CORRELATION_TAG].isNotNull()).select(
        F.col("tags")[CORRELATION_TAG].alias("correlation_id"), "trace_id"
    ).distinct()
    root_us = s.where(F.col("parent_span_id").isNull()).groupBy("trace_id").agg(F.max("duration_us").alias("_root_us"))
    t = tagged.join(root_us, "trace_id", "left").groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("traces"), F.max("_root_us").alias("traced_us")
    )
    return logs, c, t


def investigate_failed_transfers(txns: DataFrame, records: DataFrame, calls: DataFrame, spans: DataFrame) -> DataFrame:
    """Each failed or rolled-back transaction with the log records, calls and traces of its request."""
    failed = distinct_by(txns.where(F.col("status").isin("FAILED", "ROLLED_BACK")), "id").select(
        F.col("id").alias("transaction_id"), "correlation_id", "error_message"
    )
    logs, c, t = _telemetry_by_correlation(records, calls, spans)
    j = failed.join(logs, "correlation_id", "left").join(c, "correlation_id", "left").join(t, "correlation_id", "left")
    return j.select(
        "transaction_id", "correlation_id", "error_message", _zero("log_records"), _zero("error_records"), "first_log_ts", "last_log_ts",
        _zero("calls"), _zero("failed_calls"), _zero("traces"),
    )


def request_activity(txns: DataFrame, records: DataFrame, calls: DataFrame, spans: DataFrame) -> DataFrame:
    """Per correlation id of the transactions: how much telemetry the request left."""
    keys = distinct_by(txns.where(F.col("correlation_id").isNotNull()), "id").groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    logs, c, t = _telemetry_by_correlation(records, calls, spans)
    j = keys.join(logs, "correlation_id", "left").join(c, "correlation_id", "left").join(t, "correlation_id", "left")
    return j.select("correlation_id", "transactions", _zero("log_records"), _zero("calls"), _zero("traces"), "max_call_us", "traced_us")
