"""Service-call statistics: latency percentiles and histograms, throughput, retries, conflicts,
lock waits, caches, batches, errors, circuit-breaker style outcome counts and SLO checks.

All aggregates are partial on the map side. Exact percentiles go through per-value counts
(``values_at_ranks``), so a busy operation ships distinct durations, not calls, to one task; the
approximate variant uses Spark's quantile sketch. The rolling window over a service's last calls is
computed per time slice with running counts stitched across slices, so no task holds a whole
service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, pct, ratio, seconds_between
from ledgerlens.functions.sequences import sliced_running, values_at_ranks

GROUP = ["service", "operation"]

# Default latency objectives: p95 ceilings in milliseconds per operation.
P95_OBJECTIVES_MS = {
    "get_account": 50, "list_accounts": 50, "validate_session": 50, "touch_session": 50,
    "transaction_stats": 200, "high_value_accounts": 200,
    "transfer": 100, "transfer_with_retry": 100, "update_balance": 100,
    "batch_insert": 500,
}

# Default histogram bounds in seconds, as exported by a timer.
DEFAULT_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)


def _nearest_rank(p: float):
    return lambda n: F.ceil(F.lit(p) * n)


def latency_summary(calls: DataFrame) -> DataFrame:
    """Per (service, operation): calls, mean, median (mean of the two middle values truncated for an
    even count), nearest-rank p95 and p99, minimum and maximum of duration_us."""
    ranks = values_at_ranks(
        calls, GROUP, "duration_us",
        {
            "_lo": lambda n: F.floor((n + 1) / 2),
            "_hi": lambda n: F.floor(n / 2) + 1,
            "p95_us": _nearest_rank(0.95),
            "p99_us": _nearest_rank(0.99),
        },
    )
    basic = calls.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration_us").alias("avg_us"),
        F.min("duration_us").alias("min_us"), F.max("duration_us").alias("max_us"),
    )
    median = ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).cast("long")
    return basic.join(ranks, GROUP).select(
        *GROUP, "calls", "avg_us", median.alias("median_us"), "p95_us", "p99_us", "min_us", "max_us"
    )


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (service, operation, day): exact call count and sketch-based p50, p95, p99 whose rank
    error is at most count / accuracy."""
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    return (
        calls.withColumn("day", F.to_date("event_ts"))
        .groupBy(*GROUP, "day")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(*GROUP, "day", "calls", F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"), F.col("_q")[2].alias("p99_us"))
    )


def _fmt_bound(b: float) -> str:
    return ("%g" % b) if b != float("inf") else "+Inf"


def latency_histogram(calls: DataFrame, bounds: tuple[float, ...] = DEFAULT_BOUNDS) -> DataFrame:
    """Cumulative latency buckets per (service, operation) with sum and count, one row per bound
    plus '+Inf'. All buckets come from one aggregation pass."""
    secs = F.col("duration_us") / F.lit(1_000_000.0)
    labels = [_fmt_bound(b) for b in bounds] + ["+Inf"]
    aggs = [count_if(secs <= F.lit(float(b))).alias(f"_b{i}") for i, b in enumerate(bounds)]
    agg = calls.groupBy(*GROUP).agg(*aggs, F.count(F.lit(1)).alias("count"), F.sum(secs).alias("sum_seconds"))
    buckets = F.array(*[
        F.struct(F.lit(lbl).alias("le"), (F.col(f"_b{i}") if i < len(bounds) else F.col("count")).alias("bucket_count"))
        for i, lbl in enumerate(labels)
    ])
    return agg.select(*GROUP, F.explode(buckets).alias("_b"), "sum_seconds", "count").select(
        *GROUP, "_b.le", "_b.bucket_count", "sum_seconds", "count"
    )


def throughput_summary(calls: DataFrame) -> DataFrame:
    agg = calls.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("outcome") == "success").alias("successes"),
        F.min("event_ts").alias("_t0"), F.max("event_ts").alias("_t1"),
    )
    secs = seconds_between(F.col("_t1"), F.col("_t0"))
    return agg.select(
        *GROUP, "calls", "successes", secs.alias("seconds"),
        ratio(F.col("calls"), secs).alias("calls_per_second"), ratio(F.col("successes"), secs).alias("successes_per_second"),
    )


def compare_variants(calls: DataFrame, baseline: str = "uncached", candidate: str = "cached") -> DataFrame:
    """Mean duration of a baseline and a candidate variant per operation, with speed-up and savings."""
    agg = calls.where(F.col("variant").isin(baseline, candidate)).groupBy("operation").agg(
        F.avg(F.when(F.col("variant") == baseline, F.col("duration_us"))).alias("baseline_us"),
        F.avg(F.when(F.col("variant") == candidate, F.col("duration_us"))).alias("candidate_us"),
    )
    both = agg.where(F.col("baseline_us").isNotNull() & F.col("candidate_us").isNotNull())
    saved = F.col("baseline_us") - F.col("candidate_us")
    return both.select(
        "operation", "baseline_us", "candidate_us", ratio(F.col("baseline_us"), F.col("candidate_us")).alias("speedup"),
        saved.alias("saved_us"), pct(saved, F.col("baseline_us")).alias("percent_saved"),
    )


def cache_hit_rate(calls: DataFrame) -> DataFrame:
    agg = calls.where(F.col("cache").isNotNull() & F.col("cache_hit").isNotNull()).groupBy("cache").agg(
        count_if(F.col("cache_hit")).alias("hits"), count_if(~F.col("cache_hit")).alias("misses")
    )
    return agg.withColumn("hit_rate", pct(F.col("hits"), F.col("hits") + F.col("misses")))


def batch_summary(calls: DataFrame) -> DataFrame:
    agg = calls.where(F.col("batch_size").isNotNull() & F.col("records").isNotNull()).groupBy("batch_size").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("records").cast("long").alias("records"),
        F.sum("duration_us").alias("_us"),
        count_if(F.col("records") == F.col("batch_size")).alias("full_batches"),
        count_if(F.col("records") < F.col("batch_size")).alias("partial_batches"),
    )
    return agg.select(
        "batch_size", "batches", "records", ratio(F.col("records"), F.col("_us") / F.lit(1_000_000.0)).alias("records_per_second"),
        ratio(F.col("records"), F.col("batches")).alias("avg_records_per_batch"), "full_batches", "partial_batches",
    )


def retry_summary(calls: DataFrame) -> DataFrame:
    decided = F.col("outcome").isin("success", "failure")
    agg = calls.groupBy(*GROUP).agg(
        F.sum("attempts").cast("long").alias("attempts"),
        count_if(F.col("outcome") == "success").alias("successes"),
        count_if(F.col("outcome") == "failure").alias("failures"),
        count_if(F.col("fallback")).alias("fallbacks"),
        F.sum(F.when(decided, F.col("attempts"))).alias("_decided_attempts"),
    )
    den = F.col("successes") + F.col("failures")
    return agg.select(
        *GROUP, "attempts", "successes", "failures", "fallbacks",
        pct(F.col("successes"), den).alias("success_rate"), ratio(F.col("_decided_attempts"), den).alias("mean_attempts"),
    )


def conflict_summary(calls: DataFrame) -> DataFrame:
    agg = calls.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("operations"), F.sum("conflicts").cast("long").alias("conflicts"),
        F.sum("deadlocks").cast("long").alias("deadlocks"), F.sum("attempts").alias("_attempts"),
        count_if(F.col("outcome") == "success").alias("successes"), count_if(F.col("outcome") == "failure").alias("failures"),
    )
    return agg.select(
        "account_id", "operations", "conflicts", "deadlocks", pct(F.col("conflicts"), F.col("operations")).alias("conflict_rate"),
        ratio(F.col("_attempts") - F.col("operations"), F.col("operations")).alias("retries_per_operation"), "successes", "failures",
    )


def lock_wait_summary(calls: DataFrame) -> DataFrame:
    ok = F.col("outcome") == "success"
    agg = calls.where(F.col("lock_wait_ms").isNotNull()).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("calls"), count_if(ok).alias("successes"),
        F.coalesce(F.sum(F.when(ok, F.col("lock_wait_ms"))), F.lit(0)).cast("long").alias("total_wait_ms"),
        F.coalesce(F.avg(F.when(ok, F.col("lock_wait_ms"))), F.lit(0.0)).alias("mean_wait_ms"),
        F.max(F.when(ok, F.col("lock_wait_ms"))).alias("max_wait_ms"),
        F.min("event_ts").alias("_t0"), F.max("event_ts").alias("_t1"),
    )
    return agg.select(
        *GROUP, "calls", "successes", "total_wait_ms", "mean_wait_ms", "max_wait_ms",
        ratio(F.col("successes"), seconds_between(F.col("_t1"), F.col("_t0"))).alias("ops_per_second"),
    )


def call_outcome_summary(calls: DataFrame, slow_seconds: float = 2.0) -> DataFrame:
    agg = calls.groupBy("service").agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("outcome") == "success").alias("successful"),
        count_if(F.col("outcome") == "failure").alias("failed"), count_if(F.col("outcome") == "rejected").alias("rejected"),
        count_if(F.col("duration_us") > F.lit(int(slow_seconds * 1_000_000))).alias("slow"),
    )
    return agg.select(
        "service", "calls", "successful", "failed", "rejected", "slow",
        pct(F.col("failed"), F.col("successful") + F.col("failed")).alias("failure_rate"),
        pct(F.col("slow"), F.col("calls")).alias("slow_rate"),
    )


def error_counts(calls: DataFrame) -> DataFrame:
    unk = F.lit("unknown")
    return calls.where(F.col("outcome") != "success").groupBy(
        F.coalesce("error_type", unk).alias("error_type"), F.col("service"),
        F.coalesce("severity", unk).alias("severity"), F.coalesce("sql_state", unk).alias("sql_state"),
    ).agg(F.count(F.lit(1)).alias("errors"))


def top_error_types(calls: DataFrame, k: int = 5) -> DataFrame:
    errs = calls.where((F.col("outcome") != "success") & F.col("error_type").isNotNull())
    total = errs.select(F.count(F.lit(1))).scalar()
    per = errs.groupBy("error_type").agg(F.count(F.lit(1)).alias("errors"))
    return (
        per.orderBy(F.col("errors").desc(), F.col("error_type")).limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("errors").desc(), F.col("error_type"))).cast("int"))
        .select("rank", "error_type", "errors", pct(F.col("errors"), total).alias("share"))
    )


def slo_report(calls: DataFrame, min_success_rate: float = 95.0, min_rps: float = 100.0,
               p95_objectives_ms: dict[str, float] | None = None) -> DataFrame:
    """Pass or fail per operation on success rate, request rate and nearest-rank p95 latency.
    Operations without a latency objective pass that check."""
    objectives = p95_objectives_ms or P95_OBJECTIVES_MS
    ranks = values_at_ranks(calls, GROUP, "duration_us", {"_p95": _nearest_rank(0.95)})
    agg = calls.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("outcome") == "success").alias("_ok"),
        F.max("duration_us").alias("_max"), F.min("event_ts").alias("_t0"), F.max("event_ts").alias("_t1"),
        count_if(F.col("duration_us") > 10_000).alias("over_10ms"), count_if(F.col("duration_us") > 50_000).alias("over_50ms"),
    )
    limit = F.element_at(F.create_map(*[x for k, v in objectives.items() for x in (F.lit(k), F.lit(float(v)))]), F.col("operation"))
    rps = ratio(F.col("calls"), seconds_between(F.col("_t1"), F.col("_t0")))
    j = agg.join(ranks, GROUP).select(
        *GROUP, "calls", pct(F.col("_ok"), F.col("calls")).alias("success_rate"), rps.alias("rps"),
        (F.col("_p95") / F.lit(1000.0)).alias("p95_ms"), (F.col("_max") / F.lit(1000.0)).alias("max_ms"),
        "over_10ms", "over_50ms", limit.alias("_limit"),
    )
    passed = (
        (F.col("success_rate") >= min_success_rate)
        & F.coalesce(F.col("rps") >= min_rps, F.lit(False))
        & F.coalesce(F.col("p95_ms") <= F.col("_limit"), F.col("_limit").isNull())
    )
    return j.withColumn("passed", passed).drop("_limit")


def rolling_failure_rate(calls: DataFrame, window: int = 10, min_calls: int = 5, slow_us: int = 2_000_000,
                         threshold: float = 50.0) -> DataFrame:
    """For each call, the failure and slow shares of its service's last ``window`` calls (itself
    included), ordered by event_ts then call_id, flagged like a circuit breaker.

    Running counts per service are computed per hour and stitched with earlier hours' totals; the
    counts ``window`` calls back come from an equi-join on (service, position), so each service is
    spread over many tasks."""
    c = calls.select(
        "call_id", "service", "event_ts",
        (F.col("outcome") == "failure").cast("long").alias("_f"),
        (F.col("duration_us") > slow_us).cast("long").alias("_s"),
        F.date_trunc("hour", "event_ts").alias("_slice"),
    )
    run = sliced_running(c, ["service"], "_slice", [F.col("event_ts"), F.col("call_id")], sum_cols=["_f", "_s"])
    prev = run.select(
        "service", (F.col("_pos") + window).alias("_pos"), F.col("_cum__f").alias("_pf"), F.col("_cum__s").alias("_ps")
    )
    j = run.join(prev, ["service", "_pos"], "left")
    n = F.least(F.col("_pos"), F.lit(window))
    fails = F.col("_cum__f") - F.coalesce(F.col("_pf"), F.lit(0))
    slows = F.col("_cum__s") - F.coalesce(F.col("_ps"), F.lit(0))
    fr = F.lit(100.0) * fails / n
    sr = F.lit(100.0) * slows / n
    return j.select(
        "call_id", "service", n.cast("int").alias("window_calls"), fr.alias("failure_rate"), sr.alias("slow_rate"),
        ((n >= min_calls) & ((fr >= threshold) | (sr >= threshold))).alias("flagged"),
    )
