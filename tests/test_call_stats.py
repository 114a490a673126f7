"""Call statistics against plain SQL on DuckDB, and the approximate quantiles against exact ranks."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from ledgerlens.operators import call_stats_sql as S
from ledgerlens.plans import telemetry_jobs as J
from tests.compare import assert_same, duckdb_over

CASES = [
    (J.error_counts, S.ERROR_COUNTS_SQL, False),
    (J.top_error_types, S.TOP_ERROR_TYPES_SQL, True),
    (J.latency_summary, S.LATENCY_SUMMARY_SQL, False),
    (J.throughput_summary, S.THROUGHPUT_SUMMARY_SQL, False),
    (J.compare_variants, S.COMPARE_VARIANTS_SQL, False),
    (J.cache_hit_rate, S.CACHE_HIT_RATE_SQL, False),
    (J.batch_summary, S.BATCH_SUMMARY_SQL, False),
    (J.retry_summary, S.RETRY_SUMMARY_SQL, False),
    (J.conflict_summary, S.CONFLICT_SUMMARY_SQL, False),
    (J.lock_wait_summary, S.LOCK_WAIT_SUMMARY_SQL, False),
    (J.call_outcome_summary, S.CALL_OUTCOME_SUMMARY_SQL, False),
    (J.latency_histogram, S.LATENCY_HISTOGRAM_SQL, False),
    (J.rolling_failure_rate, S.ROLLING_FAILURE_RATE_SQL, False),
    (J.slo_report, S.SLO_REPORT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, ordered):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql, ordered=ordered)


def test_approx_quantiles_within_rank_tolerance(spark, sf_dir):
    calls = pd.read_parquet(os.path.join(sf_dir, "calls.parquet"))
    calls["day"] = calls.event_ts.dt.date
    got = J.approx_latency_quantiles(spark, sf_dir).toPandas()
    for r in got.itertuples():
        g = calls[(calls.service == r.service) & (calls.operation == r.operation) & (calls.day == r.day)]
        vals = sorted(g.duration_us)
        n = len(vals)
        assert r.calls == n
        for p, v in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(k - target) for k in positions) <= max(1, 0.01 * n)


def test_latency_median_example(spark):
    rows = [(i, "2026-06-01 00:00:00", "s", "op", i) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "call_id long, ts string, service string, operation string, duration_us long")
    from ledgerlens.operators.call_stats import latency_summary
    r = latency_summary(df).collect()[0]
    assert (r.median_us, r.p95_us, r.p99_us) == (10, 19, 20)
