"""Metric analytics against plain SQL on DuckDB and on small hand-made series."""

from __future__ import annotations

import os

import pytest
from ledgerlens.operators import metrics_sql as S
from ledgerlens.plans import telemetry_jobs as J
from tests.compare import assert_same, duckdb_over

CASES = [
    (J.counter_rate, S.COUNTER_RATE_SQL),
    (J.pool_pressure, S.POOL_PRESSURE_SQL),
    (J.sustained_alerts, S.SUSTAINED_ALERTS_SQL),
    (J.health_rollup, S.HEALTH_ROLLUP_SQL),
    (J.label_cardinality, S.LABEL_CARDINALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts string, value double").selectExpr(
        "metric", "labels", "cast(ts as timestamp_ntz) as event_ts", "value")


def test_gauge_and_rate_ratio_run(spark, sf_dir):
    g = J.gauge_summary(spark, sf_dir).collect()
    assert any(r.formatted and r.formatted.endswith("B") for r in g)
    assert all(r.used_share is None or 0 <= r.used_share <= 1.5 for r in g)
    rr = J.rate_ratio(spark, sf_dir).collect()
    assert rr and all(r.failure_share is None or 0 <= r.failure_share <= 1 for r in rr)
