"""Service-call and metric-sample analytics jobs over a folder of table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import call_stats as CS
from ledgerlens.operators import metrics as M
from ledgerlens.sources.tables import Tables


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).calls


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.latency_summary(_calls(spark, root))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return CS.approx_latency_quantiles(_calls(spark, root))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return CS.latency_histogram(_calls(spark, root))


def throughput_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.throughput_summary(_calls(spark, root))


def compare_variants(spark: SparkSession, root: str) -> DataFrame:
    return CS.compare_variants(_calls(spark, root))


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    return CS.cache_hit_rate(_calls(spark, root))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.batch_summary(_calls(spark, root))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.retry_summary(_calls(spark, root))


def conflict_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.conflict_summary(_calls(spark, root))


def lock_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.lock_wait_summary(_calls(spark, root))


def call_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return CS.call_outcome_summary(_calls(spark, root))


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    return CS.error_counts(_calls(spark, root))


def top_error_types(spark: SparkSession, root: str) -> DataFrame:
    return CS.top_error_types(_calls(spark, root))


def slo_report(spark: SparkSession, root: str) -> DataFrame:
    return CS.slo_report(_calls(spark, root))


def rolling_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    return CS.rolling_failure_rate(_calls(spark, root))


# ---------------------------------------------------------------- metric samples

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).metric_samples


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return M.counter_rate(_samples(spark, root))


def histogram_quantile(spark: SparkSession, root: str) -> DataFrame:
    return M.histogram_quantile(_samples(spark, root))


def rate_ratio(spark: SparkSession, root: str) -> DataFrame:
    return M.rate_ratio(_samples(spark, root))


def gauge_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.gauge_summary(_samples(spark, root))


def pool_pressure(spark: SparkSession, root: str) -> DataFrame:
    return M.pool_pressure(_samples(spark, root))


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    return M.sustained_alerts(M.pool_pressure(_samples(spark, root)))


def health_rollup(spark: SparkSession, root: str) -> DataFrame:
    return M.health_rollup(_samples(spark, root))


def label_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return M.label_cardinality(_samples(spark, root))
