"""Log and trace analytics jobs over a folder of table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import logs as L
from ledgerlens.operators import traces as X
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.versions import publish, written


def _records(spark: SparkSession, root: str) -> DataFrame:
    return L.log_records(Tables(spark, root).app_logs)


def parse_app_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All records; they are also written by day, with junk lines and counts per layout beside them."""
    folder = out or scratch_path(spark, "parsed-logs")
    counts = L.write_parsed_logs(Tables(spark, root).app_logs, f"{folder}/records", f"{folder}/junk")
    counts.write.mode("overwrite").parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/records").drop("day")


def request_timeline(spark: SparkSession, root: str) -> DataFrame:
    return L.request_timeline(_records(spark, root))


def search_logs(spark: SparkSession, root: str) -> DataFrame:
    return L.search_logs(Tables(spark, root).app_logs)


def log_durations(spark: SparkSession, root: str) -> DataFrame:
    return L.log_durations(_records(spark, root))


def concurrent_requests(spark: SparkSession, root: str) -> DataFrame:
    return L.concurrent_requests(_records(spark, root))


def log_error_frequency(spark: SparkSession, root: str) -> DataFrame:
    return L.log_error_frequency(_records(spark, root))


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    return L.slow_queries(_records(spark, root))


def slow_query_advice(spark: SparkSession, root: str) -> DataFrame:
    return L.slow_query_advice(_records(spark, root))


def slowest_statements(spark: SparkSession, root: str) -> DataFrame:
    return L.slowest_statements(_records(spark, root))


def search_traces(spark: SparkSession, root: str) -> DataFrame:
    return X.search_traces(Tables(spark, root).spans)


def span_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return X.span_breakdown(Tables(spark, root).spans)


def service_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return X.service_dependencies(Tables(spark, root).spans)


def repeated_queries(spark: SparkSession, root: str) -> DataFrame:
    return X.repeated_queries(Tables(spark, root).spans)


def sample_traces(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The decision on each trace; the spans of kept traces are published as ``spans``."""
    spans = Tables(spark, root).spans
    decisions = written(X.sample_decisions(spans), "trace-decisions")
    publish(out or scratch_path(spark, "kept-traces"), {"spans": X.sampled_spans(spans, decisions)})
    return decisions


def investigate_failed_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.investigate_failed_transfers(t.transactions, L.log_records(t.app_logs), t.calls, t.spans)


def request_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.request_activity(t.transactions, L.log_records(t.app_logs), t.calls, t.spans)
