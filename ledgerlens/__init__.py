"""Ledger analytics on Spark.

Every operator is a plain function from DataFrames to DataFrames: ledger lookups and reports, bulk
settlement with exact decimal arithmetic, integrity checks, and latency, log, trace and metric
analytics, in batch and with Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
