"""Multi-step jobs: loading exports, profiling, request normalisation and settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import uuid_from_key, valid_uuid
from ledgerlens.operators import settlement as M
from ledgerlens.session import scratch_path
from ledgerlens.sources import ingest as I
from ledgerlens.sources.tables import Tables


def ingest_ledger_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the ledger exports into ``out``: rows read, repeats dropped, quarantined and loaded per table."""
    return I.ingest_ledger_tables(spark, root, out or scratch_path(spark, "loaded-ledger"))


def ingest_telemetry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return I.ingest_telemetry(spark, root, out or scratch_path(spark, "loaded-telemetry"))


def normalize_correlation_ids(requests: DataFrame) -> DataFrame:
    """Keep valid request correlation ids; replace missing, blank or malformed ones with a stable id
    derived from the request's seq."""
    ok = F.coalesce(valid_uuid("correlation_id"), F.lit(False))
    return requests.select(
        "seq", F.when(ok, F.col("correlation_id")).otherwise(uuid_from_key(F.col("seq"))).alias("correlation_id"),
        (~ok).alias("replaced"),
    )


def normalize_request_correlation_ids(spark: SparkSession, root: str) -> DataFrame:
    return normalize_correlation_ids(Tables(spark, root).ledger_requests)


PROFILED = ("users", "accounts", "transactions", "transfer_logs", "sessions", "calls")


def approx_distinct(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct counts of every column (HyperLogLog++, relative error ``rsd``) and exact
    row counts. Each table is unpivoted to (column, value as text) and aggregated per column, so the
    map side keeps one small sketch per column and no values are shuffled."""
    parts = []
    for name, df in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("_p")).select("table_name", "_p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("v", rsd).alias("approx_distinct"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_distinct({n: t.table(n) for n in PROFILED})


def settle_transfer_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decisions on all transfer requests; the next accounts, new transactions, audit rows and rejects are published."""
    t = Tables(spark, root)
    result = M.settle(t.ledger_requests, t.accounts, t.account_types)
    return M.write_settlement(result, t.ledger_requests, t.accounts, t.transactions, t.transfer_logs, out or scratch_path(spark, "settlement"))
