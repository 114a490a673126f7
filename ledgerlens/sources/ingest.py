"""Loading raw exports: declared schemas, exact repeats dropped once, rule-breaking rows
quarantined, clean tables written (transactions and audit rows laid out by day and account,
telemetry partitioned by day). Every write overwrites its own path or only the days present, so a
rerun after a stop gives the same tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import conform_rows
from ledgerlens.sources.schemas import LEDGER_TABLES, SCHEMAS
from ledgerlens.sources.tables import read_table

DAY_LAYOUT = {"transactions": ("created_at", "from_account_id"), "transfer_logs": ("logged_at", "from_account_id")}


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _summary(name: str, raw: DataFrame, distinct: DataFrame, bad: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One summary row built from scalar subqueries over the three inputs."""
    n_read, n_distinct, n_bad = _count(raw), _count(distinct), _count(bad)
    return raw.sparkSession.range(1).select(
        F.lit(name).alias("table_name"), n_read.alias("rows_read"), (n_read - n_distinct).alias("duplicates_dropped"),
        n_bad.alias("quarantined"), (n_distinct - n_bad).alias("rows_loaded"), *(extra or []),
    )


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def ledger_ingest(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], DataFrame] = _as_is) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """(clean tables, quarantined rows with their problems, summary per table).

    ``write`` stores a result by name and returns it as stored, so that later results build on it
    instead of computing it again."""
    problems = conform_rows(tables).where(F.col("problem").isin("null", "too_long"))
    bad_ids = write("_problems", problems.groupBy("table_name", "row_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "column_name", "problem"))).alias("problems")
    ))
    bad_rows = {name: bad_ids.where(F.col("table_name") == name).select("row_id", "problems") for name in LEDGER_TABLES}
    bad = None
    for name in LEDGER_TABLES:
        flagged = tables[name].join(bad_rows[name], tables[name]["id"] == bad_rows[name]["row_id"], "left")
        # A null id cannot be matched by id: such rows are found by the id itself being null.
        rows = flagged.where(F.col("problems").isNotNull() | F.col("id").isNull()).distinct().select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.coalesce("problems", F.array(F.lit("id:null"))).alias("problems"),
            F.to_json(F.struct(*tables[name].columns)).alias("row"))
        bad = rows if bad is None else bad.unionByName(rows)
    bad = write("_quarantine", bad)
    clean, quarantine, summaries = {}, {}, []
    for name in LEDGER_TABLES:
        distinct = tables[name].where(F.col("id").isNotNull()).distinct()
        clean[name] = write(name, distinct.join(bad_rows[name], distinct["id"] == bad_rows[name]["row_id"], "left_anti"))
        quarantine[name] = bad.where(F.col("table_name") == name)
        kept = clean[name].select("id").union(quarantine[name].select("row_id"))
        summaries.append(_summary(name, tables[name], kept, quarantine[name]))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return clean, quarantine, out


def ingest_ledger_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Read the six ledger exports with their declared schemas and write clean tables and the
    quarantine under ``target_dir``, with the problems of each quarantined id beside it. Returns the summary."""
    tables = {n: read_table(spark, source_dir, n) for n in LEDGER_TABLES}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{target_dir}/{name}"
        if name in DAY_LAYOUT:
            ts, key = DAY_LAYOUT[name]
            laid = df.withColumn("day", F.to_date(ts)).repartitionByRange("day", key).sortWithinPartitions("day", key, ts)
            laid.write.mode("overwrite").partitionBy("day").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    summary = ledger_ingest(tables, write)[2]
    # Counted now: the files it reads are replaced by the next load.
    return spark.createDataFrame(summary.toArrow(), summary.schema)


TELEMETRY_TIME = {"calls": "event_ts", "spans": "started_at", "metric_samples": "event_ts"}


def telemetry_rules() -> dict[str, Column]:
    """The condition a valid row meets, per telemetry table."""
    return {
        "calls": F.col("outcome").isin("success", "failure", "rejected") & (F.col("duration_us") >= 0) & (F.col("attempts") >= 1),
        "spans": (F.col("duration_us") >= 0) & ~F.col("parent_span_id").eqNullSafe(F.col("span_id")),
        "metric_samples": ~F.isnan("value") & (F.abs(F.col("value")) != F.lit(float("inf"))),
    }


def _distinct(name: str, df: DataFrame) -> DataFrame:
    # Map columns cannot be compared by a plain distinct; their sorted entries can.
    if name == "spans":
        return df.withColumn("_k", F.array_sort(F.map_entries("tags"))).dropDuplicates(
            [c for c in df.columns if c != "tags"] + ["_k"]).drop("_k")
    if name == "metric_samples":
        return df.withColumn("_k", F.array_sort(F.map_entries("labels"))).dropDuplicates(
            [c for c in df.columns if c != "labels"] + ["_k"]).drop("_k")
    return df.distinct()


def telemetry_ingest(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    clean, bad_rows, summaries = {}, {}, []
    for name, rule in telemetry_rules().items():
        distinct = _distinct(name, tables[name])
        ok = F.coalesce(rule, F.lit(False))
        good, bad = distinct.where(ok), distinct.where(~ok)
        clean[name], bad_rows[name] = good, bad
        ts = TELEMETRY_TIME[name]
        days = [good.select(F.min(F.to_date(ts))).scalar().alias("first_day"), good.select(F.max(F.to_date(ts))).scalar().alias("last_day")]
        summaries.append(_summary(name, tables[name], distinct, bad, days))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return clean, bad_rows, out


def ingest_telemetry(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write calls, spans and metric samples partitioned by day, replacing only the days present,
    and their invalid rows to quarantine. Returns the summary."""
    tables = {n: read_table(spark, source_dir, n) for n in TELEMETRY_TIME}
    clean, bad, summary = telemetry_ingest(tables)
    for name, df in clean.items():
        (df.withColumn("day", F.to_date(TELEMETRY_TIME[name])).repartitionByRange("day", TELEMETRY_TIME[name]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{target_dir}/{name}"))
        bad[name].write.mode("overwrite").parquet(f"{target_dir}/_quarantine/{name}")
    return summary


def declared_schema(name: str):
    return SCHEMAS[name]
