"""Integrity checks against plain SQL on DuckDB, and rule behaviour on hand-made rows."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens.operators import constraints as C
from ledgerlens.operators import integrity_sql as S
from ledgerlens.plans import integrity_jobs as J
from ledgerlens.sources import ingest as I
from ledgerlens.sources.schemas import LEDGER_TABLES, SCHEMAS, nullable_schema
from ledgerlens.sources.tables import Tables
from tests.compare import assert_same, duckdb_over

CASES = [
    (J.check_minimum_balance, S.CHECK_MINIMUM_BALANCE_SQL),
    (J.check_foreign_keys, S.CHECK_FOREIGN_KEYS_SQL),
    (J.classify_violations, S.CLASSIFY_VIOLATIONS_SQL),
    (J.verify_durable, S.VERIFY_DURABLE_SQL),
    (J.verify_committed, S.VERIFY_COMMITTED_SQL),
    (J.audit_completeness, S.AUDIT_COMPLETENESS_SQL),
    (J.closed_account_activity, S.CLOSED_ACCOUNT_ACTIVITY_SQL),
    (J.check_rows, S.CHECK_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql)


def test_report_and_unique_run(spark, sf_dir):
    report = J.integrity_report(spark, sf_dir).collect()
    assert report and all(1 <= len(r.sample_ids) <= 5 for r in report)
    uniq = J.check_unique(spark, sf_dir).collect()
    assert all(r.rows >= 2 and len(r.duplicate_ids) == r.rows - 1 for r in uniq)
    conform = J.conform_rows(spark, sf_dir)
    assert conform.where("problem = 'missing_number'").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_keys_equal_a_plain_count(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    tables = {n: Tables(spark, root).table(n) for n in LEDGER_TABLES}
    expected = {}
    for table, column in C.UNIQUE_KEYS:
        held = {}
        for row in {tuple(r) for r in tables[table].collect()}:
            value = row[tables[table].columns.index(column)]
            if value is not None:
                held.setdefault(str(value), []).append(row[tables[table].columns.index("id")])
        expected |= {(table, column, v): sorted(ids) for v, ids in held.items() if len(ids) > 1}
    got = {(r.table_name, r.column_name, r.value): [r.first_id, *r.duplicate_ids] for r in C.check_unique(tables).collect()}
    assert got == expected


def test_loaded_tables_hold_what_the_summary_says(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    for load in (I.ingest_ledger_tables, I.ingest_telemetry):
        for r in load(spark, root, scratch).collect():
            assert spark.read.parquet(f"{scratch}/{r.table_name}").count() == r.rows_loaded, r.table_name


def exports(spark, folder) -> dict:
    """Made-up exports: users with repeats, nulls and a name that is too long, one transaction, and empty tables."""
    day, later = datetime(2024, 5, 1, 8), datetime(2024, 5, 2, 8)
    good = (1, "anna", "a@example.org", "Anna", day, day)
    rows = {
        "users": [good, good, (2, "bert", None, "Bert", day, day), (2, "bert", "b@example.org", "Bert", day, day),
                  (None, "carl", "c@example.org", "Carl", day, day), (None, "carl", "c@example.org", "Carl", day, day), (3, "d" * 51, None, "Dora", day, day)],
        "transactions": [(7, None, 4, Decimal(5), "DEPOSIT", "COMPLETED", "x", None, later, None)],
    }
    for name in LEDGER_TABLES:
        spark.createDataFrame(rows.get(name, []), nullable_schema(SCHEMAS[name])).write.parquet(f"{folder}/{name}.parquet")
    return rows


def test_load_quarantines_all_rows_of_a_bad_id(spark, scratch):
    rows = exports(spark, f"{scratch}/in")
    first, again = (I.ingest_ledger_tables(spark, f"{scratch}/in", f"{scratch}/out") for _ in range(2))
    expected = {(n, 0, 0, 0, 0) for n in LEDGER_TABLES} - {("users", 0, 0, 0, 0), ("transactions", 0, 0, 0, 0)}
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in again.collect()} == expected | {("users", 7, 2, 4, 1), ("transactions", 1, 0, 0, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/users").collect()] == rows["users"][:1]
    assert [str(r.day) for r in spark.read.parquet(f"{scratch}/out/transactions").collect()] == ["2024-05-02"]
    bad = [(r.table_name, r.row_id, r.problems, json.loads(r.row).get("email")) for r in spark.read.parquet(f"{scratch}/out/_quarantine").collect()]
    assert sorted(bad, key=str) == sorted([
        ("users", 2, ["email:null"], None), ("users", 2, ["email:null"], "b@example.org"),
        ("users", 3, ["email:null", "username:too_long"], None), ("users", None, ["id:null"], "c@example.org")], key=str)


def test_load_finds_problems_once(spark, scratch):
    """Clean tables build on stored problems, so each plan reads its export a single time."""
    exports(spark, f"{scratch}/in")
    reads = {}

    def write(name, df):
        reads[name] = df._jdf.queryExecution().optimizedPlan().toString().count("Relation [id#")
        df.write.parquet(f"{scratch}/out/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/out/{name}")

    I.ledger_ingest({n: Tables(spark, f"{scratch}/in").table(n) for n in LEDGER_TABLES}, write)
    assert {n: reads[n] for n in LEDGER_TABLES} == dict.fromkeys(LEDGER_TABLES, 1)
    assert reads["_problems"] == reads["_quarantine"] == len(LEDGER_TABLES)
