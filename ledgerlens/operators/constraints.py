"""Integrity checks of the ledger: the schema's row rules, not-null and length rules, unique keys,
foreign keys and the minimum balance, plus a per-table summary for dashboards.

Each check scans its table once: all of a table's rules are evaluated in one projection that emits
the names of the broken rules, which are then exploded. A rule that evaluates to null passes, as a
SQL CHECK does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import account_number, distinct_by, valid_email
from ledgerlens.sources.schemas import LEDGER_TABLES, NULLABLE, SCHEMAS, TEXT_LIMITS


def _broken(rule: Column) -> Column:
    """True only when the rule is definitely false."""
    return ~F.coalesce(rule, F.lit(True))


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    """The seventeen row rules by table: (constraint name, rule that must hold)."""
    c = F.col
    src, dst, typ = c("from_account_id"), c("to_account_id"), c("transaction_type")
    return {
        "users": [
            ("chk_users_username_length", F.length("username") >= 3),
            ("chk_users_email_format", valid_email("email")),
            ("chk_users_updated_after_created", c("updated_at") >= c("created_at")),
        ],
        "account_types": [("chk_account_types_min_balance", c("min_balance") >= 0)],
        "accounts": [
            ("chk_accounts_status", c("status").isin("ACTIVE", "SUSPENDED", "CLOSED")),
            ("chk_accounts_balance_non_negative", c("balance") >= 0),
            ("chk_accounts_updated_after_created", c("updated_at") >= c("created_at")),
        ],
        "transactions": [
            ("chk_transactions_type", typ.isin("TRANSFER", "DEPOSIT", "WITHDRAWAL")),
            ("chk_transactions_status", c("status").isin("PENDING", "COMPLETED", "FAILED", "ROLLED_BACK")),
            ("chk_transactions_amount_positive", c("amount") > 0),
            ("chk_transactions_amount_reasonable", c("amount") <= F.lit(1000000).cast("decimal(15,2)")),
            ("chk_transactions_accounts_not_same", ~src.eqNullSafe(dst)),
            (
                "chk_transactions_transfer_has_both_accounts",
                ((typ == "TRANSFER") & src.isNotNull() & dst.isNotNull())
                | ((typ == "DEPOSIT") & src.isNull() & dst.isNotNull())
                | ((typ == "WITHDRAWAL") & src.isNotNull() & dst.isNull()),
            ),
            ("chk_transactions_completed_after_created", c("completed_at").isNull() | (c("completed_at") >= c("created_at"))),
        ],
        "transfer_logs": [
            ("chk_transfer_logs_status", c("status").isin("INITIATED", "COMPLETED", "FAILED")),
            ("chk_transfer_logs_amount_positive", c("amount") > 0),
        ],
        "sessions": [("chk_sessions_expires_after_created", c("expires_at") > c("created_at"))],
    }


def _explode_names(df: DataFrame, table: str, named: list[tuple[str, Column]], out_col: str) -> DataFrame:
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(names).alias(out_col))


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, broken rule); identical repeated rows give one row."""
    parts = []
    for table, rules in row_rules().items():
        parts.append(_explode_names(tables[table], table, [(n, _broken(r)) for n, r in rules], "constraint_name"))
    return _union(parts).distinct()


def conform_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that break the not-null and length rules ('null', 'too_long'), and accounts without a
    number ('missing_number', to be filled with the generated number)."""
    parts = []
    for table in LEDGER_TABLES:
        df = tables[table]
        checks: list[tuple[str, Column]] = []
        for field in SCHEMAS[table].fields:
            if field.name not in NULLABLE.get(table, set()):
                checks.append((f"{field.name}\u0000null", F.col(field.name).isNull()))
        for col, limit in TEXT_LIMITS.get(table, {}).items():
            checks.append((f"{col}\u0000too_long", F.length(col) > limit))
        if table == "accounts":
            checks.append(("account_number\u0000missing_number", F.col("account_number").isNull()))
        parts.append(_explode_names(df, table, [(n, F.coalesce(cond, F.lit(False))) for n, cond in checks], "_p"))
    out = _union(parts).select(
        "table_name", "row_id",
        F.split_part(F.col("_p"), F.lit("\u0000"), F.lit(1)).alias("column_name"),
        F.split_part(F.col("_p"), F.lit("\u0000"), F.lit(2)).alias("problem"),
    )
    return out.distinct()


def fill_defaults(accounts: DataFrame) -> DataFrame:
    """Accounts with a missing number get 'ACC' + the zero-padded id."""
    return accounts.withColumn("account_number", F.coalesce(F.col("account_number"), account_number("id")))


UNIQUE_KEYS = [
    ("users", "id"), ("users", "username"), ("users", "email"),
    ("account_types", "id"), ("account_types", "type_name"),
    ("accounts", "id"), ("transactions", "id"), ("transfer_logs", "id"),
    ("sessions", "id"), ("sessions", "session_token"),
]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of a primary or unique key held by two or more distinct rows (exact comparison;
    identical repeated rows count once). Values are counted first; ids are gathered for repeated ones only."""
    parts = []
    distinct_tables = {t: tables[t].distinct() for t in {t for t, _ in UNIQUE_KEYS}}
    for table, column in UNIQUE_KEYS:
        held = distinct_tables[table].where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"), "id")
        repeated = held.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
        parts.append(
            held.join(repeated, "value")
            .groupBy("value", "rows")
            .agg(F.array_sort(F.collect_list("id")).alias("_ids"))
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows",
                F.element_at("_ids", 1).alias("first_id"), F.slice("_ids", 2, F.size("_ids")).alias("duplicate_ids"),
            )
        )
    return _union(parts)


FOREIGN_KEYS = [
    ("fk_accounts_user", "accounts", "user_id", "users"),
    ("fk_accounts_type", "accounts", "account_type_id", "account_types"),
    ("fk_transactions_from_account", "transactions", "from_account_id", "accounts"),
    ("fk_transactions_to_account", "transactions", "to_account_id", "accounts"),
    ("fk_transfer_logs_transaction", "transfer_logs", "transaction_id", "transactions"),
    ("fk_transfer_logs_from_account", "transfer_logs", "from_account_id", "accounts"),
    ("fk_transfer_logs_to_account", "transfer_logs", "to_account_id", "accounts"),
    ("fk_sessions_user", "sessions", "user_id", "users"),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null key has no parent row, via anti-joins against the parent ids."""
    parts = []
    for name, child, col, parent in FOREIGN_KEYS:
        parent_ids = tables[parent].select(F.col("id").cast("long").alias("_pid")).distinct()
        kids = tables[child].where(F.col(col).isNotNull()).select(F.col("id").alias("row_id"), F.col(col).cast("long").alias("missing_id"))
        parts.append(
            kids.join(parent_ids, kids["missing_id"] == parent_ids["_pid"], "left_anti").select(
                F.lit(child).alias("table_name"), "row_id", F.lit(name).alias("constraint_name"), "missing_id"
            )
        )
    return _union(parts).distinct()


def check_minimum_balance(accounts: DataFrame, account_types: DataFrame) -> DataFrame:
    """Accounts below their type's minimum balance (equal passes); unknown types are not listed."""
    types = F.broadcast(account_types.select(F.col("id").alias("account_type_id"), "type_name", "min_balance"))
    return (
        accounts.join(types, "account_type_id")
        .where(F.col("balance") < F.col("min_balance"))
        .select(
            F.col("id").alias("account_id"), "type_name", "balance", "min_balance",
            (F.col("min_balance") - F.col("balance")).cast("decimal(16,2)").alias("shortfall"),
        )
    )


def classify_violations(txns: DataFrame) -> DataFrame:
    """Failed transactions' error messages sorted into constraint classes (first match wins)."""
    m = F.lower(F.col("error_message"))
    cls = (
        F.when(m.contains("negative") | m.contains("chk_accounts_balance_non_negative"), "negative_balance")
        .when(m.contains("amount_positive") | m.contains("non-positive"), "non_positive_amount")
        .when(m.contains("fk_"), "foreign_key")
        .when(m.contains("unique") | m.contains("duplicate"), "unique")
        .otherwise("other")
    )
    return (
        distinct_by(txns.where(F.col("error_message").isNotNull()), "id")
        .groupBy(cls.alias("violation_class")).agg(F.count(F.lit(1)).alias("transactions"))
    )


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per-row violations of every check: (table_name, constraint_name, row_id)."""
    rows = check_rows(tables).select("table_name", "constraint_name", "row_id")
    fks = check_foreign_keys(tables).select("table_name", "constraint_name", "row_id")
    mins = check_minimum_balance(tables["accounts"], tables["account_types"]).select(
        F.lit("accounts").alias("table_name"), F.lit("chk_accounts_balance_respects_minimum").alias("constraint_name"),
        F.col("account_id").alias("row_id"),
    )
    uniq = check_unique(tables).select(
        "table_name", F.concat_ws("_", "table_name", "column_name", F.lit("unique")).alias("constraint_name"),
        F.explode("duplicate_ids").alias("row_id"),
    )
    return rows.unionByName(fks).unionByName(mins.distinct()).unionByName(uniq.withColumn("_u", F.lit(True)), allowMissingColumns=True)


def integrity_report(violations: DataFrame, samples: int = 5) -> DataFrame:
    """Violations per (table, constraint) with the smallest offending row ids. Unique-key breaks
    count once per surplus row; the other checks count distinct offending rows."""
    ids = F.slice(F.array_sort(F.collect_set("row_id")), 1, samples)
    counted = violations.groupBy("table_name", "constraint_name").agg(
        F.when(F.max("_u"), F.count(F.lit(1))).otherwise(F.count_distinct("row_id")).alias("violations")
    )
    # The smallest ids of each task's share first, so that no task holds all of a table's violations.
    first = Window.partitionBy("table_name", "constraint_name").orderBy("row_id")
    smallest = violations.withColumn("_r", F.dense_rank().over(first)).where(F.col("_r") <= samples)
    return counted.join(smallest.groupBy("table_name", "constraint_name").agg(ids.alias("sample_ids")), ["table_name", "constraint_name"])


def enforce(report: DataFrame, constraints: list[str]) -> None:
    """Fail the run when any of the named constraints has violations."""
    bad = report.where(F.col("constraint_name").isin(*constraints)).select("constraint_name", "violations").collect()
    if bad:
        detail = ", ".join(f"{r.constraint_name}={r.violations}" for r in bad)
        raise ValueError(f"integrity constraints violated: {detail}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
