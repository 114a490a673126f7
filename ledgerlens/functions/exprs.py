"""Scalar column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import MONEY_SUM

# Transaction statuses that mean the money moved; SUCCESS is a legacy spelling of COMPLETED.
COMPLETED_STATUSES = ("COMPLETED", "SUCCESS")

# Canonical UUID: 8-4-4-4-12 hexadecimal digits, either case, nothing around it.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# The schema's e-mail rule, matched case-insensitively against the whole value.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\z"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "status") -> Column:
    return col_or(status).isin(*COMPLETED_STATUSES)


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key. Used where rows equal in the key are known to be identical copies."""
    return df.dropDuplicates(list(keys))


def account_number(account_id: str | Column) -> Column:
    """'ACC' followed by the account id, zero-padded to 12 digits if it has fewer."""
    digits = col_or(account_id).cast("string")
    return F.concat(F.lit("ACC"), F.when(F.length(digits) > 12, digits).otherwise(F.lpad(digits, 12, "0")))


def valid_email(email: str | Column) -> Column:
    return col_or(email).rlike(EMAIL_PATTERN)


def valid_uuid(value: str | Column) -> Column:
    return col_or(value).rlike(UUID_PATTERN)


def uuid_from_key(key: str | Column, namespace: str = "ledger-request") -> Column:
    """A lower-case canonical name-based UUID computed from a key alone, so reruns agree."""
    h = F.md5(F.concat(F.lit(namespace + ":"), col_or(key).cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum that is 0.00 over no rows."""
    return F.coalesce(F.sum(col_or(c)), zero_money()).cast(MONEY_SUM)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds between two timestamp_ntz values."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(1_000_000.0)


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_or(ts).cast("timestamp"))


def normalize_statement(sql: str | Column) -> Column:
    """Runs of white space become one space, trimmed; over 500 characters keeps 497 plus '...'."""
    s = F.trim(F.regexp_replace(col_or(sql), r"\s+", " "))
    return F.when(F.length(s) > 500, F.concat(F.substring(s, 1, 497), F.lit("..."))).otherwise(s)


def sanitize_sql(sql: str | Column) -> Column:
    """Statement text for logs: white space collapsed, long text cut, null shown as 'null'."""
    return F.coalesce(normalize_statement(sql), F.lit("null"))


def sanitize_parameters(params: str | Column) -> Column:
    """Bound parameters for logs: the first ten, text quoted and cut to 47 characters plus '...',
    then '(n more)' counting the rest, even '(0 more)' at exactly ten."""
    p = col_or(params)
    shown = F.transform(
        F.slice(p, 1, 10),
        lambda x: F.when(x.isNull(), F.lit("null")).otherwise(
            F.concat(F.lit("'"), F.when(F.length(x) > 50, F.concat(F.substring(x, 1, 47), F.lit("..."))).otherwise(x), F.lit("'"))
        ),
    )
    body = F.concat(F.lit("["), F.array_join(shown, ", "), F.lit("]"))
    return F.when(p.isNull(), F.lit("[]")).when(
        F.size(p) >= 10, F.concat(body, F.lit(" ("), (F.size(p) - 10).cast("string"), F.lit(" more)"))
    ).otherwise(body)


def format_bytes(n: str | Column) -> Column:
    """'<n> B' below 1024, else base-1024 with one decimal and unit KB, MB, GB, TB, PB or EB."""
    v = col_or(n).cast("double")
    e = F.least(F.floor(F.log(1024.0, v)), F.lit(6)).cast("int")
    unit = F.element_at(F.array(*[F.lit(u) for u in ("K", "M", "G", "T", "P", "E")]), F.greatest(e, F.lit(1)))
    scaled = F.format_number(v / F.pow(F.lit(1024.0), e), 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < 1024, F.concat(F.format_string("%d", v.cast("long")), F.lit(" B")))
        .otherwise(F.concat(F.regexp_replace(scaled, ",", ""), F.lit(" "), unit, F.lit("B")))
    )


def render_labels(labels: str | Column) -> Column:
    """A label map as 'key=value' pairs sorted by key, joined by ','."""
    entries = F.array_sort(F.map_entries(col_or(labels)))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ",")
