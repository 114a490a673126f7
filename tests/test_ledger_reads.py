"""Ledger reads against plain SQL on DuckDB over the same tables (sf0.01 and the dirty copy)."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import ledger_reads_sql as S
from ledgerlens.plans import ledger_jobs as J
from tests.compare import assert_same, duckdb_over

CASES = [
    (J.account_transaction_stats, S.ACCOUNT_TRANSACTION_STATS_SQL, False),
    (J.accounts_with_users, S.ACCOUNTS_WITH_USERS_SQL, True),
    (J.high_value_accounts, S.HIGH_VALUE_ACCOUNTS_SQL, True),
    (J.search_accounts, S.SEARCH_ACCOUNTS_SQL, True),
    (J.active_account_counts, S.ACTIVE_ACCOUNT_COUNTS_SQL, False),
    (J.account_status_counts, S.ACCOUNT_STATUS_COUNTS_SQL, False),
    (J.transaction_status_counts, S.TRANSACTION_STATUS_COUNTS_SQL, False),
    (J.log_status_counts, S.LOG_STATUS_COUNTS_SQL, False),
    (J.active_session_counts, S.ACTIVE_SESSION_COUNTS_SQL, False),
    (J.range_summary, S.RANGE_SUMMARY_SQL, False),
    (J.daily_volume, S.DAILY_VOLUME_SQL, False),
    (J.top_accounts_by_type, S.TOP_ACCOUNTS_BY_TYPE_SQL, False),
    (J.balance_history, S.BALANCE_HISTORY_SQL, False),
    (J.list_accounts_page, S.LIST_ACCOUNTS_PAGE_SQL, True),
    (J.latest_transactions, S.LATEST_TRANSACTIONS_SQL, False),
    (J.failed_transactions, S.FAILED_TRANSACTIONS_SQL, True),
    (J.completed_transactions, S.COMPLETED_TRANSACTIONS_SQL, True),
    (J.pending_transactions, S.PENDING_TRANSACTIONS_SQL, True),
    (J.recent_completed_transactions, S.RECENT_COMPLETED_TRANSACTIONS_SQL, False),
    (J.transactions_in_range, S.TRANSACTIONS_IN_RANGE_SQL, True),
    (J.transactions_for_accounts, S.TRANSACTIONS_FOR_ACCOUNTS_SQL, False),
    (J.audit_trail, S.AUDIT_TRAIL_SQL, False),
    (J.expired_sessions, S.EXPIRED_SESSIONS_SQL, False),
    (J.idle_sessions, S.IDLE_SESSIONS_SQL, False),
    (J.active_sessions, S.ACTIVE_SESSIONS_SQL, False),
    (J.validate_sessions, S.VALIDATE_SESSIONS_SQL, False),
    (J.accounts_above_balance, S.ACCOUNTS_ABOVE_BALANCE_SQL, True),
    (J.usernames_exist, S.USERNAMES_EXIST_SQL, False),
    (J.accounts_by_user, S.ACCOUNTS_BY_USER_SQL, False),
    (J.table_row_counts, S.TABLE_ROW_COUNTS_SQL, False),
    (J.opposing_transfers, S.OPPOSING_TRANSFERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, ordered):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql, ordered=ordered)
