"""Plain SQL statements of what the ledger reads compute, written in the direct relational form (for
example the "source OR destination" join). Tests run them on DuckDB over the same tables and
compare with the Spark operators."""

ACCOUNT_TRANSACTION_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT a.id AS account_id, a.account_number, a.balance, u.username, ty.type_name,
       COUNT(t.id) AS tx_count,
       COALESCE(SUM(CASE WHEN t.from_account_id = a.id THEN t.amount END), 0) AS total_debited,
       COALESCE(SUM(CASE WHEN t.to_account_id = a.id THEN t.amount END), 0) AS total_credited
FROM accounts a
JOIN users u ON u.id = a.user_id
JOIN account_types ty ON ty.id = a.account_type_id
LEFT JOIN t ON t.from_account_id = a.id OR t.to_account_id = a.id
WHERE a.status = 'ACTIVE'
GROUP BY a.id, a.account_number, a.balance, u.username, ty.type_name
"""

ACCOUNTS_WITH_USERS_SQL = """
SELECT a.id AS account_id, a.account_number, a.balance, u.username, u.email, u.full_name
FROM accounts a JOIN users u ON u.id = a.user_id
WHERE a.status = 'ACTIVE'
ORDER BY a.balance DESC, a.id
"""

HIGH_VALUE_ACCOUNTS_SQL = """
SELECT a.id AS account_id, a.balance, u.username, ty.type_name
FROM accounts a JOIN users u ON u.id = a.user_id JOIN account_types ty ON ty.id = a.account_type_id
WHERE a.status = 'ACTIVE' AND a.balance >= 1000.00
ORDER BY a.balance DESC, a.id
"""

SEARCH_ACCOUNTS_SQL = """
SELECT a.id AS account_id, a.balance, a.status, u.username
FROM accounts a JOIN users u ON u.id = a.user_id
ORDER BY a.balance DESC, a.id
LIMIT 100
"""

ACTIVE_ACCOUNT_COUNTS_SQL = """
SELECT u.id AS user_id,
       COUNT(a.id) FILTER (WHERE a.status = 'ACTIVE') AS active_accounts,
       COUNT(a.id) AS all_accounts
FROM users u LEFT JOIN accounts a ON a.user_id = u.id
GROUP BY u.id
"""

ACCOUNT_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS accounts, SUM(balance) AS total_balance FROM accounts GROUP BY status
"""

TRANSACTION_STATUS_COUNTS_SQL = """
SELECT status, transaction_type, COUNT(*) AS transactions, SUM(amount) AS amount
FROM (SELECT DISTINCT * FROM transactions) GROUP BY status, transaction_type
"""

LOG_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS logs, SUM(amount) AS amount FROM transfer_logs GROUP BY status
"""

ACTIVE_SESSION_COUNTS_SQL = """
SELECT user_id, COUNT(*) FILTER (WHERE expires_at > TIMESTAMP '2026-06-15 12:00:00') AS live_sessions,
       COUNT(*) AS sessions
FROM sessions GROUP BY user_id
"""

RANGE_SUMMARY_SQL = """
SELECT COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')) AS successful,
       COALESCE(SUM(amount) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')), 0) AS successful_amount
FROM (SELECT DISTINCT * FROM transactions)
WHERE created_at BETWEEN TIMESTAMP '2026-06-01 00:00:00' AND TIMESTAMP '2026-06-30 23:59:59.999999'
"""

DAILY_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS day, transaction_type, status, COUNT(*) AS transactions, SUM(amount) AS amount
FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1, 2, 3
"""

TOP_ACCOUNTS_BY_TYPE_SQL = """
SELECT type_name, rank, account_id, balance FROM (
  SELECT ty.type_name, a.id AS account_id, a.balance,
         ROW_NUMBER() OVER (PARTITION BY ty.type_name ORDER BY a.balance DESC, a.id) AS rank
  FROM accounts a JOIN account_types ty ON ty.id = a.account_type_id
  WHERE a.status = 'ACTIVE')
WHERE rank <= 5
"""

BALANCE_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE status IN ('COMPLETED', 'SUCCESS')),
legs AS (
  SELECT from_account_id AS account_id, id AS transaction_id, created_at, 0 AS leg_order, -amount AS delta
  FROM t WHERE from_account_id IS NOT NULL
  UNION ALL
  SELECT to_account_id, id, created_at, 1, amount FROM t WHERE to_account_id IS NOT NULL),
l AS (SELECT legs.* FROM legs WHERE account_id IN (SELECT id FROM accounts)),
o AS (SELECT a.id AS account_id, a.balance - SUM(l.delta) AS opening
      FROM accounts a JOIN l ON l.account_id = a.id GROUP BY a.id, a.balance)
SELECT l.account_id, l.transaction_id,
       ROW_NUMBER() OVER (PARTITION BY l.account_id ORDER BY l.created_at, l.transaction_id, l.leg_order) AS seq,
       l.delta,
       o.opening + SUM(l.delta) OVER (PARTITION BY l.account_id ORDER BY l.created_at, l.transaction_id, l.leg_order
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
FROM l JOIN o USING (account_id)
"""

LIST_ACCOUNTS_PAGE_SQL = """
WITH m AS (SELECT * FROM accounts), n AS (SELECT COUNT(*) AS c FROM m)
SELECT id AS account_id, user_id, account_type_id, balance, status,
       n.c AS total_elements, CAST(CEIL(n.c / 20.0) AS BIGINT) AS total_pages,
       TRUE AS is_first, 0 >= CEIL(n.c / 20.0) - 1 AS is_last
FROM m, n ORDER BY id DESC LIMIT 20
"""

LATEST_TRANSACTIONS_SQL = """
SELECT account_id, rank, transaction_id, amount, created_at FROM (
  SELECT from_account_id AS account_id, id AS transaction_id, amount, created_at,
         ROW_NUMBER() OVER (PARTITION BY from_account_id ORDER BY created_at DESC, id DESC) AS rank
  FROM (SELECT DISTINCT * FROM transactions) WHERE from_account_id IS NOT NULL)
WHERE rank <= 20
"""

FAILED_TRANSACTIONS_SQL = """
SELECT id AS transaction_id, amount, error_message, created_at
FROM (SELECT DISTINCT * FROM transactions)
WHERE status = 'FAILED' AND error_message IS NOT NULL
ORDER BY created_at DESC, id
"""

COMPLETED_TRANSACTIONS_SQL = """
SELECT id AS transaction_id, transaction_type, amount, created_at, completed_at
FROM (SELECT DISTINCT * FROM transactions)
WHERE status IN ('COMPLETED', 'SUCCESS')
ORDER BY completed_at DESC NULLS FIRST, id
"""

PENDING_TRANSACTIONS_SQL = """
SELECT id AS transaction_id, transaction_type, from_account_id, to_account_id, amount, created_at,
       (epoch_us(TIMESTAMP '2026-06-29 00:00:00') - epoch_us(created_at)) / 3600000000.0 AS age_hours
FROM (SELECT DISTINCT * FROM transactions)
WHERE status = 'PENDING'
ORDER BY created_at DESC, id
"""

RECENT_COMPLETED_TRANSACTIONS_SQL = """
SELECT id AS transaction_id, from_account_id, to_account_id, amount, created_at
FROM (SELECT DISTINCT * FROM transactions)
WHERE status IN ('COMPLETED', 'SUCCESS')
  AND created_at >= TIMESTAMP '2026-06-28 17:00:00' AND created_at <= TIMESTAMP '2026-06-28 18:00:00'
"""

TRANSACTIONS_IN_RANGE_SQL = """
SELECT id AS transaction_id, transaction_type, status, amount, created_at
FROM (SELECT DISTINCT * FROM transactions)
WHERE created_at BETWEEN TIMESTAMP '2026-06-10 00:00:00' AND TIMESTAMP '2026-06-10 23:59:59.999999'
ORDER BY created_at, id
"""

TRANSACTIONS_FOR_ACCOUNTS_SQL = """
SELECT a.id AS account_id, t.id AS transaction_id,
       CASE WHEN t.from_account_id = a.id AND t.to_account_id = a.id THEN 'self'
            WHEN t.from_account_id = a.id THEN 'out' ELSE 'in' END AS direction,
       t.amount, t.status, t.created_at
FROM accounts a JOIN (SELECT DISTINCT * FROM transactions) t
  ON t.from_account_id = a.id OR t.to_account_id = a.id
"""

AUDIT_TRAIL_SQL = """
SELECT correlation_id, id AS log_id, transaction_id, status, amount, logged_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY correlation_id ORDER BY logged_at, id) AS INTEGER) AS step
FROM transfer_logs
"""

EXPIRED_SESSIONS_SQL = """
SELECT id AS session_id, user_id, session_token, expires_at FROM sessions
WHERE expires_at <= TIMESTAMP '2026-06-15 12:00:00'
"""

IDLE_SESSIONS_SQL = """
SELECT id AS session_id, user_id, last_accessed_at, expires_at FROM sessions
WHERE last_accessed_at < TIMESTAMP '2026-06-15 00:00:00'
"""

ACTIVE_SESSIONS_SQL = """
SELECT id AS session_id, user_id, session_token, expires_at, last_accessed_at FROM sessions
WHERE expires_at > TIMESTAMP '2026-06-15 12:00:00'
"""

VALIDATE_SESSIONS_SQL = """
SELECT e.seq, e.session_token,
       EXISTS (SELECT 1 FROM sessions s WHERE s.session_token = e.session_token AND s.expires_at > e.event_ts) AS valid
FROM session_events e WHERE e.kind = 'TOUCH'
"""

ACCOUNTS_ABOVE_BALANCE_SQL = """
SELECT id AS account_id, balance, status, COUNT(*) OVER () AS matching
FROM accounts WHERE balance > 10000.00
ORDER BY balance DESC, id
"""

USERNAMES_EXIST_SQL = """
WITH probes AS (
  SELECT username FROM users
  UNION SELECT upper(username) FROM users
  UNION SELECT 'user' || CAST(user_id AS VARCHAR) FROM ledger_requests WHERE kind = 'OPEN' AND user_id IS NOT NULL)
SELECT p.username, COUNT(u.id) > 0 AS exists, COUNT(u.id) AS users
FROM probes p LEFT JOIN users u ON u.username = p.username
GROUP BY p.username
"""

ACCOUNTS_BY_USER_SQL = """
WITH r AS (SELECT DISTINCT user_id FROM ledger_requests WHERE user_id IS NOT NULL)
SELECT r.user_id, a.id AS account_id, a.status, a.balance, TRUE AS user_exists
FROM r JOIN users u ON u.id = r.user_id JOIN accounts a ON a.user_id = r.user_id
UNION ALL
SELECT r.user_id, NULL, NULL, NULL, FALSE FROM r WHERE r.user_id NOT IN (SELECT id FROM users)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_ids FROM users
UNION ALL SELECT 'account_types', COUNT(*), COUNT(DISTINCT id) FROM account_types
UNION ALL SELECT 'accounts', COUNT(*), COUNT(DISTINCT id) FROM accounts
UNION ALL SELECT 'transactions', COUNT(*), COUNT(DISTINCT id) FROM transactions
UNION ALL SELECT 'transfer_logs', COUNT(*), COUNT(DISTINCT id) FROM transfer_logs
UNION ALL SELECT 'sessions', COUNT(*), COUNT(DISTINCT id) FROM sessions
"""

OPPOSING_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions
           WHERE transaction_type = 'TRANSFER' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL
             AND from_account_id <> to_account_id),
p AS (SELECT x.from_account_id AS account_low, x.to_account_id AS account_high, x.created_at AS xa, y.created_at AS ya
      FROM t x JOIN t y ON x.from_account_id = y.to_account_id AND x.to_account_id = y.from_account_id
      WHERE x.from_account_id < x.to_account_id
        AND abs(epoch_us(x.created_at) - epoch_us(y.created_at)) <= 1000000)
SELECT account_low, account_high, COUNT(*) AS opposing_pairs, least(MIN(xa), MIN(ya)) AS first_at
FROM p GROUP BY account_low, account_high
"""
