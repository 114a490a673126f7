"""Plain SQL statements of what the integrity checks compute, for cross-checks on DuckDB."""

CHECK_MINIMUM_BALANCE_SQL = """
SELECT a.id AS account_id, ty.type_name, a.balance, ty.min_balance, ty.min_balance - a.balance AS shortfall
FROM accounts a JOIN account_types ty ON ty.id = a.account_type_id
WHERE a.balance < ty.min_balance
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, id AS row_id, 'fk_accounts_user' AS constraint_name, user_id AS missing_id
  FROM accounts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'accounts', id, 'fk_accounts_type', account_type_id
  FROM accounts WHERE account_type_id IS NOT NULL AND account_type_id NOT IN (SELECT id FROM account_types)
  UNION ALL SELECT 'transactions', id, 'fk_transactions_from_account', from_account_id
  FROM transactions WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT id FROM accounts)
  UNION ALL SELECT 'transactions', id, 'fk_transactions_to_account', to_account_id
  FROM transactions WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT id FROM accounts)
  UNION ALL SELECT 'transfer_logs', id, 'fk_transfer_logs_transaction', transaction_id
  FROM transfer_logs WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM transactions)
  UNION ALL SELECT 'transfer_logs', id, 'fk_transfer_logs_from_account', from_account_id
  FROM transfer_logs WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT id FROM accounts)
  UNION ALL SELECT 'transfer_logs', id, 'fk_transfer_logs_to_account', to_account_id
  FROM transfer_logs WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT id FROM accounts)
  UNION ALL SELECT 'sessions', id, 'fk_sessions_user', user_id
  FROM sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
"""

CLASSIFY_VIOLATIONS_SQL = """
SELECT CASE
         WHEN lower(error_message) LIKE '%negative%' OR lower(error_message) LIKE '%chk_accounts_balance_non_negative%' THEN 'negative_balance'
         WHEN lower(error_message) LIKE '%amount_positive%' OR lower(error_message) LIKE '%non-positive%' THEN 'non_positive_amount'
         WHEN lower(error_message) LIKE '%fk\\_%' ESCAPE '\\' THEN 'foreign_key'
         WHEN lower(error_message) LIKE '%unique%' OR lower(error_message) LIKE '%duplicate%' THEN 'unique'
         ELSE 'other' END AS violation_class,
       COUNT(*) AS transactions
FROM (SELECT DISTINCT * FROM transactions) WHERE error_message IS NOT NULL
GROUP BY 1
"""

VERIFY_DURABLE_SQL = """
WITH p AS (SELECT correlation_id FROM ledger_requests WHERE correlation_id IS NOT NULL
           UNION SELECT correlation_id FROM transactions WHERE correlation_id IS NOT NULL),
t AS (SELECT correlation_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')) AS c
      FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1),
l AS (SELECT correlation_id, COUNT(*) AS n FROM transfer_logs GROUP BY 1)
SELECT p.correlation_id, COALESCE(t.n, 0) AS transactions, COALESCE(t.c, 0) AS completed, COALESCE(l.n, 0) AS logs,
       COALESCE(t.c, 0) > 0 AND COALESCE(l.n, 0) > 0 AS durable
FROM p LEFT JOIN t USING (correlation_id) LEFT JOIN l USING (correlation_id)
"""

VERIFY_COMMITTED_SQL = """
WITH t AS (SELECT correlation_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status IN ('COMPLETED', 'SUCCESS')) AS c
           FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1),
l AS (SELECT correlation_id, COUNT(*) AS n FROM transfer_logs GROUP BY 1)
SELECT t.correlation_id, t.n AS transactions, t.c AS committed, COALESCE(l.n, 0) AS logs,
       t.n > 0 AND t.c = t.n AND COALESCE(l.n, 0) = t.n AS verified
FROM t LEFT JOIN l USING (correlation_id)
"""

AUDIT_COMPLETENESS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE transaction_type = 'TRANSFER' AND status IN ('COMPLETED', 'SUCCESS'))
SELECT t.id AS transaction_id,
       COUNT(l.id) FILTER (WHERE l.status = 'INITIATED') AS initiated,
       COUNT(l.id) FILTER (WHERE l.status = 'COMPLETED') AS completed_logs,
       COUNT(l.id) FILTER (WHERE NOT COALESCE(l.amount = t.amount AND l.from_account_id = t.from_account_id
                                              AND l.to_account_id = t.to_account_id, FALSE)) AS mismatched,
       COUNT(l.id) FILTER (WHERE l.status = 'INITIATED') = 1 AND COUNT(l.id) FILTER (WHERE l.status = 'COMPLETED') = 1
       AND COUNT(l.id) FILTER (WHERE NOT COALESCE(l.amount = t.amount AND l.from_account_id = t.from_account_id
                                                  AND l.to_account_id = t.to_account_id, FALSE)) = 0 AS complete
FROM t LEFT JOIN transfer_logs l ON l.transaction_id = t.id AND l.status IN ('INITIATED', 'COMPLETED')
GROUP BY t.id
"""

CLOSED_ACCOUNT_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions), c AS (SELECT DISTINCT id FROM accounts WHERE status = 'CLOSED')
SELECT t.id AS transaction_id, t.from_account_id AS account_id, 'from' AS side, t.transaction_type, t.status, t.amount, t.created_at
FROM t JOIN c ON c.id = t.from_account_id
UNION ALL
SELECT t.id, t.to_account_id, 'to', t.transaction_type, t.status, t.amount, t.created_at
FROM t JOIN c ON c.id = t.to_account_id
"""

CHECK_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id AS row_id, 'chk_users_username_length' AS constraint_name FROM users WHERE length(username) < 3
  UNION ALL SELECT 'users', id, 'chk_users_email_format' FROM users
    WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Z|a-z]{2,}', 'is')
  UNION ALL SELECT 'users', id, 'chk_users_updated_after_created' FROM users WHERE updated_at < created_at
  UNION ALL SELECT 'accounts', id, 'chk_accounts_status' FROM accounts WHERE status NOT IN ('ACTIVE', 'SUSPENDED', 'CLOSED')
  UNION ALL SELECT 'accounts', id, 'chk_accounts_balance_non_negative' FROM accounts WHERE balance < 0
  UNION ALL SELECT 'accounts', id, 'chk_accounts_updated_after_created' FROM accounts WHERE updated_at < created_at
  UNION ALL SELECT 'account_types', id, 'chk_account_types_min_balance' FROM account_types WHERE min_balance < 0
  UNION ALL SELECT 'transactions', id, 'chk_transactions_type' FROM transactions WHERE transaction_type NOT IN ('TRANSFER', 'DEPOSIT', 'WITHDRAWAL')
  UNION ALL SELECT 'transactions', id, 'chk_transactions_status' FROM transactions WHERE status NOT IN ('PENDING', 'COMPLETED', 'FAILED', 'ROLLED_BACK')
  UNION ALL SELECT 'transactions', id, 'chk_transactions_amount_positive' FROM transactions WHERE amount <= 0
  UNION ALL SELECT 'transactions', id, 'chk_transactions_amount_reasonable' FROM transactions WHERE amount > 1000000.00
  UNION ALL SELECT 'transactions', id, 'chk_transactions_accounts_not_same' FROM transactions WHERE from_account_id IS NOT DISTINCT FROM to_account_id
  UNION ALL SELECT 'transactions', id, 'chk_transactions_transfer_has_both_accounts' FROM transactions
    WHERE NOT COALESCE((transaction_type = 'TRANSFER' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL)
       OR (transaction_type = 'DEPOSIT' AND from_account_id IS NULL AND to_account_id IS NOT NULL)
       OR (transaction_type = 'WITHDRAWAL' AND from_account_id IS NOT NULL AND to_account_id IS NULL), TRUE)
  UNION ALL SELECT 'transactions', id, 'chk_transactions_completed_after_created' FROM transactions WHERE completed_at < created_at
  UNION ALL SELECT 'transfer_logs', id, 'chk_transfer_logs_status' FROM transfer_logs WHERE status NOT IN ('INITIATED', 'COMPLETED', 'FAILED')
  UNION ALL SELECT 'transfer_logs', id, 'chk_transfer_logs_amount_positive' FROM transfer_logs WHERE amount <= 0
  UNION ALL SELECT 'sessions', id, 'chk_sessions_expires_after_created' FROM sessions WHERE expires_at <= created_at)
"""
