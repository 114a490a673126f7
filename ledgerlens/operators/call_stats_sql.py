"""Plain SQL statements of what the call statistics compute, for cross-checks on DuckDB."""

ERROR_COUNTS_SQL = """
SELECT COALESCE(error_type, 'unknown') AS error_type, service, COALESCE(severity, 'unknown') AS severity,
       COALESCE(sql_state, 'unknown') AS sql_state, COUNT(*) AS errors
FROM calls WHERE outcome <> 'success' GROUP BY 1, 2, 3, 4
"""

TOP_ERROR_TYPES_SQL = """
WITH e AS (SELECT error_type FROM calls WHERE outcome <> 'success' AND error_type IS NOT NULL),
c AS (SELECT error_type, COUNT(*) AS errors FROM e GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY errors DESC, error_type) AS INTEGER) AS rank, error_type, errors,
       100.0 * errors / (SELECT COUNT(*) FROM e) AS share
FROM c ORDER BY errors DESC, error_type LIMIT 5
"""

LATENCY_SUMMARY_SQL = """
WITH r AS (SELECT service, operation, duration_us,
                  ROW_NUMBER() OVER (PARTITION BY service, operation ORDER BY duration_us) AS k,
                  COUNT(*) OVER (PARTITION BY service, operation) AS n
           FROM calls)
SELECT service, operation, COUNT(*) AS calls, AVG(duration_us) AS avg_us,
       CAST(trunc((MAX(duration_us) FILTER (WHERE k = (n + 1) // 2) + MAX(duration_us) FILTER (WHERE k = n // 2 + 1)) / 2.0) AS BIGINT) AS median_us,
       MAX(duration_us) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_us,
       MAX(duration_us) FILTER (WHERE k = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_us,
       MIN(duration_us) AS min_us, MAX(duration_us) AS max_us
FROM r GROUP BY service, operation
"""

THROUGHPUT_SUMMARY_SQL = """
WITH a AS (SELECT service, operation, COUNT(*) AS calls, COUNT(*) FILTER (WHERE outcome = 'success') AS successes,
                  (epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) / 1e6 AS seconds
           FROM calls GROUP BY 1, 2)
SELECT service, operation, calls, successes, seconds,
       CASE WHEN seconds > 0 THEN calls / seconds END AS calls_per_second,
       CASE WHEN seconds > 0 THEN successes / seconds END AS successes_per_second
FROM a
"""

COMPARE_VARIANTS_SQL = """
WITH a AS (SELECT operation, AVG(duration_us) FILTER (WHERE variant = 'uncached') AS b,
                  AVG(duration_us) FILTER (WHERE variant = 'cached') AS c
           FROM calls GROUP BY operation)
SELECT operation, b AS baseline_us, c AS candidate_us, b / c AS speedup, b - c AS saved_us, 100.0 * (b - c) / b AS percent_saved
FROM a WHERE b IS NOT NULL AND c IS NOT NULL
"""

CACHE_HIT_RATE_SQL = """
SELECT cache, COUNT(*) FILTER (WHERE cache_hit) AS hits, COUNT(*) FILTER (WHERE NOT cache_hit) AS misses,
       100.0 * COUNT(*) FILTER (WHERE cache_hit) / COUNT(*) AS hit_rate
FROM calls WHERE cache IS NOT NULL AND cache_hit IS NOT NULL GROUP BY cache
"""

BATCH_SUMMARY_SQL = """
SELECT batch_size, COUNT(*) AS batches, SUM(records) AS records,
       SUM(records) / (SUM(duration_us) / 1e6) AS records_per_second,
       SUM(records) / COUNT(*) AS avg_records_per_batch,
       COUNT(*) FILTER (WHERE records = batch_size) AS full_batches,
       COUNT(*) FILTER (WHERE records < batch_size) AS partial_batches
FROM calls WHERE batch_size IS NOT NULL AND records IS NOT NULL GROUP BY batch_size
"""

RETRY_SUMMARY_SQL = """
WITH a AS (SELECT service, operation, SUM(attempts) AS attempts,
                  COUNT(*) FILTER (WHERE outcome = 'success') AS successes,
                  COUNT(*) FILTER (WHERE outcome = 'failure') AS failures,
                  COUNT(*) FILTER (WHERE fallback) AS fallbacks,
                  SUM(attempts) FILTER (WHERE outcome IN ('success', 'failure')) AS da
           FROM calls GROUP BY 1, 2)
SELECT service, operation, attempts, successes, failures, fallbacks,
       CASE WHEN successes + failures > 0 THEN 100.0 * successes / (successes + failures) END AS success_rate,
       CASE WHEN successes + failures > 0 THEN da / (successes + failures) END AS mean_attempts
FROM a
"""

CONFLICT_SUMMARY_SQL = """
SELECT account_id, COUNT(*) AS operations, SUM(conflicts) AS conflicts, SUM(deadlocks) AS deadlocks,
       100.0 * SUM(conflicts) / COUNT(*) AS conflict_rate,
       (SUM(attempts) - COUNT(*)) / COUNT(*) AS retries_per_operation,
       COUNT(*) FILTER (WHERE outcome = 'success') AS successes, COUNT(*) FILTER (WHERE outcome = 'failure') AS failures
FROM calls WHERE account_id IS NOT NULL GROUP BY account_id
"""

LOCK_WAIT_SUMMARY_SQL = """
WITH a AS (SELECT service, operation, COUNT(*) AS calls, COUNT(*) FILTER (WHERE outcome = 'success') AS successes,
                  COALESCE(SUM(lock_wait_ms) FILTER (WHERE outcome = 'success'), 0) AS total_wait_ms,
                  COALESCE(AVG(lock_wait_ms) FILTER (WHERE outcome = 'success'), 0.0) AS mean_wait_ms,
                  MAX(lock_wait_ms) FILTER (WHERE outcome = 'success') AS max_wait_ms,
                  (epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) / 1e6 AS secs
           FROM calls WHERE lock_wait_ms IS NOT NULL GROUP BY 1, 2)
SELECT service, operation, calls, successes, total_wait_ms, mean_wait_ms, max_wait_ms,
       CASE WHEN secs > 0 THEN successes / secs END AS ops_per_second
FROM a
"""

CALL_OUTCOME_SUMMARY_SQL = """
WITH a AS (SELECT service, COUNT(*) AS calls, COUNT(*) FILTER (WHERE outcome = 'success') AS successful,
                  COUNT(*) FILTER (WHERE outcome = 'failure') AS failed, COUNT(*) FILTER (WHERE outcome = 'rejected') AS rejected,
                  COUNT(*) FILTER (WHERE duration_us > 2000000) AS slow
           FROM calls GROUP BY service)
SELECT service, calls, successful, failed, rejected, slow,
       CASE WHEN successful + failed > 0 THEN 100.0 * failed / (successful + failed) END AS failure_rate,
       100.0 * slow / calls AS slow_rate
FROM a
"""

LATENCY_HISTOGRAM_SQL = """
WITH b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1),
                             ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5), ('+Inf', 'inf'::DOUBLE))
SELECT c.service, c.operation, b.le, COUNT(*) FILTER (WHERE c.duration_us / 1e6 <= b.bound) AS bucket_count,
       SUM(c.duration_us / 1e6) AS sum_seconds, COUNT(*) AS count
FROM calls c, b GROUP BY 1, 2, 3
"""

ROLLING_FAILURE_RATE_SQL = """
WITH w AS (SELECT call_id, service,
                  COUNT(*) OVER x AS n,
                  SUM(CASE WHEN outcome = 'failure' THEN 1 ELSE 0 END) OVER x AS f,
                  SUM(CASE WHEN duration_us > 2000000 THEN 1 ELSE 0 END) OVER x AS s
           FROM calls
           WINDOW x AS (PARTITION BY service ORDER BY event_ts, call_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT call_id, service, CAST(n AS INTEGER) AS window_calls, 100.0 * f / n AS failure_rate, 100.0 * s / n AS slow_rate,
       n >= 5 AND (100.0 * f / n >= 50 OR 100.0 * s / n >= 50) AS flagged
FROM w
"""

SLO_REPORT_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY service, operation ORDER BY duration_us) AS k,
                  COUNT(*) OVER (PARTITION BY service, operation) AS n FROM calls),
a AS (SELECT service, operation, COUNT(*) AS calls,
             100.0 * COUNT(*) FILTER (WHERE outcome = 'success') / COUNT(*) AS success_rate,
             CASE WHEN epoch_us(MAX(event_ts)) > epoch_us(MIN(event_ts))
                  THEN COUNT(*) / ((epoch_us(MAX(event_ts)) - epoch_us(MIN(event_ts))) / 1e6) END AS rps,
             MAX(duration_us) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) / 1000.0 AS p95_ms,
             MAX(duration_us) / 1000.0 AS max_ms,
             COUNT(*) FILTER (WHERE duration_us > 10000) AS over_10ms, COUNT(*) FILTER (WHERE duration_us > 50000) AS over_50ms
      FROM r GROUP BY 1, 2),
o(operation, lim) AS (VALUES ('get_account', 50.0), ('list_accounts', 50.0), ('validate_session', 50.0), ('touch_session', 50.0),
      ('transaction_stats', 200.0), ('high_value_accounts', 200.0), ('transfer', 100.0), ('transfer_with_retry', 100.0),
      ('update_balance', 100.0), ('batch_insert', 500.0))
SELECT a.*, a.success_rate >= 95.0 AND COALESCE(a.rps >= 100, FALSE) AND COALESCE(a.p95_ms <= o.lim, o.lim IS NULL) AS passed
FROM a LEFT JOIN o USING (operation)
"""
