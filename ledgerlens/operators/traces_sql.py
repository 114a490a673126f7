"""Plain SQL statements of what the trace analytics compute, for cross-checks on DuckDB."""

SPAN_BREAKDOWN_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trace_id, span_id) AS k FROM spans) WHERE k = 1),
c AS (SELECT trace_id, parent_span_id AS span_id, SUM(duration_us) AS cu FROM s WHERE parent_span_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT trace_id, CASE WHEN COUNT(*) = 1 THEN MAX(duration_us) END AS ru FROM s WHERE parent_span_id IS NULL GROUP BY 1)
SELECT s.trace_id, s.span_id, s.service, s.operation, greatest(s.duration_us - COALESCE(c.cu, 0), 0) AS self_us,
       CASE WHEN r.ru > 0 THEN greatest(s.duration_us - COALESCE(c.cu, 0), 0) / r.ru END AS share
FROM s LEFT JOIN c USING (trace_id, span_id) LEFT JOIN r USING (trace_id)
"""

SERVICE_DEPENDENCIES_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trace_id, span_id) AS k FROM spans) WHERE k = 1)
SELECT p.service AS caller, c.service AS callee, COUNT(*) AS calls, COUNT(*) FILTER (WHERE c.error) AS errors,
       COUNT(*) FILTER (WHERE c.error) / COUNT(*) AS error_rate, AVG(c.duration_us) AS mean_us
FROM s c JOIN s p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE p.service <> c.service GROUP BY 1, 2
"""

REPEATED_QUERIES_SQL = """
WITH s AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trace_id, span_id) AS k FROM spans) WHERE k = 1)
SELECT trace_id, parent_span_id, operation, COUNT(*) AS executions, SUM(duration_us) AS total_us
FROM s WHERE service = 'postgres' AND parent_span_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5
"""
