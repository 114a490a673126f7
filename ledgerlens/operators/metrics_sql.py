"""Plain SQL statements of what the metric analytics compute, for cross-checks on DuckDB."""

COUNTER_RATE_SQL = """
WITH c AS (SELECT metric, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || COALESCE(e.value, '')), ',') AS series,
                  event_ts, value FROM metric_samples
           WHERE regexp_matches(metric, '(_total|_count|_sum|_bucket)$')),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY event_ts, value) AS prev FROM c)
SELECT metric, series,
       CAST(to_timestamp(floor(epoch_us(event_ts) / 300000000) * 300) AS TIMESTAMP) AS window_start,
       SUM(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       SUM(CASE WHEN value >= prev THEN value - prev ELSE value END) / 300.0 AS rate
FROM d WHERE prev IS NOT NULL GROUP BY 1, 2, 3
"""

POOL_PRESSURE_SQL = """
WITH a AS (SELECT labels['instance'] AS instance, event_ts,
                  MAX(value) FILTER (WHERE metric = 'db_pool_active') AS active,
                  MAX(value) FILTER (WHERE metric = 'db_pool_total') AS total,
                  COALESCE(MAX(value) FILTER (WHERE metric = 'db_pool_pending'), 0.0) AS pending
           FROM metric_samples WHERE metric IN ('db_pool_active', 'db_pool_total', 'db_pool_pending') GROUP BY 1, 2),
u AS (SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * active / total END AS utilisation FROM a
      WHERE active IS NOT NULL AND total IS NOT NULL)
SELECT instance, event_ts, active, total, pending, utilisation,
       CASE WHEN utilisation > 90 OR pending > 5 THEN 'critical' WHEN utilisation > 80 OR pending > 0 THEN 'warning' ELSE 'ok' END AS level,
       pending > 0 OR utilisation = 100 AS exhausted
FROM u
"""

SUSTAINED_ALERTS_SQL = """
WITH a AS (SELECT labels['instance'] AS instance, event_ts,
                  MAX(value) FILTER (WHERE metric = 'db_pool_active') AS active,
                  MAX(value) FILTER (WHERE metric = 'db_pool_total') AS total,
                  COALESCE(MAX(value) FILTER (WHERE metric = 'db_pool_pending'), 0.0) AS pending
           FROM metric_samples WHERE metric IN ('db_pool_active', 'db_pool_total', 'db_pool_pending') GROUP BY 1, 2),
u AS (SELECT instance, event_ts,
             (CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * active / total END) > 90 OR pending > 5 AS c
      FROM a WHERE active IS NOT NULL AND total IS NOT NULL),
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY instance ORDER BY event_ts)
                - SUM(CASE WHEN c THEN 1 ELSE 0 END) OVER (PARTITION BY instance ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS grp
      FROM u),
r AS (SELECT instance, grp, MIN(event_ts) AS started_at, MAX(event_ts) AS ended_at, COUNT(*) AS scrapes FROM g WHERE c GROUP BY 1, 2)
SELECT r.instance, r.started_at,
       (SELECT MIN(g.event_ts) FROM g WHERE g.c AND g.instance = r.instance AND g.grp = r.grp
          AND g.event_ts >= r.started_at + INTERVAL 1 MINUTE) AS fired_at,
       r.ended_at, r.scrapes
FROM r WHERE r.ended_at >= r.started_at + INTERVAL 1 MINUTE
"""

HEALTH_ROLLUP_SQL = """
WITH h AS (SELECT labels['instance'] AS instance, event_ts,
                  MAX(labels['status']) FILTER (WHERE labels['component'] = 'db') AS db_status,
                  MAX(labels['status']) FILTER (WHERE labels['component'] = 'redis') AS redis_status
           FROM metric_samples WHERE metric = 'app_health_status' GROUP BY 1, 2),
m AS (SELECT labels['instance'] AS instance, event_ts,
             MAX(value) FILTER (WHERE metric = 'jvm_memory_used_bytes') AS used,
             MAX(value) FILTER (WHERE metric = 'jvm_memory_max_bytes') AS mx
      FROM metric_samples WHERE metric IN ('jvm_memory_used_bytes', 'jvm_memory_max_bytes') AND labels['area'] = 'heap'
      GROUP BY 1, 2)
SELECT h.instance, h.event_ts, h.db_status, h.redis_status,
       CASE WHEN m.mx <> 0 AND m.used / m.mx > 0.9 THEN 'DEGRADED' ELSE 'UP' END AS memory_status,
       CASE WHEN (h.db_status IS NOT NULL AND h.db_status <> 'UP') OR (h.redis_status IS NOT NULL AND h.redis_status <> 'UP')
            THEN 'DOWN' ELSE 'UP' END AS status
FROM h LEFT JOIN m USING (instance, event_ts)
"""

LABEL_CARDINALITY_SQL = """
WITH kv AS (SELECT metric, unnest(map_keys(labels)) AS k, unnest(map_values(labels)) AS v FROM metric_samples),
d AS (SELECT metric, k AS label_key, COUNT(DISTINCT v) AS distinct_values FROM kv GROUP BY 1, 2),
s AS (SELECT metric, COUNT(DISTINCT array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || COALESCE(e.value, '')), ',')) AS series
      FROM metric_samples GROUP BY 1)
SELECT d.metric, d.label_key, d.distinct_values, s.series,
       (d.label_key = 'uri' AND d.distinct_values > 100) OR s.series > 10000 AS flagged
FROM d JOIN s USING (metric)
"""
