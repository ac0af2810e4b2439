SELECT l.prefix, r.pipeline, r.run_name, r.status, r.started_at, r.error,
  CASE WHEN r.run_name IS NULL THEN 'never run'
       WHEN r.status IN ('FAILED', 'TIMED_OUT', 'ABORTED') THEN 'failed'
       WHEN r.status <> 'RUNNING'
        AND epoch_us(TIMESTAMP '2026-10-06 12:00:00') - epoch_us(r.started_at) > l.max_hours * 3600000000 THEN 'stale'
       ELSE 'healthy' END AS health
FROM run_limits l
LEFT JOIN (
  SELECT * FROM (
    SELECT l2.prefix, p.*, row_number() OVER (PARTITION BY l2.prefix ORDER BY p.started_at DESC, p.run_name DESC) AS rn
    FROM run_limits l2 JOIN pipeline_runs p ON starts_with(p.pipeline, l2.prefix))
  WHERE rn = 1) r ON r.prefix = l.prefix
